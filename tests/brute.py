"""Plain-Python restatements of the membership rules, run by run, as test oracles.

They read the Parquet tables with pyarrow and loop over runs and playlists
exactly as a daily job run once per run would, so they share no code with
the Spark jobs.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq


def _rows(base_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{name}.parquet")).to_pylist()


def watched_ids(base_dir: str) -> set:
    out = set()
    for r in _rows(base_dir, "watch_lines"):
        t = r["line"].strip(" \t")
        if not t:
            continue
        if ":" in t:
            parts = t.split(":")
            if len(parts) < 3:
                continue
            t = parts[2]
        out.add(t)
    return out


def landings(base_dir: str) -> dict:
    """(playlist_id, run_ts) -> dict(complete, name, pages) with latest page copies."""
    best = {}
    for p in _rows(base_dir, "landed_pages"):
        key = (p["run_ts"], p["playlist"]["uri"], p["page_no"])
        if key not in best or p["landed_at"] > best[key]["landed_at"]:
            best[key] = p
    groups = defaultdict(list)
    for (run_ts, uri, _), p in best.items():
        parts = uri.split(":")
        pid = parts[2] if len(parts) > 2 else None
        groups[(pid, run_ts)].append(p)
    out = {}
    for key, pages in groups.items():
        nums = sorted(p["page_no"] for p in pages)
        n = len(nums)
        open_pages = [p["page_no"] for p in pages if p["next"] is None]
        complete = nums == list(range(n)) and open_pages == [n - 1]
        name = None
        for p in pages:
            if p["page_no"] == 0:
                name = p["playlist"]["name"]
        out[key] = {"complete": complete, "name": name, "pages": pages}
    return out


def snapshot(landing: dict) -> set:
    rows = set()
    for p in landing["pages"]:
        for item in p["items"]:
            track = item["track"]
            if track is None:
                continue
            for a in track["artists"] or []:
                rows.add((a["id"], a["name"]))
    return rows


def daily_diff(old: list[dict], new: set, pid: str, pname: str, reentry: str = "stay") -> list[tuple]:
    """The rows of one playlist at one run: (artist_id, artist_name, playlist_id, playlist_name, status)."""
    if reentry == "in":
        old = [o for o in old if o["status"] != "out"]
    old_pairs = {o["artist_id"] for o in old}
    new_pairs = {aid for aid, _ in new}
    rows = [(aid, aname, pid, pname, "stay" if aid in old_pairs else "in") for aid, aname in new]
    outs = {(o["artist_id"], o["artist_name"], o["playlist_id"], o["playlist_name"], "out")
            for o in old if o["status"] != "out" and o["artist_id"] not in new_pairs}
    return rows + sorted(outs, key=repr)


def backfill(base_dir: str, reentry: str = "stay") -> list[tuple]:
    """Rows one daily run per manifest run would append, as (pid, pname, aid, aname, date, status)."""
    watched = watched_ids(base_dir)
    lands = landings(base_dir)
    runs = sorted({r["run_ts"] for r in _rows(base_dir, "landing_manifest")})
    by_playlist = defaultdict(list)
    for h in _rows(base_dir, "membership_history"):
        by_playlist[h["playlist_id"]].append(h)
    written = []
    for run in runs:
        for pid in sorted(watched):
            landing = lands.get((pid, run))
            if landing is None or not landing["complete"]:
                continue
            before = [h for h in by_playlist[pid] if h["date"] < run]
            old = []
            if before:
                last = max(h["date"] for h in before)
                old = [h for h in before if h["date"] == last]
            rows = daily_diff(old, snapshot(landing), pid, landing["name"], reentry)
            for aid, aname, p, pname, status in rows:
                row = {"playlist_id": p, "playlist_name": pname, "artist_id": aid,
                       "artist_name": aname, "date": run, "status": status}
                by_playlist[pid].append(row)
                written.append((p, pname, aid, aname, run, status))
    return written
