"""Small invented landings and history rows for unit tests (all ids and names are made up)."""

from __future__ import annotations

import datetime as dt

from chartwatch import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 5, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def track(tid: str, artists: list[tuple], popularity: int = 50, album: str = "Album"):
    return {"id": tid, "name": f"Track {tid}", "popularity": popularity, "album": {"name": album},
            "artists": [{"id": a, "name": n} for a, n in artists]}


def item(trk, added_at: str | None = "2026-02-01T10:00:00Z"):
    return {"added_at": added_at, "track": trk}


def page(run_ts, pid: str, page_no: int, items: list, last: bool = True, name: str | None = None,
         landed_at=None):
    return {
        "run_ts": run_ts,
        "landed_at": landed_at or run_ts + dt.timedelta(minutes=10),
        "playlist": {"uri": f"mus:playlist:{pid}", "name": name or f"Playlist {pid}"},
        "page_no": page_no,
        "next": None if last else f"https://example.invalid/{pid}/{page_no + 1}",
        "items": items,
    }


def members_page(run_ts, pid: str, artist_ids: list[str], name: str | None = None):
    """One complete single-page landing whose tracks credit the given artists."""
    items = [item(track(f"{pid}-{a}", [(a, f"Artist {a}")])) for a in artist_ids]
    return page(run_ts, pid, 0, items, True, name)


def history_row(rid: int, pid: str, aid, date, status, aname=None, pname=None):
    return (rid, pid, pname or f"Playlist {pid}", aid, aname or (f"Artist {aid}" if aid else None), date, status)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAGES)


def history_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MEMBERSHIP)


def watch_df(spark, lines: list[str]):
    return spark.createDataFrame(list(enumerate(lines, 1)), schemas.WATCH_LINES)


def fetches_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ARTIST_FETCHES)
