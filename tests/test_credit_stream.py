"""Credits and look-ups that arrive as two streams, on made-up pages and look-ups in any order."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from chartwatch import schemas
from chartwatch.sources import store
from chartwatch.sources.watchlist import watched_ids
from chartwatch.streaming import credits
from fixtures import fetches_df, item, page, pages_df, track, ts, watch_df


def _fetch(day: int, artist: str, minutes: int, popularity: int | None) -> dict:
    return {"run_ts": ts(day), "fetched_at": ts(day) + dt.timedelta(minutes=minutes), "id": artist, "name": artist,
            "popularity": popularity, "followers_total": 1, "genres": []}


def _expected(pages: list[dict], fetches: list[dict], days: set[int]) -> Counter:
    first, latest, rows = {}, {}, Counter()
    for p in sorted(pages, key=lambda p: p["landed_at"]):
        first.setdefault((p["run_ts"].day, p["playlist"]["uri"].split(":")[2], p["page_no"]), p)
    for f in sorted(fetches, key=lambda f: (f["fetched_at"], -1 if f["popularity"] is None else f["popularity"])):
        if f["fetched_at"] - f["run_ts"] <= dt.timedelta(hours=2):
            latest[f["run_ts"].day, f["id"]] = f["popularity"]
    for (day, pid, number), p in first.items():
        if pid != "unwatched" and day in days:
            for i, one in enumerate(p["items"]):
                for k, artist in enumerate(one["track"]["artists"] if one["track"] else []):
                    rows[day, pid, number, i, k, artist["id"], artist["name"], latest.get((day, artist["id"]))] += 1
    return rows


def _random_feed(rng: random.Random) -> tuple[list[dict], list[dict]]:
    artists = [("A", "A"), ("B", "B"), ("B", "B."), ("C", "C"), (None, "local file")]
    pages = []
    for day in (1, 2, 3):
        for pid in ("P", "Q", "unwatched"):
            for number in (0, 1, 1):
                items = [item(track("t", rng.sample(artists, rng.randint(0, 3)))) for _ in range(3)] + [item(None)]
                pages.append(page(ts(day), pid, number, items, landed_at=ts(day) + dt.timedelta(minutes=len(pages) + 1)))
    fetches = [_fetch(day, a, rng.choice([5, 30, 119, 120, 121, 300]), rng.choice([None, 10, 20, 30]))
               for day in (1, 2, 3) for a in "ABX" for _ in range(4)]
    rng.shuffle(pages)
    rng.shuffle(fetches)
    return pages, fetches


@pytest.fixture
def feed(spark, tmp_path):
    """Adds files to both streams, takes them in and releases what is due; returns the runs' days and all credits so far."""
    watch = watched_ids(watch_df(spark, ["P", "Q"]))

    def step(pages: list[dict], fetches: list[dict], closed: bool = False) -> tuple[list[int], Counter]:
        pages_df(spark, pages).repartition(2).write.mode("append").parquet(f"{tmp_path}/in/pages")
        fetches_df(spark, fetches).repartition(2).write.mode("append").parquet(f"{tmp_path}/in/fetches")
        credits.take_in(spark, f"{tmp_path}/in/pages", f"{tmp_path}/in/fetches", watch, f"{tmp_path}/taken", f"{tmp_path}/checkpoint", files_at_once=2)
        runs = credits.release(spark, f"{tmp_path}/taken", f"{tmp_path}/out", closed=closed)
        rows = store.read_store(spark, f"{tmp_path}/out", schemas.CREDIT_POPULARITY).collect()
        return [dt.datetime.fromtimestamp(r / 1e6, dt.timezone.utc).day for r in runs], Counter((r[0].day, *r[1:]) for r in rows)

    return step


@pytest.mark.parametrize("seed", [1, 2])
def test_every_credit_comes_out_once_in_any_order(feed, seed):
    pages, fetches = _random_feed(random.Random(seed))
    feed(pages[:10], fetches[:20])
    feed(pages[10:], fetches[20:])
    assert feed([], [], closed=True)[1] == _expected(pages, fetches, {1, 2, 3})
    assert feed([], [], closed=True)[0] == []


def test_runs_wait_for_look_ups_and_late_deliveries_correct_them(feed):
    pages, fetches = _random_feed(random.Random(3))
    of = lambda rows, day: [r for r in rows if r["run_ts"] == ts(day)]
    early = [f for f in of(fetches, 1) if f["id"] != "A"]
    assert feed(of(pages, 1), early) == ([], Counter())
    days, rows = feed(of(pages, 2), of(fetches, 2))
    assert days == [1] and rows == _expected(pages, early, {1})
    days, rows = feed([], [f for f in of(fetches, 1) if f["id"] == "A"])
    assert days == [1] and rows == _expected(pages, fetches, {1})
    days, rows = feed(of(pages, 3), of(fetches, 3), closed=True)
    assert days == [2, 3] and rows == _expected(pages, fetches, {1, 2, 3})
