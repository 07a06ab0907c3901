"""Complete landings found from the stream of pages, on made-up pages in any order."""

from __future__ import annotations

import random

import pytest

from chartwatch.streaming import landings
from fixtures import item, page, pages_df, track, ts


def _first_complete(pages: list[dict]) -> dict:
    """Every landing's first complete instant with its pages and items, looking at each instant afresh."""
    found = {}
    for p in sorted(pages, key=lambda p: p["landed_at"]):
        key, now = (p["playlist"]["uri"].split(":")[2], p["run_ts"].day), {}
        for q in sorted(pages, key=lambda q: q["landed_at"]):
            if q["playlist"] == p["playlist"] and q["run_ts"] == p["run_ts"] and q["landed_at"] <= p["landed_at"]:
                now[q["page_no"]] = q
        last = [n for n, q in now.items() if q["next"] is None]
        if key not in found and sorted(now) == [*range(len(now))] and last == [len(now) - 1]:
            found[key] = (p["landed_at"].hour, p["landed_at"].minute, len(now), sum(len(q["items"]) for q in now.values()))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_reports_do_not_depend_on_the_order_of_files(spark, tmp_path, seed):
    rng = random.Random(seed)
    pages = []
    for pid in "PQRSTUVW":
        size = rng.randint(1, 3)
        for number in [*range(size), *rng.choices(range(4), k=3)]:
            items = [item(track("t", [("a", "A")])) for _ in range(rng.randint(0, 3))] + [item(None)]
            pages.append(page(ts(1), pid, number, items, rng.random() < 0.2 if number != size - 1 else rng.random() < 0.8, landed_at=ts(1, 6, len(pages) % 60)))
    rng.shuffle(pages)
    folder, reports = f"{tmp_path}/pages", f"{tmp_path}/reports"

    def stream(part: list[dict]) -> dict:
        for one in part:
            pages_df(spark, [one]).coalesce(1).write.mode("append").parquet(folder)
        landings.start_completion_stream(spark, folder, reports, f"{tmp_path}/checkpoint", files_at_once=12).awaitTermination()
        rows = landings.complete_landings(spark, reports).collect()
        assert len({(r.playlist_id, r.run_ts) for r in rows}) == len(rows)
        return {(r.playlist_id, r.run_ts.day): (r.completed_at.hour, r.completed_at.minute, r.pages, r.items) for r in rows}

    half = len(pages) // 2
    assert stream(pages[:half]) == _first_complete(pages[:half])
    assert stream(pages[half:]) == _first_complete(pages)
    written = spark.read.parquet(reports).count()
    assert stream([]) == _first_complete(pages) and spark.read.parquet(reports).count() == written
