"""File sources: landed pages as JSON Lines with the declared nested schema, and the watchlist file."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import re

import pytest

from chartwatch.operators import landing as landing_ops
from chartwatch.operators import popularity as pop_ops
from chartwatch.sources.landing import read_landed_pages_json
from chartwatch.sources.watchlist import read_watchlist
from fixtures import ts

UTC = dt.timezone.utc


def test_landed_json_pages_flatten(spark, tmp_path):
    # Made-up landed pages: a two-page playlist, an unavailable track, an extra unknown field.
    docs = [
        {"run_ts": "2026-03-01T05:00:00Z", "landed_at": "2026-03-01T05:10:00Z",
         "playlist": {"uri": "mus:playlist:P1", "name": "Morning, \"mix\""}, "page_no": 0,
         "next": "https://example.invalid/P1/1", "extra": 1,
         "items": [{"added_at": "2026-02-01T10:00:00Z",
                    "track": {"id": "t1", "name": "One", "popularity": 40, "album": {"name": "A"},
                              "artists": [{"id": "a1", "name": "Ann"}, {"id": "a2", "name": "Bo"}]}},
                   {"added_at": None, "track": None}]},
        {"run_ts": "2026-03-01T05:00:00Z", "landed_at": "2026-03-01T05:11:00Z",
         "playlist": {"uri": "mus:playlist:P1", "name": "Morning, \"mix\""}, "page_no": 1, "next": None,
         "items": [{"added_at": "2026-02-02T10:00:00Z",
                    "track": {"id": "t2", "name": "Two", "popularity": 41, "album": {"name": "B"},
                              "artists": [{"id": None, "name": "local file"}]}}]},
    ]
    path = tmp_path / "pages.jsonl"
    path.write_text("\n".join(json.dumps(d) for d in docs), encoding="utf-8")
    pages = read_landed_pages_json(spark, str(path))
    assert "extra" not in pages.columns
    resolved = landing_ops.complete_pages(pages)
    got = sorted((r.playlist_id, r.playlist_name, r.track_id, r.credit_pos, r.artist_id, r.track_added_at)
                 for r in landing_ops.credits(resolved).collect())
    assert got == [
        ("P1", 'Morning, "mix"', "t1", 0, "a1", dt.datetime(2026, 2, 1, 10)),
        ("P1", 'Morning, "mix"', "t1", 1, "a2", dt.datetime(2026, 2, 1, 10)),
        ("P1", 'Morning, "mix"', "t2", 0, None, dt.datetime(2026, 2, 2, 10)),
    ]


def test_watchlist_file(spark, tmp_path):
    # Made-up watchlist: ids, a URI of a listed id, blank and padded lines.
    path = tmp_path / "watchlist.txt"
    path.write_text("P1\nmus:playlist:P1\n\n  \t\n\tP2 \nmus:playlist:P3\n", encoding="utf-8")
    assert sorted(r.playlist_id for r in read_watchlist(spark, str(path)).collect()) == ["P1", "P2", "P3"]


def test_series_filter_reaches_the_scan(spark, tmp_path):
    rows = [(1, "A", "a", ts(1), 10), (2, "B", "b", ts(1), 20)]
    spark.createDataFrame(rows, "id long, artist_id string, artist_name string, date timestamp, "
                                "popularity long").write.parquet(str(tmp_path / "p"))
    df = pop_ops.series(spark.read.parquet(str(tmp_path / "p")), ["B"])
    assert [r.id for r in df.collect()] == [2]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    assert re.search(r"PushedFilters: \[.*artist_id.*\]", out.getvalue())


def test_malformed_landing_fails_the_read(spark, tmp_path):
    # Made-up, deliberately truncated JSON document.
    path = tmp_path / "bad.jsonl"
    path.write_text('{"run_ts": "2026-03-01T05:00:00Z", "page_no": 0, "items": [\n', encoding="utf-8")
    with pytest.raises(Exception):
        read_landed_pages_json(spark, str(path)).count()
