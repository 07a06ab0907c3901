"""Quality reports and text exports on small made-up rows with hand-written results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from chartwatch.operators.quality import credit_quality_daily
from chartwatch.sources.csv import read_csv_table
from fixtures import item, members_page, page, pages_df, track, ts


def test_runs_without_items_have_a_row_of_zeros(spark):
    pages = pages_df(spark, [
        page(ts(1), "P", 0, []), page(ts(1), "Q", 0, []), members_page(ts(2), "P", ["A", "B"]),
        page(ts(2), "Q", 0, [item(None), item(track("t", []), None), item(track("u", [(None, "Local")]))]),
    ])
    got = {r["run_ts"].day: tuple(r)[1:] for r in credit_quality_daily(pages).collect()}
    assert got == {1: (0, 0, 0, 0, 0), 2: (5, 1, 1, 1, 1)}


SCHEMA = T.StructType([T.StructField("artist_id", T.StringType()), T.StructField("date", T.TimestampType())])


def test_both_spellings_of_exported_dates_are_read(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",artist_id,date\n0,A,2026-03-01 10:55:04+00:00\n1,B,2026-03-01T10:55:04Z\n2,C,\n")
    rows = {r.artist_id: r.date for r in read_csv_table(spark, str(tmp_path), SCHEMA).collect()}
    assert rows["A"] == rows["B"] and rows["C"] is None
    assert rows["A"].astimezone(dt.timezone.utc) == dt.datetime(2026, 3, 1, 10, 55, 4, tzinfo=dt.timezone.utc)


def test_an_unreadable_date_is_reported(spark, tmp_path):
    (tmp_path / "export.csv").write_text("artist_id,date\nA,yesterday\n")
    with pytest.raises(Exception, match="not a date and time: yesterday"):
        read_csv_table(spark, str(tmp_path), SCHEMA).collect()
