"""Text exports, row ids, keyed corrections and the append-only history store."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.operators import popularity as pop_ops
from chartwatch.operators import quality as quality_ops
from chartwatch.plans import daily, storage
from chartwatch.sources import csv as csv_io
from chartwatch.sources import store
from chartwatch.sources.watchlist import watched_ids
from comparing import bag, data_dir
from fixtures import history_df, history_row, members_page, pages_df, ts, watch_df

UTC = dt.timezone.utc

# Made-up names that stress text exports.
AWKWARD = ["O'Brien", 'say "hi"', "a, b", "two\nlines", "Ça va ñ", "  padded  ", "", "\ttab", None]


def test_csv_round_trip_keeps_every_text(spark):
    rows = [(i, "P", name, f"A{i}", name, dt.datetime(2026, 2, 1, 5, 0, 0, 123456 + i, tzinfo=UTC), "in")
            for i, name in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, schemas.MEMBERSHIP)
    target = tempfile.mkdtemp(prefix="chartwatch-csv-") + "/out"
    csv_io.write_csv_table(df, target)
    back = csv_io.read_csv_table(spark, target, schemas.MEMBERSHIP)
    assert bag(tuple(r) for r in back.collect()) == bag(tuple(r) for r in df.collect())


def test_csv_reader_matches_columns_by_name_and_skips_an_index(spark):
    folder = tempfile.mkdtemp(prefix="chartwatch-csv-")
    with open(f"{folder}/export.csv", "w", encoding="utf-8") as fh:
        fh.write(",status,playlist_id,artist_id,artist_name,playlist_name,date\n")
        fh.write("0,in,P,A,Ana,Mix,2026-02-01T05:00:00.000000Z\n")
        fh.write("0,out,P,B,\"Bo, Jr\",Mix,2026-02-01T05:00:00.000000+02:00\n")
    got = csv_io.read_csv_table(spark, folder, schemas.SNAPSHOT).collect()
    assert sorted((r.artist_id, r.artist_name, r.status, r.date.hour) for r in got) == [
        ("A", "Ana", "in", 5), ("B", "Bo, Jr", "out", 3)]


def test_row_ids_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    out = store.assign_row_ids(df, ["g", "k"], 100, "row_id", partitions=7).collect()
    ordered = sorted(out, key=lambda r: r.row_id)
    assert [r.row_id for r in ordered] == list(range(101, 5101))
    assert [(r.g, r.k) for r in ordered] == sorted((r.g, r.k) for r in out)


def test_export_rows_split_on_readable_dates(spark):
    # Made-up export rows with every date spelling the exports use.
    texts = ["2026-01-02 05:21:19+02:00", "2026-01-17T05:00:31Z", "2026-01-07 05:10:39.250000+00:00",
             "at 2026-01-18 05:28:50", "bad", None, "2026-02-30 05:00:00+00:00", "2026-01-01 05:00:04-05:00"]
    df = spark.createDataFrame([(i, "A", "a", "P", "p", t, "in") for i, t in enumerate(texts)], schemas.EXPORT_ROWS)
    good, bad = quality_ops.split_readable(df)
    assert sorted(r.date for r in good.collect()) == [
        dt.datetime(2026, 1, 1, 10, 0, 4), dt.datetime(2026, 1, 2, 3, 21, 19),
        dt.datetime(2026, 1, 7, 5, 10, 39, 250000), dt.datetime(2026, 1, 17, 5, 0, 31)]
    assert bad.count() == 4
    malformed = quality_ops.count_malformed_dates(df).first()[0]
    assert malformed == 5


def test_upsert_replaces_whole_rows_and_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, "A", "a", ts(1), 10), (2, "B", "b", ts(1), 20)], schemas.POPULARITY)
    fixes = spark.createDataFrame([(2, "B", None, ts(1), None), (3, "C", "c", ts(1), 30)], schemas.POPULARITY)
    got = sorted(tuple(r) for r in pop_ops.upsert_by_key(target, fixes, ["id"]).collect())
    assert [(r[0], r[2], r[4]) for r in got] == [(1, "a", 10), (2, None, None), (3, "c", 30)]
    assert pop_ops.repeated_keys(fixes.unionByName(fixes), ["id"]).count() == 2


def test_upsert_job_fails_before_writing_on_repeated_ids(spark, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    hist = spark.createDataFrame([(1, "A", "a", ts(1), 10)], schemas.POPULARITY)
    fixes = spark.createDataFrame([(1, "A", "a", ts(1), 11), (1, "A", "a", ts(1), 12)], schemas.POPULARITY)
    hist.write.parquet(str(base / "popularity_history.parquet"))
    fixes.write.parquet(str(base / "popularity_fixes.parquet"))
    out = str(tmp_path / "out")
    with pytest.raises(ValueError):
        storage.popularity_fixes_upsert(spark, str(base), out_dir=out)
    assert not (tmp_path / "out").exists()


def test_daily_append_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="chartwatch-store-")
    old = dt.datetime(2026, 2, 28, 5, tzinfo=UTC)
    history = history_df(spark, [history_row(10, "P", "A", old, "in"), history_row(11, "P", "B", old, "in")])
    path = daily.ensure_store(spark, f"{folder}/membership", history)
    pages = pages_df(spark, [members_page(ts(1), "P", ["A", "C"])])
    watch = watched_ids(watch_df(spark, ["P"]))
    first = daily.append_membership_run(spark, pages, watch, path, ts(1))
    after_first = bag(tuple(r) for r in store.read_store(spark, path, schemas.MEMBERSHIP).collect())
    daily.append_membership_run(spark, pages, watch, path, ts(1))
    after_second = bag(tuple(r) for r in store.read_store(spark, path, schemas.MEMBERSHIP).collect())
    assert after_first == after_second
    assert sorted((r.artist_id, r.status, r.id) for r in first.collect()) == [
        ("A", "stay", 12), ("B", "out", 13), ("C", "in", 14)]
    # a run older than all stored ones is added with ids of its own, and leaves the others as they are
    before = old - dt.timedelta(days=1)
    late = daily.append_membership_run(spark, pages_df(spark, [members_page(before, "P", ["B"])]), watch, path, before)
    assert [(r.artist_id, r.status, r.id) for r in late.collect()] == [("B", "in", 15)]
    after_late = bag(tuple(r) for r in store.read_store(spark, path, schemas.MEMBERSHIP).collect())
    assert set(after_first) < set(after_late) and len(after_late) == len(after_first) + 1


def test_rerun_with_an_empty_result_replaces_the_run(spark):
    folder = tempfile.mkdtemp(prefix="chartwatch-store-")
    path = f"{folder}/t"
    store.create_from(spark.createDataFrame([(1, "A", "a", ts(1), 10)], schemas.POPULARITY), path)
    store.write_run(spark.createDataFrame([], schemas.POPULARITY), path, ts(1))
    assert store.read_store(spark, path, schemas.POPULARITY).count() == 0


def test_read_history_rejects_a_retyped_column(spark, tmp_path):
    from chartwatch.sources.tables import read_table
    rows = [(1, "P", "p", "A", "a", "2026-02-01", "in")]
    spark.createDataFrame(rows, "id long, playlist_id string, playlist_name string, artist_id string, "
                                "artist_name string, date string, status string").write.parquet(
        str(tmp_path / "membership_history.parquet"))
    with pytest.raises(TypeError):
        read_table(spark, str(tmp_path), "membership_history")


def test_csv_round_trip_job_on_test_tables(spark):
    base = data_dir("odd")
    got = storage.csv_round_trip(spark, base)
    want = spark.read.parquet(f"{base}/membership_history.parquet")
    assert bag(tuple(r) for r in got.collect()) == bag(tuple(r) for r in want.collect())


def test_intermediates_are_stored_by_column(spark):
    rows = history_df(spark, [history_row(1, "P", None, ts(1), None), history_row(2, "P", "A", ts(2), "in")])
    kept = store.materialize(rows)
    assert kept.schema == rows.schema and bag(tuple(r) for r in kept.collect()) == bag(tuple(r) for r in rows.collect())
    assert all(f.endswith(".parquet") for f in kept.inputFiles()) and kept.inputFiles()
