"""The one-pass replay and the manifest stream against a run-by-run restatement of the rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

import brute
from chartwatch import schemas
from chartwatch.plans import daily
from chartwatch.plans.common import table, watched
from chartwatch.plans.membership import run_diff
from chartwatch.sources import store
from chartwatch.sources.watchlist import watched_ids
from chartwatch.streaming import runs as stream_runs
from comparing import assert_bags_equal, bag, data_dir, duck, duck_rows, spark_rows
from fixtures import fetches_df, history_df, history_row, members_page, pages_df, ts, watch_df


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("reentry", ["stay", "in"])
def test_backfill_equals_run_by_run(spark, name, reentry):
    base = data_dir(name)
    runs = table(spark, base, "landing_manifest").select("run_ts").distinct()
    rows = daily.backfill_membership(table(spark, base, "landed_pages"), watched(spark, base),
                                     table(spark, base, "membership_history"), runs, reentry)
    got = bag(tuple(r) for r in rows.select("playlist_id", "playlist_name", "artist_id", "artist_name",
                                            "date", "status").collect())
    assert_bags_equal(got, bag(brute.backfill(base, reentry)))


def test_backfill_of_one_run_equals_the_daily_diff(spark):
    base = data_dir("sf0.001")
    pages = table(spark, base, "landed_pages")
    first = pages.agg(F.min("run_ts")).first()[0]
    runs = spark.createDataFrame([(first,)], "run_ts timestamp")
    history = table(spark, base, "membership_history")
    replayed = daily.backfill_membership(pages, watched(spark, base), history, runs)
    direct = run_diff(pages, history, watched(spark, base), first)
    assert bag(tuple(r) for r in replayed.collect()) == bag(tuple(r) for r in direct.collect())


OLD = dt.datetime(2026, 2, 28, 5, 0, tzinfo=dt.timezone.utc)
MEMBERS = {1: {"P": ["A", "B"], "Q": ["C"]}, 2: {"P": ["A"], "Q": []}, 3: {"P": ["A", "B"], "Q": ["C", "D"]},
           4: {"P": ["B"], "Q": ["D"]}}


def _write_manifest(spark, folder, days, name):
    """One manifest file in the watched folder, as a landing process would drop it."""
    os.makedirs(folder, exist_ok=True)
    table_ = pa.table({"run_ts": pa.array([ts(d) for d in days], pa.timestamp("us", tz="UTC")),
                       "path": [f"landing/run={d}/" for d in days],
                       "written_at": pa.array([ts(d, 7) for d in days], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table_, f"{folder}/{name}.parquet")


def _expected(spark, pages, watch, history, days):
    run_frame = spark.createDataFrame([(ts(d),) for d in days], "run_ts timestamp")
    rows = daily.backfill_membership(pages, watch, history, run_frame)
    return bag(tuple(r) for r in rows.select("playlist_id", "playlist_name", "artist_id", "artist_name",
                                             "date", "status").collect())


def test_stream_handles_late_and_repeated_announcements(spark):
    work = tempfile.mkdtemp(prefix="chartwatch-stream-")
    pages = pages_df(spark, [members_page(ts(d), pid, artists) for d, by in MEMBERS.items()
                             for pid, artists in by.items()]).persist()
    watch = watched_ids(watch_df(spark, ["P", "mus:playlist:Q"]))
    history = history_df(spark, [history_row(1, "P", "A", OLD, "in"), history_row(2, "Q", "Z", OLD, "in")])
    fetches = fetches_df(spark, [(ts(d), ts(d, 6), a, f"Artist {a}", 40 + d, 100, ["pop"])
                                 for d in MEMBERS for a in "ABCD"])
    membership_path = f"{work}/membership"
    popularity_path = f"{work}/popularity"
    store.create_from(history, membership_path)
    store.create_from(spark.createDataFrame([], schemas.POPULARITY), popularity_path)
    manifests = f"{work}/manifests"
    checkpoint = f"{work}/checkpoint"

    def run_stream():
        q = stream_runs.start_stream(spark, manifests, pages, watch, fetches,
                                     membership_path, popularity_path, checkpoint)
        q.awaitTermination()

    def written():
        rows = store.read_store(spark, membership_path, schemas.MEMBERSHIP).where(F.col("date") > F.lit(OLD))
        return bag(tuple(r) for r in rows.select("playlist_id", "playlist_name", "artist_id", "artist_name",
                                                 "date", "status").collect())

    _write_manifest(spark, manifests, [1, 2, 4], "m1")
    run_stream()
    assert written() == _expected(spark, pages, watch, history, [1, 2, 4])

    # Run 3 is announced after run 4 was written; run 2 is announced a second time.
    _write_manifest(spark, manifests, [3], "m2")
    _write_manifest(spark, manifests, [2], "m3")
    run_stream()
    after_late = written()
    assert after_late == _expected(spark, pages, watch, history, [1, 2, 3, 4])

    ids = store.read_store(spark, membership_path, schemas.MEMBERSHIP).select("id")
    assert ids.count() == ids.distinct().count()

    # A restart with nothing new changes nothing.
    run_stream()
    assert written() == after_late
    pops = store.read_store(spark, popularity_path, schemas.POPULARITY)
    assert pops.count() == pops.select("artist_id", "date").distinct().count()
    assert sorted({r.date.day for r in pops.collect()}) == [1, 2, 3, 4]


def _rows(df):
    return bag(tuple(r) for r in df.select("playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status").collect())


@pytest.mark.parametrize("reentry", ["stay", "in"])
def test_backfill_uses_batches_stored_between_runs(spark, reentry):
    pages = pages_df(spark, [members_page(ts(d), "P", a) for d, a in {1: ["A", "B"], 3: ["A"], 5: ["A", "B", "X"]}.items()])
    watch = watched_ids(watch_df(spark, ["P"]))
    history = history_df(spark, [history_row(1, "P", "A", OLD, "in"), history_row(2, "P", "X", ts(2), "in"),
                                 history_row(3, "P", "B", ts(4), "out"), history_row(4, "P", "C", ts(4), "in")])
    want, known = [], history
    for d in (1, 3, 5):
        rows = run_diff(pages, known.where(F.col("date") < F.lit(ts(d))), watch, ts(d), reentry)
        want += _rows(rows)
        known = known.unionByName(rows.withColumn("id", F.lit(None).cast("long"))).checkpoint()
    runs = spark.createDataFrame([(ts(d),) for d in (1, 3, 5)], "run_ts timestamp")
    assert_bags_equal(_rows(daily.backfill_membership(pages, watch, history, runs, reentry)), sorted(want, key=repr))
    # the run of day 3 follows the stored batch of day 2, which held X only
    assert any(r[2][1] == "X" and r[5][1] == "out" and "2026-03-03" in r[4][1] for r in want)


def test_a_late_run_leaves_batches_of_others_unchanged(spark):
    work = tempfile.mkdtemp(prefix="chartwatch-stream-")
    pages = pages_df(spark, [members_page(ts(1), "P", ["A"])])
    stored = history_df(spark, [history_row(k, "P", a, ts(3), "in") for k, a in enumerate("ABC", 1)])
    store.create_from(stored, f"{work}/membership")
    _write_manifest(spark, f"{work}/manifests", [1], "m1")
    stream_runs.start_stream(spark, f"{work}/manifests", pages, watched_ids(watch_df(spark, ["P"])), fetches_df(spark, []),
                             f"{work}/membership", None, f"{work}/checkpoint").awaitTermination()
    after = store.read_store(spark, f"{work}/membership", schemas.MEMBERSHIP)
    assert spark_rows(after.where(F.col("date") == F.lit(ts(3)))) == spark_rows(stored)
    assert after.where(F.col("date") == F.lit(ts(1))).count() == 1


def test_manifest_tables_may_be_files_or_folders(spark):
    work, base = tempfile.mkdtemp(prefix="chartwatch-folder-"), data_dir("sf0.001")
    for name in os.listdir(base):
        if name != "landing_manifest.parquet":
            os.symlink(f"{base}/{name}", f"{work}/{name}")
    table(spark, base, "landing_manifest").repartition(3).write.parquet(f"{work}/landing_manifest.parquet")
    got = spark_rows(stream_runs.stream_popularity_runs(spark, work))
    assert got and got == spark_rows(stream_runs.stream_popularity_runs(spark, base))


def test_registered_backfill_and_stream_jobs_equal_run_by_run(spark):
    base = data_dir("sf0.001")
    want = bag(brute.backfill(base))
    assert bag(tuple(r) for r in daily.membership_backfill(spark, base).collect()) == want
    assert bag(tuple(r) for r in stream_runs.stream_landed_runs(spark, base).collect()) == want


def test_stream_popularity_equals_the_backfill(spark):
    base = data_dir("sf0.001")
    got = spark_rows(stream_runs.stream_popularity_runs(spark, base))
    assert got == duck_rows(duck(base), daily.POPULARITY_BACKFILL_SQL)


def test_daily_runs_keep_the_latest_state(spark):
    base = data_dir("sf0.001")
    rows = defaultdict(list)
    for h in brute._rows(base, "membership_history"):
        rows[h["playlist_id"]].append(tuple(h[c] for c in ("playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status")))
    for row in brute.backfill(base):
        rows[row[0]].append(row)
    want = [r for own in rows.values() for r in own if r[4] == max(o[4] for o in own)]
    assert_bags_equal(spark_rows(daily.latest_state_upkeep(spark, base)), bag(want))
