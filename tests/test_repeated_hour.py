"""Runs in the hour that is repeated when summer time ends, on a machine whose own time zone has summer time."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

JOB = """
import datetime as dt, sys
import pyarrow as pa, pyarrow.parquet as pq
from chartwatch import schemas
from chartwatch.plans import daily
from chartwatch.session import build_session
from chartwatch.sources import store
from chartwatch.sources.watchlist import watched_ids
from chartwatch.streaming import runs as stream_runs
from fixtures import fetches_df, members_page, pages_df, watch_df

folder = sys.argv[1]
spark = build_session("local[2]", shuffle_partitions=2)
# 01:30 in New York, before and after the clocks go back
runs = [dt.datetime(2026, 11, 1, hour, 30, tzinfo=dt.timezone.utc) for hour in (5, 6)]
pages = pages_df(spark, [members_page(r, "P", a) for r, a in zip(runs, (["A"], ["A", "B"]))])
watch, fetches = watched_ids(watch_df(spark, ["P"])), fetches_df(spark, [])

def table(name):
    path = f"{folder}/{name}"
    store.create_from(spark.createDataFrame([], schemas.MEMBERSHIP if "popularity" not in name else schemas.POPULARITY), path)
    return path

def written(rows):
    return sorted(map(tuple, rows.selectExpr("unix_micros(date) div 3600000000 % 24", "artist_id", "status").collect()))

want = [(5, "A", "in"), (6, "A", "stay"), (6, "B", "in")]
one = table("daily")
numbers = daily.run_list(pages)
for run in numbers:
    daily.run_daily(spark, pages, watch, fetches, one, table(f"popularity-{run}"), run)
assert written(store.read_store(spark, one, schemas.MEMBERSHIP)) == want
assert written(daily.backfill_membership(pages, watch, store.read_store(spark, table("none"), schemas.MEMBERSHIP), pages.select("run_ts"))) == want
manifest = pa.table({"run_ts": pa.array(runs, pa.timestamp("us", tz="UTC")), "path": ["a", "b"], "written_at": pa.array(runs, pa.timestamp("us", tz="UTC"))})
pq.write_table(manifest, f"{folder}/manifest.parquet")
streamed = table("streamed")
stream_runs.start_stream(spark, f"{folder}/manifest.parquet", pages, watch, fetches, streamed, None, f"{folder}/checkpoint").awaitTermination()
assert written(store.read_store(spark, streamed, schemas.MEMBERSHIP)) == want
"""


def test_both_runs_of_the_repeated_hour_are_processed(tmp_path):
    here = os.path.dirname(os.path.abspath(__file__))
    paths = os.pathsep.join([os.path.dirname(here), here, os.environ.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(JOB), str(tmp_path)], capture_output=True, text=True,
                          env={**os.environ, "TZ": "America/New_York", "PYTHONPATH": paths})
    assert done.returncode == 0, done.stderr[-3000:]
