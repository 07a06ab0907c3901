"""Approximate monitoring queries checked against exact answers computed with DuckDB."""

from __future__ import annotations

import math

import pytest

import brute
from chartwatch.operators import approx as approx_ops
from chartwatch.plans import landing_reports
from comparing import data_dir, duck
from fixtures import ts

EXACT_READINGS = """
SELECT run_ts, popularity FROM (
  SELECT run_ts, id, popularity, row_number() OVER (PARTITION BY run_ts, id
         ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn FROM artist_fetches)
WHERE rn = 1 AND popularity IS NOT NULL"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_distinct_artists_within_five_percent(spark, base):
    exact = dict(duck(base).execute("SELECT run_ts, count(DISTINCT id) FROM artist_fetches GROUP BY 1").fetchall())
    got = landing_reports.approx_distinct_artists_daily(spark, base).collect()
    assert len(got) == len(exact)
    for row in got:
        want = exact[[k for k in exact if k.replace(tzinfo=None) == row.run_ts][0]]
        assert abs(row.artists_est - want) <= 0.05 * want


def test_quantiles_are_readings_of_the_right_rank(spark, base):
    readings = {}
    for run_ts, pop in duck(base).execute(EXACT_READINGS).fetchall():
        readings.setdefault(run_ts.replace(tzinfo=None), []).append(pop)
    got = landing_reports.approx_popularity_quantiles(spark, base).collect()
    assert len(got) == len(readings)
    for row in got:
        values = sorted(readings[row.run_ts])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_meet_the_bounds(spark, base):
    con = duck(base)
    rows = con.execute("""
        WITH p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (
                   PARTITION BY run_ts, playlist.uri, page_no ORDER BY landed_at DESC) AS rn FROM landed_pages)
                   WHERE rn = 1),
        c AS (SELECT unnest(it.track.artists) AS a FROM (SELECT unnest(items) AS it FROM p)
              WHERE it.track IS NOT NULL)
        SELECT a.id, count(*) FROM c GROUP BY 1""").fetchall()
    total = sum(n for _, n in rows)
    exact = {k: n for k, n in rows if k is not None}
    got = {r.artist_id: r.credits_est for r in landing_reports.approx_top_credited_artists(spark, base).collect()}
    for artist, n in exact.items():
        if n >= 0.01 * total:
            assert artist in got
    for artist, est in got.items():
        assert exact[artist] >= 0.005 * total
        assert abs(est - exact[artist]) <= 0.001 * total


def test_distinct_artists_of_every_period(spark):
    base = data_dir("sf0.001")
    credits: dict = {run: set() for _, run in brute.landings(base)}
    for (pid, run), landing in brute.landings(base).items():
        if landing["complete"] and pid in brute.watched_ids(base):
            credits[run] |= {artist for artist, _ in brute.snapshot(landing) if artist is not None}
    runs = sorted(credits)
    want = {(i, j): len(set().union(*(credits[r] for r in runs[i : j + 1]))) for i in range(len(runs)) for j in range(i, len(runs))}
    rows = landing_reports.distinct_artists_any_period(spark, base).orderBy("first_run", "last_run").collect()
    assert len(rows) == len(want)
    for row, (_, exact) in zip(rows, sorted(want.items())):
        assert abs(row.artists_est - exact) <= 0.02 * exact


def test_periods_without_artists_count_none(spark):
    runs = spark.createDataFrame([(ts(d),) for d in (1, 2, 3)], "run_ts timestamp")
    members = spark.createDataFrame([(ts(2), "a"), (ts(2), "A"), (ts(3), "a"), (ts(3), None)], "run_ts timestamp, artist_id string")
    rows = approx_ops.distinct_by_period(approx_ops.run_sketches(members, runs)).collect()
    assert {(r.first_run.day, r.last_run.day): r.artists_est for r in rows} == {(1, 1): 0, (1, 2): 2, (1, 3): 2, (2, 2): 2, (2, 3): 2, (3, 3): 1}
