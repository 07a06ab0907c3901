"""Physical plan checks: filters reach the scans, columns are pruned, nothing runs in Python
row by row, and no job needs a Cartesian product."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from chartwatch.plans import history_reports, landing_reports, membership, popularity
from comparing import data_dir

READ_ONLY_JOBS = [
    (membership, ["diff_membership", "latest_batch", "last_run_date", "current_members", "membership_snapshot"]),
    (history_reports, ["changes_between", "state_as_of", "membership_spells", "reentry_events",
                       "history_integrity_check", "playlist_churn_daily", "top_churn_playlists"]),
    (popularity, ["popularity_rank_daily", "arrivals_with_popularity", "top_rising_artists", "popularity_as_of"]),
    (landing_reports, ["flatten_credits", "enrich_credit_popularity", "artist_playlist_reach", "new_artist_alerts",
                       "genre_reach_daily", "playlist_artist_jaccard", "artist_cooccurrence",
                       "approx_popularity_quantiles", "page_landing_issues", "watchlist_coverage",
                       "latest_fetch_per_artist", "popularity_reach_correlation"]),
]

CASES = [pytest.param(mod, name, id=name) for mod, names in READ_ONLY_JOBS for name in names]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("mod, name", CASES)
def test_no_python_rows_and_no_cartesian_product(spark, mod, name):
    plan = plan_text(getattr(mod, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def _scans(plan: str) -> list[str]:
    return [block for block in plan.split("\n\n") if "Scan parquet" in block]


def test_diff_pushes_the_run_filter_to_both_scans(spark):
    plan = plan_text(membership.diff_membership(spark, data_dir("sf0.001")))
    scans = _scans(plan)
    pages = [s for s in scans if "landed_pages" in s]
    history = [s for s in scans if "membership_history" in s]
    assert pages and all(re.search(r"PushedFilters: \[.*run_ts.*\]", s) for s in pages)
    assert history and all(re.search(r"PushedFilters: \[.*date.*\]", s) for s in history)


def test_last_run_date_reads_two_history_columns(spark):
    plan = plan_text(membership.last_run_date(spark, data_dir("sf0.001")))
    history = [s for s in _scans(plan) if "membership_history" in s]
    assert history
    for scan in history:
        schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert sorted(f.split(":")[0] for f in schema.split(",")) == ["date", "playlist_id"]


@pytest.mark.parametrize("job", ["latest_fetch_per_artist", "artist_playlist_reach", "unmatched_credit_fetches",
                                 "fetch_reading_conflicts", "genre_reach_daily"])
def test_per_artist_reductions_combine_before_the_shuffle(spark, job):
    """The very popular artist must reach each shuffle as partial aggregates, never as raw rows
    gathered by a window keyed on the artist."""
    tree = plan_text(getattr(landing_reports, job)(spark, data_dir("sf0.001"))).split("\n\n")[0]
    below_exchange = re.findall(r"Exchange \(\d+\)\n[\s+:|-]*(\w+) \(", tree)
    assert "HashAggregate" in below_exchange or "SortAggregate" in below_exchange


def test_page_copies_are_combined_before_the_landing_shuffle(spark):
    tree = plan_text(landing_reports.landing_completeness(spark, data_dir("sf0.001"))).split("\n\n")[0]
    # The deepest exchange (the first shuffle of page rows) has a partial aggregate as its child.
    below_exchange = re.findall(r"Exchange \(\d+\)\n[\s+:|-]*(\w+) \(", tree)
    assert below_exchange and below_exchange[-1] in ("HashAggregate", "SortAggregate")


@pytest.mark.parametrize("mod, job, unread", [
    (landing_reports, "landing_completeness", ["track", "artists", "album"]),
    (landing_reports, "playlist_renames", ["track", "artists", "album"]),
    (membership, "membership_snapshot", ["added_at", "popularity", "album"]),
    (landing_reports, "genre_reach_daily", ["added_at", "album"]),
])
def test_pages_are_read_without_fields_that_the_job_does_not_need(spark, mod, job, unread):
    pages = [s for s in _scans(plan_text(getattr(mod, job)(spark, data_dir("sf0.001")))) if "landed_pages" in s]
    assert pages
    for scan in pages:
        schema = re.search(r"ReadSchema: (.*)", scan).group(1)
        assert "items" in schema and "..." not in schema
        assert not [field for field in unread if f"{field}:" in schema]
