"""The in/out/stay rules on small invented rows: one test per row of the status table and quirk."""

from __future__ import annotations

import datetime as dt

from chartwatch.operators import landing as landing_ops
from chartwatch.operators import replay as replay_ops
from chartwatch.plans.membership import run_diff
from chartwatch.sources.watchlist import watched_ids
from fixtures import (
    history_df, history_row, item, members_page, page, pages_df, track, ts, watch_df,
)

OLD = dt.datetime(2026, 2, 28, 5, 0, tzinfo=dt.timezone.utc)


def diff_rows(df):
    return sorted((r.playlist_id, r.artist_id, r.artist_name, r.playlist_name, r.status) for r in df.collect())


def statuses(df):
    return sorted((r.artist_id, r.status) for r in df.collect())


def test_status_table(spark):
    history = history_df(spark, [
        history_row(1, "P", "A1", OLD, "in"),
        history_row(2, "P", "A2", OLD, "stay"),
        history_row(3, "P", "A3", OLD, "out"),
        history_row(4, "P", "A4", OLD, None),
        history_row(5, "P", "A5", OLD, "out"),
    ])
    pages = pages_df(spark, [members_page(ts(1), "P", ["A1", "A3", "A6"])])
    watched = watched_ids(watch_df(spark, ["P"]))
    got = statuses(run_diff(pages, history, watched, ts(1)))
    assert got == [("A1", "stay"), ("A2", "out"), ("A3", "stay"), ("A4", "out"), ("A6", "in")]
    got_in = statuses(run_diff(pages, history, watched, ts(1), reentry="in"))
    assert got_in == [("A1", "stay"), ("A2", "out"), ("A3", "in"), ("A4", "out"), ("A6", "in")]


def test_only_latest_batch_counts(spark):
    history = history_df(spark, [
        history_row(1, "P", "A1", OLD - dt.timedelta(days=1), "in"),
        history_row(2, "P", "A2", OLD, "in"),
    ])
    pages = pages_df(spark, [members_page(ts(1), "P", ["A2"])])
    got = statuses(run_diff(pages, history, watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert got == [("A2", "stay")]


def test_null_artist_ids_match_each_other(spark):
    history = history_df(spark, [history_row(1, "P", None, OLD, "in", aname="local file")])
    local = page(ts(1), "P", 0, [item(track("t1", [(None, "local file")]))])
    got = statuses(run_diff(pages_df(spark, [local]), history, watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert got == [(None, "stay")]


def test_two_spellings_give_one_row_per_new_row(spark):
    history = history_df(spark, [
        history_row(1, "P", "A1", OLD, "stay", aname="Ana"),
        history_row(2, "P", "A1", OLD, "stay", aname="ANA"),
    ])
    landing = page(ts(1), "P", 0, [item(track("t1", [("A1", "Ana")])), item(track("t2", [("A1", "ANA")]))])
    got = diff_rows(run_diff(pages_df(spark, [landing]), history, watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert got == [("P", "A1", "ANA", "Playlist P", "stay"), ("P", "A1", "Ana", "Playlist P", "stay")]


def test_incomplete_landings_are_skipped(spark):
    history = history_df(spark, [history_row(1, "P", "A1", OLD, "in"), history_row(2, "Q", "B1", OLD, "in"),
                                 history_row(3, "R", "C1", OLD, "in")])
    gap = [page(ts(1), "P", 0, [item(track("t1", [("A9", "x")]))], last=False),
           page(ts(1), "P", 2, [item(track("t2", [("A9", "x")]))], last=True)]
    open_end = [page(ts(1), "Q", 0, [item(track("t3", [("B9", "y")]))], last=False)]
    full = [page(ts(1), "R", 0, [item(track("t4", [("C1", "z")]))], last=False),
            page(ts(1), "R", 1, [item(track("t5", [("C2", "w")]))], last=True)]
    watched = watched_ids(watch_df(spark, ["P", "Q", "R"]))
    got = diff_rows(run_diff(pages_df(spark, gap + open_end + full), history, watched, ts(1)))
    assert [(r[0], r[1], r[4]) for r in got] == [("R", "C1", "stay"), ("R", "C2", "in")]


def test_complete_empty_playlist_marks_everyone_out(spark):
    history = history_df(spark, [history_row(1, "P", "A1", OLD, "in"), history_row(2, "P", "A2", OLD, "out")])
    empty = page(ts(1), "P", 0, [])
    got = statuses(run_diff(pages_df(spark, [empty]), history, watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert got == [("A1", "out")]


def test_latest_page_copy_wins(spark):
    old_copy = page(ts(1), "P", 0, [item(track("t1", [("A1", "a")]))], landed_at=ts(1, 6))
    new_copy = page(ts(1), "P", 0, [item(track("t2", [("A2", "b")]))], landed_at=ts(2, 6))
    got = statuses(run_diff(pages_df(spark, [old_copy, new_copy]), history_df(spark, []),
                            watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert got == [("A2", "in")]


def test_rename_uses_new_name_for_members_and_old_name_for_leavers(spark):
    history = history_df(spark, [history_row(1, "P", "A1", OLD, "in", pname="Old"),
                                 history_row(2, "P", "A2", OLD, "in", pname="Old")])
    landing = members_page(ts(1), "P", ["A1"], name="New")
    got = diff_rows(run_diff(pages_df(spark, [landing]), history, watched_ids(watch_df(spark, ["P"])), ts(1)))
    assert [(r[1], r[3], r[4]) for r in got] == [("A1", "New", "stay"), ("A2", "Old", "out")]


def test_unwatched_playlists_get_no_rows(spark):
    history = history_df(spark, [history_row(1, "Q", "A1", OLD, "in")])
    got = run_diff(pages_df(spark, [members_page(ts(1), "Q", [])]), history,
                   watched_ids(watch_df(spark, ["P"])), ts(1))
    assert got.count() == 0


def test_watchlist_lines_are_normalised(spark):
    # Made-up watchlist lines: an id, the same id as a URI, tabs, spaces and a blank line.
    lines = ["P1", "mus:playlist:P1", "\tP2  ", "   ", "", "p1"]
    got = sorted(r.playlist_id for r in watched_ids(watch_df(spark, lines)).collect())
    assert got == ["P1", "P2", "p1"]


def test_landing_completeness_rules(spark):
    pages = pages_df(spark, [
        page(ts(1), "A", 0, [], last=True),
        page(ts(1), "B", 0, [item(None)], last=False), page(ts(1), "B", 1, [item(None)], last=True),
        page(ts(1), "C", 1, [item(None)], last=True),
        page(ts(1), "D", 0, [item(None)], last=True), page(ts(1), "D", 1, [item(None)], last=True),
        page(ts(1), "E", 0, [item(None)], last=False),
    ])
    got = {(r.playlist_id): (r.pages, r.items, r.complete) for r in landing_ops.landing_status(pages).collect()}
    assert got == {"A": (1, 0, True), "B": (2, 2, True), "C": (1, 1, False), "D": (2, 2, False),
                   "E": (1, 1, False)}


def test_credits_keep_every_artist_and_skip_unavailable_tracks(spark):
    landing = page(ts(1), "P", 0, [
        item(track("t1", [("A", "a"), ("B", "b"), ("C", "c")])),
        item(None),
        item(track("t2", [])),
    ])
    resolved = landing_ops.resolve_pages(pages_df(spark, [landing]))
    every = sorted((r.credit_pos, r.artist_id) for r in landing_ops.credits(resolved).collect())
    last = sorted((r.credit_pos, r.artist_id) for r in landing_ops.credits_last_artist(resolved).collect())
    assert every == [(0, "A"), (1, "B"), (2, "C")]
    assert last == [(0, "C"), (1, "C"), (2, "C")]


def _nine_runs(spark):
    members = {1: ["A", "B"], 2: ["A"], 3: ["A", "B"], 4: ["A"], 5: ["A"], 6: ["A", "B"], 7: [], 8: [], 9: ["A"]}
    runs = spark.createDataFrame([("P", ts(d)) for d in members], "playlist_id string, run_ts timestamp")
    snap = spark.createDataFrame(
        [("P", "Playlist P", a, f"Artist {a}", ts(d)) for d, artists in members.items() for a in artists],
        "playlist_id string, playlist_name string, artist_id string, artist_name string, run_ts timestamp")
    return runs, snap, history_df(spark, [])


def test_nine_run_replay(spark):
    runs, snap, start = _nine_runs(spark)
    got = sorted((r.date.day, r.artist_id, r.status)
                 for r in replay_ops.replay_membership(runs, snap, start).collect())
    want = sorted([(1, "A", "in"), (1, "B", "in"), (2, "A", "stay"), (2, "B", "out"), (3, "A", "stay"),
                   (3, "B", "stay"), (4, "A", "stay"), (4, "B", "out"), (5, "A", "stay"), (6, "A", "stay"),
                   (6, "B", "in"), (7, "A", "out"), (7, "B", "out"), (9, "A", "stay")])
    assert got == want


def test_nine_run_replay_reentry_in(spark):
    runs, snap, start = _nine_runs(spark)
    got = {(r.date.day, r.artist_id): r.status
           for r in replay_ops.replay_membership(runs, snap, start, reentry="in").collect()}
    assert got[(3, "B")] == "in" and got[(9, "A")] == "in" and got[(6, "B")] == "in"
    assert len(got) == 14
