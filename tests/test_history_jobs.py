"""Jobs that add to the stored history: landed files, missed runs and restored exports, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.functions import run_micros
from chartwatch.operators import popularity as pop_ops
from chartwatch.plans import daily, storage
from chartwatch.plans.membership import run_diff
from chartwatch.sources import store
from chartwatch.sources.landing import read_artist_fetches_json
from chartwatch.sources.state import LatestState
from chartwatch.sources.watchlist import watched_ids
from comparing import assert_bags_equal, spark_rows
from fixtures import fetches_df, history_df, history_row, members_page, pages_df, ts, watch_df

STAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _stored(spark, path, schema=schemas.MEMBERSHIP):
    return store.read_store(spark, path, schema)


def test_landed_files_reach_both_tables_once(spark, tmp_path):
    pages = pages_df(spark, [members_page(ts(1), "P", ["A", "B"], 'Mix "1",\n é '), members_page(ts(2), "P", ["B", "C"])])
    fetches = fetches_df(spark, [(ts(d), ts(d, 6), a, f"Artist {a}", 10 * d, 5, None) for d in (1, 2) for a in "AB"])
    pages.write.option("timestampFormat", STAMPS).json(f"{tmp_path}/pages")
    fetches.write.option("timestampFormat", STAMPS).json(f"{tmp_path}/fetches")
    paths = [f"{tmp_path}/membership", f"{tmp_path}/popularity"]
    store.create_from(history_df(spark, [history_row(7, "P", "A", ts(1, 1), "in")]), paths[0])
    store.create_from(spark.createDataFrame([(3, "A", "Artist A", ts(1, 1), 9)], schemas.POPULARITY), paths[1])
    runs = spark.createDataFrame([(ts(1),), (ts(2),)], "run_ts timestamp")

    def run():
        rows = daily.files_to_history(spark, f"{tmp_path}/pages", f"{tmp_path}/fetches",
                                      watched_ids(watch_df(spark, ["P"])), runs, *paths).collect()
        return rows, [spark_rows(_stored(spark, p, s)) for p, s in zip(paths, (schemas.MEMBERSHIP, schemas.POPULARITY))]

    rows, tables = run()
    assert sorted((r.date.day, r.artist_id, r.status, r.popularity) for r in rows if r.artist_id != "C") == [
        (1, "A", "stay", 10), (1, "B", "in", 10), (2, "A", "out", None), (2, "B", "stay", 20)]
    assert [(r.status, r.popularity) for r in rows if r.artist_id == "C"] == [("in", None)]
    assert {r.playlist_name for r in rows if r.date.day == 1} == {'Mix "1",\n é '}
    assert [len(t) for t in tables] == [6, 5]
    assert run()[1] == tables


def test_damaged_pages_are_set_aside_and_cause_no_departures(spark, tmp_path):
    members = {1: {"P": ["A"], "Q": ["B"]}, 2: {"P": ["A"], "Q": ["B"]}, 3: {"P": ["A", "C"], "Q": []}}
    pages = pages_df(spark, [members_page(ts(d), pid, a) for d, by in members.items() for pid, a in by.items()])
    pages.write.option("timestampFormat", STAMPS).json(f"{tmp_path}/pages")
    lines = [line for file in sorted((tmp_path / "pages").glob("*.json")) for line in file.read_text().splitlines()]
    # the page of playlist P on day 2 is deliberately cut short, and so is one of two equal copies of Q's on day 3
    cut = [line[: len(line) // 2] for line in lines if ":P" in line and '"run_ts":"2026-03-02' in line]
    copies = [line[: len(line) // 2] for line in lines if ":Q" in line and '"run_ts":"2026-03-03' in line]
    whole = [line for line in lines if line[: len(line) // 2] not in cut]
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "pages.json").write_text("\n".join([*whole, *cut, *copies, "", "no document"]))
    (tmp_path / "fetches.json").write_text("")
    history = history_df(spark, [history_row(1, "P", "A", ts(1, 1), "in")])
    paths = [f"{tmp_path}/membership", f"{tmp_path}/popularity"]
    store.create_from(history, paths[0])
    store.create_from(spark.createDataFrame([], schemas.POPULARITY), paths[1])
    runs = store.run_frame(spark, [ts(1), ts(2), ts(3)])
    rows = daily.files_to_history(spark, f"{tmp_path}/damaged", f"{tmp_path}/fetches.json", watched_ids(watch_df(spark, ["P", "Q"])),
                                  runs, *paths, damaged_path=f"{tmp_path}/aside")
    assert sorted((r.playlist_id, r.date.day, r.artist_id, r.status) for r in rows.collect()) == [
        ("P", 1, "A", "stay"), ("P", 3, "A", "stay"), ("P", 3, "C", "in"), ("Q", 1, "B", "in"), ("Q", 2, "B", "stay"), ("Q", 3, "B", "out")]
    aside = [r.text for r in spark.read.parquet(f"{tmp_path}/aside/landed_pages").collect()]
    assert sorted(aside) == sorted([*cut, *copies, "no document"])


def test_malformed_look_ups_fail_the_read(spark, tmp_path):
    (tmp_path / "fetches.json").write_text('{"id": "A", "popularity": 1}\n{"id": "B", "popul\n')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_artist_fetches_json(spark, str(tmp_path)).collect()


def test_missed_runs_are_caught_up_between_stored_batches(spark, tmp_path):
    members = {1: ["A", "B"], 2: ["A"], 3: ["A", "C"], 4: [], 5: ["D"]}
    pages = pages_df(spark, [members_page(ts(d), "P", a) for d, a in members.items()])
    watch = watched_ids(watch_df(spark, ["P"]))
    stored = history_df(spark, [history_row(1, "P", "A", ts(1), "in"), history_row(2, "P", "B", ts(1), "in"),
                                history_row(3, "P", "C", ts(3), "in"), history_row(4, "P", "A", ts(3), None)])
    path = f"{tmp_path}/membership"
    store.create_from(stored, path)
    want, known = spark_rows(stored.drop("id")), stored.drop("id")
    for day in (2, 4, 5):
        rows = run_diff(pages, known.where(F.col("date") < F.lit(ts(day))), watch, ts(day)).select(*known.columns)
        want, known = want + spark_rows(rows), known.unionByName(rows).checkpoint()
    runs = spark.createDataFrame([(ts(d),) for d in (5, 1, 2, 3, 4, 2)], "run_ts timestamp")
    daily.catch_up(spark, pages, watch, path, runs)
    after = spark_rows(_stored(spark, path))
    assert_bags_equal(spark_rows(_stored(spark, path).drop("id")), sorted(want, key=repr))
    assert set(spark_rows(stored)) <= set(after) and len({r[0] for r in after}) == len(after)
    daily.catch_up(spark, pages, watch, path, runs)
    assert spark_rows(_stored(spark, path)) == after


def test_an_export_is_restored_once_beside_stored_rows(spark, tmp_path):
    stored = history_df(spark, [history_row(5, "P", "A", ts(1), "in"), history_row(6, "P", None, ts(1), None)])
    path = f"{tmp_path}/membership"
    store.create_from(stored, path)
    lines = [("A", "2026-03-01 05:00:00+00:00", "in"), (None, "2026-03-01T05:00:00Z", None), ("B", "2026-03-01 07:00:00+02:00", "in"),
             ("B", "2026-03-01T05:00:00Z", "in"), ("C", "2026-01-01T05:00:00Z", "out"), ("D", "bad", "in"), ("E", None, "in")]
    export = spark.createDataFrame([(0, a, f"Artist {a}" if a else None, "P", "Playlist P", d, s) for a, d, s in lines], schemas.EXPORT_ROWS)
    storage.restore_export(spark, export, path, f"{tmp_path}/bad-1")
    after = spark_rows(_stored(spark, path))
    assert set(spark_rows(stored)) <= set(after)
    assert sorted((r.id, r.artist_id) for r in _stored(spark, path).where("id > 6").collect()) == [(7, "B"), (8, "C")]
    assert sorted(r.artist_id for r in spark.read.parquet(f"{tmp_path}/bad-1").collect()) == ["D", "E"]
    storage.restore_export(spark, export, path, f"{tmp_path}/bad-2")
    assert spark_rows(_stored(spark, path)) == after


def test_restored_rows_of_many_dates_share_files_and_a_later_write_of_their_run_replaces_them(spark, tmp_path):
    path = f"{tmp_path}/membership"
    store.create_from(history_df(spark, [history_row(1, "P", "A", ts(1), "in")]), path)
    export = spark.createDataFrame([(0, "B", "Artist B", "P", "Playlist P", f"2026-03-01T05:{m:02d}:00Z", "in") for m in range(60)], schemas.EXPORT_ROWS)
    storage.restore_export(spark, export, path, f"{tmp_path}/bad")
    assert _stored(spark, path).count() == 61
    assert len([*(tmp_path / "membership").glob("*=*")]) == 2
    at = [run_micros(ts(1, 5, minute)) for minute in (0, 7)]
    assert store.present_runs(spark, path, [*at, run_micros(ts(2))]) == {*at}
    store.write_run(history_df(spark, [history_row(99, "P", "C", ts(1, 5, 7), "in")]), path, ts(1, 5, 7))
    rows = _stored(spark, path).where(F.minute("date") == 7).collect()
    assert [(r.id, r.artist_id) for r in rows] == [(99, "C")] and _stored(spark, path).count() == 61


def test_a_copied_history_follows_its_rows_and_a_run_replaces_its_own(spark, tmp_path):
    path = f"{tmp_path}/membership"
    history = history_df(spark, [history_row(m, "P", "A", ts(1, 5, m), "in") for m in range(60)]).coalesce(1)
    daily.ensure_store(spark, path, history)
    assert len([*(tmp_path / "membership").rglob("*.parquet")]) == 1
    assert spark_rows(_stored(spark, path)) == spark_rows(history)
    store.write_run(history_df(spark, [history_row(99, "P", "C", ts(1, 5, 7), "in")]), path, ts(1, 5, 7))
    assert {r.id for r in _stored(spark, path).collect()} == {*range(60), 99} - {7}


def test_landing_credits_keep_null_tracks_and_artists_apart(spark):
    page = members_page(ts(1), "P", ["A", "A", "B", None])
    rows = daily.landing_credits(pages_df(spark, [page]), watched_ids(watch_df(spark, ["P"])), store.run_frame(spark, [ts(1)])).collect()
    assert sorted((str(r.artist_id), r.member) for r in rows) == [("A", True), ("B", True), ("None", False), ("None", True)]


def test_timeline_carries_readings_forward_and_lift_uses_both_ends(spark):
    readings = spark.createDataFrame([(1, "A", "a", ts(1), 10), (2, "A", "a", ts(1), 12), (3, "A", "a", ts(2), None),
                                      (4, "A", "a", ts(3, 1), 20), (5, "B", "b", ts(4), None)], schemas.POPULARITY)
    got = pop_ops.timeline(readings, [ts(d) for d in (1, 2, 3)]).collect()
    assert sorted((r.run_ts.day, r.popularity, r.reading_date.day) for r in got) == [(1, 12, 1), (2, 12, 1), (3, 20, 3)]
    stays = spark.createDataFrame([("P", "A", ts(1), ts(3)), ("P", "B", ts(1), ts(4)), ("Q", "B", ts(1), ts(1))],
                                  "playlist_id string, artist_id string, spell_start timestamp, spell_end timestamp")
    lift = pop_ops.lift_by_playlist(stays, readings).collect()
    assert sorted(tuple(r) for r in lift) == [("P", 2, 1, 8.0), ("Q", 1, 0, None)]


@pytest.mark.parametrize("order", [(1, 3, 3, 2, 4)])
def test_runs_from_the_latest_state_equal_runs_from_the_history(spark, tmp_path, order):
    members = {1: {"P": ["A", "B"], "Q": ["C"]}, 2: {"P": ["A"]}, 3: {"P": ["A", "D"], "Q": []}, 4: {"P": [], "Q": ["C"]}}
    pages = pages_df(spark, [members_page(ts(d), pid, a) for d, by in members.items() for pid, a in by.items()])
    fetches = fetches_df(spark, [(ts(d), ts(d, 6), a, f"Artist {a}", 10 * d, 5, None) for d in members for a in "AB"])
    watch = watched_ids(watch_df(spark, ["P", "Q"]))
    stored = history_df(spark, [history_row(7, "P", "A", ts(1, 1), "in"), history_row(9, "Z", "Y", ts(1, 1), "out")])
    tables = {}
    for kind in ("history", "state"):
        paths = [f"{tmp_path}/{kind}-{name}" for name in ("membership", "popularity")]
        store.create_from(stored, paths[0])
        store.create_from(spark.createDataFrame([], schemas.POPULARITY), paths[1])
        states = [LatestState(spark, f"{p}-latest", s) if kind == "state" else None for p, s in zip(paths, (schemas.MEMBERSHIP, schemas.POPULARITY))]
        for day in order:
            daily.run_daily(spark, pages, watch, fetches, *paths, ts(day), membership_state=states[0], popularity_state=states[1])
        tables[kind] = [spark_rows(_stored(spark, p, s)) for p, s in zip(paths, (schemas.MEMBERSHIP, schemas.POPULARITY))]
    assert tables["state"] == tables["history"]
    known = states[0].read()
    states[0].rebuild(_stored(spark, paths[0]))
    rebuilt = states[0].read()
    assert spark_rows(known.rows) == spark_rows(rebuilt.rows) and known[:2] == rebuilt[:2]
    assert {(r.playlist_id, r.date.day) for r in known.rows.collect()} == {("P", 4), ("Q", 4), ("Z", 1)}


def test_a_new_run_reads_no_older_run(spark, tmp_path, monkeypatch):
    path, watch = f"{tmp_path}/membership", watched_ids(watch_df(spark, ["P"]))
    history = history_df(spark, [history_row(7, "P", "A", ts(1), "in")])
    store.create_from(history, path)
    state = LatestState(spark, f"{tmp_path}/latest", schemas.MEMBERSHIP)
    state.rebuild(history)
    monkeypatch.setattr(store, "read_store", lambda *_: pytest.fail("the stored history was read"))
    rows = daily.append_membership_run(spark, pages_df(spark, [members_page(ts(2), "P", ["B"])]), watch, path, ts(2), state=state)
    assert sorted((r.id, r.artist_id, r.status) for r in rows.collect()) == [(8, "A", "out"), (9, "B", "in")]


def test_upkeep_gives_each_run_its_own_landings_only(spark, tmp_path, monkeypatch):
    tables = {
        "landed_pages": pages_df(spark, [members_page(ts(d), "P", ["A", f"B{d}"]) for d in (1, 2, 3)]),
        "membership_history": history_df(spark, [history_row(1, "P", "A", ts(1, 1), "in")]),
        "watch_lines": watch_df(spark, ["P"]),
        "landing_manifest": spark.createDataFrame([(ts(d), "x", ts(d)) for d in (1, 2, 3)], schemas.LANDING_MANIFEST),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    seen = []
    monkeypatch.setattr(daily, "append_membership_run", lambda *args, facts, **_: seen.append((args[4], daily.run_list(facts))))
    daily.latest_state_upkeep(spark, str(tmp_path))
    assert seen == [(run_micros(ts(d)), [run_micros(ts(d))]) for d in (1, 2, 3)]
