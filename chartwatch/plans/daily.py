"""The daily job, the backfill and the table appends.

``run_daily`` is one run end to end: flatten the run's landed pages once,
append one popularity reading per credited artist spelling, compare every
complete watched playlist with its latest stored batch and append the
in/out/stay rows. Stores are folders managed by ``chartwatch.sources.store``;
rerunning a run writes a new generation of that run with the same ids, so the
tables read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.functions import instant, run_micros
from chartwatch.operators import diff as diff_ops
from chartwatch.operators import history as hist_ops
from chartwatch.operators import landing as landing_ops
from chartwatch.operators import replay as replay_ops
from chartwatch.operators import snapshots as snap_ops
from chartwatch.operators.fetches import current_readings
from chartwatch.plans.common import (
    CREDITS_SQL, ITEMS_SQL, PAGES_SQL, READINGS_SQL, WATCHED_SQL,
    earliest_landed_run, earliest_manifest_run, table, watched,
)
from chartwatch.plans.membership import diff_sql, run_diff
from chartwatch.sources import store
from chartwatch.sources.landing import read_artist_fetches_json, read_landed_pages_json, readable_documents
from chartwatch.sources.state import LatestState

ID_ORDER_MEMBERSHIP = ["playlist_id", "artist_id", "artist_name", "playlist_name", "status"]
ID_ORDER_POPULARITY = ["artist_id", "artist_name"]


def _prior(spark: SparkSession, path: str, schema, run_ts, state: LatestState | None) -> tuple[DataFrame, int]:
    """What a run is compared with, and the id that its rows follow.

    A run newer than all others finds both in ``state``. Otherwise the stored rows before the run are read, and
    the ids follow those of all other runs, so a rerun of the latest run gets its ids again.
    """
    known = state.read() if state else None
    if known and known.last_run < run_micros(run_ts):
        return known.rows, known.top_id
    rows = store.read_store(spark, path, schema)
    top = rows.where(F.col("date") != instant(run_ts)).agg(F.max("id")).first()[0]
    return rows.where(F.col("date") < instant(run_ts)), top or 0


def _append(rows: DataFrame, path: str, schema, run_ts, order: list, start: int, state: LatestState | None) -> DataFrame:
    """Number a run's rows after ``start``, write them, bring ``state`` up to date, and return them as stored."""
    spark = rows.sparkSession
    store.write_run(store.assign_row_ids(rows, order, start, "id").select(*schema.fieldNames()), path, run_ts)
    written = store.read_run(spark, path, schema, run_ts)
    if state:
        state.add(written, run_ts, lambda: store.read_store(spark, path, schema))
    return written


def popularity_rows(pages: DataFrame, watched_df: DataFrame, fetches: DataFrame, run_ts) -> DataFrame:
    """One reading per credited (artist_id, artist_name) of the run's landed watched pages."""
    copies = landing_ops.latest_copies(pages.where(F.col("run_ts") == instant(run_ts)), watched_df, "artists")
    run_fetches = fetches.where(F.col("run_ts") == instant(run_ts))
    return snap_ops.popularity_snapshot(landing_ops.artist_credits(copies), run_fetches)


def diff_from_facts(facts: DataFrame, history: DataFrame, run_ts, reentry: str = "stay") -> DataFrame:
    """The diff of one run from its landing facts (see ``credit_facts``)."""
    complete = facts.where(F.col("complete") & (F.col("run_ts") == instant(run_ts)))
    new = complete.where(F.col("member")).select("playlist_id", "playlist_name", "artist_id", "artist_name")
    compared = complete.where(~F.col("member")).select("playlist_id")
    old = hist_ops.latest_batch(history, compared, before=run_ts)
    return diff_ops.diff_membership(old, new, run_ts, reentry)


def append_popularity_run(spark: SparkSession, pages: DataFrame, watched_df: DataFrame,
                          fetches: DataFrame, store_path: str, run_ts,
                          rows: DataFrame | None = None, state: LatestState | None = None) -> DataFrame:
    """Append the run's popularity readings with ids above the stored ones; return them.

    ``rows`` may carry readings already derived (``popularity_from_facts``). With ``state`` no older run is read.
    """
    _, start = _prior(spark, store_path, schemas.POPULARITY, run_ts, state)
    if rows is None:
        rows = popularity_rows(pages, watched_df, fetches, run_ts)
    return _append(rows, store_path, schemas.POPULARITY, run_ts, ID_ORDER_POPULARITY, start, state)


def append_membership_run(spark: SparkSession, pages: DataFrame, watched_df: DataFrame,
                          store_path: str, run_ts, reentry: str = "stay",
                          facts: DataFrame | None = None, state: LatestState | None = None) -> DataFrame:
    """Append the run's in/out/stay rows with ids above the stored ones; return them.

    With ``facts`` (``credit_facts`` of the run) the landed pages are not resolved again. With ``state`` the run is
    compared with the latest batches kept there, and no older run is read.
    """
    prior, start = _prior(spark, store_path, schemas.MEMBERSHIP, run_ts, state)
    if facts is None:
        diff = run_diff(pages, prior, watched_df, run_ts, reentry)
    else:
        diff = diff_from_facts(facts, prior, run_ts, reentry)
    return _append(diff, store_path, schemas.MEMBERSHIP, run_ts, ID_ORDER_MEMBERSHIP, start, state)


def run_daily(spark: SparkSession, pages: DataFrame, watched_df: DataFrame, fetches: DataFrame,
              membership_path: str, popularity_path: str, run_ts, reentry: str = "stay",
              membership_state: LatestState | None = None, popularity_state: LatestState | None = None) -> DataFrame:
    """One daily run: popularity readings first, then the membership diff. Returns the diff rows.

    The run's landed pages are resolved once into landing facts
    that both halves read. With the two states, the cost of a run does not grow with the stored history.
    """
    run = store.run_frame(spark, [run_ts])
    facts = credit_facts(pages.where(F.col("run_ts") == instant(run_ts)), watched_df, run)
    append_popularity_run(spark, pages, watched_df, fetches, popularity_path, run_ts,
                          rows=popularity_from_facts(facts, fetches, run), state=popularity_state)
    return append_membership_run(spark, pages, watched_df, membership_path, run_ts, reentry, facts=facts, state=membership_state)


def ensure_store(spark: SparkSession, path: str, seed: DataFrame) -> str:
    """Create a store table from ``seed`` rows on first use. They are copied where they are read, without a shuffle by run."""
    if not store.exists(spark, path):
        store.add_rows(seed, path)
    return path


def credit_facts(pages: DataFrame, watched_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Compact facts, computed once, of the landed pages of watched playlists at ``runs``.

    One row per distinct (playlist_id, landing name, artist_id, artist_name,
    run_ts) credit with the landing's ``complete`` flag (``member`` true), plus
    one marker row per complete landing, empty ones included (``member``
    false). The landed pages, the largest input, are resolved once; the
    membership replay and the popularity readings both read these facts.
    """
    return store.materialize(landing_credits(pages, watched_df, runs))


def landing_credits(pages: DataFrame, watched_df: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows of ``credit_facts``, not yet computed."""
    landed = pages.join(F.broadcast(runs.select("run_ts").distinct()), "run_ts", "left_semi")
    copies = landing_ops.latest_copies(landed, watched_df, "artists")
    # a page moves with each of its artists once, however many tracks credit them
    once = copies.withColumn("artists", F.array(F.array_distinct(F.flatten(F.array_compact("artists")))))
    resolved = once.join(landing_ops.landing_facts(copies), landing_ops.LANDING_KEY)
    credit_rows = (landing_ops.artist_credits(resolved)
                   .select("playlist_id", "playlist_name", "artist_id", "artist_name", "run_ts", "complete")
                   .distinct().withColumn("member", F.lit(True)))
    markers = (resolved.where(F.col("complete")).select("playlist_id", "run_ts").distinct()
               .select("playlist_id", F.lit(None).cast("string").alias("playlist_name"),
                       F.lit(None).cast("string").alias("artist_id"),
                       F.lit(None).cast("string").alias("artist_name"), "run_ts",
                       F.lit(True).alias("complete"), F.lit(False).alias("member")))
    return credit_rows.unionByName(markers)


def replay_runs(facts: DataFrame, history: DataFrame, runs: list, reentry: str = "stay") -> DataFrame:
    """The membership rows of ``runs``, in time order, with stored batches dated between them.

    A stored batch is part of the state of the runs after it, so each playlist's runs are replayed
    in segments, each from the stored batch before it, all in one pass. Stored rows at
    a replayed run's own date are ignored, since the run replaces them.
    """
    columns = [c for c in schemas.MEMBERSHIP_COLUMNS if c != "id"]
    replaced = F.broadcast(store.run_frame(facts.sparkSession, runs))
    kept = history.join(replaced, F.col("date") == F.col("run_ts"), "left_anti").select(*columns)
    complete = facts.where(F.col("complete"))
    members = complete.where(F.col("member")).select("playlist_id", "playlist_name", "artist_id", "artist_name", "run_ts")
    complete_runs = store.materialize(replay_ops.segments(complete.where(~F.col("member")), kept))
    starts = complete_runs.select("playlist_id", "segment").distinct()
    start = kept.withColumn("segment", F.unix_micros("date")).join(starts, ["playlist_id", "segment"], "left_semi")
    return replay_ops.replay_membership(complete_runs, members, store.materialize(start), reentry)


def popularity_from_facts(facts: DataFrame, fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """One reading per credited (artist_id, artist_name) per run of the facts, complete or not."""
    spellings = (facts.where(F.col("member") & F.col("artist_id").isNotNull())
                 .select("run_ts", "artist_id", "artist_name").distinct())
    run_fetches = fetches.join(F.broadcast(runs.select("run_ts").distinct()), "run_ts", "left_semi")
    readings = current_readings(run_fetches).select(
        "run_ts", F.col("id").alias("artist_id"), "popularity")
    return (spellings.join(readings, ["run_ts", "artist_id"], "left")
            .select("artist_id", "artist_name", F.col("run_ts").alias("date"), "popularity"))


def backfill_membership(pages: DataFrame, watched_df: DataFrame, history: DataFrame, runs: DataFrame,
                        reentry: str = "stay") -> DataFrame:
    """The rows one daily run per run of ``runs`` (a ``run_ts`` frame) would append, in time order."""
    return replay_runs(credit_facts(pages, watched_df, runs), history, run_list(runs), reentry)


def backfill_popularity(pages: DataFrame, watched_df: DataFrame, fetches: DataFrame,
                        runs: DataFrame) -> DataFrame:
    """The popularity rows every run of ``runs`` would append (columns without ids).

    Readings need neither completeness nor landing names, so the latest page
    copies are flattened directly.
    """
    run_set = F.broadcast(runs.select("run_ts").distinct())
    copies = landing_ops.latest_copies(pages.join(run_set, "run_ts", "left_semi"), watched_df, "artists")
    run_fetches = fetches.join(run_set, "run_ts", "left_semi")
    return (snap_ops.popularity_snapshot(landing_ops.artist_credits(copies), run_fetches)
            .select("artist_id", "artist_name", "date", "popularity"))


def write_runs(rows: DataFrame, store_path: str, runs: list, id_order: list, start: int,
               columns: list) -> int:
    """Write the rows of several runs, with ids above ``start`` (see ``store.write_runs``)."""
    return store.write_runs(store.assign_row_ids(rows, id_order, start, "id").select(*columns), store_path, runs)


def run_list(runs: DataFrame) -> list[int]:
    """The distinct runs of a small run frame in epoch microseconds, in time order."""
    return sorted(r[0] for r in runs.select(F.unix_micros("run_ts")).distinct().collect())


def catch_up(spark: SparkSession, pages: DataFrame, watched_df: DataFrame, store_path: str, runs: DataFrame) -> None:
    """Append the membership rows of announced runs that the table lacks, in time order.

    Each is compared with the latest batch before it, as the daily job would
    have done then. Stored batches, earlier or later, stay as they are.
    """
    announced = run_list(runs)
    present = store.present_runs(spark, store_path, announced)
    missed = [run for run in announced if run not in present]
    if missed:
        history = store.read_store(spark, store_path, schemas.MEMBERSHIP)
        facts = credit_facts(pages, watched_df, store.run_frame(spark, missed))
        write_runs(replay_runs(facts, history, missed), store_path, missed,
                   ["date"] + ID_ORDER_MEMBERSHIP, store.max_id(history), schemas.MEMBERSHIP_COLUMNS)


def files_to_history(spark: SparkSession, pages_path: str, fetches_path: str, watched_df: DataFrame,
                     runs: DataFrame, membership_path: str, popularity_path: str,
                     damaged_path: str | None = None) -> DataFrame:
    """The daily job for all ``runs``, from landed JSON files to both history tables.

    Returns the membership rows written, with the artist's popularity at that
    run. A repeated job writes the same rows and ids again, so both tables read back unchanged.

    A malformed document fails the job. With ``damaged_path`` it counts as not landed instead: it goes to that new
    folder with the text it has left, its playlist's landing is incomplete, and all other playlists are processed.
    """
    if damaged_path:
        fetches = readable_documents(spark, fetches_path, schemas.ARTIST_FETCHES, f"{damaged_path}/artist_fetches")
        pages = readable_documents(spark, pages_path, schemas.LANDED_PAGES, f"{damaged_path}/landed_pages")
    else:
        fetches, pages = read_artist_fetches_json(spark, fetches_path), read_landed_pages_json(spark, pages_path)
    facts, stamps = credit_facts(pages, watched_df, runs), run_list(runs)
    others = lambda path, schema: store.read_store(spark, path, schema).join(
        F.broadcast(runs), F.col("date") == F.col("run_ts"), "left_anti")
    write_runs(popularity_from_facts(facts, fetches, runs), popularity_path, stamps, ["date"] + ID_ORDER_POPULARITY,
               store.max_id(others(popularity_path, schemas.POPULARITY)), schemas.POPULARITY_COLUMNS)
    history = others(membership_path, schemas.MEMBERSHIP)
    write_runs(replay_runs(facts, history, stamps), membership_path, stamps, ["date"] + ID_ORDER_MEMBERSHIP,
               store.max_id(history), schemas.MEMBERSHIP_COLUMNS)
    written = lambda path, schema: store.read_store(spark, path, schema).join(
        F.broadcast(runs.distinct()), F.col("date") == F.col("run_ts"), "left_semi")
    rows, readings = written(membership_path, schemas.MEMBERSHIP), written(popularity_path, schemas.POPULARITY)
    popularity = readings.groupBy("date", "artist_id").agg(F.max("popularity").alias("popularity"))
    return rows.join(popularity, ["date", "artist_id"], "left").select(
        "playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status", "popularity")


# Jobs over a folder of tables.

def seed_stores(spark: SparkSession, base_dir: str, membership: bool = True, popularity: bool = True):
    """New store tables seeded with the stored history of a folder of tables; returns their paths."""
    paths = {}
    if membership:
        paths["membership"] = ensure_store(spark, store.new_table_dir(spark, "membership"),
                                           table(spark, base_dir, "membership_history"))
    if popularity:
        paths["popularity"] = ensure_store(spark, store.new_table_dir(spark, "popularity"),
                                           table(spark, base_dir, "popularity_history"))
    return paths


def daily_membership_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job for the first announced run; returns the membership rows it appended."""
    manifest = table(spark, base_dir, "landing_manifest")
    run_ts = earliest_manifest_run(manifest)
    paths = seed_stores(spark, base_dir)
    return run_daily(spark, table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                     table(spark, base_dir, "artist_fetches"), paths["membership"], paths["popularity"], run_ts)


def daily_popularity_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The popularity half of the daily job for the first announced run; returns the rows appended."""
    run_ts = earliest_manifest_run(table(spark, base_dir, "landing_manifest"))
    paths = seed_stores(spark, base_dir, membership=False)
    return append_popularity_run(spark, table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                                 table(spark, base_dir, "artist_fetches"), paths["popularity"], run_ts)


def append_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the earliest landed run's diff to a copy of the membership table; return the table."""
    pages = table(spark, base_dir, "landed_pages")
    run_ts = earliest_landed_run(pages)
    path = seed_stores(spark, base_dir, popularity=False)["membership"]
    append_membership_run(spark, pages, watched(spark, base_dir), path, run_ts)
    return store.read_store(spark, path, schemas.MEMBERSHIP)


def append_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the earliest landed run's readings to a copy of the popularity table; return the table."""
    pages = table(spark, base_dir, "landed_pages")
    run_ts = earliest_landed_run(pages)
    path = seed_stores(spark, base_dir, membership=False)["popularity"]
    append_popularity_run(spark, pages, watched(spark, base_dir), table(spark, base_dir, "artist_fetches"),
                          path, run_ts)
    return store.read_store(spark, path, schemas.POPULARITY)


def latest_state_upkeep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the membership half of the daily job for every announced run, each from the latest batches alone; return those after the last."""
    history, pages = table(spark, base_dir, "membership_history"), table(spark, base_dir, "landed_pages")
    runs = table(spark, base_dir, "landing_manifest").select("run_ts").distinct()
    path = seed_stores(spark, base_dir, popularity=False)["membership"]
    state = LatestState(spark, store.new_table_dir(spark, "latest-state"), schemas.MEMBERSHIP)
    state.rebuild(history)
    watched_df = watched(spark, base_dir)
    # stored by run, so that each run reads its own landings only
    facts, facts_path = landing_credits(pages, watched_df, runs), store.new_table_dir(spark, "landing-credits")
    store.create_from(facts, facts_path, "run_ts")
    for run in run_list(runs):
        landed = store.read_run(spark, facts_path, facts.schema, run)
        append_membership_run(spark, pages, watched_df, path, run, facts=landed, state=state)
    return state.read().rows.drop("id")


def membership_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the rows every announced run would append and write them to a copy of the table."""
    history = table(spark, base_dir, "membership_history")
    runs = table(spark, base_dir, "landing_manifest").select("run_ts").distinct()
    rows = backfill_membership(table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                               history, runs)
    path = seed_stores(spark, base_dir, popularity=False)["membership"]
    write_runs(rows, path, run_list(runs), ["date"] + ID_ORDER_MEMBERSHIP, store.max_id(history),
               schemas.MEMBERSHIP_COLUMNS)
    written = store.read_store(spark, path, schemas.MEMBERSHIP).join(
        F.broadcast(runs), F.col("date") == F.col("run_ts"), "left_semi")
    return written.select("playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status")


def popularity_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the popularity rows every announced run would append and write them with ids."""
    history = table(spark, base_dir, "popularity_history")
    runs = table(spark, base_dir, "landing_manifest").select("run_ts").distinct()
    rows = backfill_popularity(table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                               table(spark, base_dir, "artist_fetches"), runs)
    path = seed_stores(spark, base_dir, membership=False)["popularity"]
    write_runs(rows, path, run_list(runs), ["date"] + ID_ORDER_POPULARITY, store.max_id(history),
               schemas.POPULARITY_COLUMNS)
    written = store.read_store(spark, path, schemas.POPULARITY).join(
        F.broadcast(runs), F.col("date") == F.col("run_ts"), "left_semi")
    return written.select("artist_id", "artist_name", "date", "popularity")


_POPULARITY_ROWS = """
WITH {watched}, {pages}, {items}, {credits}, {readings},
runs AS ({runs}),
spellings AS (
  SELECT DISTINCT c.run_ts, c.artist.id AS artist_id, c.artist.name AS artist_name FROM credits c
  WHERE c.artist.id IS NOT NULL AND c.playlist_id IN (SELECT playlist_id FROM watched)
    AND c.run_ts IN (SELECT run_ts FROM runs))
SELECT s.artist_id, s.artist_name, s.run_ts AS date, r.popularity
FROM spellings s LEFT JOIN readings r ON r.run_ts = s.run_ts AND r.id = s.artist_id"""


def _popularity_rows_sql(runs: str) -> str:
    return _POPULARITY_ROWS.format(watched=WATCHED_SQL.strip(), pages=PAGES_SQL.strip(),
                                   items=ITEMS_SQL.strip(), credits=CREDITS_SQL.strip(),
                                   readings=READINGS_SQL.strip(), runs=runs)


# Every announced run's popularity rows (ids aside).
POPULARITY_BACKFILL_SQL = _popularity_rows_sql("SELECT DISTINCT run_ts FROM landing_manifest")

# The first announced run's popularity rows, with ids numbered after the stored ones
# in (artist_id, artist_name) order.
DAILY_POPULARITY_RUN_SQL = f"""
SELECT (SELECT max(id) FROM popularity_history)
       + row_number() OVER (ORDER BY artist_id NULLS FIRST, artist_name NULLS FIRST) AS id,
       artist_id, artist_name, date, popularity
FROM ({_popularity_rows_sql("SELECT min(run_ts) AS run_ts FROM landing_manifest")})"""


def _numbered(rows_sql: str, table_name: str, order: str, columns: str) -> str:
    return f"""
SELECT (SELECT max(id) FROM {table_name}) + row_number() OVER (ORDER BY {order}) AS id, {columns}
FROM ({rows_sql})"""


_MEMBERSHIP_ORDER = ("playlist_id NULLS FIRST, artist_id NULLS FIRST, artist_name NULLS FIRST, "
                     "playlist_name NULLS FIRST, status NULLS FIRST")
_MEMBERSHIP_COLUMNS = "playlist_id, playlist_name, artist_id, artist_name, date, status"

# The first announced run's diff rows, numbered after the stored ids.
DAILY_MEMBERSHIP_RUN_SQL = _numbered(diff_sql(run_source="landing_manifest"), "membership_history",
                                     _MEMBERSHIP_ORDER, _MEMBERSHIP_COLUMNS)

# The stored membership table plus the earliest landed run's numbered diff rows.
APPEND_MEMBERSHIP_SQL = (f"SELECT * FROM membership_history UNION ALL "
                         f"{_numbered(diff_sql(), 'membership_history', _MEMBERSHIP_ORDER, _MEMBERSHIP_COLUMNS)}")

# The stored popularity table plus the earliest landed run's numbered readings.
APPEND_POPULARITY_SQL = ("SELECT * FROM popularity_history UNION ALL " + _numbered(
    _popularity_rows_sql("SELECT min(run_ts) AS run_ts FROM landed_pages"), "popularity_history",
    "artist_id NULLS FIRST, artist_name NULLS FIRST", "artist_id, artist_name, date, popularity"))
