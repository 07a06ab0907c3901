"""Incremental processing of landed runs, driven by a stream of landing manifests.

A manifest row announces that a run has fully landed. The job reads the
manifests with Structured Streaming and, in ``foreachBatch``, brings both
history tables up to date:

* popularity: each newly announced run appends its readings once;
* membership: the newly announced runs are replayed in time order from the
  latest stored state before the earliest of them. When a run is announced
  late, the later runs that this job wrote are recomputed and written as a new
  generation, so the history equals one daily run per run in time order
  whatever the arrival order. Batches that others stored are never rewritten;
  they count as state for the runs after them.

A departure is an absence, so it can only be decided on a complete landing;
the history tables are the state, so no watermark or state store is needed.
The streaming checkpoint records which manifest files were consumed, and a
run already present in a table is never appended twice, so a restart after a
stop (or a failure inside a batch) neither skips nor repeats a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.plans import daily
from chartwatch.plans.common import table, watched
from chartwatch.session import work_dir
from chartwatch.sources import store
from chartwatch.sources.tables import stream_files


def apply_runs(spark: SparkSession, runs: list, pages: DataFrame, watched_df: DataFrame, fetches: DataFrame,
               membership_path: str | None, popularity_path: str | None, log_path: str) -> None:
    """Bring both tables up to date with a batch of announced runs, given in epoch microseconds.

    ``log_path`` lists the membership runs that this job writes, each before it is written.

    Popularity: every announced run not yet in the table is appended.
    Membership: the runs not yet written are replayed from the stored state
    before the earliest of them, together with every later run that this job
    wrote, which a late announcement changes. All other batches stay as they are. The landed pages of all those runs are resolved once.
    """
    pop_fresh = set()
    if popularity_path:
        present = store.generations(spark, popularity_path)
        pop_fresh = {r for r in runs if r not in present}
    redo = set()
    first = None
    if membership_path:
        present = store.present_runs(spark, membership_path, runs)
        fresh = [r for r in runs if r not in present]
        if fresh:
            first = min(fresh)
            log = spark.createDataFrame([(r,) for r in fresh], "run_id long")
            log.write.mode("append").parquet(log_path)
            own = {r[0] for r in spark.read.parquet(log_path).distinct().collect()}
            written = store.generations(spark, membership_path)
            redo = {rid for rid in own if rid in written and rid > first} | {*fresh}
    if not pop_fresh and not redo:
        return
    facts = daily.credit_facts(pages, watched_df, store.run_frame(spark, sorted(pop_fresh | redo)))
    if pop_fresh:
        pop_runs = store.run_frame(spark, sorted(pop_fresh))
        history = store.read_store(spark, popularity_path, schemas.POPULARITY)
        rows = daily.popularity_from_facts(facts.join(pop_runs, "run_ts", "left_semi"), fetches, pop_runs)
        daily.write_runs(rows, popularity_path, sorted(pop_fresh), ["date"] + daily.ID_ORDER_POPULARITY,
                         store.max_id(history), schemas.POPULARITY_COLUMNS)
    if redo:
        redo_runs = store.run_frame(spark, sorted(redo))
        history = store.read_store(spark, membership_path, schemas.MEMBERSHIP)
        kept = history.join(redo_runs, F.col("date") == F.col("run_ts"), "left_anti")
        rows = daily.replay_runs(facts, kept, sorted(redo))
        daily.write_runs(rows, membership_path, sorted(redo), ["date"] + daily.ID_ORDER_MEMBERSHIP,
                         store.max_id(kept), schemas.MEMBERSHIP_COLUMNS)


def start_stream(spark: SparkSession, manifest_path: str, pages: DataFrame,
                 watched_df: DataFrame, fetches: DataFrame, membership_path: str | None,
                 popularity_path: str | None, checkpoint: str):
    """Start the manifest stream; each batch updates the given tables. Returns the query.

    ``manifest_path`` is a folder of manifest files, or one file.
    """
    manifests = stream_files(spark, manifest_path, schemas.LANDING_MANIFEST)

    def process(batch: DataFrame, epoch_id: int) -> None:
        runs = daily.run_list(batch)
        if runs:
            apply_runs(spark, runs, pages, watched_df, fetches, membership_path, popularity_path,
                       f"{checkpoint.rstrip('/')}-runs")

    return (manifests.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def landed_rows(spark: SparkSession, path: str, schema, manifest: DataFrame) -> DataFrame:
    """Rows of a table whose date is an announced run."""
    runs = F.broadcast(manifest.select("run_ts").distinct())
    return store.read_store(spark, path, schema).join(runs, F.col("date") == F.col("run_ts"), "left_semi")


def _stream_tables(spark: SparkSession, base_dir: str, membership: bool, popularity: bool):
    paths = daily.seed_stores(spark, base_dir, membership=membership, popularity=popularity)
    query = start_stream(spark, f"{base_dir.rstrip('/')}/landing_manifest.parquet",
                         table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                         table(spark, base_dir, "artist_fetches"), paths.get("membership"),
                         paths.get("popularity"), work_dir(spark, "manifest-stream-checkpoint"))
    query.awaitTermination()
    return paths


def stream_landed_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream every manifest; return the membership rows the stream appended."""
    paths = _stream_tables(spark, base_dir, membership=True, popularity=True)
    rows = landed_rows(spark, paths["membership"], schemas.MEMBERSHIP, table(spark, base_dir, "landing_manifest"))
    return rows.select("playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status")


def stream_popularity_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream every manifest; return the popularity rows the stream appended."""
    paths = _stream_tables(spark, base_dir, membership=False, popularity=True)
    rows = landed_rows(spark, paths["popularity"], schemas.POPULARITY, table(spark, base_dir, "landing_manifest"))
    return rows.select("artist_id", "artist_name", "date", "popularity")

