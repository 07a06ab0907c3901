"""Gives every artist credit its popularity while pages and look-ups arrive as two streams.

Both streams are first taken in: the artists of every page copy, and of each batch the latest look-up
of every artist that is still in time. A run's credits are then released once both streams have come
past the end of its wait, by the times their rows carry, or once the feed is closed. If a page or a
look-up of a released run is delivered after all, the run is written again as a new generation, and
readers see the newest only. So each credit comes out once, whatever the order of delivery.

A batch that is taken in twice after a stop changes nothing, because only the first copy of a page
and the latest look-up of an artist count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.operators.landing import keyed_pages
from chartwatch.plans.common import CREDITS_SQL, ITEMS_SQL, PAGES_SQL, WATCHED_SQL, watched, with_ctes
from chartwatch.session import work_dir
from chartwatch.sources import store
from chartwatch.sources.tables import stream_files, table_path

# How long after its run a look-up still counts.
WAIT_HOURS = 2

_PAGES = "run_ts TIMESTAMP, playlist_id STRING, uri STRING, page_no INT, landed_at TIMESTAMP, artists ARRAY<ARRAY<STRUCT<id: STRING, name: STRING>>>"
_LOOKUPS = "run_ts TIMESTAMP, artist_id STRING, latest STRUCT<fetched_at: TIMESTAMP, popularity: BIGINT>"


def _wait_end(hours: int):
    return F.col("run_ts") + F.make_dt_interval(hours=F.lit(hours))


def take_in(spark: SparkSession, pages_path: str, fetches_path: str, watched_df: DataFrame, taken_path: str,
            checkpoint: str, wait_hours: int = WAIT_HOURS, files_at_once: int = 1000) -> None:
    """Read all new files of both streams into the tables ``pages`` and ``lookups`` below ``taken_path``."""

    def keep(rows: DataFrame, name: str) -> None:
        (rows.withColumn("run_id", store.run_id("run_ts")).withColumn("gen", F.lit(store.write_generation()))
         .write.mode("append").partitionBy("run_id", "gen").parquet(f"{taken_path}/{name}"))

    def keep_pages(batch: DataFrame, _: int) -> None:
        keep(batch.join(watched_df.select("playlist_id"), "playlist_id", "left_semi"), "pages")

    def keep_lookups(batch: DataFrame, _: int) -> None:
        keep(batch.groupBy("run_ts", "artist_id").agg(F.max(F.struct("fetched_at", "popularity")).alias("latest")), "lookups")

    pages = keyed_pages(stream_files(spark, pages_path, schemas.LANDED_PAGES, files_at_once), "artists")
    lookups = stream_files(spark, fetches_path, schemas.ARTIST_FETCHES, files_at_once).where(F.col("fetched_at") <= _wait_end(wait_hours))
    streams = [(pages.select("run_ts", "playlist_id", "uri", "page_no", "landed_at", "artists"), keep_pages, "pages"),
               (lookups.select("run_ts", F.col("id").alias("artist_id"), "fetched_at", "popularity"), keep_lookups, "lookups")]
    queries = [rows.writeStream.foreachBatch(each).option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
               for rows, each, name in streams]
    for query in queries:
        query.awaitTermination()


def release(spark: SparkSession, taken_path: str, credits_path: str, wait_hours: int = WAIT_HOURS, closed: bool = False) -> list[int]:
    """Write the credits of every run whose wait is over and that has news; returns these runs in epoch microseconds.

    The wait of a run is over when both streams have brought a row from after it, or a later run has been released.
    ``closed`` says that nothing more is expected: all runs are released, the last one included.
    """
    arrived = {name: store.generations(spark, f"{taken_path}/{name}") for name in ("pages", "lookups")}
    released = store.generations(spark, credits_path)
    news = sorted(run for run in arrived["pages"] if max(gens.get(run, 0) for gens in arrived.values()) > released.get(run, 0))
    if not news:
        return []

    def taken(name: str, schema: str, runs: list[int]) -> DataFrame:
        if not arrived[name]:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, run_id BIGINT, gen BIGINT").parquet(f"{taken_path}/{name}")
        return rows.where(F.col("run_id").isin(runs)).drop("run_id", "gen")

    if not closed:
        times = [taken("pages", _PAGES, news).agg(F.unix_micros(F.max("landed_at"))).first()[0],
                 taken("lookups", _LOOKUPS, news).agg(F.unix_micros(F.max("latest.fetched_at"))).first()[0]]
        passed = -1 if None in times else min(times) - wait_hours * 3_600_000_000
        news = [run for run in news if run < passed or run <= max(released, default=-1)]
        if not news:
            return []
    page = taken("pages", _PAGES, news).groupBy("run_ts", "playlist_id", "uri", "page_no").agg(F.min(F.struct("landed_at", "artists")).alias("first"))
    items = page.select("run_ts", "playlist_id", "page_no", F.posexplode("first.artists").alias("item_pos", "credited"))
    credits = items.select("run_ts", "playlist_id", "page_no", "item_pos", F.posexplode("credited").alias("credit_pos", "artist"))
    credits = credits.select("*", F.col("artist.id").alias("artist_id"), F.col("artist.name").alias("artist_name"))
    latest = taken("lookups", _LOOKUPS, news).groupBy("run_ts", "artist_id").agg(F.max("latest").alias("latest"))
    rows = credits.join(latest, ["run_ts", "artist_id"], "left").withColumn("artist_popularity", F.col("latest.popularity"))
    store.write_runs(rows.select(*schemas.CREDIT_POPULARITY.names), credits_path, news, "run_ts")
    return news


def stream_credit_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the pages and look-ups of a folder of tables; return every credit with its popularity."""
    taken, credits_path = work_dir(spark, "credit-streams"), work_dir(spark, "credits")
    take_in(spark, table_path(base_dir, "landed_pages"), table_path(base_dir, "artist_fetches"), watched(spark, base_dir),
            taken, work_dir(spark, "credit-checkpoint"))
    release(spark, taken, credits_path, closed=True)
    return store.read_store(spark, credits_path, schemas.CREDIT_POPULARITY)


# Credits of the first copy of every page, with the latest look-up that was in time.
STREAM_CREDIT_POPULARITY_SQL = with_ctes(WATCHED_SQL, PAGES_SQL.replace("landed_at DESC", "landed_at"), ITEMS_SQL, CREDITS_SQL) + f""",
l AS (SELECT run_ts, id, popularity FROM artist_fetches WHERE fetched_at <= run_ts + INTERVAL {WAIT_HOURS} HOUR
      QUALIFY row_number() OVER (PARTITION BY run_ts, id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) = 1)
SELECT c.run_ts, c.playlist_id, c.page_no, CAST(c.item_pos AS INTEGER), CAST(c.credit_pos AS INTEGER),
       c.artist.id, c.artist.name, l.popularity
FROM credits c LEFT JOIN l ON l.run_ts = c.run_ts AND l.id = c.artist.id
WHERE c.playlist_id IN (SELECT playlist_id FROM watched)"""
