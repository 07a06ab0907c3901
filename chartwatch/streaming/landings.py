"""Finds complete landings from the stream of landed pages itself, without a manifest.

The stream keeps the page copies of every landing as its state, a few numbers for each. Whenever
pages of a landing arrive, the instant at which it was first complete is worked out anew and
reported if it has changed. Pages are never too late, and the order in which files are read doesn't
matter: if a page that landed earlier is read later, the report is corrected by a newer one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.operators.landing import LANDING_KEY, completion_times, keyed_pages
from chartwatch.session import work_dir
from chartwatch.sources.tables import stream_files, table_path

REPORT = "playlist_id STRING, run_ts TIMESTAMP, completed_at TIMESTAMP, pages BIGINT, items BIGINT"


def _latest_reports(spark: SparkSession, path: str) -> DataFrame:
    """The newest report of every landing; ``completed_at`` is null where an earlier one was withdrawn."""
    try:
        reports = spark.read.schema(f"{REPORT}, batch BIGINT").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        reports = spark.createDataFrame([], f"{REPORT}, batch BIGINT")
    newest = F.max_by(F.struct("completed_at", "pages", "items"), "batch").alias("newest")
    return reports.groupBy(*LANDING_KEY).agg(newest).select(*LANDING_KEY, "newest.*")


def complete_landings(spark: SparkSession, path: str) -> DataFrame:
    """The landings reported so far: when each was complete, with its pages and items."""
    return _latest_reports(spark, path).where(F.col("completed_at").isNotNull())


def start_completion_stream(spark: SparkSession, pages_path: str, reports_path: str, checkpoint: str, files_at_once: int = 1000):
    """Read all new page files and append reports of complete landings. Returns the query.

    ``pages_path`` is a folder of Parquet files, or one file. A batch that is repeated after a stop finds its own
    reports and writes none again.
    """
    pages = stream_files(spark, pages_path, schemas.LANDED_PAGES, files_at_once)
    copy = F.struct("page_no", "landed_at", "next", "page_items")
    landings = keyed_pages(pages, None).groupBy(*LANDING_KEY).agg(F.collect_set(copy).alias("copies"))

    def report(batch: DataFrame, number: int) -> None:
        found = completion_times(batch.select(*LANDING_KEY, F.inline("copies")))
        known = _latest_reports(batch.sparkSession, reports_path)
        same = [found[c].eqNullSafe(known[c]) for c in LANDING_KEY]
        changed = found.join(known, same, "left").where(~F.struct(found["completed_at"], found["pages"], found["items"]).eqNullSafe(
            F.struct(known["completed_at"], known["pages"], known["items"])))
        changed.select(*(found[c] for c in found.columns), F.lit(number).cast("bigint").alias("batch")).write.mode("append").parquet(reports_path)

    return (landings.writeStream.outputMode("update").foreachBatch(report)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_landing_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed pages of a folder of tables and return the complete landings."""
    reports = work_dir(spark, "landing-reports")
    start_completion_stream(spark, table_path(base_dir, "landed_pages"), reports, work_dir(spark, "landing-checkpoint")).awaitTermination()
    return complete_landings(spark, reports)


# For every instant at which a page landed: the latest copies by then, and whether they are complete.
STREAM_LANDING_COMPLETION_SQL = """
WITH p AS (SELECT split_part(playlist.uri, ':', 3) AS playlist_id, run_ts, page_no, landed_at, "next" IS NULL AS last, len(items) AS items
           FROM landed_pages),
t AS (SELECT DISTINCT playlist_id, run_ts, landed_at AS completed_at FROM p),
c AS (SELECT playlist_id, run_ts, completed_at, page_no, arg_max(last, landed_at) AS last, arg_max(items, landed_at) AS items
      FROM t JOIN p USING (playlist_id, run_ts) WHERE landed_at <= completed_at GROUP BY ALL),
s AS (SELECT playlist_id, run_ts, completed_at, count(*) AS pages, sum(items)::BIGINT AS items FROM c GROUP BY ALL
      HAVING min(page_no) = 0 AND max(page_no) = count(*) - 1 AND count(*) FILTER (WHERE last) = 1
         AND max(page_no) FILTER (WHERE last) = max(page_no))
SELECT playlist_id, run_ts, completed_at, pages, items FROM s
QUALIFY row_number() OVER (PARTITION BY playlist_id, run_ts ORDER BY completed_at) = 1"""
