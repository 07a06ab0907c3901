"""Low-cost monitoring aggregates: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.operators.fetches import current_readings
from chartwatch.sources.store import materialize


def approx_distinct_artists_daily(fetches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: HyperLogLog++ estimate of distinct artist ids looked up (relative sd ``rsd``)."""
    return fetches.groupBy("run_ts").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("artists_est"))


def approx_popularity_quantiles(fetches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run: approximate median, 90th and 99th percentile of current artist readings.

    Quantiles come from Spark's mergeable quantile summaries; each returned value
    is one of the readings, with rank error at most n / ``accuracy``.
    """
    r = current_readings(fetches).where(F.col("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("run_ts").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("run_ts", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_credited_artists(credit_rows: DataFrame, share: float = 0.01) -> DataFrame:
    """Artist ids holding at least ``share`` of all credits (null ids count in the total).

    One pass: counts per id are combined map-side (the heaviest artist sends
    one partial count per task), the total is the sum of those counts, and
    only ids at or above the share are kept. The counts are exact, so they
    meet any error bound an estimate would.
    """
    counts = materialize(credit_rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("credits_est")))
    total = counts.agg(F.sum("credits_est")).first()[0] or 0
    result = counts.where(F.col("artist_id").isNotNull() & (F.col("credits_est") >= F.lit(share * total)))
    return result.select("artist_id", "credits_est")


def run_sketches(members: DataFrame, runs: DataFrame, size: int = 14) -> DataFrame:
    """One mergeable summary of the distinct artists of every run (a HyperLogLog sketch of 2 ** ``size`` bytes at most).

    ``members`` has ``run_ts`` and ``artist_id``; a run of ``runs`` without members gets an empty summary.
    """
    known = members.where(F.col("artist_id").isNotNull()).select("run_ts", "artist_id")
    every = known.unionByName(runs.select("run_ts", F.lit(None).cast("string").alias("artist_id")))
    return every.groupBy("run_ts").agg(F.hll_sketch_agg("artist_id", F.lit(size)).alias("sketch"))


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct artists of every period of runs, from the runs' summaries alone.

    Summaries of 1, 2, 4, ... consecutive runs are merged from the ones before. Any period is covered by two of
    them, and since an artist in both counts once, each answer takes one merge however long the period.
    """
    span = sketches.select(F.row_number().over(Window.orderBy("run_ts")).alias("n"), "run_ts", "sketch")
    runs, count, length = span.select("n", "run_ts"), span.count(), 1
    spans = span.select(F.lit(1).alias("length"), "n", "sketch")
    span = span.select("n", "sketch")
    while 2 * length <= count:
        later = span.select((F.col("n") - length).alias("n"), F.col("sketch").alias("later"))
        span, length = span.join(later, "n").select("n", F.hll_union("sketch", "later").alias("sketch")), 2 * length
        spans = spans.unionByName(span.select(F.lit(length).alias("length"), "n", "sketch"))
    first, last = (runs.select(F.col("n").alias(f"{end}_n"), F.col("run_ts").alias(f"{end}_run")) for end in ("first", "last"))
    periods = first.join(last, F.col("first_n") <= F.col("last_n"))
    longest = F.lit(1)
    for power in range(1, max(count, 1).bit_length()):
        longest = F.when(F.col("last_n") - F.col("first_n") + 1 >= 1 << power, 1 << power).otherwise(longest)
    periods = periods.withColumn("length", longest).withColumn("second_n", F.col("last_n") - F.col("length") + 1)
    for end in ("first", "second"):
        periods = periods.join(spans.select("length", F.col("n").alias(f"{end}_n"), F.col("sketch").alias(f"{end}_sketch")), ["length", f"{end}_n"])
    estimate = F.hll_sketch_estimate(F.hll_union("first_sketch", "second_sketch")).cast("double")
    return periods.select("first_run", "last_run", estimate.alias("artists_est"))
