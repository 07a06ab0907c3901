"""Artist look-ups: one current record per artist and run, and credit enrichment.

The look-up log is skewed: one very popular artist accounts for a large share
of all rows. Every per-artist reduction here is an aggregate whose buffers are
fixed-size structs, so Spark combines rows map-side before the shuffle and the
hot artist sends one row per map task, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_readings(fetches: DataFrame, with_genres: bool = False) -> DataFrame:
    """One popularity reading per (run_ts, id): the look-up with the greatest
    ``fetched_at``; ties go to the greatest popularity, a null popularity lowest.

    Columns: run_ts, id, popularity (and genres when asked).
    """
    fields = [F.col("fetched_at"), F.col("popularity")]
    if with_genres:
        fields.append(F.col("genres"))
    best = F.max(F.struct(*fields)).alias("best")
    out = fetches.groupBy("run_ts", "id").agg(best)
    cols = ["run_ts", "id", F.col("best.popularity").alias("popularity")]
    if with_genres:
        cols.append(F.col("best.genres").alias("genres"))
    return out.select(*cols)


def latest_fetch_per_artist(fetches: DataFrame) -> DataFrame:
    """One artist record per (run_ts, id) from the look-up log.

    The chosen look-up has the greatest fetched_at, then the greatest
    popularity (null lowest), then the greatest followers_total, then the
    smallest name. The ordering is encoded as one struct compared by ``min``:
    descending keys are negated, and a null popularity sorts after every value.
    """
    key = F.struct(
        (-F.unix_micros("fetched_at")).alias("k_fetched"),
        F.col("popularity").isNull().alias("k_pop_null"),
        (-F.col("popularity")).alias("k_pop"),
        (-F.col("followers_total")).alias("k_followers"),
        F.col("name").alias("k_name"),
        F.col("name"), F.col("popularity"), F.col("followers_total"), F.col("genres"),
    )
    return (fetches.groupBy("run_ts", "id")
            .agg(F.min(key).alias("best"),
                 F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("popularity").alias("distinct_readings"))
            .select("run_ts", "id",
                    F.col("best.name").alias("name"),
                    F.col("best.popularity").alias("popularity"),
                    F.col("best.followers_total").alias("followers_total"),
                    F.col("best.genres").alias("genres"),
                    "fetches", "distinct_readings"))


def enrich_credits(credit_rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Attach the same run's current popularity of each credited artist.

    Every credit is kept: unmatched credits and null artist ids get a null
    popularity. The readings side has one row per (run_ts, id), so the join
    cannot multiply credits; the skewed credit side is split by adaptive
    skew-join handling when it is not broadcast-free already.
    """
    readings = current_readings(fetches).select(
        "run_ts", F.col("id").alias("artist_id"), F.col("popularity").alias("artist_popularity"))
    return credit_rows.join(readings, ["run_ts", "artist_id"], "left")


def popularity_movers(fetches: DataFrame) -> DataFrame:
    """Per run: artists whose reading differs from the one at their previous run with a reading.

    ``rank`` orders a run's artists by the size of the change, equal sizes
    sharing a rank (1, 2, 2, 4). It is found from the number of artists per
    size, so no task sorts all artists of a run. Null ids are left out.
    """
    readings = current_readings(fetches).where(F.col("id").isNotNull() & F.col("popularity").isNotNull())
    by_artist = Window.partitionBy("id").orderBy("run_ts")
    moved = (readings.select(
                "run_ts", F.col("id").alias("artist_id"), F.lag("run_ts").over(by_artist).alias("prev_run_ts"),
                "popularity", (F.col("popularity") - F.lag("popularity").over(by_artist)).alias("change"))
             .where(F.col("change") != 0).withColumn("_size", F.abs("change")))
    larger = Window.partitionBy("run_ts").orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (moved.groupBy("run_ts", "_size").agg(F.count(F.lit(1)).alias("_n"))
             .select("run_ts", "_size", (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).cast("int").alias("rank")))
    return moved.join(ranks, ["run_ts", "_size"]).drop("_size")
