"""The stored popularity time series: readings, changes, trends, ranks and as-of lookups.

A *reading* of an artist at a date is the greatest non-null popularity among
its rows at that exact date; dates where every row is null have no reading.
Readings are one aggregate on (artist_id, date), combined map-side, so later
per-artist windows see one row per date however many rows were stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import instant


def readings(history: DataFrame) -> DataFrame:
    """(artist_id, date, popularity): one reading per artist and date with a non-null value."""
    return (history.groupBy("artist_id", "date")
            .agg(F.max("popularity").alias("popularity"))
            .where(F.col("popularity").isNotNull()))


def daily_change(history: DataFrame) -> DataFrame:
    """Each reading with the artist's previous reading date and the change since."""
    w = Window.partitionBy("artist_id").orderBy("date")
    r = readings(history)
    return r.select("artist_id", "date", "popularity",
                    F.lag("date").over(w).alias("prev_date"),
                    (F.col("popularity") - F.lag("popularity").over(w)).alias("change"))


def trend(history: DataFrame) -> DataFrame:
    """First, last, lowest, highest and mean reading of each artist, and the number of dates."""
    r = readings(history)
    first = F.min(F.struct("date", "popularity"))
    last = F.max(F.struct("date", "popularity"))
    return (r.groupBy("artist_id")
            .agg(first.alias("_first"), last.alias("_last"),
                 F.min("popularity").alias("min_popularity"),
                 F.max("popularity").alias("max_popularity"),
                 F.avg("popularity").alias("mean_popularity"),
                 F.count(F.lit(1)).alias("dates"))
            .select("artist_id",
                    F.col("_first.date").alias("first_date"), F.col("_last.date").alias("last_date"),
                    F.col("_first.popularity").alias("first_popularity"),
                    F.col("_last.popularity").alias("last_popularity"),
                    "min_popularity", "max_popularity", "mean_popularity", "dates"))


def top_rising(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists whose last reading exceeds their first by the most.

    Artists need readings at two or more dates. Ties go to the smaller id. The
    top-k is a per-partition take-ordered merged into ``k`` rows.
    """
    t = trend(history).where(F.col("dates") >= 2).select(
        "artist_id", (F.col("last_popularity") - F.col("first_popularity")).alias("gain"))
    top = t.orderBy(F.col("gain").desc(), F.col("artist_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("artist_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "artist_id", "gain")


def outliers(history: DataFrame, threshold: int = 10) -> DataFrame:
    """Readings that differ by ``threshold`` or more from the artist's previous reading."""
    w = Window.partitionBy("artist_id").orderBy("date")
    r = readings(history).withColumn("prev_popularity", F.lag("popularity").over(w))
    return (r.where(F.abs(F.col("popularity") - F.col("prev_popularity")) >= threshold)
            .select("artist_id", "date", "prev_popularity", "popularity",
                    (F.col("popularity") - F.col("prev_popularity")).alias("jump")))


def rank_daily(history: DataFrame) -> DataFrame:
    """Dense rank of every artist's reading on each date, highest first.

    A date can hold a large share of all rows, so the rank is not a window over
    the date: it is computed over the distinct (date, popularity) values and
    joined back on them.
    """
    r = readings(history)
    values = r.select("date", "popularity").distinct()
    ranked = values.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("date").orderBy(F.col("popularity").desc())).cast("int"))
    return r.join(ranked, ["date", "popularity"]).select("date", "artist_id", "popularity", "rank")


def as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """Each artist's latest stored date at or before ``ts``, its greatest non-null
    popularity there, and the smallest name among its rows there."""
    h = history.where(F.col("date") <= F.lit(ts))
    per_date = h.groupBy("artist_id", "date").agg(
        F.max("popularity").alias("popularity"), F.min("artist_name").alias("artist_name"))
    best = per_date.groupBy("artist_id").agg(F.max(F.struct("date", "popularity", "artist_name")).alias("b"))
    return best.select("artist_id", F.col("b.artist_name").alias("artist_name"),
                       F.col("b.date").alias("date"), F.col("b.popularity").alias("popularity"))


def series(history: DataFrame, artist_ids: list[str] | None = None) -> DataFrame:
    """The stored readings as they are, optionally for some artists only (pushed to the scan)."""
    if artist_ids is not None:
        history = history.where(F.col("artist_id").isin(list(artist_ids)))
    return history


def observation_dates(history: DataFrame) -> DataFrame:
    return history.select("artist_id", "date").distinct()


def as_of_lookup(keys: DataFrame, history: DataFrame) -> DataFrame:
    """For distinct (artist_id, date) keys: the artist's greatest stored date at or
    before the key's date (``reading_date``) and the greatest non-null popularity
    there (``popularity``).

    An as-of join without a range join: keys and per-date readings are unioned
    and ordered per artist; each key takes the last reading date seen. Per
    artist the window holds one row per distinct date, however many rows
    share a key.
    """
    per_date = (history.where(F.col("artist_id").isNotNull())
                .groupBy("artist_id", "date").agg(F.max("popularity").alias("popularity")))
    dated = per_date.select("artist_id", "date", F.lit(0).alias("_side"),
                            F.struct("date", "popularity").alias("_r"))
    k = keys.where(F.col("artist_id").isNotNull()).select(
        "artist_id", "date", F.lit(1).alias("_side"),
        F.lit(None).cast(dated.schema["_r"].dataType).alias("_r"))
    w = (Window.partitionBy("artist_id").orderBy("date", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = dated.unionByName(k).withColumn("_last", F.last("_r", ignorenulls=True).over(w))
    return u.where(F.col("_side") == 1).select(
        "artist_id", "date", F.col("_last.date").alias("reading_date"),
        F.col("_last.popularity").alias("popularity"))


def arrivals_with_popularity(membership: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored arrival ('in') with the artist's popularity as recorded at or before it."""
    arrivals = membership.where(F.col("status") == "in")
    keys = arrivals.select("artist_id", "date").distinct()
    looked = as_of_lookup(keys, history)
    return (arrivals.join(looked, ["artist_id", "date"], "left")
            .select("id", "playlist_id", "artist_id", "date", "reading_date",
                    F.col("popularity").alias("popularity_at_arrival")))


def timeline(rows: DataFrame, runs: list) -> DataFrame:
    """Each artist's latest reading at every run from its first reading on, without gaps.

    ``rows`` has ``artist_id``, ``date`` and ``popularity``; null popularities
    are not readings. ``runs`` lists the run stamps, one per day.
    """
    known = rows.where(F.col("popularity").isNotNull())
    stamps = F.array(*map(instant, runs)).cast("array<timestamp>")
    first = known.groupBy("artist_id").agg(F.min("date").alias("_first"))
    keys = first.select("artist_id", F.explode(F.filter(stamps, lambda r: r >= F.col("_first"))).alias("date"))
    return as_of_lookup(keys, known).select(
        "artist_id", F.col("date").alias("run_ts"), "popularity", "reading_date")


def lift_by_playlist(stays: DataFrame, history: DataFrame) -> DataFrame:
    """Per playlist: its artists' stays, those with a reading at both ends, and the mean change over them.

    ``stays`` has ``playlist_id``, ``artist_id``, ``spell_start`` and
    ``spell_end``. The reading at either end is the latest non-null one by then.
    """
    ends = stays.select("artist_id", F.explode(F.array("spell_start", "spell_end")).alias("date")).distinct()
    looked = as_of_lookup(ends, history.where(F.col("popularity").isNotNull()))
    for end, name in (("spell_start", "_before"), ("spell_end", "_after")):
        reading = looked.select("artist_id", F.col("date").alias(end), F.col("popularity").alias(name))
        stays = stays.join(reading, ["artist_id", end], "left")
    lift = F.col("_after") - F.col("_before")
    return stays.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("stays"), F.count(lift).alias("rated"), F.avg(lift).alias("mean_lift"))


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not updated, plus every update row (all columns replaced)."""
    return target.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*target.columns))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)
