"""Reports over the stored membership history: churn and status counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import non_out, utc_date


def _status_counts(status_col="status"):
    s = F.col(status_col)
    return [F.count(F.when(s == "in", 1)).alias("n_in"),
            F.count(F.when(s == "out", 1)).alias("n_out"),
            F.count(F.when(s == "stay", 1)).alias("n_stay"),
            F.count(F.when(s.isNull(), 1)).alias("n_unknown")]


def playlist_churn_daily(history: DataFrame) -> DataFrame:
    """Per playlist and batch: arrivals, departures, stays, unknown statuses and churn.

    churn = (in + out) / (in + stay), null when a batch has no members.
    """
    members = F.col("n_in") + F.col("n_stay")
    return (history.groupBy("playlist_id", "date").agg(*_status_counts())
            .withColumn("churn", F.when(members > 0, (F.col("n_in") + F.col("n_out")) / members)))


def top_churn_playlists(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` playlists with the most stored 'in' and 'out' rows, with their latest name."""
    per = history.groupBy("playlist_id").agg(
        F.count(F.when(F.col("status").isin("in", "out"), 1)).alias("changes"),
        F.max(F.struct("id", "playlist_name")).alias("_named"))
    top = per.orderBy(F.col("changes").desc(), F.col("playlist_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("playlist_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "playlist_id",
                      F.col("_named.playlist_name").alias("playlist_name"), "changes")


def status_counts_by_day(history: DataFrame) -> DataFrame:
    """Rows per UTC day and status; a null status is its own group."""
    return (history.groupBy(utc_date("date").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("n")))


def artist_status_counts(history: DataFrame) -> DataFrame:
    """Per artist (null ids one group): rows per status and distinct playlists."""
    return history.groupBy("artist_id").agg(
        *_status_counts(), F.count_distinct("playlist_id").alias("playlists"))


def artist_weeks(membership: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per artist and week with membership rows: playlists gained, lost and held, and the popularity with its change.

    Weeks start on Monday in UTC. ``popularity`` has one row per artist and run (``artist_id``, ``run_ts``,
    ``popularity``); a week's value is that of its last run. Rows that differ only in the artist's name count once.
    Null artist ids are left out.
    """
    def week(ts: str):
        return F.trunc(utc_date(ts), "week").alias("week")

    name = F.struct((-F.unix_micros("date")).alias("at"), F.col("artist_name").isNull().alias("unnamed"), "artist_name")
    batches = (membership.where(F.col("artist_id").isNotNull()).groupBy("artist_id", "playlist_id", "date")
               .agg(F.max((F.coalesce("status", F.lit("")) == "in").cast("int")).alias("came"),
                    F.max((F.coalesce("status", F.lit("")) == "out").cast("int")).alias("went"),
                    F.max(non_out("status")).alias("held"), F.min(name).alias("named")))
    weeks = batches.groupBy("artist_id", week("date")).agg(
        F.min("named")["artist_name"].alias("artist_name"), F.sum("came").alias("arrivals"), F.sum("went").alias("departures"),
        F.count_distinct(F.when(F.col("held"), F.col("playlist_id"))).alias("playlists"))
    last = popularity.groupBy("artist_id", week("run_ts")).agg(F.max(F.struct("run_ts", "popularity"))["popularity"].alias("popularity"))
    by_artist = Window.partitionBy("artist_id").orderBy("week")
    before = F.when(F.lag("week").over(by_artist) == F.date_sub("week", 7), F.lag("popularity").over(by_artist))
    changes = last.withColumn("popularity_change", F.col("popularity") - before)
    return weeks.join(changes, ["artist_id", "week"], "left")
