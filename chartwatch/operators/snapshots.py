"""Per-run snapshots: playlist membership and artist popularity readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.operators.fetches import current_readings


def membership_snapshot(complete_credits: DataFrame) -> DataFrame:
    """Distinct (playlist, artist) rows of each complete landing, stamped with its run.

    The distinct uses all four texts exactly, so one id with two spellings gives
    two rows, and a null artist id is a value. ``date`` is the run, ``status``
    the placeholder 'stay'. The distinct is combined map-side, so only distinct
    rows reach its shuffle.
    """
    return (complete_credits
            .select("playlist_id", "playlist_name", "artist_id", "artist_name",
                    F.col("run_ts").alias("date"))
            .distinct()
            .withColumn("status", F.lit("stay")))


def popularity_snapshot(credit_rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """One reading per credited (artist_id, artist_name) per run, across playlists.

    Credits with a null artist id are skipped. ``popularity`` is the run's
    current reading of the id (latest look-up), null without a look-up.
    """
    spellings = (credit_rows.where(F.col("artist_id").isNotNull())
                 .select("run_ts", "artist_id", "artist_name").distinct())
    readings = current_readings(fetches).select(
        "run_ts", F.col("id").alias("artist_id"), "popularity")
    return (spellings.join(readings, ["run_ts", "artist_id"], "left")
            .select("artist_id", "artist_name", "popularity", F.col("run_ts").alias("date")))
