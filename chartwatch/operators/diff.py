"""Arrivals, departures and stays: a snapshot compared with the latest stored batch.

Per pair (playlist_id, artist_id), null artist ids equal:

======================================  ===================  ==========  ==========
In the playlist's latest stored batch   In today's snapshot  Row         Names from
======================================  ===================  ==========  ==========
absent                                  present              ``in``      new
any row ('in', 'stay', 'out' or null)   present              ``stay``    new
a row not 'out' (null counts)           absent               ``out``     old
only 'out' rows                         absent               none
======================================  ===================  ==========  ==========

With ``reentry="in"`` old 'out' rows are ignored first, so an artist who
returns after a stored departure counts as a new arrival.

The comparison is one shuffle: old and new rows are tagged, unioned and
windowed on the pair. That is null-safe and never multiplies rows the way a
full outer join on a pair with two spellings would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import instant, non_out

PAIR = ["playlist_id", "artist_id"]
NAMES = ["playlist_id", "playlist_name", "artist_id", "artist_name"]
DIFF_COLUMNS = ["artist_id", "artist_name", "playlist_id", "playlist_name", "date", "status"]


def diff_membership(old: DataFrame, new: DataFrame, run_ts, reentry: str = "stay") -> DataFrame:
    """The in, out and stay rows of one run.

    ``old``: the latest stored batch of each compared playlist (membership
    columns). ``new``: distinct (playlist_id, playlist_name, artist_id,
    artist_name) of the run's complete snapshots. Output: snapshot columns with
    ``date = run_ts``.
    """
    if reentry not in ("stay", "in"):
        raise ValueError("reentry must be 'stay' or 'in'")
    o = old.select(*NAMES, F.col("status").alias("_old_status"), F.lit(False).alias("_new"))
    if reentry == "in":
        o = o.where(non_out("_old_status"))
    n = new.select(*NAMES, F.lit(None).cast("string").alias("_old_status"), F.lit(True).alias("_new"))
    pair = Window.partitionBy(*PAIR)
    u = o.unionByName(n).withColumns({
        "_has_old": F.max(~F.col("_new")).over(pair),
        "_has_new": F.max(F.col("_new")).over(pair),
    })
    keep = F.col("_new") | (~F.col("_has_new") & non_out("_old_status"))
    status = (F.when(~F.col("_new"), F.lit("out"))
              .when(F.col("_has_old"), F.lit("stay"))
              .otherwise(F.lit("in")))
    return (u.where(keep)
            .select("artist_id", "artist_name", "playlist_id", "playlist_name",
                    instant(run_ts).alias("date"), status.alias("status"))
            .distinct())


def artists_in(diff: DataFrame) -> DataFrame:
    """New rows whose pair is absent from the latest stored batch."""
    return diff.where(F.col("status") == "in")


def artists_stay(diff: DataFrame) -> DataFrame:
    """New rows whose pair occurs in the latest stored batch with any status."""
    return diff.where(F.col("status") == "stay")


def artists_out(diff: DataFrame) -> DataFrame:
    """Old rows (not 'out') whose pair is gone from the snapshot, with old names."""
    return diff.where(F.col("status") == "out").select(
        "artist_id", "artist_name", "playlist_id", "playlist_name", "status", "date")
