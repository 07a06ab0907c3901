"""The watchlist: the playlists to follow, one id or URI per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions import watch_line_to_id


def watched_ids(watch_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct playlist ids named by watchlist lines.

    Lines are trimmed of outer spaces and tabs, blank lines are dropped, and a
    URI (a value with ':') is replaced by its third ':'-separated field.
    """
    return (watch_lines
            .select(watch_line_to_id(line_col).alias("playlist_id"))
            .where(F.col("playlist_id").isNotNull())
            .distinct())


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist text file into distinct playlist ids."""
    return watched_ids(spark.read.text(path), "value")
