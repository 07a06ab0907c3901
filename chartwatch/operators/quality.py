"""Data-quality checks over landings, look-ups, exports and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.functions import STAMP_SUFFIX_PATTERN, parse_instant
from chartwatch.operators.landing import keyed_pages


def count_malformed_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Distinct non-null texts that do not end in ``DDDD-DD-DD DD:DD:DD+DD:DD``."""
    text = F.col(column)
    return (df.where(text.isNotNull() & ~text.rlike(STAMP_SUFFIX_PATTERN))
            .agg(F.count_distinct(text).alias("malformed")))


def type_export_rows(export: DataFrame) -> DataFrame:
    """Exported membership rows in the snapshot schema, selected by name; unreadable dates null."""
    return export.select("artist_id", "artist_name", "playlist_id", "playlist_name",
                         parse_instant("date").alias("date"), "status")


def split_readable(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows whose date text is readable, untouched rows whose date is not)."""
    readable = parse_instant("date").isNotNull()
    good = export.where(readable)
    bad = export.where(~F.coalesce(readable, F.lit(False)))
    return type_export_rows(good), bad


def page_landing_issues(pages: DataFrame) -> DataFrame:
    """Per landing with a problem: extra page copies, missing page numbers, no final page.

    One aggregate: the greatest (page_no, next is null) struct tells whether any
    copy of the last page closes the list.
    """
    p = keyed_pages(pages)
    per = p.groupBy("playlist_id", "run_ts").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("page_no").alias("_pages"),
        F.max("page_no").alias("_max"),
        F.max(F.struct("page_no", F.col("next").isNull().alias("_closed"))).alias("_last"))
    out = per.select(
        "playlist_id", "run_ts",
        (F.col("_rows") - F.col("_pages")).alias("extra_copies"),
        (F.col("_max") + 1 - F.col("_pages")).cast("long").alias("missing_pages"),
        (~F.col("_last._closed")).alias("open_end"))
    return out.where((F.col("extra_copies") > 0) | (F.col("missing_pages") > 0) | F.col("open_end"))


def credit_quality_daily(pages: DataFrame) -> DataFrame:
    """Per run with pages: items, unavailable tracks, tracks without artists, null artist ids, missing added dates.

    Counted page by page, so a run whose pages hold no items has a row of zeros.
    """
    items = F.coalesce(F.col("items"), F.array())
    tracks = F.transform(F.filter(items, lambda i: i["track"].isNotNull()), lambda i: F.coalesce(i["track"]["artists"], F.array()))
    counts = {
        "items": F.size(items),
        "null_tracks": F.size(F.filter(items, lambda i: i["track"].isNull())),
        "no_artists": F.size(F.filter(tracks, lambda artists: F.size(artists) == 0)),
        "null_artist_ids": F.size(F.filter(F.flatten(tracks), lambda a: a["id"].isNull())),
        "null_added_at": F.size(F.filter(items, lambda i: i["added_at"].isNull())),
    }
    return pages.groupBy("run_ts").agg(*(F.sum(c).cast("long").alias(n) for n, c in counts.items()))


def unmatched_credit_fetches(credit_rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per (run, artist id) credited without any look-up that run: number of credits.

    Credits are counted per (run, artist) before the anti-join, so the most
    credited artist reaches the join as one row per run.
    """
    looked = fetches.select("run_ts", F.col("id").alias("artist_id")).distinct()
    counts = (credit_rows.where(F.col("artist_id").isNotNull())
              .groupBy("run_ts", "artist_id").agg(F.count(F.lit(1)).alias("credits")))
    return counts.join(looked, ["run_ts", "artist_id"], "left_anti")


def fetch_reading_conflicts(fetches: DataFrame) -> DataFrame:
    """Look-ups of one artist in one run that returned two or more popularity values."""
    per = fetches.groupBy("run_ts", "id").agg(
        F.min("popularity").alias("min_popularity"), F.max("popularity").alias("max_popularity"),
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("popularity").isNull(), 1)).alias("null_readings"),
        F.count_distinct("popularity").alias("_readings"))
    return per.where(F.col("_readings") >= 2).drop("_readings")


def artist_name_variants(credit_names: DataFrame, *stored: DataFrame) -> DataFrame:
    """Artist ids seen under two or more exact spellings, with the sorted spellings."""
    names = credit_names.select("artist_id", "artist_name")
    for s in stored:
        names = names.unionByName(s.select("artist_id", "artist_name"))
    distinct = names.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).distinct()
    return (distinct.groupBy("artist_id")
            .agg(F.array_sort(F.collect_list("artist_name")).alias("names"),
                 F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") >= 2))


def watchlist_coverage(watch_ids_per_line: DataFrame, landings: DataFrame, history: DataFrame) -> DataFrame:
    """Per watched id: lines naming it, landed and complete runs, last landing and last stored date.

    ``watch_ids_per_line``: one ``playlist_id`` per non-blank watch line.
    ``landings``: one row per (playlist_id, run_ts) landing with ``complete``.
    """
    lines = watch_ids_per_line.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("lines"))
    landed = landings.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("landed_runs"),
        F.count(F.when(F.col("complete"), 1)).alias("complete_runs"),
        F.max("run_ts").alias("last_landed"))
    stored = history.groupBy("playlist_id").agg(F.max("date").alias("last_stored"))
    zero = F.lit(0).cast("long")
    return (lines.join(landed, "playlist_id", "left").join(stored, "playlist_id", "left")
            .select("playlist_id", "lines", F.coalesce("landed_runs", zero).alias("landed_runs"),
                    F.coalesce("complete_runs", zero).alias("complete_runs"), "last_landed", "last_stored"))


def unwatched_landings(pages_once: DataFrame, watched: DataFrame) -> DataFrame:
    """Landed playlists no watch line names: runs landed and the page-0 name at the last run."""
    other = pages_once.join(watched, "playlist_id", "left_anti")
    return (other.groupBy("playlist_id")
            .agg(F.count_distinct("run_ts").alias("runs"),
                 F.max(F.struct("run_ts", F.when(F.col("page_no") == 0, F.col("page_name")).alias("n")))
                 .alias("_last"))
            .select("playlist_id", "runs", F.col("_last.n").alias("last_name")))
