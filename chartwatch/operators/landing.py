"""Landed pages: copies, completeness, items and artist credits.

A landing is one playlist's pages for one run. Copies of a page (same run,
URI and page number) count once, the latest ``landed_at`` winning. A landing
is complete when its page numbers are exactly 0..n-1 and page n-1 is the only
one without a ``next`` link; departures are judged only on complete landings.

Copies are collapsed by an aggregate keyed by the page (the copy with the
greatest landed_at wins), which Spark combines map-side, so even a page landed
a great many times reaches the shuffle about once per task. Landing-level
facts (page count, completeness, page 0's name) are another aggregate over
narrow columns, joined back to the pages on (playlist_id, run_ts): no task
ever gathers a whole landing, however large one playlist's landing grows. The
facts hold one small row per landing, so adaptive execution broadcasts them
when they are small and splits a skewed landing when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import parse_zulu_instant, playlist_id_from_uri

LANDING_KEY = ["playlist_id", "run_ts"]


def keyed_pages(pages: DataFrame, keep: str | None = "items") -> DataFrame:
    """Pages with the playlist id (third ':' field of the URI), flat playlist fields and the number of items.

    ``keep`` says what else of the items is needed: ``'items'`` keeps them whole,
    ``'artists'`` keeps only the credited artists of each item's track, None
    nothing. What is not kept is not read from the files either.
    """
    kept = {"items": [F.col("items")], "artists": [F.col("items.track.artists").alias("artists")], None: []}[keep]
    counted = {"items": F.col("items"), "artists": F.col("items.track.artists"), None: F.col("items.added_at")}[keep]
    return pages.select(
        "run_ts", "landed_at",
        F.col("playlist.uri").alias("uri"),
        playlist_id_from_uri("playlist.uri").alias("playlist_id"),
        F.col("playlist.name").alias("page_name"),
        "page_no", "next", F.coalesce(F.size(counted), F.lit(0)).alias("page_items"), *kept,
    )


def latest_copies(pages: DataFrame, watched: DataFrame | None = None, keep: str | None = "items") -> DataFrame:
    """One row per landed page (run_ts, uri, page_no): the copy with the greatest landed_at.

    With ``watched`` (a ``playlist_id`` frame), pages of other playlists are
    dropped before the shuffle. ``keep`` is that of ``keyed_pages``; pages are
    cut down to it before the copies are compared.
    """
    p = keyed_pages(pages, keep)
    if watched is not None:
        p = p.join(watched.select("playlist_id"), "playlist_id", "left_semi")
    latest = F.max(F.struct("landed_at", "next", "page_name", "page_items", *([keep] if keep else []))).alias("_copy")
    return (p.groupBy(*LANDING_KEY, "uri", "page_no").agg(latest)
            .select(*LANDING_KEY, "uri", "page_no", "_copy.*"))


def landing_facts(pages_once: DataFrame) -> DataFrame:
    """One row per (playlist_id, run_ts) landing: distinct pages, items, page 0's name, completeness."""
    facts = pages_once.groupBy(*LANDING_KEY).agg(
        F.count_distinct("page_no").alias("landing_pages"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("page_no").alias("_min_page"),
        F.max("page_no").alias("_max_page"),
        F.sum(F.col("next").isNull().cast("int")).alias("_null_next"),
        F.sum("page_items").cast("long").alias("landing_items"),
        F.max(F.when(F.col("page_no") == 0, F.col("page_name"))).alias("playlist_name"),
        F.max(F.struct(F.col("page_no"), F.col("next").isNotNull().alias("open"))).alias("_last"))
    complete = ((F.col("_min_page") == 0)
                & (F.col("landing_pages") == F.col("_rows"))
                & (F.col("_max_page") == F.col("_rows") - 1)
                & (F.col("_null_next") == 1)
                & ~F.col("_last.open"))
    return facts.select(*LANDING_KEY, "landing_pages", "landing_items", "playlist_name",
                        complete.alias("complete"))


def resolve_pages(pages: DataFrame, watched: DataFrame | None = None, keep: str | None = "items") -> DataFrame:
    """One row per landed page (latest copy), tagged with facts about its landing.

    Adds ``playlist_name`` (page 0's name, null without a page 0),
    ``landing_pages`` (distinct page numbers), ``landing_items`` and
    ``complete``.
    """
    pages_once = latest_copies(pages, watched, keep)
    return pages_once.join(landing_facts(pages_once), LANDING_KEY)


def landing_status(pages: DataFrame) -> DataFrame:
    """One row per (playlist_id, run_ts) landing: distinct pages, items, completeness."""
    return landing_facts(latest_copies(pages, keep=None)).select(
        *LANDING_KEY, F.col("landing_pages").alias("pages"), F.col("landing_items").alias("items"), "complete")


def complete_pages(pages: DataFrame, watched: DataFrame | None = None, keep: str | None = "items") -> DataFrame:
    """Latest copies of the pages of complete landings (of watched playlists)."""
    return resolve_pages(pages, watched, keep).where(F.col("complete"))


def _landing_columns(pages: DataFrame) -> list[str]:
    """Landing-level columns present on ``pages`` (resolved pages have them, latest copies not)."""
    return [c for c in ("playlist_name", "complete") if c in pages.columns]


def page_items(resolved: DataFrame) -> DataFrame:
    """One row per item of each page, with its 0-based position; null tracks kept.

    Works on resolved pages and on bare latest copies (``latest_copies``),
    which lack the landing-level columns.
    """
    extra = _landing_columns(resolved)
    return (resolved
            .select("run_ts", "playlist_id", *extra, "page_name", "page_no",
                    F.posexplode("items").alias("item_pos", "item"))
            .select("run_ts", "playlist_id", *extra, "page_name", "page_no", "item_pos",
                    F.col("item.added_at").alias("added_at"),
                    F.col("item.track").alias("track")))


def credits(resolved: DataFrame, name_from: str = "landing") -> DataFrame:
    """One row per artist credit of each available track, every credit kept.

    ``playlist_name`` is page 0's name of the landing (``name_from='landing'``,
    resolved pages only) or the name on the page itself (``name_from='page'``). Items with a null
    track and tracks with an empty artist list give no rows.
    """
    items = page_items(resolved).where(F.col("track").isNotNull())
    name = F.col("playlist_name") if name_from == "landing" else F.col("page_name")
    flags = [c for c in _landing_columns(resolved) if c == "complete"]
    return (items
            .select("run_ts", "playlist_id", name.alias("playlist_name"), "page_no", *flags,
                    "item_pos", "added_at", "track",
                    F.posexplode("track.artists").alias("credit_pos", "artist"))
            .select("run_ts", "playlist_id", "playlist_name", "page_no", *flags,
                    "item_pos", "credit_pos",
                    F.col("track.id").alias("track_id"),
                    F.col("track.name").alias("track_name"),
                    parse_zulu_instant("added_at").alias("track_added_at"),
                    F.col("track.popularity").alias("track_popularity"),
                    F.col("track.album.name").alias("album_name"),
                    F.col("artist.id").alias("artist_id"),
                    F.col("artist.name").alias("artist_name")))


def artist_credits(pages_once: DataFrame) -> DataFrame:
    """Every artist credit of each available track, with the artist only.

    For pages resolved with ``keep='artists'``; reports that need no track
    fields use it instead of ``credits``. Null tracks give no rows.
    """
    extra = _landing_columns(pages_once)
    return (pages_once
            .select(*LANDING_KEY, *extra, F.explode("artists").alias("_credited"))
            .select(*LANDING_KEY, *extra, F.explode("_credited").alias("_artist"))
            .select(*LANDING_KEY, *extra, F.col("_artist.id").alias("artist_id"),
                    F.col("_artist.name").alias("artist_name")))


def credits_last_artist(resolved: DataFrame) -> DataFrame:
    """Credit rows in which every row of a track carries the track's last listed artist.

    Extracts flattened this way repeat one artist per track; this rebuilds them
    for reconciliation. ``credits`` is the flattening to use otherwise.
    """
    items = page_items(resolved).where(F.col("track").isNotNull())
    last = F.element_at(F.col("track.artists"), -1)
    return (items
            .select("run_ts", "playlist_id", F.col("page_name").alias("playlist_name"), "page_no",
                    "item_pos", "track", F.posexplode("track.artists").alias("credit_pos", "artist"))
            .select("run_ts", "playlist_id", "playlist_name", "page_no", "item_pos", "credit_pos",
                    F.col("track.id").alias("track_id"),
                    F.col("track.album.name").alias("album_name"),
                    last.getField("id").alias("artist_id"),
                    last.getField("name").alias("artist_name")))


def completion_times(copies: DataFrame) -> DataFrame:
    """When each landing was first complete: one row per (playlist_id, run_ts).

    ``copies`` has a row for every landed copy of a page: ``page_no``, ``landed_at``, ``next`` and ``page_items``
    (see ``keyed_pages``). At an instant the latest copy by then counts; of copies landed at once, any.
    ``completed_at``, ``pages`` and ``items`` are null for a landing that was never complete.

    A copy changes a landing by what it adds to the copy before it, so running sums of these changes
    describe the landing at every instant, and no instant is compared with all copies.
    """
    state = F.struct(F.col("next").isNull().cast("int").alias("last"), F.col("page_items").alias("items"))
    once = copies.groupBy(*LANDING_KEY, "page_no", "landed_at").agg(F.max(state).alias("now"))
    before = F.lag("now").over(Window.partitionBy(*LANDING_KEY, "page_no").orderBy("landed_at"))
    ends = F.col("now.last") - F.coalesce(F.col("before.last"), F.lit(0))
    steps = once.withColumn("before", before).groupBy(*LANDING_KEY, "landed_at").agg(
        F.sum(F.col("before").isNull().cast("int")).alias("pages"), F.min("page_no").alias("lowest"), F.max("page_no").alias("highest"),
        F.sum(ends).alias("ends"), F.sum(ends * F.col("page_no")).alias("end"),
        F.sum(F.col("now.items") - F.coalesce(F.col("before.items"), F.lit(0))).alias("items"))
    so_far = Window.partitionBy(*LANDING_KEY).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in ("pages", "ends", "end", "items")}
    steps = steps.withColumns(totals | {"lowest": F.min("lowest").over(so_far), "highest": F.max("highest").over(so_far)})
    complete = (F.col("lowest") == 0) & (F.col("pages") == F.col("highest") + 1) & (F.col("ends") == 1) & (F.col("end") == F.col("highest"))
    first = F.min(F.when(complete, F.struct(F.col("landed_at").alias("completed_at"), "pages", "items")))
    return steps.groupBy(*LANDING_KEY).agg(first.alias("first")).select(*LANDING_KEY, "first.*")
