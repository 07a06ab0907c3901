"""Shared loading steps of the jobs, and the SQL building blocks that restate them for DuckDB.

Each job takes the folder holding the tables (``<name>.parquet``) and returns
a DataFrame. The SQL constants restate, for DuckDB over the same tables, what
the jobs compute; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.sources.tables import read_table
from chartwatch.sources.watchlist import watched_ids


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def watched(spark: SparkSession, base_dir: str) -> DataFrame:
    return watched_ids(table(spark, base_dir, "watch_lines"))


def earliest_landed_run(pages: DataFrame) -> int | None:
    """The earliest run of the landed pages in epoch microseconds (one scalar to the driver)."""
    return pages.agg(F.unix_micros(F.min("run_ts"))).first()[0]


def latest_landed_run(pages: DataFrame) -> int | None:
    return pages.agg(F.unix_micros(F.max("run_ts"))).first()[0]


def earliest_manifest_run(manifest: DataFrame) -> int | None:
    return manifest.agg(F.unix_micros(F.min("run_ts"))).first()[0]


# Watched playlist ids: lines trimmed of spaces and tabs, blanks dropped, URIs cut to their third field.
WATCHED_SQL = """
watched AS (
  SELECT DISTINCT CASE WHEN t LIKE '%:%' THEN split_part(t, ':', 3) ELSE t END AS playlist_id
  FROM (SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM watch_lines)
  WHERE t <> ''
)"""

# Latest copy of every landed page.
PAGES_SQL = """
pages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT run_ts, landed_at, playlist.uri AS uri, split_part(playlist.uri, ':', 3) AS playlist_id,
           playlist.name AS page_name, page_no, "next", items,
           row_number() OVER (PARTITION BY run_ts, playlist.uri, page_no ORDER BY landed_at DESC) AS rn
    FROM landed_pages)
  WHERE rn = 1
)"""

# One row per landing with its completeness and page 0's name.
LANDINGS_SQL = """
landings AS (
  SELECT playlist_id, run_ts,
         count(DISTINCT page_no) AS pages,
         sum(len(items)) AS items,
         (min(page_no) = 0 AND max(page_no) = count(*) - 1 AND count(DISTINCT page_no) = count(*)
          AND count(*) FILTER (WHERE "next" IS NULL) = 1
          AND max(page_no) FILTER (WHERE "next" IS NULL) = max(page_no)) AS complete,
         max(page_name) FILTER (WHERE page_no = 0) AS playlist_name
  FROM pages GROUP BY playlist_id, run_ts
)"""

# Items of every page with their positions.
ITEMS_SQL = """
items AS (
  SELECT run_ts, playlist_id, page_name, page_no,
         unnest(generate_series(0, len(items) - 1)) AS item_pos, unnest(items) AS item
  FROM pages
)"""

# Every artist credit of an available track.
CREDITS_SQL = """
credits AS (
  SELECT run_ts, playlist_id, page_name, page_no, item_pos,
         item.added_at AS added_at, item.track.id AS track_id, item.track.name AS track_name,
         item.track.popularity AS track_popularity, item.track.album.name AS album_name,
         unnest(generate_series(0, len(item.track.artists) - 1)) AS credit_pos,
         unnest(item.track.artists) AS artist
  FROM items WHERE item.track IS NOT NULL
)"""

# Credits of complete landings of watched playlists, with the landing's name.
COMPLETE_CREDITS_SQL = """
complete_credits AS (
  SELECT c.run_ts, c.playlist_id, l.playlist_name, c.artist.id AS artist_id, c.artist.name AS artist_name
  FROM credits c JOIN landings l USING (playlist_id, run_ts)
  WHERE l.complete AND c.playlist_id IN (SELECT playlist_id FROM watched)
)"""

# The current reading of every (run, artist): latest look-up, then greatest popularity.
READINGS_SQL = """
readings AS (
  SELECT run_ts, id, popularity FROM (
    SELECT run_ts, id, popularity,
           row_number() OVER (PARTITION BY run_ts, id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn
    FROM artist_fetches)
  WHERE rn = 1
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
