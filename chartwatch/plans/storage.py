"""Storage jobs: row ids, text exports, export validation and keyed corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.operators import fetches as fetch_ops
from chartwatch.operators import landing as landing_ops
from chartwatch.operators import popularity as pop_ops
from chartwatch.operators import quality as quality_ops
from chartwatch.plans.common import (
    CREDITS_SQL, ITEMS_SQL, PAGES_SQL, READINGS_SQL, WATCHED_SQL, table, watched, with_ctes,
)
from chartwatch.plans.daily import seed_stores
from chartwatch.sources import csv as csv_io
from chartwatch.sources import store
from chartwatch.sources.lookup import LookupTable

# Order in which exported rows take their ids.
EXPORT_ID_ORDER = ["playlist_id", "artist_id", "date", "status", "artist_name", "playlist_name", "idx"]


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number exported rows consecutively above the greatest stored membership id."""
    start = store.max_id(table(spark, base_dir, "membership_history"))
    rows = store.assign_row_ids(table(spark, base_dir, "export_rows"), EXPORT_ID_ORDER, start, "row_id")
    return rows.select("row_id", "idx", "artist_id", "artist_name", "playlist_id", "playlist_name", "date", "status")


def read_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported membership rows typed by column name; the index is dropped, bad dates null."""
    return quality_ops.type_export_rows(table(spark, base_dir, "export_rows"))


def export_load_validate(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed export rows whose date is readable; the others go to a quarantine folder as they were."""
    good, bad = quality_ops.split_readable(table(spark, base_dir, "export_rows"))
    target = quarantine_dir or store.new_table_dir(spark, "export-quarantine")
    bad.write.mode("errorifexists").parquet(target)
    quarantined = spark.read.parquet(target).count()
    store.log(spark, f"export_load_validate: {quarantined} rows with unreadable dates quarantined at {target}")
    return good


def restore_export(spark: SparkSession, export: DataFrame, store_path: str, quarantine_dir: str) -> None:
    """Append exported membership rows that the stored table lacks, each once, with ids above the stored ones.

    Nulls equal nulls, and dates compare as instants, so restoring an export
    again adds nothing. Rows with unreadable dates go to ``quarantine_dir`` as they were.
    """
    good, bad = quality_ops.split_readable(export)
    bad.write.mode("errorifexists").parquet(quarantine_dir)
    stored = store.read_store(spark, store_path, schemas.MEMBERSHIP)
    columns = [c for c in schemas.MEMBERSHIP_COLUMNS if c != "id"]
    rows = good.select(*columns).distinct()
    fresh = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in columns], "left_anti")
    numbered = store.assign_row_ids(fresh, EXPORT_ID_ORDER[:-1], store.max_id(stored), "id")
    store.add_rows(numbered.select(*schemas.MEMBERSHIP_COLUMNS), store_path)


def exported_history_restore(spark: SparkSession, base_dir: str) -> DataFrame:
    """The membership table after history that only an export kept is restored to it."""
    path = seed_stores(spark, base_dir, popularity=False)["membership"]
    restore_export(spark, table(spark, base_dir, "export_rows"), path, store.new_table_dir(spark, "export-quarantine"))
    return store.read_store(spark, path, schemas.MEMBERSHIP)


def _looked_up(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    history = table(spark, base_dir, "membership_history")
    lookup = LookupTable(spark, store.new_table_dir(spark, f"by-{key}"), key, schemas.MEMBERSHIP)
    lookup.add(history)
    first = history.where(F.col(key).isNotNull()).agg(F.min_by(key, "id")).first()[0]
    return lookup.find(first)


def playlist_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay the stored history out by playlist and find one playlist's rows there, without a scan of the others.

    The playlist is that of the row with the smallest id.
    """
    return _looked_up(spark, base_dir, "playlist_id")


def artist_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lay the stored history out by artist and find one artist's rows in all playlists there.

    The artist is that of the row with the smallest id that has one.
    """
    return _looked_up(spark, base_dir, "artist_id")


def count_malformed_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.count_malformed_dates(table(spark, base_dir, "export_rows"), "date")


def csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the membership table as delimited text and read it back with its types."""
    target = out_dir or store.new_table_dir(spark, "membership-csv")
    csv_io.write_csv_table(table(spark, base_dir, "membership_history"), target)
    return csv_io.read_csv_table(spark, target, schemas.MEMBERSHIP)


def popularity_fixes_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace stored popularity rows by id with their corrections, insert new ids, write the table.

    Fails before writing anything if the corrections repeat an id.
    """
    fixes = table(spark, base_dir, "popularity_fixes")
    if pop_ops.repeated_keys(fixes, ["id"]).limit(1).count():
        raise ValueError("popularity fixes repeat an id")
    result = pop_ops.upsert_by_key(table(spark, base_dir, "popularity_history"), fixes, ["id"])
    target = out_dir or store.new_table_dir(spark, "popularity-upserted")
    result.write.mode("errorifexists").parquet(target)
    return store.read_plain(spark, target, schemas.POPULARITY)


def flat_extract(pages: DataFrame, watched_df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Wide credit rows of every latest page copy of watched playlists, with artist popularity."""
    credit_rows = landing_ops.credits(landing_ops.latest_copies(pages, watched_df), name_from="page")
    return fetch_ops.enrich_credits(credit_rows, fetches).select(*[f.name for f in schemas.FLAT_WIDE.fields])


def flat_extract_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the wide flat extract as delimited text files and return the rows read back."""
    rows = flat_extract(table(spark, base_dir, "landed_pages"), watched(spark, base_dir),
                        table(spark, base_dir, "artist_fetches"))
    target = out_dir or store.new_table_dir(spark, "flat-extract")
    csv_io.write_csv_table(rows, target)
    return csv_io.read_csv_table(spark, target, schemas.FLAT_WIDE)


_READABLE = ("regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
             "(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')")

# Export rows typed by name, unreadable dates null.
READ_CSV_EXPORT_SQL = f"""
SELECT artist_id, artist_name, playlist_id, playlist_name,
       CASE WHEN {_READABLE} THEN TRY_CAST(date AS TIMESTAMPTZ) END AS date, status
FROM export_rows"""

EXPORT_LOAD_VALIDATE_SQL = f"""
SELECT * FROM ({READ_CSV_EXPORT_SQL}) WHERE date IS NOT NULL"""

# The stored rows and each readable exported row they lack, numbered after them.
EXPORTED_HISTORY_RESTORE_SQL = f"""
WITH fresh AS (
  SELECT playlist_id, playlist_name, artist_id, artist_name, date, status FROM ({EXPORT_LOAD_VALIDATE_SQL})
  EXCEPT SELECT playlist_id, playlist_name, artist_id, artist_name, date, status FROM membership_history)
SELECT id, playlist_id, playlist_name, artist_id, artist_name, date, status FROM membership_history
UNION ALL
SELECT (SELECT max(id) FROM membership_history) + row_number() OVER (
         ORDER BY playlist_id NULLS FIRST, artist_id NULLS FIRST, date, status NULLS FIRST,
                  artist_name NULLS FIRST, playlist_name NULLS FIRST),
       playlist_id, playlist_name, artist_id, artist_name, date, status FROM fresh"""

PLAYLIST_LOOKUP_SQL = """
SELECT * FROM membership_history
WHERE playlist_id = (SELECT playlist_id FROM membership_history ORDER BY id LIMIT 1)"""

ARTIST_LOOKUP_SQL = """
SELECT * FROM membership_history
WHERE artist_id = (SELECT artist_id FROM membership_history WHERE artist_id IS NOT NULL ORDER BY id LIMIT 1)"""

COUNT_MALFORMED_DATES_SQL = """
SELECT count(DISTINCT date) AS malformed FROM export_rows
WHERE date IS NOT NULL
  AND NOT regexp_matches(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\+[0-9]{2}:[0-9]{2}$')"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM membership_history"

POPULARITY_FIXES_UPSERT_SQL = """
SELECT * FROM popularity_history WHERE id NOT IN (SELECT id FROM popularity_fixes)
UNION ALL SELECT * FROM popularity_fixes"""

# Ids follow the stored maximum in the order of EXPORT_ID_ORDER, nulls first.
ASSIGN_ROW_IDS_SQL = """
SELECT (SELECT max(id) FROM membership_history) + row_number() OVER (
         ORDER BY playlist_id NULLS FIRST, artist_id NULLS FIRST, date NULLS FIRST, status NULLS FIRST,
                  artist_name NULLS FIRST, playlist_name NULLS FIRST, idx NULLS FIRST) AS row_id,
       idx, artist_id, artist_name, playlist_id, playlist_name, date, status
FROM export_rows"""

# Wide credit rows of watched playlists' latest page copies, with the run's current popularity.
FLAT_EXTRACT_EXPORT_SQL = with_ctes(WATCHED_SQL, PAGES_SQL, ITEMS_SQL, CREDITS_SQL, READINGS_SQL) + """
SELECT c.run_ts, c.playlist_id, c.page_name AS playlist_name, c.track_id, c.track_name,
       CASE WHEN regexp_full_match(c.added_at,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z')
            THEN CAST(c.added_at AS TIMESTAMPTZ) END AS track_added_at,
       c.track_popularity, c.album_name, c.artist.id AS artist_id, c.artist.name AS artist_name,
       r.popularity AS artist_popularity
FROM credits c LEFT JOIN readings r ON r.run_ts = c.run_ts AND r.id = c.artist.id
WHERE c.playlist_id IN (SELECT playlist_id FROM watched)"""
