"""Membership jobs: the snapshot diff of the earliest landed run, and latest-state lookups.

``R`` below is the earliest landed run. Only watched playlists whose landing is
complete at R are compared; the old side is each one's latest stored batch
strictly before R.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.functions import instant
from chartwatch.operators import diff as diff_ops
from chartwatch.operators import history as hist_ops
from chartwatch.operators import landing as landing_ops
from chartwatch.operators import snapshots as snap_ops
from chartwatch.plans.common import (
    COMPLETE_CREDITS_SQL, CREDITS_SQL, ITEMS_SQL, LANDINGS_SQL, PAGES_SQL, WATCHED_SQL,
    earliest_landed_run, table, watched, with_ctes,
)


def run_diff(pages: DataFrame, history: DataFrame, watched_df: DataFrame, run_ts,
             reentry: str = "stay") -> DataFrame:
    """The diff of one run: complete watched snapshots against their latest stored batches."""
    resolved = landing_ops.complete_pages(pages.where(F.col("run_ts") == instant(run_ts)), watched_df, "artists")
    new = snap_ops.membership_snapshot(landing_ops.artist_credits(resolved))
    compared = resolved.select("playlist_id").distinct()
    old = hist_ops.latest_batch(history, compared, before=run_ts)
    return diff_ops.diff_membership(old, new, run_ts, reentry)


def _diff_of_first_run(spark: SparkSession, base_dir: str, reentry: str = "stay") -> DataFrame:
    pages = table(spark, base_dir, "landed_pages")
    run_ts = earliest_landed_run(pages)
    return run_diff(pages, table(spark, base_dir, "membership_history"),
                    watched(spark, base_dir), run_ts, reentry)


def diff_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """In, out and stay rows of the earliest landed run against the latest stored batches."""
    return _diff_of_first_run(spark, base_dir)


def diff_membership_reentry_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same comparison where a return after a stored departure counts as 'in'."""
    return _diff_of_first_run(spark, base_dir, reentry="in")


def artists_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return diff_ops.artists_in(_diff_of_first_run(spark, base_dir))


def artists_out(spark: SparkSession, base_dir: str) -> DataFrame:
    return diff_ops.artists_out(_diff_of_first_run(spark, base_dir))


def artists_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    return diff_ops.artists_stay(_diff_of_first_run(spark, base_dir))


def membership_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct playlist-artist rows of every complete watched landing, for every run."""
    resolved = landing_ops.complete_pages(table(spark, base_dir, "landed_pages"), watched(spark, base_dir), "artists")
    return snap_ops.membership_snapshot(landing_ops.artist_credits(resolved)).select(
        "playlist_id", "playlist_name", "artist_id", "artist_name", "date", "status")


def watchlist_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return watched(spark, base_dir)


def latest_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.latest_batch(table(spark, base_dir, "membership_history"), watched(spark, base_dir))


def last_run_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.last_run_date(table(spark, base_dir, "membership_history"), watched(spark, base_dir))


def current_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.current_members(table(spark, base_dir, "membership_history"), watched(spark, base_dir))


_FIRST_RUN = """
r AS (SELECT min(run_ts) AS r FROM {run_source}),
compared AS (
  SELECT l.playlist_id FROM landings l, r
  WHERE l.run_ts = r.r AND l.complete AND l.playlist_id IN (SELECT playlist_id FROM watched)),
new AS (
  SELECT DISTINCT c.playlist_id, c.playlist_name, c.artist_id, c.artist_name
  FROM complete_credits c, r WHERE c.run_ts = r.r),
hist AS (
  SELECT h.* FROM membership_history h, r
  WHERE h.date < r.r AND h.playlist_id IN (SELECT playlist_id FROM compared)),
old_all AS (
  SELECT h.* FROM hist h JOIN (SELECT playlist_id, max(date) AS date FROM hist GROUP BY 1) m
  USING (playlist_id, date))"""


def diff_sql(old_filter: str = "TRUE", run_source: str = "landed_pages") -> str:
    """The diff of the earliest run of ``run_source`` as DuckDB SQL; ``old_filter`` limits the old rows."""
    return with_ctes(WATCHED_SQL, PAGES_SQL, LANDINGS_SQL, ITEMS_SQL, CREDITS_SQL,
                     COMPLETE_CREDITS_SQL, _FIRST_RUN.format(run_source=run_source), f"""
old AS (SELECT * FROM old_all WHERE {old_filter}),
labelled AS (
  SELECT n.artist_id, n.artist_name, n.playlist_id, n.playlist_name,
         CASE WHEN EXISTS (SELECT 1 FROM old o WHERE o.playlist_id = n.playlist_id
                           AND o.artist_id IS NOT DISTINCT FROM n.artist_id)
              THEN 'stay' ELSE 'in' END AS status
  FROM new n
  UNION ALL
  SELECT DISTINCT o.artist_id, o.artist_name, o.playlist_id, o.playlist_name, 'out'
  FROM old o
  WHERE o.status IS DISTINCT FROM 'out'
    AND NOT EXISTS (SELECT 1 FROM new n WHERE n.playlist_id = o.playlist_id
                    AND n.artist_id IS NOT DISTINCT FROM o.artist_id))
""") + """
SELECT artist_id, artist_name, playlist_id, playlist_name, r.r AS date, status FROM labelled, r"""


# The diff of the earliest landed run (old side: any status).
DIFF_MEMBERSHIP_SQL = diff_sql("TRUE")

# The same with stored departures ignored on the old side.
DIFF_MEMBERSHIP_REENTRY_IN_SQL = diff_sql("status IS DISTINCT FROM 'out'")

ARTISTS_IN_SQL = f"SELECT * FROM ({DIFF_MEMBERSHIP_SQL}) WHERE status = 'in'"
ARTISTS_STAY_SQL = f"SELECT * FROM ({DIFF_MEMBERSHIP_SQL}) WHERE status = 'stay'"
ARTISTS_OUT_SQL = (f"SELECT artist_id, artist_name, playlist_id, playlist_name, status, date "
                   f"FROM ({DIFF_MEMBERSHIP_SQL}) WHERE status = 'out'")

# Every run's distinct playlist-artist rows of complete watched landings.
MEMBERSHIP_SNAPSHOT_SQL = with_ctes(WATCHED_SQL, PAGES_SQL, LANDINGS_SQL, ITEMS_SQL, CREDITS_SQL,
                                    COMPLETE_CREDITS_SQL) + """
SELECT DISTINCT playlist_id, playlist_name, artist_id, artist_name, run_ts AS date, 'stay' AS status
FROM complete_credits"""

WATCHLIST_LOAD_SQL = with_ctes(WATCHED_SQL) + " SELECT playlist_id FROM watched"

# Each watched playlist's rows at its own greatest stored date.
LATEST_BATCH_SQL = with_ctes(WATCHED_SQL) + """
SELECT h.* FROM membership_history h
JOIN (SELECT playlist_id, max(date) AS date FROM membership_history GROUP BY 1) m USING (playlist_id, date)
WHERE h.playlist_id IN (SELECT playlist_id FROM watched)"""

# Greatest stored date of each watched playlist, null without history.
LAST_RUN_DATE_SQL = with_ctes(WATCHED_SQL) + """
SELECT w.playlist_id, m.last_date FROM watched w
LEFT JOIN (SELECT playlist_id, max(date) AS last_date FROM membership_history GROUP BY 1) m USING (playlist_id)"""

# Current members with the first batch of their current run of consecutive batches.
CURRENT_MEMBERS_SQL = with_ctes(WATCHED_SQL) + """,
h AS (SELECT * FROM membership_history WHERE playlist_id IN (SELECT playlist_id FROM watched)),
b AS (SELECT playlist_id, date, row_number() OVER (PARTITION BY playlist_id ORDER BY date) AS b
      FROM (SELECT DISTINCT playlist_id, date FROM h)),
last AS (SELECT playlist_id, max(b) AS last_b, max(date) AS last_date FROM b GROUP BY 1),
present AS (SELECT DISTINCT h.playlist_id, h.artist_id, b.b, b.date FROM h JOIN b USING (playlist_id, date)
            WHERE h.status IS DISTINCT FROM 'out'),
isl AS (SELECT *, b - row_number() OVER (PARTITION BY playlist_id, artist_id ORDER BY b) AS island FROM present),
sp AS (SELECT playlist_id, artist_id, min(date) AS since, max(b) AS end_b FROM isl GROUP BY playlist_id, artist_id, island),
cur AS (SELECT sp.playlist_id, sp.artist_id, sp.since FROM sp JOIN last ON sp.playlist_id = last.playlist_id AND sp.end_b = last.last_b),
members AS (SELECT DISTINCT h.playlist_id, h.playlist_name, h.artist_id, h.artist_name FROM h
            JOIN last ON h.playlist_id = last.playlist_id AND h.date = last.last_date
            WHERE h.status IS DISTINCT FROM 'out')
SELECT m.playlist_id, m.playlist_name, m.artist_id, m.artist_name, c.since FROM members m
LEFT JOIN cur c ON m.playlist_id = c.playlist_id AND m.artist_id IS NOT DISTINCT FROM c.artist_id"""
