"""Popularity jobs over the stored popularity table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.operators import history as hist_ops
from chartwatch.operators import popularity as pop_ops
from chartwatch.operators import reports as report_ops
from chartwatch.operators.fetches import current_readings
from chartwatch.plans.common import READINGS_SQL, table, watched, with_ctes
from chartwatch.plans.daily import backfill_membership, run_list
from chartwatch.plans.history_reports import MEMBERSHIP_SPELLS_SQL
from chartwatch.plans.storage import POPULARITY_FIXES_UPSERT_SQL

UTC = dt.timezone.utc

# The instant of the as-of reports.
AS_OF = dt.datetime(2026, 2, 20, tzinfo=UTC)


def popularity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored series as is: every reading row, nothing merged."""
    return pop_ops.series(table(spark, base_dir, "popularity_history"))


def observation_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.observation_dates(table(spark, base_dir, "popularity_history"))


def popularity_as_of(spark: SparkSession, base_dir: str, ts: dt.datetime = AS_OF) -> DataFrame:
    return pop_ops.as_of(table(spark, base_dir, "popularity_history"), ts)


def popularity_daily_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.daily_change(table(spark, base_dir, "popularity_history"))


def artist_popularity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.trend(table(spark, base_dir, "popularity_history"))


def top_rising_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.top_rising(table(spark, base_dir, "popularity_history"), 20)


def popularity_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.outliers(table(spark, base_dir, "popularity_history"), 10)


def popularity_rank_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.rank_daily(table(spark, base_dir, "popularity_history"))


def arrivals_with_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    return pop_ops.arrivals_with_popularity(table(spark, base_dir, "membership_history"),
                                            table(spark, base_dir, "popularity_history"))


def artist_popularity_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """One popularity value per artist and run: corrected stored readings, then landed look-ups, ready to chart."""
    history, fetches = table(spark, base_dir, "popularity_history"), table(spark, base_dir, "artist_fetches")
    corrected = pop_ops.upsert_by_key(history, table(spark, base_dir, "popularity_fixes"), ["id"])
    landed = current_readings(fetches).select(F.col("id").alias("artist_id"), F.col("run_ts").alias("date"), "popularity")
    runs = history.select(F.col("date").alias("run_ts")).unionByName(fetches.select("run_ts"))
    return pop_ops.timeline(corrected.select(*landed.columns).unionByName(landed), run_list(runs))


def playlist_popularity_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much artists' popularity changed while they were in each playlist."""
    stays = hist_ops.membership_spells(table(spark, base_dir, "membership_history"))
    return pop_ops.lift_by_playlist(stays.where(F.col("artist_id").isNotNull()),
                                    table(spark, base_dir, "popularity_history"))


def playlists_at_popularity_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every corrected popularity reading with the playlists the artist was in then, and since when."""
    readings = pop_ops.upsert_by_key(table(spark, base_dir, "popularity_history"), table(spark, base_dir, "popularity_fixes"), ["id"])
    intervals = hist_ops.presence_intervals(table(spark, base_dir, "membership_history"))
    return hist_ops.playlists_at(readings.select("id", "artist_id", "date", "popularity"), intervals)


def artist_weekly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week of every artist: playlists gained, lost and held, and popularity, over stored and landed runs."""
    history = table(spark, base_dir, "membership_history")
    runs = table(spark, base_dir, "landing_manifest").select("run_ts").distinct()
    landed = backfill_membership(table(spark, base_dir, "landed_pages"), watched(spark, base_dir), history, runs)
    columns = ["playlist_id", "artist_id", "artist_name", "date", "status"]
    rows = history.select(*columns).unionByName(landed.select(*columns))
    return report_ops.artist_weeks(rows, artist_popularity_timeline(spark, base_dir)).select(
        "artist_id", "week", "artist_name", "arrivals", "departures", "playlists", "popularity", "popularity_change")


# The playlists whose latest batch by a reading holds the artist, and the batch after the last one without.
PLAYLISTS_AT_POPULARITY_READING_SQL = f"""
WITH r AS (SELECT id, artist_id, date, popularity FROM ({POPULARITY_FIXES_UPSERT_SQL})),
b AS (SELECT DISTINCT playlist_id, date FROM membership_history),
m AS (SELECT DISTINCT playlist_id, artist_id, date FROM membership_history WHERE coalesce(status, '') <> 'out'),
d AS (SELECT DISTINCT date AS moment FROM r),
s AS (SELECT moment, playlist_id, max(date) AS date FROM d JOIN b ON date <= moment GROUP BY ALL),
h AS (SELECT s.moment, m.playlist_id, m.artist_id, m.date FROM s JOIN m USING (playlist_id, date)),
a AS (SELECT DISTINCT playlist_id, artist_id FROM m),
g AS (SELECT a.playlist_id, a.artist_id, b.date FROM a JOIN b USING (playlist_id) ANTI JOIN m USING (playlist_id, artist_id, date)),
p AS (SELECT h.moment, h.playlist_id, h.artist_id, max(g.date) AS gap
      FROM h LEFT JOIN g ON g.playlist_id = h.playlist_id AND g.artist_id = h.artist_id AND g.date < h.date GROUP BY ALL),
q AS (SELECT p.moment, p.playlist_id, p.artist_id, min(b.date) AS since
      FROM p JOIN b ON b.playlist_id = p.playlist_id AND (p.gap IS NULL OR b.date > p.gap) GROUP BY ALL)
SELECT r.id, r.artist_id, r.date, r.popularity, q.playlist_id, q.since
FROM r LEFT JOIN q ON q.moment = r.date AND q.artist_id = r.artist_id"""

# Every run at or after an artist's reading, with the latest reading by then.
ARTIST_POPULARITY_TIMELINE_SQL = with_ctes(READINGS_SQL) + f""",
rd AS (SELECT artist_id, date, max(popularity) AS popularity FROM (
         SELECT artist_id, date, popularity FROM ({POPULARITY_FIXES_UPSERT_SQL})
         UNION ALL SELECT id, run_ts, popularity FROM readings)
       WHERE popularity IS NOT NULL GROUP BY 1, 2),
runs AS (SELECT date AS run_ts FROM popularity_history UNION SELECT run_ts FROM artist_fetches)
SELECT artist_id, run_ts, arg_max(popularity, date) AS popularity, max(date) AS reading_date
FROM rd JOIN runs ON date <= run_ts GROUP BY artist_id, run_ts"""

# Stays with the latest readings at their first and last batch.
PLAYLIST_POPULARITY_LIFT_SQL = f"""
WITH s AS (SELECT * FROM ({MEMBERSHIP_SPELLS_SQL}) WHERE artist_id IS NOT NULL),
r AS (SELECT artist_id, date, max(popularity) AS popularity FROM popularity_history
      WHERE popularity IS NOT NULL GROUP BY 1, 2),
l AS (SELECT s.playlist_id, s.artist_id, s.spell_start,
             arg_max(r.popularity, r.date) FILTER (WHERE r.date <= s.spell_end)
             - arg_max(r.popularity, r.date) FILTER (WHERE r.date <= s.spell_start) AS lift
      FROM s LEFT JOIN r USING (artist_id) GROUP BY 1, 2, 3)
SELECT playlist_id, count(*) AS stays, count(lift) AS rated, avg(lift) AS mean_lift FROM l GROUP BY playlist_id"""

_READINGS = """
WITH rd AS (SELECT artist_id, date, max(popularity) AS popularity FROM popularity_history
            GROUP BY 1, 2 HAVING max(popularity) IS NOT NULL)"""

POPULARITY_SERIES_SQL = "SELECT id, artist_id, artist_name, date, popularity FROM popularity_history"

OBSERVATION_DATES_SQL = "SELECT DISTINCT artist_id, date FROM popularity_history"

# Latest date at or before the as-of instant, greatest non-null popularity and smallest name there.
POPULARITY_AS_OF_SQL = """
WITH h AS (SELECT * FROM popularity_history WHERE date <= TIMESTAMPTZ '2026-02-20 00:00:00+00'),
m AS (SELECT artist_id, max(date) AS date FROM h GROUP BY 1)
SELECT artist_id, min(artist_name) AS artist_name, date, max(popularity) AS popularity
FROM h JOIN m USING (artist_id, date) GROUP BY artist_id, date"""

POPULARITY_DAILY_CHANGE_SQL = _READINGS + """
SELECT artist_id, date, popularity,
       lag(date) OVER (PARTITION BY artist_id ORDER BY date) AS prev_date,
       popularity - lag(popularity) OVER (PARTITION BY artist_id ORDER BY date) AS change
FROM rd"""

ARTIST_POPULARITY_TREND_SQL = _READINGS + """
SELECT artist_id, min(date) AS first_date, max(date) AS last_date,
       arg_min(popularity, date) AS first_popularity, arg_max(popularity, date) AS last_popularity,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity,
       avg(popularity) AS mean_popularity, count(*) AS dates
FROM rd GROUP BY artist_id"""

TOP_RISING_ARTISTS_SQL = _READINGS + """,
g AS (SELECT artist_id, arg_max(popularity, date) - arg_min(popularity, date) AS gain
      FROM rd GROUP BY artist_id HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, artist_id) AS INTEGER) AS rank, artist_id, gain
FROM g ORDER BY gain DESC, artist_id LIMIT 20"""

POPULARITY_OUTLIERS_SQL = _READINGS + """,
l AS (SELECT *, lag(popularity) OVER (PARTITION BY artist_id ORDER BY date) AS prev_popularity FROM rd)
SELECT artist_id, date, prev_popularity, popularity, popularity - prev_popularity AS jump
FROM l WHERE abs(popularity - prev_popularity) >= 10"""

POPULARITY_RANK_DAILY_SQL = _READINGS + """
SELECT date, artist_id, popularity,
       CAST(dense_rank() OVER (PARTITION BY date ORDER BY popularity DESC) AS INTEGER) AS rank
FROM rd"""

# Each arrival with the greatest stored date at or before it and the best reading there.
ARRIVALS_WITH_POPULARITY_SQL = """
WITH a AS (SELECT * FROM membership_history WHERE status = 'in'),
pd AS (SELECT artist_id, date, max(popularity) AS popularity FROM popularity_history GROUP BY 1, 2),
j AS (SELECT a.id, max(pd.date) AS reading_date FROM a LEFT JOIN pd
      ON pd.artist_id = a.artist_id AND pd.date <= a.date GROUP BY a.id)
SELECT a.id, a.playlist_id, a.artist_id, a.date, j.reading_date, pd.popularity AS popularity_at_arrival
FROM a JOIN j USING (id) LEFT JOIN pd ON pd.artist_id = a.artist_id AND pd.date = j.reading_date"""

