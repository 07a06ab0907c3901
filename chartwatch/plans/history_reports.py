"""History report jobs over the stored membership table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.operators import history as hist_ops
from chartwatch.operators import reports as report_ops
from chartwatch.plans.common import table
from chartwatch.sources import store

UTC = dt.timezone.utc

# The report window of the change chart: from this day up to, not including, the end day.
REPORT_START = dt.datetime(2026, 2, 15, tzinfo=UTC)
REPORT_END = dt.datetime(2026, 2, 22, tzinfo=UTC)
# The instant of the as-of state report.
STATE_AS_OF = dt.datetime(2026, 2, 20, tzinfo=UTC)


def snap_bounds(history: DataFrame, start: dt.datetime, end: dt.datetime):
    """The first stored date on or after ``start`` and the last one before ``end``, in epoch microseconds."""
    d = F.col("date")
    row = history.agg(F.unix_micros(F.min(F.when(d >= F.lit(start), d))), F.unix_micros(F.max(F.when(d < F.lit(end), d)))).first()
    return row[0], row[1]


def read_history_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The membership table in its declared schema; a missing or retyped column fails."""
    return table(spark, base_dir, "membership_history")


def playlist_history(spark: SparkSession, base_dir: str, playlist_id: str | None = None) -> DataFrame:
    """All rows of one playlist; by default the playlist of the row with the smallest id."""
    h = table(spark, base_dir, "membership_history")
    if playlist_id is None:
        playlist_id = h.agg(F.min_by("playlist_id", "id")).first()[0]
    return hist_ops.playlist_history(h, playlist_id)


def playlist_batch_at(spark: SparkSession, base_dir: str) -> DataFrame:
    """One playlist's rows at one exact instant: those of the row with the smallest id."""
    h = table(spark, base_dir, "membership_history")
    first = h.agg(F.min_by(F.struct("playlist_id", F.unix_micros("date").alias("date")), "id").alias("row")).select("row.*").first()
    return hist_ops.playlist_history(h, first["playlist_id"], at=first["date"])


def _changes(spark, base_dir, inclusive):
    h = table(spark, base_dir, "membership_history")
    a, b = snap_bounds(h, REPORT_START, REPORT_END)
    if a is None or b is None:
        return h.limit(0)
    return hist_ops.changes_between(h, a, b, inclusive)


def changes_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return _changes(spark, base_dir, True)


def changes_between_exclusive(spark: SparkSession, base_dir: str) -> DataFrame:
    return _changes(spark, base_dir, False)


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.status_counts(_changes(spark, base_dir, True))


def state_as_of(spark: SparkSession, base_dir: str, ts: dt.datetime = STATE_AS_OF) -> DataFrame:
    return hist_ops.state_as_of(table(spark, base_dir, "membership_history"), ts)


def membership_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.membership_spells(table(spark, base_dir, "membership_history"))


def artist_playlist_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each artist has been placed in each playlist over the stored batches."""
    return hist_ops.artist_playlist_tenure(table(spark, base_dir, "membership_history"))


def playlists_ahead_of_others(spark: SparkSession, base_dir: str) -> DataFrame:
    """Playlists that repeatedly take up artists before another playlist does."""
    return hist_ops.ahead_of_others(hist_ops.uptakes(table(spark, base_dir, "membership_history")))


def reentry_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.reentry_events(table(spark, base_dir, "membership_history"))


def history_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist_ops.history_integrity_check(table(spark, base_dir, "membership_history"))


def playlist_churn_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.playlist_churn_daily(table(spark, base_dir, "membership_history"))


def top_churn_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.top_churn_playlists(table(spark, base_dir, "membership_history"), 10)


def status_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.status_counts_by_day(table(spark, base_dir, "membership_history"))


def artist_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return report_ops.artist_status_counts(table(spark, base_dir, "membership_history"))


def history_rerun_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history without the extra batches of repeated runs and read it back.

    The number of removed rows is logged on the Spark driver.
    """
    h = table(spark, base_dir, "membership_history")
    kept = hist_ops.history_rerun_cleanup(h)
    target = out_dir or store.new_table_dir(spark, "membership-cleaned")
    kept.write.mode("errorifexists").parquet(target)
    result = store.read_plain(spark, target, schemas.MEMBERSHIP)
    removed = h.count() - result.count()
    store.log(spark, f"history_rerun_cleanup: removed {removed} rows of repeated runs")
    return result


PLAYLIST_HISTORY_SQL = """
SELECT * FROM membership_history
WHERE playlist_id = (SELECT playlist_id FROM membership_history ORDER BY id LIMIT 1)"""

PLAYLIST_BATCH_AT_SQL = """
SELECT * FROM membership_history
WHERE (playlist_id, date) = (SELECT (playlist_id, date) FROM membership_history ORDER BY id LIMIT 1)"""

_BOUNDS = """
WITH bounds AS (
  SELECT min(date) FILTER (WHERE date >= TIMESTAMPTZ '2026-02-15 00:00:00+00') AS a,
         max(date) FILTER (WHERE date < TIMESTAMPTZ '2026-02-22 00:00:00+00') AS b
  FROM membership_history)"""

# Rows not 'stay' (null dropped) with both snapped bounds included.
CHANGES_BETWEEN_SQL = _BOUNDS + """
SELECT h.* FROM membership_history h, bounds
WHERE h.date >= bounds.a AND h.date <= bounds.b AND h.status <> 'stay'"""

CHANGES_BETWEEN_EXCLUSIVE_SQL = _BOUNDS + """
SELECT h.* FROM membership_history h, bounds
WHERE h.date > bounds.a AND h.date < bounds.b AND h.status <> 'stay'"""

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({CHANGES_BETWEEN_SQL}) GROUP BY status"

STATE_AS_OF_SQL = """
WITH h AS (SELECT * FROM membership_history WHERE date < TIMESTAMPTZ '2026-02-20 00:00:00+00')
SELECT * EXCLUDE (m) FROM (
  SELECT *, max(date) OVER (PARTITION BY playlist_id, artist_id) AS m FROM h) WHERE date = m"""

READ_HISTORY_TYPED_SQL = "SELECT * FROM membership_history"

_BATCHES = """
b AS (SELECT playlist_id, date, row_number() OVER (PARTITION BY playlist_id ORDER BY date) AS b
      FROM (SELECT DISTINCT playlist_id, date FROM membership_history))"""

MEMBERSHIP_SPELLS_SQL = "WITH" + _BATCHES + """,
present AS (SELECT DISTINCT h.playlist_id, h.artist_id, b.b, b.date FROM membership_history h
            JOIN b USING (playlist_id, date) WHERE h.status IS DISTINCT FROM 'out'),
isl AS (SELECT *, b - row_number() OVER (PARTITION BY playlist_id, artist_id ORDER BY b) AS island FROM present)
SELECT playlist_id, artist_id, min(date) AS spell_start, max(date) AS spell_end, count(*) AS batches
FROM isl GROUP BY playlist_id, artist_id, island"""

# Stays per pair: consecutive batches with a row not 'out', summarised per pair.
ARTIST_PLAYLIST_TENURE_SQL = f"""
SELECT playlist_id, artist_id, count(*) AS stays, sum(batches) AS batches, max(batches) AS longest_stay,
       min(spell_start) AS first_present, max(spell_end) AS last_present
FROM ({MEMBERSHIP_SPELLS_SQL}) GROUP BY playlist_id, artist_id"""

REENTRY_EVENTS_SQL = """
WITH pd AS (
  SELECT playlist_id, artist_id, date,
         bool_or(status IN ('in', 'stay')) AS back,
         bool_and(status IS NOT DISTINCT FROM 'out') AS only_out
  FROM membership_history GROUP BY 1, 2, 3),
l AS (SELECT *, lag(only_out) OVER (PARTITION BY playlist_id, artist_id ORDER BY date) AS prev FROM pd)
SELECT playlist_id, artist_id, count(*) AS returns, max(date) AS last_return
FROM l WHERE coalesce(back, false) AND coalesce(prev, false) GROUP BY 1, 2"""

HISTORY_INTEGRITY_CHECK_SQL = "WITH" + _BATCHES + """,
r AS (SELECT h.*, b.b FROM membership_history h JOIN b USING (playlist_id, date)),
pp AS (SELECT playlist_id, artist_id, b, count(*) AS n,
              bool_or(status IS DISTINCT FROM 'out') AS present FROM r GROUP BY 1, 2, 3),
x AS (SELECT r.id, r.status, r.artist_id, coalesce(pp.n, 0) AS prev_rows, coalesce(pp.present, false) AS prev_present
      FROM r LEFT JOIN pp ON pp.playlist_id = r.playlist_id AND pp.artist_id IS NOT DISTINCT FROM r.artist_id
      AND pp.b = r.b - 1)
SELECT id, 'null_status' AS issue FROM x WHERE status IS NULL
UNION ALL SELECT id, 'null_artist_id' FROM x WHERE artist_id IS NULL
UNION ALL SELECT id, 'stay_without_prior' FROM x WHERE status = 'stay' AND prev_rows = 0
UNION ALL SELECT id, 'in_with_prior' FROM x WHERE status = 'in' AND prev_present
UNION ALL SELECT id, 'out_without_prior' FROM x WHERE status = 'out' AND NOT prev_present"""

PLAYLIST_CHURN_DAILY_SQL = """
SELECT playlist_id, date,
       count(*) FILTER (WHERE status = 'in') AS n_in, count(*) FILTER (WHERE status = 'out') AS n_out,
       count(*) FILTER (WHERE status = 'stay') AS n_stay, count(*) FILTER (WHERE status IS NULL) AS n_unknown,
       CASE WHEN count(*) FILTER (WHERE status IN ('in', 'stay')) > 0
            THEN (count(*) FILTER (WHERE status IN ('in', 'out')))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('in', 'stay')) END AS churn
FROM membership_history GROUP BY playlist_id, date"""

TOP_CHURN_PLAYLISTS_SQL = """
WITH c AS (SELECT playlist_id, count(*) FILTER (WHERE status IN ('in', 'out')) AS changes,
                  arg_max(playlist_name, id) AS playlist_name
           FROM membership_history GROUP BY playlist_id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, playlist_id) AS INTEGER) AS rank,
       playlist_id, playlist_name, changes
FROM c ORDER BY changes DESC, playlist_id LIMIT 10"""

STATUS_COUNTS_BY_DAY_SQL = """
SELECT CAST(date AS DATE) AS day, status, count(*) AS n FROM membership_history GROUP BY 1, 2"""

ARTIST_STATUS_COUNTS_SQL = """
SELECT artist_id, count(*) FILTER (WHERE status = 'in') AS n_in, count(*) FILTER (WHERE status = 'out') AS n_out,
       count(*) FILTER (WHERE status = 'stay') AS n_stay, count(*) FILTER (WHERE status IS NULL) AS n_unknown,
       count(DISTINCT playlist_id) AS playlists
FROM membership_history GROUP BY artist_id"""

HISTORY_RERUN_CLEANUP_SQL = """
SELECT * EXCLUDE (f) FROM (
  SELECT *, min(date) OVER (PARTITION BY playlist_id, CAST(date AS DATE)) AS f FROM membership_history)
WHERE date = f"""


# Uptakes after a playlist's first batch, compared pair by pair for every artist.
PLAYLISTS_AHEAD_OF_OTHERS_SQL = """
WITH u AS (
  SELECT playlist_id, artist_id, min(date) AS date FROM membership_history
  WHERE artist_id IS NOT NULL AND coalesce(status, '') <> 'out' GROUP BY ALL),
b AS (SELECT playlist_id, min(date) AS began FROM membership_history GROUP BY ALL),
t AS (SELECT * FROM u JOIN b USING (playlist_id) WHERE date > began)
SELECT x.playlist_id AS leader, y.playlist_id AS follower, count(*) AS artists
FROM t x JOIN t y ON x.artist_id = y.artist_id AND x.date < y.date GROUP BY ALL HAVING count(*) >= 2"""
