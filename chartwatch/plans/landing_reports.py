"""Jobs over landed pages and artist look-ups: flattening, reach, quality and overlap reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.operators import approx as approx_ops
from chartwatch.operators import fetches as fetch_ops
from chartwatch.operators import history as hist_ops
from chartwatch.operators import landing as landing_ops
from chartwatch.operators import overlap as overlap_ops
from chartwatch.operators import quality as quality_ops
from chartwatch.operators import reach as reach_ops
from chartwatch.operators import snapshots as snap_ops
from chartwatch.functions import instant, watch_line_to_id
from chartwatch.sources import store
from chartwatch.plans.common import (
    COMPLETE_CREDITS_SQL, CREDITS_SQL, ITEMS_SQL, LANDINGS_SQL, PAGES_SQL, READINGS_SQL, WATCHED_SQL,
    latest_landed_run, table, watched, with_ctes,
)


def _pages(spark, base_dir):
    return table(spark, base_dir, "landed_pages")


def _watched_complete(spark, base_dir, keep="items"):
    return landing_ops.complete_pages(_pages(spark, base_dir), watched(spark, base_dir), keep)


def _watched_copies(spark, base_dir, keep="items"):
    """Latest copies of watched playlists' pages, for reports that need no landing facts."""
    return landing_ops.latest_copies(_pages(spark, base_dir), watched(spark, base_dir), keep)


def _complete_credits(spark, base_dir):
    return landing_ops.artist_credits(_watched_complete(spark, base_dir, "artists"))


def landed_page_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of every latest page copy of watched playlists, null tracks included."""
    items = landing_ops.page_items(_watched_copies(spark, base_dir))
    artists = F.col("track.artists")
    return items.select(
        "run_ts", "playlist_id", F.col("page_name").alias("playlist_name"), "page_no", "item_pos",
        "added_at", F.col("track.id").alias("track_id"), F.col("track.name").alias("track_name"),
        F.col("track.popularity").alias("track_popularity"), F.col("track.album.name").alias("album_name"),
        F.when(artists.isNotNull(), F.size(artists)).alias("artist_count"))


def landing_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed (playlist, run): distinct pages, items and whether the list is complete."""
    return landing_ops.landing_status(_pages(spark, base_dir))


def flatten_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per artist credit of each available track of watched playlists."""
    c = landing_ops.credits(_watched_copies(spark, base_dir), name_from="page")
    return c.select("run_ts", "playlist_id", "playlist_name", "page_no", "item_pos", "credit_pos",
                    "track_id", "track_name", "track_added_at", "track_popularity", "album_name",
                    "artist_id", "artist_name")


def flatten_credits_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit rows in which every row of a track carries the track's last listed artist,
    to reconcile with extracts that were flattened that way."""
    return landing_ops.credits_last_artist(_watched_copies(spark, base_dir))


def enrich_credit_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credit with the same run's current popularity of its artist."""
    c = landing_ops.credits(_watched_copies(spark, base_dir), name_from="page")
    return fetch_ops.enrich_credits(c, table(spark, base_dir, "artist_fetches")).select(
        "run_ts", "playlist_id", "page_no", "item_pos", "credit_pos", "artist_id", "artist_name",
        "artist_popularity")


def popularity_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: one reading per credited artist spelling over all landed watched pages."""
    c = landing_ops.artist_credits(_watched_copies(spark, base_dir, "artists"))
    return snap_ops.popularity_snapshot(c, table(spark, base_dir, "artist_fetches"))


def latest_fetch_per_artist(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch_ops.latest_fetch_per_artist(table(spark, base_dir, "artist_fetches"))


def popularity_movers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artists whose looked-up popularity moved since their previous run, ranked within each run."""
    return fetch_ops.popularity_movers(table(spark, base_dir, "artist_fetches")).select(
        "run_ts", "artist_id", "prev_run_ts", "popularity", "change", "rank")


def playlist_membership_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members before and after every stored batch and complete landing, to chart a playlist's composition."""
    complete = _watched_complete(spark, base_dir, "artists")
    landed = landing_ops.artist_credits(complete).select("playlist_id", "run_ts", "artist_id")
    empty = complete.select("playlist_id", "run_ts", F.lit(None).cast("string").alias("artist_id"))
    return hist_ops.membership_timeline(table(spark, base_dir, "membership_history"), landed.unionByName(empty))


def artist_playlist_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.artist_playlist_reach(_complete_credits(spark, base_dir))


def new_artist_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.new_artist_alerts(_complete_credits(spark, base_dir),
                                       table(spark, base_dir, "membership_history"),
                                       table(spark, base_dir, "artist_fetches"))


def artist_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.artist_first_seen(table(spark, base_dir, "membership_history"),
                                       _complete_credits(spark, base_dir))


def followers_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.followers_growth(table(spark, base_dir, "artist_fetches"))


def genre_reach_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.genre_reach_daily(_complete_credits(spark, base_dir), table(spark, base_dir, "artist_fetches"))


def playlist_popularity_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.playlist_popularity_index(_complete_credits(spark, base_dir),
                                               table(spark, base_dir, "artist_fetches"))


def popularity_reach_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = _watched_complete(spark, base_dir, "artists")
    return reach_ops.popularity_reach_correlation(complete, landing_ops.artist_credits(complete),
                                                  table(spark, base_dir, "artist_fetches"))


def track_popularity_series(spark: SparkSession, base_dir: str) -> DataFrame:
    items = landing_ops.page_items(landing_ops.latest_copies(_pages(spark, base_dir)))
    return reach_ops.track_popularity_series(items)


def playlist_size_series(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = _watched_complete(spark, base_dir)
    return reach_ops.playlist_size_series(complete, landing_ops.page_items(complete))


def emptied_playlists(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = _watched_complete(spark, base_dir, None)
    facts = complete.select("playlist_id", "run_ts", F.col("landing_items").alias("items")).distinct()
    return reach_ops.emptied_playlists(facts)


def playlist_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.playlist_renames(landing_ops.latest_copies(_pages(spark, base_dir), keep=None))


def track_additions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reach_ops.track_additions_daily(landing_ops.page_items(_watched_copies(spark, base_dir)))


def artist_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist pairs sharing two or more complete watched playlists at the latest landed run."""
    pages = _pages(spark, base_dir)
    latest = latest_landed_run(pages)
    resolved = landing_ops.complete_pages(pages.where(F.col("run_ts") == instant(latest)), watched(spark, base_dir), "artists")
    members = reach_ops.member_sets(landing_ops.artist_credits(resolved)).select("playlist_id", "artist_id")
    return overlap_ops.artist_cooccurrence(store.materialize(members), 2)


def playlist_artist_jaccard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watched playlist pairs whose artist sets at the latest run have Jaccard >= 0.3."""
    pages = _pages(spark, base_dir)
    latest = latest_landed_run(pages)
    resolved = landing_ops.complete_pages(pages.where(F.col("run_ts") == instant(latest)), watched(spark, base_dir), "artists")
    members = reach_ops.member_sets(landing_ops.artist_credits(resolved)).select("playlist_id", "artist_id")
    return overlap_ops.playlist_jaccard(store.materialize(members), 3, 10)


def approx_distinct_artists_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_distinct_artists_daily(table(spark, base_dir, "artist_fetches"))


def distinct_artists_any_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct artists of the watched playlists over every period of runs, from one stored summary per run."""
    pages = _pages(spark, base_dir)
    resolved = landing_ops.complete_pages(pages, watched(spark, base_dir), "artists")
    path = store.new_table_dir(spark, "artist-summaries")
    approx_ops.run_sketches(landing_ops.artist_credits(resolved), pages.select("run_ts").distinct()).write.parquet(path)
    return approx_ops.distinct_by_period(spark.read.parquet(path))


def approx_popularity_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_popularity_quantiles(table(spark, base_dir, "artist_fetches"))


def approx_top_credited_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    credit_rows = landing_ops.artist_credits(landing_ops.latest_copies(_pages(spark, base_dir), keep="artists"))
    return approx_ops.top_credited_artists(credit_rows, 0.01)


def artist_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Artist ids with two or more exact spellings across landings and both stored tables."""
    credit_names = (_pages(spark, base_dir).select(F.explode("items").alias("it"))
                    .where(F.col("it.track").isNotNull())
                    .select(F.explode("it.track.artists").alias("a"))
                    .select(F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name")))
    return quality_ops.artist_name_variants(credit_names, table(spark, base_dir, "membership_history"),
                                            table(spark, base_dir, "popularity_history"))


def page_landing_issues(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.page_landing_issues(_pages(spark, base_dir))


def credit_quality_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.credit_quality_daily(_watched_copies(spark, base_dir))


def unmatched_credit_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    credit_rows = landing_ops.artist_credits(landing_ops.latest_copies(_pages(spark, base_dir), keep="artists"))
    return quality_ops.unmatched_credit_fetches(credit_rows, table(spark, base_dir, "artist_fetches"))


def watchlist_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = (table(spark, base_dir, "watch_lines").select(watch_line_to_id("line").alias("playlist_id"))
             .where(F.col("playlist_id").isNotNull()))
    landings = landing_ops.landing_status(_pages(spark, base_dir)).join(
        watched(spark, base_dir), "playlist_id", "left_semi")
    return quality_ops.watchlist_coverage(lines, landings, table(spark, base_dir, "membership_history"))


def fetch_reading_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.fetch_reading_conflicts(table(spark, base_dir, "artist_fetches"))


def unwatched_landings(spark: SparkSession, base_dir: str) -> DataFrame:
    copies = landing_ops.latest_copies(_pages(spark, base_dir), keep=None)
    return quality_ops.unwatched_landings(copies, watched(spark, base_dir))


_BASE = (WATCHED_SQL, PAGES_SQL, LANDINGS_SQL, ITEMS_SQL, CREDITS_SQL, COMPLETE_CREDITS_SQL, READINGS_SQL)


def _sql(body: str, *extra: str) -> str:
    return with_ctes(*_BASE, *extra) + "\n" + body


_WATCHED_ITEMS = "(SELECT * FROM items WHERE playlist_id IN (SELECT playlist_id FROM watched))"
_WATCHED_CREDITS = "(SELECT * FROM credits WHERE playlist_id IN (SELECT playlist_id FROM watched))"
_MEMBERS = "(SELECT DISTINCT run_ts, playlist_id, artist_id FROM complete_credits WHERE artist_id IS NOT NULL)"
_Z = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z') THEN CAST({0} AS TIMESTAMPTZ) END"

LANDED_PAGE_ITEMS_SQL = _sql(f"""
SELECT run_ts, playlist_id, page_name AS playlist_name, page_no, CAST(item_pos AS INTEGER) AS item_pos,
       item.added_at, item.track.id, item.track.name, item.track.popularity, item.track.album.name,
       CAST(len(item.track.artists) AS INTEGER)
FROM {_WATCHED_ITEMS}""")

LANDING_COMPLETENESS_SQL = _sql("SELECT playlist_id, run_ts, pages, items, complete FROM landings")

FLATTEN_CREDITS_SQL = _sql(f"""
SELECT run_ts, playlist_id, page_name, page_no, CAST(item_pos AS INTEGER), CAST(credit_pos AS INTEGER),
       track_id, track_name, {_Z.format('added_at')}, track_popularity, album_name, artist.id, artist.name
FROM {_WATCHED_CREDITS}""")

FLATTEN_CREDITS_LAST_SQL = _sql(f"""
SELECT run_ts, playlist_id, page_name, page_no, CAST(item_pos AS INTEGER), CAST(credit_pos AS INTEGER), track_id,
       album_name, item.track.artists[-1].id, item.track.artists[-1].name
FROM (SELECT c.*, i.item FROM {_WATCHED_CREDITS} c JOIN items i USING (run_ts, playlist_id, page_no, item_pos))""")

ENRICH_CREDIT_POPULARITY_SQL = _sql(f"""
SELECT c.run_ts, c.playlist_id, c.page_no, CAST(c.item_pos AS INTEGER), CAST(c.credit_pos AS INTEGER),
       c.artist.id, c.artist.name, r.popularity
FROM {_WATCHED_CREDITS} c LEFT JOIN readings r ON r.run_ts = c.run_ts AND r.id = c.artist.id""")

POPULARITY_SNAPSHOT_SQL = _sql(f"""
SELECT s.artist_id, s.artist_name, r.popularity, s.run_ts AS date
FROM (SELECT DISTINCT run_ts, artist.id AS artist_id, artist.name AS artist_name FROM {_WATCHED_CREDITS}
      WHERE artist.id IS NOT NULL) s
LEFT JOIN readings r ON r.run_ts = s.run_ts AND r.id = s.artist_id""")

LATEST_FETCH_PER_ARTIST_SQL = """
SELECT run_ts, id, name, popularity, followers_total, genres, fetches, distinct_readings FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, id ORDER BY fetched_at DESC, popularity DESC NULLS LAST,
                               followers_total DESC, name ASC) AS k,
         count(*) OVER (PARTITION BY run_ts, id) AS fetches,
         count(DISTINCT popularity) OVER (PARTITION BY run_ts, id) AS distinct_readings
  FROM artist_fetches)
WHERE k = 1"""

ARTIST_PLAYLIST_REACH_SQL = _sql("""
SELECT run_ts, artist_id, count(DISTINCT playlist_id) AS playlists, count(*) AS credits
FROM complete_credits WHERE artist_id IS NOT NULL GROUP BY 1, 2""")

NEW_ARTIST_ALERTS_SQL = _sql(f"""
SELECT f.artist_id, f.run_ts, count(DISTINCT m.playlist_id) AS playlists, any_value(r.popularity) AS popularity
FROM (SELECT artist_id, min(run_ts) AS run_ts FROM {_MEMBERS}
      WHERE artist_id NOT IN (SELECT artist_id FROM membership_history WHERE artist_id IS NOT NULL)
      GROUP BY 1) f
JOIN {_MEMBERS} m ON m.artist_id = f.artist_id AND m.run_ts = f.run_ts
LEFT JOIN readings r ON r.run_ts = f.run_ts AND r.id = f.artist_id
GROUP BY f.artist_id, f.run_ts""")

ARTIST_FIRST_SEEN_SQL = _sql("""
SELECT artist_id, min(seen) AS first_seen, max(seen) AS last_seen, count(DISTINCT playlist_id) AS playlists
FROM (SELECT artist_id, date AS seen, playlist_id FROM membership_history
      WHERE artist_id IS NOT NULL AND status IS DISTINCT FROM 'out'
      UNION ALL
      SELECT artist_id, run_ts, playlist_id FROM complete_credits WHERE artist_id IS NOT NULL)
GROUP BY artist_id""")

FOLLOWERS_GROWTH_SQL = """
WITH c AS (SELECT run_ts, id, arg_max(followers_total, (fetched_at, followers_total)) AS followers
           FROM artist_fetches GROUP BY 1, 2)
SELECT id, min(run_ts) AS first_run, max(run_ts) AS last_run,
       arg_min(followers, run_ts) AS first_followers, arg_max(followers, run_ts) AS last_followers,
       arg_max(followers, run_ts) - arg_min(followers, run_ts) AS growth,
       CASE WHEN arg_min(followers, run_ts) <> 0
            THEN (arg_max(followers, run_ts) - arg_min(followers, run_ts))::DOUBLE / arg_min(followers, run_ts) END
FROM c GROUP BY id HAVING count(*) >= 2"""

GENRE_REACH_DAILY_SQL = _sql(f"""
SELECT m.run_ts, g.genre, count(DISTINCT m.artist_id) AS artists
FROM (SELECT DISTINCT run_ts, artist_id FROM {_MEMBERS}) m
JOIN (SELECT run_ts, id, unnest(list_distinct(genres)) AS genre FROM (
        SELECT run_ts, id, genres, row_number() OVER (PARTITION BY run_ts, id
               ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn FROM artist_fetches) WHERE rn = 1) g
  ON g.run_ts = m.run_ts AND g.id = m.artist_id
GROUP BY 1, 2""")

PLAYLIST_POPULARITY_INDEX_SQL = _sql(f"""
SELECT m.playlist_id, m.run_ts, count(*) AS artists, count(r.popularity) AS rated,
       avg(r.popularity) AS mean_popularity, max(r.popularity) AS max_popularity
FROM {_MEMBERS} m LEFT JOIN readings r ON r.run_ts = m.run_ts AND r.id = m.artist_id
GROUP BY 1, 2""")

ARTIST_COOCCURRENCE_SQL = _sql("""
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS shared
FROM latest_members a JOIN latest_members b ON a.playlist_id = b.playlist_id AND a.artist_id < b.artist_id
GROUP BY 1, 2 HAVING count(*) >= 2""", """
latest_members AS (SELECT DISTINCT playlist_id, artist_id FROM complete_credits
                   WHERE artist_id IS NOT NULL AND run_ts = (SELECT max(run_ts) FROM landed_pages))""")

PLAYLIST_ARTIST_JACCARD_SQL = _sql("""
SELECT playlist_a, playlist_b, shared, shared::DOUBLE / (na + nb - shared) AS jaccard FROM (
  SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared,
         any_value(sa.n) AS na, any_value(sb.n) AS nb
  FROM latest_members a JOIN latest_members b ON a.artist_id = b.artist_id AND a.playlist_id < b.playlist_id
  JOIN sizes sa ON sa.playlist_id = a.playlist_id JOIN sizes sb ON sb.playlist_id = b.playlist_id
  GROUP BY 1, 2)
WHERE shared * 10 >= (na + nb - shared) * 3""", """
latest_members AS (SELECT DISTINCT playlist_id, artist_id FROM complete_credits
                   WHERE artist_id IS NOT NULL AND run_ts = (SELECT max(run_ts) FROM landed_pages))""", """
sizes AS (SELECT playlist_id, count(*) AS n FROM latest_members GROUP BY 1)""")

PLAYLIST_SIZE_SERIES_SQL = _sql(f"""
SELECT l.playlist_id, l.run_ts,
       coalesce(i.items, 0) AS items, coalesce(i.null_tracks, 0) AS null_tracks, coalesce(i.tracks, 0) AS tracks,
       coalesce(a.artists, 0) AS artists
FROM (SELECT * FROM landings WHERE complete AND playlist_id IN (SELECT playlist_id FROM watched)) l
LEFT JOIN (SELECT playlist_id, run_ts, count(*) AS items, count(*) FILTER (WHERE item.track IS NULL) AS null_tracks,
                  count(DISTINCT item.track.id) AS tracks FROM items GROUP BY 1, 2) i USING (playlist_id, run_ts)
LEFT JOIN (SELECT playlist_id, run_ts, count(DISTINCT artist.id) AS artists FROM credits GROUP BY 1, 2) a
  USING (playlist_id, run_ts)""")

EMPTIED_PLAYLISTS_SQL = _sql("""
SELECT playlist_id, run_ts, prev_run_ts, prev_items FROM (
  SELECT playlist_id, run_ts, items,
         lag(run_ts) OVER (PARTITION BY playlist_id ORDER BY run_ts) AS prev_run_ts,
         lag(items) OVER (PARTITION BY playlist_id ORDER BY run_ts) AS prev_items
  FROM landings WHERE complete AND playlist_id IN (SELECT playlist_id FROM watched))
WHERE items = 0 AND prev_items > 0""")

PLAYLIST_RENAMES_SQL = _sql("""
SELECT playlist_id, run_ts, old_name, new_name FROM (
  SELECT playlist_id, run_ts, new_name,
         lag(new_name) OVER (PARTITION BY playlist_id ORDER BY run_ts) AS old_name,
         row_number() OVER (PARTITION BY playlist_id ORDER BY run_ts) AS k
  FROM (SELECT playlist_id, run_ts, max(page_name) AS new_name FROM pages WHERE page_no = 0 GROUP BY 1, 2))
WHERE k > 1 AND old_name IS DISTINCT FROM new_name""")

TRACK_ADDITIONS_DAILY_SQL = _sql(f"""
SELECT playlist_id, CAST(CAST(item.added_at AS TIMESTAMPTZ) AS DATE) AS added_day,
       count(DISTINCT (item.track.id, item.added_at)) AS tracks
FROM {_WATCHED_ITEMS}
WHERE item.track IS NOT NULL
  AND regexp_full_match(item.added_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
GROUP BY 1, 2""")

POPULARITY_REACH_CORRELATION_SQL = _sql(f"""
SELECT r.run_ts, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.vx > 0 AND s.vy > 0 THEN s.c END AS corr
FROM (SELECT DISTINCT run_ts FROM landings WHERE complete AND playlist_id IN (SELECT playlist_id FROM watched)) r
LEFT JOIN (
  SELECT m.run_ts, count(*) AS n, corr(rd.popularity, m.reach) AS c,
         var_pop(rd.popularity) AS vx, var_pop(m.reach) AS vy
  FROM (SELECT run_ts, artist_id, count(*) AS reach FROM {_MEMBERS} GROUP BY 1, 2) m
  JOIN readings rd ON rd.run_ts = m.run_ts AND rd.id = m.artist_id
  WHERE rd.popularity IS NOT NULL GROUP BY 1) s USING (run_ts)""")

TRACK_POPULARITY_SERIES_SQL = _sql("""
SELECT item.track.id AS track_id, run_ts, max(item.track.popularity) AS popularity,
       count(DISTINCT playlist_id) AS playlists
FROM items WHERE item.track IS NOT NULL AND item.track.id IS NOT NULL GROUP BY 1, 2""")

ARTIST_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT DISTINCT artist_id, artist_name FROM (
    SELECT a.id AS artist_id, a.name AS artist_name FROM (
      SELECT unnest(it.track.artists) AS a FROM (SELECT unnest(items) AS it FROM landed_pages)
      WHERE it.track IS NOT NULL)
    UNION ALL SELECT artist_id, artist_name FROM membership_history
    UNION ALL SELECT artist_id, artist_name FROM popularity_history)
  WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT artist_id, list_sort(list(artist_name)) AS names, count(*) AS n_names
FROM n GROUP BY 1 HAVING count(*) >= 2"""

PAGE_LANDING_ISSUES_SQL = """
SELECT * FROM (
  SELECT split_part(playlist.uri, ':', 3) AS playlist_id, run_ts,
         count(*) - count(DISTINCT page_no) AS extra_copies,
         max(page_no) + 1 - count(DISTINCT page_no) AS missing_pages,
         bool_and("next" IS NOT NULL) FILTER (WHERE page_no = mx) AS open_end
  FROM (SELECT *, max(page_no) OVER (PARTITION BY split_part(playlist.uri, ':', 3), run_ts) AS mx FROM landed_pages)
  GROUP BY 1, 2)
WHERE extra_copies > 0 OR missing_pages > 0 OR open_end"""

CREDIT_QUALITY_DAILY_SQL = _sql(f"""
SELECT run_ts, coalesce(items, 0) AS items, coalesce(null_tracks, 0) AS null_tracks, coalesce(no_artists, 0) AS no_artists,
       coalesce(null_artist_ids, 0) AS null_artist_ids, coalesce(null_added_at, 0) AS null_added_at
FROM (SELECT DISTINCT run_ts FROM pages WHERE playlist_id IN (SELECT playlist_id FROM watched))
LEFT JOIN (
SELECT run_ts, count(*) AS items,
       count(*) FILTER (WHERE item.track IS NULL) AS null_tracks,
       count(*) FILTER (WHERE item.track IS NOT NULL AND coalesce(len(item.track.artists), 0) = 0) AS no_artists,
       coalesce(sum(CASE WHEN item.track IS NOT NULL
                         THEN len(list_filter(item.track.artists, lambda x: x.id IS NULL)) END), 0) AS null_artist_ids,
       count(*) FILTER (WHERE item.added_at IS NULL) AS null_added_at
FROM {_WATCHED_ITEMS} GROUP BY run_ts) USING (run_ts)""")

UNMATCHED_CREDIT_FETCHES_SQL = _sql("""
SELECT run_ts, artist.id AS artist_id, count(*) AS credits FROM credits c
WHERE artist.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM artist_fetches f WHERE f.run_ts = c.run_ts AND f.id = c.artist.id)
GROUP BY 1, 2""")

WATCHLIST_COVERAGE_SQL = _sql("""
SELECT w.playlist_id, w.lines, coalesce(l.landed_runs, 0) AS landed_runs, coalesce(l.complete_runs, 0) AS complete_runs,
       l.last_landed, h.last_stored
FROM (SELECT CASE WHEN t LIKE '%:%' THEN split_part(t, ':', 3) ELSE t END AS playlist_id, count(*) AS lines
      FROM (SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS t FROM watch_lines) WHERE t <> ''
      GROUP BY 1) w
LEFT JOIN (SELECT playlist_id, count(*) AS landed_runs, count(*) FILTER (WHERE complete) AS complete_runs,
                  max(run_ts) AS last_landed FROM landings GROUP BY 1) l USING (playlist_id)
LEFT JOIN (SELECT playlist_id, max(date) AS last_stored FROM membership_history GROUP BY 1) h USING (playlist_id)""")

FETCH_READING_CONFLICTS_SQL = """
SELECT run_ts, id, min(popularity) AS min_popularity, max(popularity) AS max_popularity, count(*) AS fetches,
       count(*) FILTER (WHERE popularity IS NULL) AS null_readings
FROM artist_fetches GROUP BY 1, 2 HAVING count(DISTINCT popularity) >= 2"""

UNWATCHED_LANDINGS_SQL = _sql("""
SELECT playlist_id, count(DISTINCT run_ts) AS runs,
       arg_max_null(CASE WHEN page_no = 0 THEN page_name END, (run_ts, page_no = 0)) AS last_name
FROM pages WHERE playlist_id NOT IN (SELECT playlist_id FROM watched) GROUP BY 1""")

POPULARITY_MOVERS_DAILY_SQL = _sql("""
SELECT run_ts, id AS artist_id, prev_run_ts, popularity, change,
       CAST(rank() OVER (PARTITION BY run_ts ORDER BY abs(change) DESC) AS INTEGER) AS rank
FROM (SELECT *, lag(run_ts) OVER w AS prev_run_ts, popularity - lag(popularity) OVER w AS change
      FROM readings WHERE id IS NOT NULL AND popularity IS NOT NULL
      WINDOW w AS (PARTITION BY id ORDER BY run_ts))
WHERE change <> 0""")

PLAYLIST_MEMBERSHIP_TIMELINE_SQL = _sql("""
SELECT playlist_id, run_ts, lag(members) OVER (PARTITION BY playlist_id ORDER BY run_ts) AS members_before,
       members AS members_after
FROM (SELECT playlist_id, run_ts,
             coalesce(list_sort(list(DISTINCT artist_id) FILTER (WHERE artist_id IS NOT NULL)), []) AS members
      FROM (SELECT playlist_id, date AS run_ts, CASE WHEN status IS DISTINCT FROM 'out' THEN artist_id END AS artist_id
            FROM membership_history WHERE date IS NOT NULL
            UNION ALL SELECT playlist_id, run_ts, artist_id FROM complete_credits
            UNION ALL SELECT playlist_id, run_ts, NULL FROM landings
            WHERE complete AND playlist_id IN (SELECT playlist_id FROM watched))
      GROUP BY playlist_id, run_ts)""")
