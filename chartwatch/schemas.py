"""Declared schemas for every input and stored table.

Declaring them at every boundary keeps column types fixed and lets empty
inputs keep their columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


ARTIST_REF = T.StructType([_f("id", S), _f("name", S)])
TRACK = T.StructType([
    _f("id", S), _f("name", S), _f("popularity", L),
    _f("album", T.StructType([_f("name", S)])),
    _f("artists", T.ArrayType(ARTIST_REF)),
])
ITEM = T.StructType([_f("added_at", S), _f("track", TRACK)])
PLAYLIST_DOC = T.StructType([_f("uri", S), _f("name", S)])

# One landed page of a playlist's track list.
LANDED_PAGES = T.StructType([
    _f("run_ts", TS), _f("landed_at", TS), _f("playlist", PLAYLIST_DOC),
    _f("page_no", I), _f("next", S), _f("items", T.ArrayType(ITEM)),
])

# One artist look-up made while flattening.
ARTIST_FETCHES = T.StructType([
    _f("run_ts", TS), _f("fetched_at", TS), _f("id", S), _f("name", S),
    _f("popularity", L), _f("followers_total", L), _f("genres", T.ArrayType(S)),
])

WATCH_LINES = T.StructType([_f("line_no", L), _f("line", S)])

LANDING_MANIFEST = T.StructType([_f("run_ts", TS), _f("path", S), _f("written_at", TS)])

# Stored arrivals and departures.
MEMBERSHIP = T.StructType([
    _f("id", L), _f("playlist_id", S), _f("playlist_name", S), _f("artist_id", S),
    _f("artist_name", S), _f("date", TS), _f("status", S),
])

# Stored popularity readings.
POPULARITY = T.StructType([
    _f("id", L), _f("artist_id", S), _f("artist_name", S), _f("date", TS), _f("popularity", L),
])

# Artist credits of landed tracks, each with the artist's popularity.
CREDIT_POPULARITY = T.StructType([
    _f("run_ts", TS), _f("playlist_id", S), _f("page_no", I), _f("item_pos", I), _f("credit_pos", I),
    _f("artist_id", S), _f("artist_name", S), _f("artist_popularity", L),
])

# A membership export loaded from text files: everything but idx is text.
EXPORT_ROWS = T.StructType([
    _f("idx", L), _f("artist_id", S), _f("artist_name", S), _f("playlist_id", S),
    _f("playlist_name", S), _f("date", S), _f("status", S),
])

# A membership snapshot or diff before it gets ids.
SNAPSHOT = T.StructType([
    _f("artist_id", S), _f("artist_name", S), _f("playlist_id", S), _f("playlist_name", S),
    _f("date", TS), _f("status", S),
])

POPULARITY_SNAPSHOT = T.StructType([
    _f("artist_id", S), _f("artist_name", S), _f("popularity", L), _f("date", TS),
])

# Wide flat extract: one row per artist credit of an available track.
FLAT_WIDE = T.StructType([
    _f("run_ts", TS), _f("playlist_id", S), _f("playlist_name", S), _f("track_id", S),
    _f("track_name", S), _f("track_added_at", TS), _f("track_popularity", L),
    _f("album_name", S), _f("artist_id", S), _f("artist_name", S), _f("artist_popularity", L),
])

TABLES = {
    "landed_pages": LANDED_PAGES,
    "artist_fetches": ARTIST_FETCHES,
    "watch_lines": WATCH_LINES,
    "landing_manifest": LANDING_MANIFEST,
    "membership_history": MEMBERSHIP,
    "popularity_history": POPULARITY,
    "popularity_fixes": POPULARITY,
    "export_rows": EXPORT_ROWS,
}

MEMBERSHIP_COLUMNS = [f.name for f in MEMBERSHIP.fields]
POPULARITY_COLUMNS = [f.name for f in POPULARITY.fields]
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
