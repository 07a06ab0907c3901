"""Column expressions shared by the operators (all built-in Spark functions)."""

from chartwatch.functions.columns import (
    INSTANT_PATTERN,
    STAMP_SUFFIX_PATTERN,
    ZULU_PATTERN,
    instant,
    non_out,
    playlist_id_from_uri,
    parse_instant,
    parse_zulu_instant,
    run_micros,
    strip_blank,
    utc_date,
    watch_line_to_id,
)

__all__ = [
    "INSTANT_PATTERN", "STAMP_SUFFIX_PATTERN", "ZULU_PATTERN", "instant", "non_out",
    "playlist_id_from_uri", "parse_instant", "parse_zulu_instant", "run_micros", "strip_blank",
    "utc_date", "watch_line_to_id",
]
