"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. ANSI mode is on by default, so lookups use ``get`` (null on a
missing field) and parsing uses ``try_to_timestamp`` (null on bad text).
Patterns end in ``\\z``: a Java ``$`` would also match before a final newline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole stamp: date, 'T' or one space, time, up to six fraction digits, then
# 'Z' or a signed HH:MM offset.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"

# The stamp shape the stored exports use, checked at the end of the text only.
STAMP_SUFFIX_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\+[0-9]{2}:[0-9]{2}\z"

# An ISO instant in UTC written with a 'Z': date 'T' time, optional fraction, 'Z'.
ZULU_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"

# The same without a fraction, the form the track list uses for added dates.
ZULU_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

_PARSE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_micros(run: int | dt.datetime | None) -> int | None:
    """A run time as microseconds since 1970 in UTC, from such a number or from a datetime.

    Jobs hand run times on as these numbers: a local datetime is ambiguous in the hour that
    is repeated when summer time ends.
    """
    if isinstance(run, dt.datetime):
        return (run.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return run


def instant(run: int | dt.datetime | None) -> Column:
    """A run time (see ``run_micros``) as a timestamp; constant, so filters with it reach the scan."""
    return F.timestamp_micros(F.lit(run_micros(run)).cast("bigint"))


def playlist_id_from_uri(uri) -> Column:
    """Third ':'-separated field of a playlist URI (null when it has fewer)."""
    return F.get(F.split(_col(uri), ":", -1), 2)


def strip_blank(text) -> Column:
    """Remove outer spaces and tabs."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")


def watch_line_to_id(line) -> Column:
    """A watchlist line as a playlist id: trimmed, blank lines null, URIs cut to their id."""
    t = strip_blank(line)
    return (F.when(t == "", F.lit(None).cast("string"))
            .when(t.contains(":"), F.get(F.split(t, ":", -1), 2))
            .otherwise(t))


def parse_instant(text) -> Column:
    """The UTC instant a whole-stamp text denotes (see INSTANT_PATTERN), else null."""
    t = _col(text)
    normal = F.concat(F.substring(t, 1, 10), F.lit(" "), t.substr(F.lit(12), F.length(t)))
    return F.when(t.rlike(INSTANT_PATTERN), F.try_to_timestamp(normal, F.lit(_PARSE_FORMAT)))


def parse_zulu_instant(text, with_fraction: bool = True) -> Column:
    """An ISO instant ending in 'Z' as a timestamp, else null."""
    t = _col(text)
    pattern = ZULU_PATTERN if with_fraction else ZULU_SECONDS_PATTERN
    return F.when(t.rlike(pattern), F.try_to_timestamp(F.regexp_replace(t, "T", " "),
                                                        F.lit(_PARSE_FORMAT)))


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def non_out(status) -> Column:
    """True unless the status is exactly 'out'; a null status counts as present."""
    return ~F.coalesce(_col(status) == "out", F.lit(False))
