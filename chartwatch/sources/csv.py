"""Delimited text exports: write any stage with a header, read an export back by column name.

Texts survive the round trip unchanged: quotes are doubled, fields with
commas or newlines are quoted, outer spaces are kept, a null is an empty
unquoted field and an empty text is a quoted empty field. Timestamps are
written in UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.functions import parse_instant

# Timestamp text of exports: ISO date and time with microseconds and an offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a frame as delimited text files with a header row and no index column."""
    df.write.options(**_COMMON).mode("errorifexists").csv(path)


# Readers map an unquoted empty field to this marker, and the marker to null, so
# that a quoted empty field stays an empty text.
_NULL_MARK = "\u0000"


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text with a header, every column as text, quoted newlines allowed.

    An empty unquoted field is null; a quoted empty field is an empty text.
    """
    return (spark.read.options(**_COMMON).option("multiLine", "true").option("inferSchema", "false")
            .option("nullValue", _NULL_MARK).option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export into ``schema``, matching columns by header name, not position.

    An unnamed leading index column (a pandas export) is ignored, as is any
    other column the schema does not name. Timestamps are ISO dates and times with
    a `T` or a space between and an offset or `Z`; any other text, or a missing
    column, is an error.
    """
    raw = read_csv_strings(spark, path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"export at {path} has no column {field.name!r}")
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            unreadable = F.raise_error(F.concat(F.lit(f"{field.name} is not a date and time: "), c))
            c = F.when(c.isNotNull(), F.coalesce(parse_instant(c), unreadable.cast("timestamp")))
        elif not isinstance(field.dataType, T.StringType):
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
