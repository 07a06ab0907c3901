"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch import schemas


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Select the declared columns in order; fail if one is missing or has another type.

    Nullability is not compared: Parquet writers mark most columns nullable.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in actual:
            raise ValueError(f"{what}: column {field.name!r} is missing")
        got = actual[field.name]
        if got.simpleString() != field.dataType.simpleString():
            raise TypeError(f"{what}: column {field.name!r} is {got.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` into its declared schema."""
    schema = schema or schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(base_dir, name)), schema, name)


def read_history(spark: SparkSession, base_dir: str, table: str = "membership_history") -> DataFrame:
    """Scan a stored history table (membership or popularity) into its declared schema."""
    return read_table(spark, base_dir, table)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def stream_files(spark: SparkSession, path: str, schema, files_at_once: int = 1000) -> DataFrame:
    """A stream of the Parquet files of a folder, or of one file."""
    # a pattern that only the path itself matches, because a stream takes a single file by pattern only
    folder, _, name = path.rstrip("/").rpartition("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{folder}/{{{name}}}")
