"""Landed playlist pages and artist look-ups.

Landings are JSON Lines files, one document per page, wrapping the playlist
document, the page number and the track page (``next`` and ``items``). They are
read with a declared nested schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch import schemas
from chartwatch.sources import store
from chartwatch.sources.tables import conform


def read_landed_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages from JSON Lines with the declared nested schema.

    A malformed document fails the read instead of becoming a page of nulls,
    which would otherwise look like a landing with a missing page.
    """
    return spark.read.schema(schemas.LANDED_PAGES).option("mode", "FAILFAST").json(path)


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages stored as Parquet, checking them against the nested schema."""
    return conform(spark.read.parquet(path), schemas.LANDED_PAGES, "landed_pages")


def read_artist_fetches_json(spark: SparkSession, path: str) -> DataFrame:
    """Read artist look-ups from JSON Lines with the declared schema; a malformed document fails the read."""
    return spark.read.schema(schemas.ARTIST_FETCHES).option("mode", "FAILFAST").json(path)


def read_manifest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landing manifests from JSON Lines; a malformed document fails the read."""
    return spark.read.schema(schemas.LANDING_MANIFEST).option("mode", "FAILFAST").json(path)


def readable_documents(spark: SparkSession, path: str, schema: T.StructType, damaged_path: str) -> DataFrame:
    """Read JSON Lines, setting damaged documents aside.

    A document that is cut short, is no JSON or does not fit the schema goes to the new folder
    ``damaged_path`` with its file and the text it has left, and their number to the log. Nothing that can still be read in
    one is used: half a page would pass for a page with few items.
    """
    marked = T.StructType([*schema.fields, T.StructField("_damaged", T.StringType())])
    parsed = F.from_json("value", marked, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"})
    documents = spark.read.text(path).where(F.trim("value") != "").select("value", F.input_file_name().alias("file"), parsed.alias("document"))
    damaged = F.col("document._damaged").isNotNull() | F.col("document").isNull()
    documents.where(damaged).select("file", F.col("value").alias("text")).write.parquet(damaged_path)
    count = spark.read.parquet(damaged_path).count()
    store.log(spark, f"{count} damaged documents of {path} set aside at {damaged_path}")
    return documents.where(~damaged).select(*(F.col("document")[name].alias(name) for name in schema.fieldNames()))
