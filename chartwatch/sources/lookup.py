"""Stored history laid out for look-ups: everything about one playlist, or one artist, without a scan of the table.

The history store keeps runs together, so the rows of one playlist lie in the files of every run. This is a copy
of the table by key. A hash of the key picks a folder, and only that folder is listed and read. In its files, rows
are sorted by key, so column statistics and Bloom filters let the reader skip all parts that don't hold it.

Every addition is a new generation of the runs it holds, and counts once its marks are written. So a failed write
stays invisible, and a run that is added again replaces what it had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.functions import instant, run_micros
from chartwatch.sources import store

MARK = "run BIGINT, gen BIGINT, buckets INT"


class LookupTable:
    """A copy of a history table for look-ups by one column; `schema` needs the columns `key` and ``date``.

    The first addition fixes the number of folders. Choose it so that one of them holds some gigabytes
    once the table is large: 64 for small tables, thousands for terabytes.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, buckets: int = 64) -> None:
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path.rstrip("/"), key, schema, buckets

    def _bucket(self, value: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(value.cast(self.schema[self.key].dataType)), F.lit(buckets)).cast("int")

    def _marks(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MARK).parquet(f"{self.path}/marks")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _stored_buckets(self, marks: DataFrame | None) -> int | None:
        return None if marks is None else marks.agg(F.max("buckets")).first()[0]

    def _rows(self) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("gen", T.LongType()), T.StructField("bucket", T.IntegerType())])
        return self.spark.read.schema(stored).parquet(f"{self.path}/rows")

    def add(self, rows: DataFrame, runs: list | None = None) -> None:
        """Add whole runs; a run is all rows of one ``date``.

        A run that is there already is replaced. ``runs`` names runs that may have no rows, so that these are emptied.
        A key with very many rows is spread over several files.
        """
        buckets, gen = self._stored_buckets(self._marks()) or self.buckets, store.write_generation()
        placed = rows.select(*self.schema.fieldNames(), F.lit(gen).alias("gen"), self._bucket(F.col(self.key), buckets).alias("bucket"))
        (placed.hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", self.key, "date")
         .write.mode("append").partitionBy("bucket")
         .option(f"parquet.bloom.filter.enabled#{self.key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
         .parquet(f"{self.path}/rows"))
        written = self._rows().where(F.col("gen") == gen).select(F.unix_micros("date").alias("run"))
        named = self.spark.createDataFrame([(run_micros(r),) for r in runs or []], "run BIGINT")
        marks = written.unionByName(named).distinct().select("run", F.lit(gen).alias("gen"), F.lit(buckets).alias("buckets"))
        marks.coalesce(1).write.mode("append").parquet(f"{self.path}/marks")

    def find(self, value: str | None, at=None) -> DataFrame:
        """All rows of one key, or those of one run; None finds the rows without a key."""
        marks = self._marks()
        buckets = self._stored_buckets(marks)
        if buckets is None:
            return self.spark.createDataFrame([], self.schema)
        key = F.col(self.key)
        found = self._rows().where(F.col("bucket") == self._bucket(F.lit(value), buckets)).where(key.isNull() if value is None else key == value)
        if at is not None:
            found = found.where(F.col("date") == instant(at))
        newest = marks.groupBy("run").agg(F.max("gen").alias("newest"))
        current = (F.unix_micros(found["date"]) == newest["run"]) & (found["gen"] == newest["newest"])
        return found.join(newest, current, "left_semi").select(*self.schema.fieldNames())
