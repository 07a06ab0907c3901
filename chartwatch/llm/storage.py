"""Intermediate tables of a job, in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows after one trip through a Parquet table in the shared folder.

    Later steps read the table instead of computing the rows again, and a lost
    executor costs only the tasks it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Have what finished steps left behind deleted: broadcasts, shuffle files, and plans in the driver's memory.

    Spark deletes them once the driver's garbage collection finds them unused. In a job of many short steps that comes
    late, and until then the driver's memory and the executors' disks keep filling.
    """
    spark.sparkContext._jvm.System.gc()


def sample_order(key: str = "doc_id") -> Column:
    """A hash of the key; a sample takes the smallest."""
    return F.xxhash64(F.col(key).cast("string"), F.lit("sample"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """Documents with their labels, for at most `rows` labels: those with the smallest hashes of their keys.

    The labels are few enough to broadcast whatever the size of the table, so no text moves.
    """
    chosen = labels.where(F.col(key).isNotNull()).orderBy(sample_order(key), *labels.columns).limit(rows)
    return docs.join(F.broadcast(chosen), key)
