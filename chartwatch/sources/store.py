"""The history store: append-only Parquet tables of runs, and row ids.

Layout of a table folder::

    <table>/run_id=<run in epoch microseconds>/gen=<write generation>/part-*.parquet
    <table>/added=<write generation>/part-*.parquet

Every write of a run goes to a new ``gen`` folder; readers take, for each run,
only its newest generation. So appending never rewrites stored rows, a
repeated run replaces its own rows (even with an empty result, since an
empty write still leaves a schema-only file), and nothing is ever deleted. Rows
added to any number of runs at once lie together in an ``added`` folder, so that the
number of files follows the rows and not their dates; a later write of a run replaces these too. A
failed write leaves no data file and is invisible. Parquet has no transaction
across two tables, so the daily job assumes one writer and recovers by
rerunning the same run.
"""

from __future__ import annotations

import logging
import re
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.functions import run_micros
from chartwatch.session import work_dir

_PART = re.compile(r"/run_id=(-?\d+)/gen=(\d+)/")
_ADDED = re.compile(r"/added=(\d+)/")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A new folder for a table, under the session's shared checkpoint folder."""
    return work_dir(spark, name)


def log(spark: SparkSession, message: str) -> None:
    """Report a job figure in the driver's log."""
    logging.getLogger("chartwatch").warning("%s [%s]", message, spark.sparkContext.appName)


def run_id(ts_col="date"):
    """A run's partition value: its timestamp in epoch microseconds."""
    return F.unix_micros(F.col(ts_col) if isinstance(ts_col, str) else ts_col)


def run_frame(spark: SparkSession, runs: list) -> DataFrame:
    """Some runs (see ``run_micros``) as a frame with the column ``run_ts``."""
    return spark.createDataFrame([(run_micros(r),) for r in runs], "run long").select(F.timestamp_micros("run").alias("run_ts"))


def _files(spark: SparkSession, path: str) -> list[str]:
    """All data files of a table folder, or of a run's own folder (none if there is no table)."""
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []


def _newest(files: list[str]) -> dict[int, int]:
    newest: dict[int, int] = {}
    for f in files:
        m = _PART.search(f)
        if m:
            rid, gen = int(m.group(1)), int(m.group(2))
            if gen > newest.get(rid, -1):
                newest[rid] = gen
    return newest


def generations(spark: SparkSession, path: str) -> dict[int, int]:
    """The newest write generation of every run in a table folder, or in a run's own folder (empty if none)."""
    return _newest(_files(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to a table folder."""
    return bool(_files(spark, path))


def present_runs(spark: SparkSession, path: str, runs: list[int]) -> set[int]:
    """Those of ``runs`` (epoch microseconds) that the table holds, written by themselves or with rows added to them."""
    files = _files(spark, path)
    found = set(_newest(files)) & set(runs)
    added = _added_folders(path, files)
    if added:
        rows = spark.read.parquet(*added).select(run_id().alias("run")).where(F.col("run").isin(sorted(set(runs) - found)))
        found |= {r[0] for r in rows.distinct().collect()}
    return found


def _added_folders(path: str, files: list[str]) -> list[str]:
    return [f"{path.rstrip('/')}/added={g}" for g in sorted({int(m.group(1)) for m in map(_ADDED.search, files) if m})]


def _with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("run_id", T.LongType()),
                                               T.StructField("gen", T.LongType())])


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store table: for each run, the rows of its newest generation and those added to it since."""
    files = _files(spark, path)
    newest, added = _newest(files), _added_folders(path, files)
    rows = spark.createDataFrame([], schema)
    if newest:
        dirs = [f"{path.rstrip('/')}/run_id={r}/gen={g}" for r, g in sorted(newest.items())]
        rows = spark.read.schema(_with_partitions(schema)).option("basePath", path).parquet(*dirs).select(*schema.fieldNames())
    if added:
        partition = T.StructType([*schema.fields, T.StructField("added", T.LongType())])
        more = spark.read.schema(partition).option("basePath", path).parquet(*added)
        written = F.broadcast(spark.createDataFrame(sorted(newest.items()), "run long, gen long"))
        more = more.join(written, (run_id() == F.col("run")) & (F.col("gen") > F.col("added")), "left_anti").select(*schema.fieldNames())
        rows = rows.unionByName(more) if newest else more
    return rows


def read_run(spark: SparkSession, path: str, schema: T.StructType, run_ts) -> DataFrame:
    """The rows of one run's own last write; no other files are listed or read."""
    rid = run_micros(run_ts)
    gen = generations(spark, f"{path.rstrip('/')}/run_id={rid}").get(rid)
    if gen is None:
        return spark.createDataFrame([], schema)
    return read_plain(spark, f"{path.rstrip('/')}/run_id={rid}/gen={gen}", schema)


def read_plain(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def create_from(df: DataFrame, path: str, ts_col: str = "date") -> None:
    """Create a store table from existing rows, one run per distinct ``ts_col`` value.

    Rows are rebalanced by run first, so that each run gets a few files. Adaptive
    execution splits a run that holds a large share of the rows over several tasks.
    """
    if exists(df.sparkSession, path):
        raise FileExistsError(f"table {path} already exists")
    (df.withColumn("run_id", run_id(ts_col)).withColumn("gen", F.lit(0).cast("long")).hint("rebalance", F.col("run_id"))
     .write.mode("errorifexists").partitionBy("run_id", "gen").parquet(path))


def add_rows(rows: DataFrame, path: str) -> None:
    """Add rows to the runs they are dated at, however many these are. Stored rows stay as they are."""
    rows.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/added={write_generation()}")


def write_generation() -> int:
    """A new write generation: the current time in microseconds, increasing across writes."""
    return time.time_ns() // 1000


def write_run(df: DataFrame, path: str, run_ts) -> int:
    """Write one run's rows as a new generation of that run; returns the generation."""
    spark = df.sparkSession
    rid = run_micros(run_ts)
    newest = generations(spark, f"{path.rstrip('/')}/run_id={rid}")
    gen = max(newest.get(rid, -1) + 1, write_generation())
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/run_id={rid}/gen={gen}")
    return gen


def write_runs(rows: DataFrame, path: str, runs: list, ts_col: str = "date") -> int:
    """Write the rows of several runs as one new generation of each; returns the generation.

    ``runs`` lists every run being written (a few timestamps); a run without
    rows still gets an empty generation, so it replaces any older rows.
    """
    spark, gen = rows.sparkSession, write_generation()
    (rows.withColumn("run_id", run_id(ts_col)).withColumn("gen", F.lit(gen))
     .write.mode("append").partitionBy("run_id", "gen").parquet(path))
    written = generations(spark, path)
    for run in runs:
        if written.get(run_micros(run)) != gen:
            write_run(spark.createDataFrame([], rows.schema), path, run)
    return gen


def assign_row_ids(df: DataFrame, order_by: list, start: int, id_col: str = "row_id",
                   partitions: int | None = None) -> DataFrame:
    """Give rows the consecutive ids ``start + 1 .. start + n`` in ``order_by`` order.

    A distributed zip-with-index: the input is computed once (range
    partitioning reads it twice: to sample bounds, then to shuffle), rows are
    range partitioned and sorted, and the
    result is written to the shared folder so every row's place
    is fixed. Each row's id is then its partition's offset (from per-partition
    counts, one small row per partition) plus its position within the partition,
    which ``monotonically_increasing_id`` exposes in its low bits. No global
    window and no single task sees all rows. Rows equal in every sort column
    get consecutive ids in any order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The input is computed once: range partitioning samples it before shuffling it.
    df = materialize(df)
    ordered = materialize(df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
                          .withColumn("_mono", F.monotonically_increasing_id()))
    low = (1 << 33) - 1
    tagged = ordered.withColumns({"_part": F.shiftright("_mono", 33), "_pos": F.col("_mono").bitwiseAND(low)})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = F.broadcast(offsets.fillna(0, ["_offset"]))
    out = tagged.join(offsets, "_part").withColumn(
        id_col, F.lit(start).cast("long") + F.col("_offset") + F.col("_pos") + 1)
    return out.drop("_mono", "_part", "_pos", "_offset")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a reused intermediate once and cut its lineage with a table in the session's shared folder.

    A lost executor costs a re-read, not a recomputation from the raw landings. The table is
    compressed by column, so it takes a fraction of what checkpointed rows would take, and readers load only the columns they use.
    """
    path = new_table_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return read_plain(df.sparkSession, path, df.schema)


def max_id(df: DataFrame, col: str = "id") -> int:
    """The greatest id of a table, 0 when empty."""
    return df.agg(F.max(col)).first()[0] or 0
