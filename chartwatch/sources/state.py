"""The latest batches of a history table and its highest id, kept beside it.

A daily run compares each playlist with its latest stored batch and numbers its rows after all
others. Read from the history, both cost more with every day that is stored; read from here, they
do not. Every run writes a new version: the rows of the playlists it wrote, and the other playlists' rows
as they were. A version counts once its mark is written, so a failed write leaves the one before.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.functions import run_micros
from chartwatch.operators.history import latest_batch
from chartwatch.sources import store

MARK = "version BIGINT, last_run BIGINT, top_id BIGINT"


class Version(NamedTuple):
    """The latest run of a table in epoch microseconds, its highest id, and the latest batch of every playlist."""

    last_run: int
    top_id: int
    rows: DataFrame


class LatestState:
    """The state of one history table, in a folder of its own.

    Tables without playlists, such as popularity readings, need the highest id only and keep no rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.has_playlists = "playlist_id" in schema.fieldNames()

    def read(self) -> Version | None:
        """The newest version, or None before the first."""
        try:
            marks = self.spark.read.schema(MARK).parquet(f"{self.path}/marks")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = marks.orderBy(F.desc("version")).first()
        if newest is None:
            return None
        return Version(newest["last_run"], newest["top_id"], store.read_plain(self.spark, f"{self.path}/version={newest['version']}", self.schema))

    def _write(self, rows: DataFrame, last_run: int, top_id: int) -> None:
        version = store.write_generation()
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/version={version}")
        self.spark.createDataFrame([(version, last_run, top_id)], MARK).coalesce(1).write.mode("append").parquet(f"{self.path}/marks")

    def rebuild(self, history: DataFrame) -> None:
        """Derive the state from the whole table."""
        last, top = history.agg(F.unix_micros(F.max("date")), F.max("id")).first()
        self._write(latest_batch(history) if self.has_playlists else history.limit(0), -(1 << 63) if last is None else last, top or 0)

    def add(self, written: DataFrame, run, history: Callable[[], DataFrame]) -> None:
        """Take in a run that was just written to the table.

        A run newer than all others replaces the batches of its playlists. After any other run, or without a
        state so far, the state is rebuilt from ``history()``.
        """
        known = self.read()
        if known is None or run_micros(run) <= known.last_run:
            self.rebuild(history())
            return
        top = max(known.top_id, store.max_id(written))
        if self.has_playlists:
            others = known.rows.join(written.select("playlist_id").distinct(), "playlist_id", "left_anti")
            written = others.select(*written.columns).unionByName(written)
        else:
            written = known.rows
        self._write(written, run_micros(run), top)
