"""Look-ups of one playlist or artist: the rows a plain filter finds, and far fewer bytes read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartwatch import schemas
from chartwatch.sources.lookup import LookupTable
from chartwatch.sources.store import new_table_dir

START = dt.datetime(2026, 3, 1, 5, tzinfo=dt.timezone.utc)


def runs_of(spark, first: int, last: int, rows: int = 400, version: str = "a"):
    """Made-up history: a third of the rows belong to one artist, and some have none."""
    n = F.col("n")
    artist = F.when(n % 3 == 0, "hot").when(n % 17 != 0, F.concat(F.lit("artist"), (F.xxhash64("n") % 40).cast("string")))
    playlist = F.concat(F.lit("list"), F.pmod(F.xxhash64("n", F.lit(1)), F.lit(25)).cast("string"))
    made = spark.range(first * rows, last * rows).withColumnRenamed("id", "n")
    date = F.timestamp_micros(F.lit(int(START.timestamp() * 1_000_000)) + F.floor(n / rows) * 86_400_000_000)
    return made.select(n.alias("id"), playlist.alias("playlist_id"), F.lit(version).alias("playlist_name"), artist.alias("artist_id"),
                       F.lit(None).cast("string").alias("artist_name"), date.alias("date"), F.lit("stay").alias("status")).select(*schemas.MEMBERSHIP_COLUMNS)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("key, values", [("playlist_id", ["list0", "list7", "LIST7", ""]), ("artist_id", ["hot", "artist3", "nobody", None])])
def test_finds_what_a_filter_finds(spark, key, values):
    table = LookupTable(spark, new_table_dir(spark, "lookup"), key, schemas.MEMBERSHIP, buckets=8)
    assert table.find(values[0]).count() == 0
    table.add(runs_of(spark, 0, 5))
    # a later session may ask for another number of folders; the stored one holds
    table = LookupTable(spark, table.path, key, schemas.MEMBERSHIP, buckets=3)
    table.add(runs_of(spark, 5, 6))
    history = runs_of(spark, 0, 6)
    for value in values:
        expected = history.where(F.col(key).eqNullSafe(F.lit(value)))
        assert rows(table.find(value)) == rows(expected)
        day = START + dt.timedelta(days=5)
        assert rows(table.find(value, at=day)) == rows(expected.where(F.col("date") == F.lit(day)))


def test_a_run_added_again_replaces_its_rows(spark):
    table = LookupTable(spark, new_table_dir(spark, "lookup"), "artist_id", schemas.MEMBERSHIP, buckets=4)
    table.add(runs_of(spark, 0, 3))
    table.add(runs_of(spark, 1, 2, version="b"))
    table.add(runs_of(spark, 0, 0), runs=[START + dt.timedelta(days=2)])
    expected = runs_of(spark, 0, 1).unionByName(runs_of(spark, 1, 2, version="b")).where("artist_id = 'hot'")
    assert rows(table.find("hot")) == rows(expected)


def test_rows_of_a_failed_addition_are_not_found(spark, monkeypatch):
    table = LookupTable(spark, new_table_dir(spark, "lookup"), "artist_id", schemas.MEMBERSHIP, buckets=4)
    table.add(runs_of(spark, 0, 2))

    def fail():
        raise OSError("made up for the test: the job dies between rows and marks")

    with monkeypatch.context() as broken:
        broken.setattr(table, "_rows", fail)
        with pytest.raises(OSError):
            table.add(runs_of(spark, 1, 3, version="b"))
    assert rows(table.find("hot")) == rows(runs_of(spark, 0, 2).where("artist_id = 'hot'"))


def test_reads_a_small_part_of_the_table(spark):
    """Bytes that the session's file system reports as read, for the same rows from both layouts."""
    folder = new_table_dir(spark, "lookup")
    history = runs_of(spark, 0, 20, rows=20_000)
    history.write.parquet(f"{folder}/plain")
    table = LookupTable(spark, f"{folder}/by-playlist", "playlist_id", schemas.MEMBERSHIP, buckets=16)
    table.add(history)

    def read(df) -> tuple[int, int]:
        files = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get("file")
        before = files.getLong("bytesRead")
        found = df.agg(F.count("*"), F.sum(F.xxhash64(*schemas.MEMBERSHIP_COLUMNS).cast("decimal(38,0)"))).first()
        return tuple(found), files.getLong("bytesRead") - before

    plain, plain_bytes = read(spark.read.parquet(f"{folder}/plain").where("playlist_id = 'list7'"))
    found, found_bytes = read(table.find("list7"))
    assert found == plain and found[0] > 0
    assert found_bytes * 4 < plain_bytes, (found_bytes, plain_bytes)
