"""Exact deduplication of documents against everything delivered before.

A persistent index holds one row per distinct text: its digest and the document that stays.
The index is a Parquet table bucketed and sorted by digest, so a delivery is compared with
it by a sort-merge anti-join that moves only the delivery's digests. What is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.storage import written

#: One row per text in DuckDB: the same result as a first delivery, for comparison.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def text_digest(text: str):
    """SHA-256 of a text after each run of spaces and control characters became one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced, 256)


class DigestIndex:
    """The digests of all texts delivered so far, kept at `path`.

    `path` is a folder that the whole cluster shares; the same path and number of buckets reopen
    the index in a later session.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def digests(self) -> DataFrame:
        """One row per distinct text: `text_sha256`, and `keep_id`, the document that stays."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Take in a delivery; returns what became of each of its rows.

        Of equal texts the row with the smallest key stays, unless an earlier delivery had the
        text. Rows that repeat both key and text count as copies, of which one stays. A null key
        is larger than all others. Returns `doc_id`, `keep_id`, `group_size` (rows of this
        delivery with the text), `kept` and `text_sha256`.
        """
        rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), text_digest(text).alias("text_sha256"))
        rows = written(rows.groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies")), "digests")
        groups = rows.groupBy("text_sha256").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("group_size"))
        unseen = groups.join(self.digests().hint("merge"), "text_sha256", "left_anti")
        fresh = written(unseen.select("text_sha256", F.col("first_id").alias("keep_id")), "new-digests")
        known = groups.join(self.digests().hint("merge"), "text_sha256").select("text_sha256", "keep_id", "group_size", F.lit(False).alias("new"))
        first = groups.join(fresh, "text_sha256").select("text_sha256", "keep_id", "group_size", F.lit(True).alias("new"))
        found = written(known.unionByName(first), "digest-groups")
        fresh.repartition(self.buckets, "text_sha256").write.insertInto(self.table)
        return (
            rows.join(found, "text_sha256")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .withColumn("kept", F.col("new") & F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        )


def drop_copies(docs: DataFrame, index: DigestIndex, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of a delivery that stay, with all their columns.

    Where rows repeat both key and text, one of them stays.
    """
    kept = index.add(docs, key, text).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.withColumn("_digest", text_digest(text))
    rows = rows.join(kept, (rows["_digest"] == kept["_digest"]) & rows[key].cast("bigint").eqNullSafe(kept["_kept_id"]), "left_semi")
    return rows.dropDuplicates([key, "_digest"]).drop("_digest")
