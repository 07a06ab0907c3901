"""From raw documents to token ids: the corpus operators in the order in which a training run needs them.

Each stage reads what the one before kept. All stages but the last return the columns of
`documents`; `run` applies them in turn, with a Parquet table in the shared folder between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm import queries
from chartwatch.llm.byte_pairs import decode, encode
from chartwatch.llm.exact_dedup import DigestIndex, drop_copies
from chartwatch.llm.mixing import sample
from chartwatch.llm.near_duplicates import drop_near_duplicates
from chartwatch.llm.storage import scratch_path, written
from chartwatch.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not reject."""
    return drop_toxic(docs, queries.toxicity_network(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, up to white space."""
    return drop_copies(docs, DigestIndex(spark, scratch_path(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their rates, each at most once, so that good texts have their target share."""
    rated = queries.quality_rates(spark, docs, sf_dir)
    return sample(rated, repeat=False).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with their number and whether they decode to the same bytes."""
    ranks = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    # the text itself is not needed after encoding; its digest shows whether the ids decode to it
    ids = written(encode(docs.select("doc_id", "source", "lang", "text", digest.alias("digest")), ranks).drop("text"), "ids")
    same = F.sha2("decoded", 256) == F.col("digest")
    return decode(ids, ranks).select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
