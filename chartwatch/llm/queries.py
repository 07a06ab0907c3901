"""The corpus operators as jobs over a folder of tables: `(spark, tables_dir) -> DataFrame`, one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwatch.llm.alignment import align
from chartwatch.llm.byte_pairs import decode, encode
from chartwatch.llm.exact_dedup import DigestIndex
from chartwatch.llm.inner_products import largest_products
from chartwatch.llm.lexical import search
from chartwatch.llm.line_dedup import drop_repeated_lines
from chartwatch.llm.mixing import domain_rates
from chartwatch.llm.near_duplicates import near_duplicates
from chartwatch.llm.nearest import nearest
from chartwatch.llm.secret_scan import RULES, Ledger
from chartwatch.llm.sharding import assign_shards
from chartwatch.llm.storage import scratch_path
from chartwatch.llm.token_counts import count_tokens
from chartwatch.llm.toxicity import Network, fit, score, threshold

#: A model's context; longer texts are reported.
CONTEXT_TOKENS = 512
#: Shares of tokens that good and poor texts should have in a training mix.
QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}
SHARDS = [f"shard-{k:03d}" for k in range(256)]


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a model's context."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with its size for checking the balance."""
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return assign_shards(docs, SHARDS)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = Ledger(spark, scratch_path(spark, "secret-ledger")).scan(table(spark, tables_dir, "documents"))
    place = F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    kinds = F.col("findings.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("bigint").alias(f"n_{rule.kind}") for rule in RULES]
    spans = F.array_join(place, ",")
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests for comparison between runs."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = decode(encode(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text up to white space, and which of them stays."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.add(table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that stays."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_network(spark: SparkSession, tables_dir: str) -> Network:
    """The classifier trained on the labelled documents that are not held out."""
    return fit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; `rejected` applies the threshold of the document's language."""
    net = toxicity_network(spark, tables_dir)
    scored = score(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), net)
    limit = threshold(net)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), (F.col("score") >= limit).alias("rejected"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line of the corpus."""
    return drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_rates(spark: SparkSession, docs: DataFrame, tables_dir: str, keep_text: bool = True) -> DataFrame:
    """How often to draw each document so that good texts make up their target share of tokens.

    Those of `docs` that have a label say what good and poor texts look like.
    """
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = table(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))
    return domain_rates(docs, labels, QUALITY_TARGETS, keep_text=keep_text)


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality membership and sampling rate of every document."""
    rated = quality_rates(spark, table(spark, tables_dir, "documents").select("doc_id", "source", "text"), tables_dir, keep_text=False)
    return rated.select("doc_id", "source", "n_tokens", F.col("membership")[0].alias("p_good"), "rate")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with their groups as a digest for comparison between runs."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in units of 1/1024."""
    rows, x = table(spark, tables_dir, "embeddings"), F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = rows.where(finite).select("vec_id", F.transform(x, lambda c: F.floor(c * 1024)).alias("vector"))
    return largest_products(whole, F.col("vec_id") % 100 == 0)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
