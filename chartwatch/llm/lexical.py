"""Ranked search for the documents that share the most telling terms with a text.

A term's impact on a document grows with its count there and its rarity in the corpus, and a
document's score is the sum of its terms' impacts. Documents are first reduced to the terms that
the asked items have, with their counts. Statistics of the whole corpus follow from that table,
and then every block of documents is searched as an index of its own: for each term, the
documents that hold it and their impacts.

Not every document is scored. For the pairs of terms that items have side by side, each block
first computes the joint maximum: the largest sum of both impacts on any of its documents. Two terms'
largest impacts seldom meet in one document, so joint maxima of pairs bound a score more tightly
than the maxima of single terms. A search goes through an item's pairs, the heaviest first. Once
the pairs that remain cannot lift a new document among the best, they are only
looked up for documents that are still in the running, which become fewer with every pair.

A small share of the documents is searched first, so that the others start with good bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwatch.llm.storage import written
from chartwatch.llm.words import WordHasher, slices

#: Terms of all items that are searched together, which bounds what is sent to the tasks (about 30 bytes each).
ITEM_TERMS = 1 << 20
#: One document in so many is searched first, and texts are read in slices of so many bytes.
FIRST_SHARE, SLICE = 16, 1 << 19

#: Everything in ASCII but letters and digits separates terms.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of every item, as hashes."""
    hasher = WordHasher(_SEPARATORS)
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), SLICE):
            words, first = hasher(data, offsets)
            terms = [np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("item").slice(row, len(terms)), pa.array(terms, pa.list_(pa.int64()))], ["item", "terms"])


def _matched(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and those in the vocabulary (by position) with their counts."""
    hasher = WordHasher(_SEPARATORS)
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), SLICE):
            words, first = hasher(data, offsets)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            hits = np.flatnonzero(vocabulary[at] == words)
            text = np.searchsorted(first, hits, "right") - 1
            found, counts = np.unique(text * len(vocabulary) + at[hits], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(len(first)) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(first) - 1), pa.array(np.diff(first)), *lists], ["doc_id", "n", "terms", "counts"])


class Block:
    """An index of some documents: for each term, the documents that hold it in order, and its impact on them."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, total: int) -> None:
        self.ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
        sizes = batch.column("terms").value_lengths().to_numpy()
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        held = np.repeat(np.arange(len(n)), sizes)
        length = 10 + 90 * n * documents // max(total, 1)
        impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[held]))
        order = np.argsort(terms, kind="stable")
        self.documents, self.impacts = held[order], impacts[order]
        self.first = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self._score = np.zeros(len(n), np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        where = slice(self.first[term], self.first[term + 1])
        return self.documents[where], self.impacts[where]

    def joint_maximum(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of a pair add to any document."""
        for term in pair:
            documents, impacts = self.postings(term)
            self._score[documents] += impacts
        found = max((int(self._score[self.postings(t)[0]].max(initial=0)) for t in pair), default=0)
        for term in pair:
            self._score[self.postings(term)[0]] = 0
        return found

    def search(self, pairs: list[tuple[int, ...]], maxima: dict[tuple[int, ...], int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents whose scores for the terms of the pairs are at least `least`, and the scores."""
        pairs = sorted((p for p in pairs if maxima[p]), key=maxima.__getitem__, reverse=True)
        rest, at, score = sum(maxima[p] for p in pairs), 0, self._score
        while at < len(pairs) and rest >= least:  # a document with none of the terms so far may still do
            for documents, impacts in map(self.postings, pairs[at]):
                score[documents] += impacts
            rest, at = rest - maxima[pairs[at]], at + 1
        open_ = np.flatnonzero(score >= max(1, least - rest))
        found = score[open_]
        score[:] = 0
        for pair in pairs[at:]:
            for documents, impacts in map(self.postings, pair):
                if len(documents) and len(open_):
                    place = np.minimum(np.searchsorted(documents, open_), len(documents) - 1)
                    found = found + np.where(documents[place] == open_, impacts[place], 0)
            rest -= maxima[pair]
            running = found >= least - rest
            open_, found = open_[running], found[running]
        return self.ids[open_], found


def _searched(batches: Iterator[pa.RecordBatch], items: list[list[tuple[int, ...]]], weights: np.ndarray, documents: int, total: int, least: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of a task for each item, by position of the item."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
    least = least.copy()
    distinct = {pair for pairs in items for pair in pairs}
    for batch in batches:
        block = Block(batch, weights, documents, total)
        maxima = {pair: block.joint_maximum(pair) for pair in distinct}
        for i, pairs in enumerate(items):
            ids, scores = block.search(pairs, maxima, int(least[i]))
            if len(ids):
                ids, scores = np.append(best[i][0], ids), np.append(best[i][1], scores)
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
                if len(order) == k:
                    least[i] = max(least[i], scores[order[-1]])
    numbers = np.repeat(np.arange(len(items)), [len(ids) for ids, _ in best])
    columns = [np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1)]
    yield pa.RecordBatch.from_arrays([pa.array(numbers), *map(pa.array, columns)], ["item", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The k documents with the highest scores for each item.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case
    for A to Z. With N documents that have terms, L terms in all of them and n in one, a document's length is
    m = 10 + 90 * n * N div L, and a term that df documents hold weighs w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))). A document's score is the sum
    of w * (1000000000 * tf div (1000 * tf + 8 * m)) over the item's distinct terms, tf being a term's count in the document.

    Returns `item_id`, `rank` from 1, `doc_id` and `score`, equal scores by smaller id. Only scores above 0 count, so an
    item without terms, or a null one, gives no rows. Rows of `items` that repeat an id are one item with all their terms.
    Documents without an id are left out; rows that repeat one are documents of their own.
    """
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    terms = asked.mapInArrow(_item_terms, T.StructType([asked.schema["item"], T.StructField("terms", T.ArrayType(T.LongType()))]))
    terms = written(terms.select("item", F.explode("terms").alias("term")).groupBy("item").agg(F.sort_array(F.collect_set("term")).alias("terms")), "item-terms")
    size = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    batches = -(-size // ITEM_TERMS)
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).where(F.col("doc_id").isNotNull())
    numbers = [T.StructField(n, kind) for n, kind in (("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType()))]
    found = docs.sparkSession.createDataFrame([], T.StructType([asked.schema["item"], *numbers]))
    for batch in range(batches):
        found = found.unionByName(_search_together(rows, terms.where(F.pmod(F.xxhash64("item"), F.lit(batches)) == batch).toArrow(), k))
    return found.withColumnRenamed("item", "item_id")


def _search_together(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Search for a batch of items with their terms."""
    spark = docs.sparkSession
    own = [np.asarray(t.values.to_numpy()).view(np.uint64) for t in items.column("terms")]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
    matched = docs.mapInArrow(lambda parts: _matched(parts, vocabulary), "doc_id BIGINT, n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>")
    matched = written(matched.where("n > 0"), "matched-terms")
    documents, total = matched.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in matched.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_pandas().itertuples(index=False):
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))

    # an item's terms side by side in order of weight: the rarest make up the first pair
    places = [np.searchsorted(vocabulary, t) for t in own]
    places = [p[np.argsort(-weights[p], kind="stable")].tolist() for p in places]
    pairs = [[tuple(p[i : i + 2]) for i in range(0, len(p), 2)] for p in places]

    best, least = None, np.ones(len(own), np.int64)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0
    for part in (first, ~first):
        run = lambda parts, least=least: _searched(parts, pairs, weights, documents, total, least, k)
        found = matched.where(part).mapInArrow(run, "item BIGINT, doc_id BIGINT, score BIGINT")
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-documents")
        least = least.copy()
        for row in best.where(F.col("rank") == k).collect():
            least[row["item"]] = row["score"]
    names = spark.createDataFrame(items.select(["item"]).append_column("number", pa.array(np.arange(len(own)))))
    return best.join(F.broadcast(names), best["item"] == names["number"]).select(names["item"], "rank", "doc_id", "score")
