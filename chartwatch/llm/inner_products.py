"""Exact search for the largest inner products of whole-number vectors.

Vectors are range-partitioned by length, the longest first, and read in waves: a few blocks, then
many times more, and so on. What a query has found so far bounds what it still needs. By
Cauchy and Schwarz no product exceeds the product of the lengths, so short vectors, and at some
point whole waves, can be left out.

Within a block the bound is tightened step by step. A rotation, from a singular value
decomposition, moves most of the vectors' length into their first components. A product's part
over the first components plus the lengths of what remains on both sides bounds the whole. Pairs that
stay open after the last step are multiplied in full, on the whole numbers themselves, so every
score is exact.

Queries may be a share of all rows. They are sent to the tasks in batches of bounded size, and
the rows stay where they are; each task sends back at most k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.llm.storage import written

#: Rows in a block of the sorted table, how many times more blocks each wave reads, and queries sent to the tasks at once.
BLOCK_ROWS, GROWTH, QUERY_ROWS = 1 << 13, 16, 1 << 13
#: Rows that the rotation is computed from, and rows and queries compared at once.
ROTATION_ROWS, TILE_ROWS, TILE_QUERIES = 1 << 14, 512, 1 << 10
#: Shares of the components after which open pairs are looked at again.
STEPS = (0.25, 0.5)

PAIRS = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), size)


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x.astype(np.float64) ** 2).sum(1))


class _Side:
    """Vectors of one side of a comparison: whole numbers, rotated components, and the length left after each step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.turned = vectors @ rotation
        size = len(rotation)
        self.cuts = sorted({0, *(int(size * s) for s in STEPS)})
        self.left = np.stack([_length(self.turned[:, c:]) for c in self.cuts])

    def take(self, index: np.ndarray | slice) -> _Side:
        part = object.__new__(_Side)
        part.ids, part.vectors, part.turned, part.cuts, part.left = self.ids[index], self.vectors[index], self.turned[index], self.cuts, self.left[:, index]
        return part


def _open_pairs(queries: _Side, rows: _Side, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queries and rows (by position) whose product is at least the query's `least`, with the products."""
    q, r = np.arange(len(queries.ids)), np.arange(len(rows.ids))
    partial, before = np.zeros((len(q), len(r))), 0
    for step, cut in enumerate(queries.cuts):
        partial += queries.turned[q, before:cut] @ rows.turned[r, before:cut].T
        bound = partial + queries.left[step][q, None] * rows.left[step][r]
        # rounding stays far below this share of the lengths' product
        slack = 1e-9 * queries.left[0][q, None] * rows.left[0][r] + 0.5
        open_ = bound + slack >= least[q, None]
        some, any_ = open_.any(1), open_.any(0)
        q, r, partial, before = q[some], r[any_], partial[some][:, any_], cut
        if not len(q):
            break
    left, right = queries.vectors[q], rows.vectors[r]
    if len(q) and queries.left[0].max() * rows.left[0].max() < 2**52:
        # sums of whole numbers of this size are exact in double precision, in any order
        products = (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    else:
        products = left @ right.T
    products = np.where(queries.ids[q, None] == rows.ids[r], np.iinfo(np.int64).min, products)
    at, column = np.nonzero((products >= least[q, None]) & (products > np.iinfo(np.int64).min))
    return q[at], r[column], products[at, column]


class _Best:
    """The k best rows of each query so far, and the score that a further row must reach."""

    def __init__(self, least: np.ndarray, k: int) -> None:
        self.k, self.least = k, least.copy()
        self.query, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(query):
            return
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.query, self.ids, self.scores = query[rank < self.k], ids[rank < self.k], scores[rank < self.k]
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], scores[full])


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, rotation: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    queries, best = _Side(ids, vectors, rotation), _Best(least, k)
    for batch in batches:
        for start in range(0, len(batch), TILE_ROWS):
            part = batch.slice(start, TILE_ROWS)
            rows = _Side(part.column("id").to_numpy(), _matrix(part.column("vector"), len(rotation)), rotation)
            # only queries that the longest of these rows could serve
            reach = np.flatnonzero(queries.left[0] * rows.left[0].max() * (1 + 1e-9) + 0.5 >= best.least)
            for at in range(0, len(reach), TILE_QUERIES):
                some = reach[at : at + TILE_QUERIES]
                query, row, scores = _open_pairs(queries.take(some), rows, best.least[some])
                best.add(some[query], rows.ids[row], scores)
    yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.ids), pa.array(best.scores)], ["query_id", "vec_id", "score"])


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def largest_products(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k other rows with the largest inner products for each query row, found exactly.

    `vector` holds whole numbers; `is_query` is a condition on the rows. Returns `query_id`, `rank`
    from 1, `vec_id` and `score`, equal scores by smaller id; fewer than k rows if there are
    fewer others. Vectors that are null, hold a null or are of another length than most take no part, nor do
    rows without an id. Of rows that repeat an id, the one with the greatest vector counts. A vector of zeros
    has the score 0 with every other.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = written(rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")), "whole-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes or not sizes[0]["size"]:
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT")
    size, count = sizes[0]
    rows = rows.where(F.size("vector") == size)
    seen = _matrix(rows.orderBy(F.xxhash64("id")).limit(ROTATION_ROWS).select("vector").toArrow().column(0), size).astype(np.float64)
    rotation = np.linalg.svd(seen.T @ seen)[0]

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ordered = rows.withColumn("length", length).repartitionByRange(-(-count // BLOCK_ROWS), F.desc("length"), "id")
    # the first block is a wave of its own, and each further wave reaches to GROWTH times as many blocks
    wave = F.ceil(F.log(float(GROWTH), F.spark_partition_id() + 1.0) - 1e-9).cast("int")
    ordered = written(ordered.sortWithinPartitions(F.desc("length"), "id").withColumn("wave", wave), "vectors-by-length")
    waves = sorted(map(tuple, ordered.groupBy("wave").agg(F.max("length")).collect()))
    batches = max(1, -(-ordered.where("is_query").count() // QUERY_ROWS))

    results = None
    for batch in range(batches):
        asked = ordered.where(F.col("is_query") & (F.pmod(F.xxhash64("id"), F.lit(batches)) == batch)).select("id", "vector").orderBy("id").toArrow()
        ids, wanted = asked.column("id").to_numpy(), _matrix(asked.column("vector"), size)
        least, best = np.full(len(ids), np.iinfo(np.int64).min), None
        for number, longest in waves:
            if (_length(wanted) * longest * (1 + 1e-9) + 0.5 < least).all():
                break
            search = lambda parts, least=least: _search(parts, ids, wanted, least, rotation, k)
            found = ordered.where(F.col("wave") == number).select("id", "vector").mapInArrow(search, PAIRS)
            best = written(_ranked(found if best is None else found.unionByName(best.drop("rank")), k), "largest-products")
            last = best.where(F.col("rank") == k).select("query_id", "score").toArrow()
            least = least.copy()
            least[np.searchsorted(ids, last.column(0).to_numpy())] = last.column(1).to_numpy()
        results = best if results is None else results.unionByName(best)
    return results.select("query_id", "rank", "vec_id", "score")
