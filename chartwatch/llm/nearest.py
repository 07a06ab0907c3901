"""Nearest neighbours of vectors by cosine, through shifted space-filling curves.

Vectors are projected to a few dimensions, several times with different projections and
shifts, and each time ordered along a Hilbert curve, which keeps close points close. Every curve is
range-partitioned and sorted by Spark; a query is compared with the rows next to it on every
curve, and the best of all curves are merged and ranked by their exact cosines.

The neighbours found that way bound how far away better ones can be. An exact check then reads
the first curve in blocks of neighbouring keys, and compares a query only with blocks whose
centre and radius allow a better one. Clustered vectors leave few such blocks. Vectors without
structure leave nearly all, and the check then costs what a scan for the queries costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.llm.storage import written

#: Curves, dimensions and bits per dimension of each (their product fits a long), and rows on either side that a query sees.
CURVES, DIMENSIONS, BITS, WINDOW = 4, 6, 8, 256
#: Rows of a block, and queries compared with it at once.
BLOCK_ROWS, QUERY_ROWS = 4096, 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with coordinates from 0 to 2 ** bits - 1.

    Works down from the top bit: each level's orthant is turned so that the curve enters and
    leaves it next to its neighbours, and the orthants' Gray-code ranks make up the key.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(n):
            high = x[i] >> bit & 1 > 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 > 0, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> bit & 1
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cosines(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosines of matching rows in double precision, summed in the same order for equal vectors."""
    length = lambda x: np.sqrt((x * x).sum(1))
    return (queries * rows).sum(1) / (length(queries) * length(rows))


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, seen: np.ndarray | None = None) -> list[tuple]:
    """Each query's k nearest rows other than itself; `seen` hides pairs."""
    unit = lambda x: x / np.sqrt((x * x).sum(1, keepdims=True))
    near = unit(queries) @ unit(rows).T
    near[query_ids[:, None] == ids] = -np.inf
    if seen is not None:
        near[~seen] = -np.inf
    if near.shape[1] > k:
        # the product may round equal vectors differently, so all that could be among the best are measured again
        least = np.partition(near, -k, 1)[:, -k] - 1e-9
    else:
        least = np.full(len(near), -2.0)
    at, column = np.nonzero((near >= least[:, None]) & (near > -np.inf))
    exact = np.concatenate([np.zeros(0), *(cosines(queries[at[i : i + 65536]], rows[column[i : i + 65536]]) for i in range(0, len(at), 65536))])
    order = np.lexsort((ids[column], -exact, at))
    at, column, exact = at[order], column[order], exact[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    top = rank < k
    return [query_ids[at[top]], ids[column[top]], exact[top]]


def _pairs(found: list[list[np.ndarray]]) -> pa.Table:
    columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3)]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def _on_curves(vectors: DataFrame, size: int) -> DataFrame:
    """Every vector once for each curve, with its `curve` and `place`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(7)
        turns = rng.normal(size=(CURVES, size, DIMENSIONS))
        shifts = rng.uniform(0, 0.5, (CURVES, DIMENSIONS))
        for batch in batches:
            rows = _matrix(batch.column("vector"))
            if not len(rows):
                continue
            rows = rows / np.sqrt((rows * rows).sum(1, keepdims=True))
            for curve in range(CURVES):
                # projections of unit vectors have a spread of one; four of them to either side fill the curve's cube
                cells = (rows @ turns[curve] / 8 + 0.5) / 1.5 + shifts[curve] / 1.5
                places = hilbert_keys(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1), BITS)
                columns = [pa.array(np.full(len(rows), curve, np.int32)), pa.array(places)]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["curve", "place", *batch.schema.names])

    return vectors.mapInArrow(run, "curve INT, place BIGINT, id BIGINT, vector ARRAY<DOUBLE>, is_query BOOLEAN")


def _windows(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compare the queries of a sorted partition with the rows next to them on the same curve."""
    kept = None
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = pa.Table.from_batches([batch.slice(start, BLOCK_ROWS)])
            rows = part if kept is None else pa.concat_tables([kept, part])
            ids, curve, asks = (rows.column(c).to_numpy() for c in ("id", "curve", "is_query"))
            vectors, new = _matrix(rows.column("vector")), np.arange(len(rows)) >= len(rows) - len(part)
            for at in range(0, len(rows), WINDOW):
                near = slice(max(0, at - WINDOW), at + 2 * WINDOW)
                own = np.arange(at, min(at + WINDOW, len(rows)))
                own = own[asks[own]]
                if not len(own):
                    continue
                places = np.arange(len(rows))[near]
                seen = (np.abs(own[:, None] - places) <= WINDOW) & (curve[own][:, None] == curve[places]) & (new[own][:, None] | new[places])
                if seen.any():
                    yield from _pairs([_best(ids[own], vectors[own], ids[near], vectors[near], k, seen)]).to_batches()
            kept = rows.slice(max(0, len(rows) - WINDOW))


def nearest(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding", exact: bool = True) -> DataFrame:
    """The k nearest other rows of each query row, by largest cosine.

    `is_query` is a condition on the rows. Returns `query_id`, `rank` from 1, `vec_id` and `score`,
    equal scores by smaller id; fewer than k rows if there are fewer others. Vectors that are
    null, zero, of another length than most, or hold a null or a non-finite number take no part,
    nor do rows without an id. Rows that repeat an id and vector count once. With
    `exact=False` the curves alone answer.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where(F.col("id").isNotNull() & F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    rows = written(rows.dropDuplicates(["id", "vector"]), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = lengths[0]["size"] if lengths else 1
    rows = rows.where(F.size("vector") == size)
    curves = written(_on_curves(rows, size), "curves")
    pairs = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    sorted_ = curves.repartitionByRange("curve", "place", "id").sortWithinPartitions("curve", "place", "id")
    found = written(_top(sorted_.mapInArrow(lambda batches: _windows(batches, k), pairs), k), "curve-neighbours")
    if exact:
        found = _top(_checked(curves.where("curve = 0"), found, k).unionByName(found.select("query_id", "vec_id", "score")), k)
    return found.select("query_id", "rank", "vec_id", "score")


def _top(pairs: DataFrame, k: int) -> DataFrame:
    """The k best distinct pairs of each query, ranked; each task and curve sends k at most."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    distinct = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _checked(rows: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Better neighbours from every block of a curve that may hold any.

    Every block of rows meets every block of queries in a task of its own, so neither side is
    gathered or broadcast.
    """
    bound = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    queries = rows.where("is_query").join(bound, "id", "left").select("id", "vector", F.coalesce("bound", F.lit(-2.0)).alias("bound"))
    asked = rows.where("is_query").count()
    query_blocks = max(1, -(-asked // QUERY_ROWS))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    ranged = rows.repartitionByRange(blocks, "place", "id").withColumn("row_block", F.spark_partition_id())
    left = ranged.select("row_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"), "id", "vector")
    right = queries.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    right = right.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("row_block"), "query_block", "id", "vector", "bound")

    def compare(block: pa.Table, asks: pa.Table) -> pa.Table:
        if not len(block) or not len(asks):
            return _pairs([])
        ids, vectors = block.column("id").to_numpy(), _matrix(block.column("vector"))
        query_ids, wanted, least = asks.column("id").to_numpy(), _matrix(asks.column("vector")), asks.column("bound").to_numpy()
        unit = lambda x: x / np.maximum(np.sqrt((x * x).sum(-1, keepdims=True)), 1e-300)
        angle = lambda x: np.arccos(np.clip(x, -1, 1))
        centre = unit(unit(vectors).mean(0))
        nearest_angle = np.maximum(0, angle(unit(wanted) @ centre) - angle(unit(vectors) @ centre).max())
        open_ = np.flatnonzero(np.cos(nearest_angle) >= least - 1e-6)
        return _pairs([_best(query_ids[open_[i : i + 256]], wanted[open_[i : i + 256]], ids, vectors, k) for i in range(0, len(open_), 256)])

    grouped = [t.toDF(*t.columns).groupBy("row_block", "query_block") for t in (left, right)]
    return grouped[0].cogroup(grouped[1]).applyInArrow(compare, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
