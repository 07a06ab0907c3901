"""Byte-level BPE: texts to token ids and back, by replaying the merges over a corpus.

A task takes the texts of its partition in blocks. The distinct pieces of a block that it has
not met before form one corpus, held as flat arrays of tokens. An inverted index lists the
positions of every mergeable pair; the merges are applied in order of rank, each to all its
positions at once, and only the neighbours of merged positions are looked up and indexed
again. Each text's ids are then gathered from its pieces.

There is no shuffle, and no state beyond one task, so a lost executor costs the tasks it ran.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chartwatch.llm.pieces import Splitter
from chartwatch.llm.words import cut, slices, take_runs

#: Texts whose new pieces are merged together, in bytes. More means fewer passes over the ranks and more memory.
BLOCK_BYTES = 2 << 20
#: Pieces whose ids a Python worker keeps before it starts afresh; bounds memory, never results.
KEPT_PIECES = 1 << 18
#: Positions whose pairs are looked up together when the merges begin; bounds the working memory.
INDEXED_AT_ONCE = 1 << 17
_NONE = np.iinfo(np.int64).max


class Vocabulary:
    """Token bytes by id, and for each pair of tokens the id of the token that they merge into."""

    def __init__(self, lines: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        pairs = (x for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks for x in (ranks[t[:k]] << 32 | ranks[t[k:]], rank))
        table = np.fromiter(pairs, np.int64).reshape(-1, 2)
        self.pairs, self.merged = table[np.argsort(table[:, 0])].T.copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.cumsum([0, *map(len, tokens)])

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is also its rank; a large number where the two do not merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NONE)


@lru_cache(2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def replay_merges(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the pieces `data[offsets[i]:offsets[i + 1]]`, end to end, and each piece's first (one more entry than pieces)."""
    n = len(data)
    token = np.append(vocabulary.bytes[data], 0)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[offsets[1:] - 1], before[offsets[:-1]] = n, n  # position n stands for no neighbour
    rank = np.full(n + 1, _NONE)
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def index(at: np.ndarray) -> None:
        """Look up the pairs that begin at these positions, and list each under its rank."""
        new = np.where(after[at] < n, vocabulary.merge(token[at], token[after[at]]), _NONE)
        rank[at] = new
        at, new = at[new < _NONE], new[new < _NONE]
        order = np.argsort(new, kind="stable")
        at, new = at[order], new[order]
        cuts = np.flatnonzero(new[1:] != new[:-1]) + 1
        for r, first, last in zip(new[np.append(0, cuts)].tolist() if len(new) else (), [0, *cuts.tolist()], [*cuts.tolist(), len(new)]):
            if r not in places:
                places[r] = []
                heapq.heappush(queue, r)
            places[r].append(at[first:last])

    for start in range(0, n, INDEXED_AT_ONCE):
        index(np.arange(start, min(n, start + INDEXED_AT_ONCE)))
    while queue:
        r = heapq.heappop(queue)
        found = places.pop(r)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[rank[at] == r]
        if not len(at):
            continue
        if len(at) > 1 and (follows := at[1:] == after[at[:-1]]).any():
            # of pairs that overlap, as in a a a, every other one merges, from the left
            steps = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.append(False, follows), 0, steps))
            at = at[(steps - first) % 2 == 0]
        gone = after[at]
        token[at], rank[gone], token[gone] = r, _NONE, -1
        after[at] = after[gone]
        before[after[at]] = at
        touched = np.concatenate([at, before[at]])
        index(np.unique(touched[touched < n]))
    live = token[:n] >= 0
    return token[:n][live], np.append(0, np.cumsum(live))[offsets]


class _Encoder:
    """Encodes blocks of texts; remembers the ids of pieces between blocks."""

    def __init__(self, lines: bytes) -> None:
        self.vocabulary, self.split = _vocabulary(lines), Splitter()
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and each text's first (one more entry than texts)."""
        if len(self.known) > KEPT_PIECES:
            self.forget()
        read, new, sizes = [], [], []
        for _, part, at in cut(data, offsets, 1 << 19):
            starts = self.split.starts(part, at)
            hashes, first, which = np.unique(self.split.hashes(part, starts), return_index=True, return_inverse=True)
            places = np.array([self.known.setdefault(h, len(self.known)) for h in hashes.tolist()], np.int64)
            fresh = first[places >= len(self.offsets) - 1 + len(sizes)]
            fresh = fresh[np.argsort(places[places >= len(self.offsets) - 1 + len(sizes)])]
            ends = np.append(starts[1:], len(part))
            new.append(take_runs(part, np.append(starts, len(part)), fresh)[0])
            sizes.extend((ends - starts)[fresh].tolist())
            read.append((places[which].astype(np.int32), np.diff(np.searchsorted(starts, at))))
        if sizes:
            ids, first = replay_merges(np.concatenate(new), np.cumsum([0, *sizes]), self.vocabulary)
            self.offsets = np.append(self.offsets, len(self.ids) + first[1:])
            self.ids = np.append(self.ids, ids.astype(np.int32))
        out, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for places, pieces in read:
            ids, ends = take_runs(self.ids, self.offsets, places)
            out.append(ids)
            counts.append(np.diff(np.append(0, ends)[np.append(0, np.cumsum(pieces))]))
        return np.concatenate(out), np.cumsum(np.concatenate(counts))


def _with(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    """The batch with the column last, in place of one of the same name."""
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != name.lower()]
    return pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column], [*(batch.schema.names[i] for i in kept), name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*(f for f in df.schema if f.name.lower() != name.lower()), T.StructField(name, kind)])


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add each whole text's token ids, without special tokens.

    `ranks` is a file of base64 tokens and their ranks, read once by the driver. A null or empty
    text has no ids. A column that is already called `ids` is replaced; others stay as they are.
    """
    with open(ranks, "rb") as file:
        lines = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(lines)
        for batch in batches:
            row = 0
            for row, data, offsets in slices(batch.column(text), BLOCK_BYTES):
                values, at = encoder(data, offsets)
                column = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values))
                yield _with(batch.slice(row, len(column)), ids, column)

    return docs.mapInArrow(run, _schema(docs, ids, T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each row's token ids stand for; no ids, or null, give no bytes.

    An id may cut a character in two, so the result is binary. A column that is already called
    `decoded` is replaced.
    """
    with open(ranks, "rb") as file:
        lines = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(lines)
        for batch in batches:
            column = batch.column(ids)
            at = np.append(0, np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(np.int64)
            values = column.flatten().to_numpy(zero_copy_only=False)
            for row, part, offsets in cut(values, at, BLOCK_BYTES // 8):
                text, ends = take_runs(vocabulary.text, vocabulary.offsets, part)
                where = np.append(0, ends)[offsets].astype(np.int32)
                out = pa.Array.from_buffers(pa.binary(), len(where) - 1, [None, pa.py_buffer(where), pa.py_buffer(text)])
                yield _with(batch.slice(row, len(out)), decoded, out)

    return encoded.mapInArrow(run, _schema(encoded, decoded, T.BinaryType()))
