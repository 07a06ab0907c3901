"""How two tokenizers cut the same texts, and how often each two of their tokens overlap.

Both tokenizers cover a text's bytes without gaps, so every place where a token of either ends
closes one pair of overlapping tokens, and every place where both end closes a group. A first
pass over the corpus encodes the texts and finds the distinct pairs of token ids. They get a
minimal perfect hash, which gives each pair a slot of its own in a dense vector: counts of all
parts of the corpus are then added up vector by vector, in a tree. A second pass aligns the
texts again and looks the counts up; a pair is only taken from a slot that holds that very pair.

Pairs are dealt into segments of bounded size, each with its own hash and vector, so no task
holds more than one segment while counting. The second pass takes as many segments at a time as
fit a fixed size, and goes over the texts again if there are more.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.storage import written
from chartwatch.llm.words import cut, mix, take_runs

#: How the byte-level tokenizer splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pairs in a segment, and in the segments that one look-up pass sends to the tasks (about 30 bytes each).
SEGMENT_PAIRS, PASS_PAIRS = 1 << 17, 1 << 21
#: Pairs that a task holds before it hands them on, vectors added up at a time, and tokens aligned at a time.
HELD_PAIRS, BRANCHES, SLICE_TOKENS = 1 << 20, 8, 1 << 16

CODED = "doc_id BIGINT, a ARRAY<INT>, b ARRAY<INT>, n_best BIGINT, count_sum BIGINT"


class ByteLevel:
    """A byte-level BPE tokenizer from its JSON file; special tokens are ordinary text."""

    def __init__(self, spec: str) -> None:
        found = json.loads(spec)
        model, split = found["model"], found["pre_tokenizer"] or {}
        special = {t["content"] for t in found["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = [model["vocab"][left + right] for left, right in merges]
        if model["type"] != "BPE" or found["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or ids != sorted(ids):
            raise ValueError("not a byte-level BPE tokenizer whose ids follow its merges")
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._library = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._library.encode_ordinary(" " + text)


class Pieces:
    """A sentencepiece model with byte fallback, which puts a space before each text itself."""

    def __init__(self, model: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(self._library.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._library.id_to_piece(i)
        if self._library.is_control(i):
            return b""
        return bytes([int(piece[3:5], 16)]) if self._library.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._library.encode(text, num_threads=1)


@lru_cache(1)
def _tokenizers(spec: str, model: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(spec), Pieces(model)


def _encoded(batches: Iterator[pa.RecordBatch], spec: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """Token ids of both tokenizers; none where the tokens of either do not give back the text."""
    both = _tokenizers(spec, model)
    for batch in batches:
        for start in range(0, len(batch), 256):
            part = batch.slice(start, 256)
            found: tuple[list, list] = [], []
            for text in part.column("text").to_pylist():
                ids = [t.encode(text) for t in both] if text else [[], []]
                if text and any(b"".join(map(t.tokens.__getitem__, own)) != b" " + text.encode() for t, own in zip(both, ids)):
                    ids = [[], []]
                for side, own in zip(found, ids):
                    side.append(np.array(own, np.int32))
            nothing = pa.array(np.zeros(len(part), np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(_lists, found), nothing, nothing], ["doc_id", "a", "b", "n_best", "count_sum"])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])))


class Alignment:
    """The tokens of some texts, end to end, and where those of the two tokenizers end together.

    `ends` are the bytes at which a token of either side ends; there, `left` and `right` are the tokens that contain the byte before.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> None:
        self.a, self.b = a, b
        self.a_ends, self.b_ends = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
        self.ends = np.union1d(self.a_ends, self.b_ends)
        self.left, self.right = np.searchsorted(self.a_ends, self.ends), np.searchsorted(self.b_ends, self.ends)
        self.common = self.ends[(self.a_ends[self.left] == self.ends) & (self.b_ends[self.right] == self.ends)]

    def pairs(self) -> np.ndarray:
        """The ids of each two overlapping tokens, as one number."""
        return self.a[self.left].astype(np.int64) << 32 | self.b[self.right]

    def groups(self, first: np.ndarray) -> pa.Array:
        """The groups of each text as `a1,a2|b1;a3|b2,b3`; `first` is each text's first token of both sides together."""
        a_group, b_group = np.searchsorted(self.common, self.a_ends), np.searchsorted(self.common, self.b_ends)
        a_at = np.arange(len(self.a)) + np.searchsorted(b_group, a_group)
        b_at = np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")
        ids, after = np.zeros(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[a_at], ids[b_at] = self.a, self.b
        if len(ids):
            after[a_at[self.a_ends == self.common[a_group]]] = ord("|")
            after[b_at[self.b_ends == self.common[b_group]]] = ord(";")
        text, ends = take_runs(*_decimals(int(ids.max(initial=0)).bit_length()), ids)
        text[ends - 1] = after
        # a text does not end with a separator
        where = np.append(0, ends)[first]
        filled = where[1:] > where[:-1]
        text = np.delete(text, where[1:][filled] - 1)
        where = where - np.append(0, np.cumsum(filled))
        return pa.Array.from_buffers(pa.string(), len(where) - 1, [None, pa.py_buffer(where.astype(np.int32)), pa.py_buffer(text)])


@lru_cache(2)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal text of every number of so many bits with one place for a separator, and where each begins."""
    texts = [b"%d," % i for i in range(1 << bits)]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def _aligned(batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[pa.RecordBatch, Alignment, np.ndarray, np.ndarray]]:
    """The texts of a batch in slices, with their alignment and each text's first token on either side."""

    def side(name: str) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column(name)
        return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy())).astype(np.int64)

    (a, a_first), (b, b_first) = side("a"), side("b")
    for row, part, first in cut(a, a_first, SLICE_TOKENS):
        other = b_first[row : row + len(first)]
        yield batch.slice(row, len(first) - 1), Alignment(part, b[other[0] : other[-1]], sizes), first, other - other[0]


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, which = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
    links = np.zeros(len(pairs), np.int64)
    np.add.at(links, which, np.concatenate([n for _, n in held]))
    return pairs, links


def _linked_pairs(batches: Iterator[pa.RecordBatch], sizes: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a task and their links; a pair may come again when there are very many."""
    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for batch in batches:
        for _, texts, _, _ in _aligned(batch, sizes):
            held.append(np.unique(texts.pairs(), return_counts=True))
            if sum(len(p) for p, _ in held) > HELD_PAIRS:
                held = [_summed(held)]
                if len(held[0][0]) > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], ["pair", "links"])
                    held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(held))], ["pair", "links"])


class PerfectHash:
    """A minimal perfect hash: every key of a set has a slot of its own, and there are as many slots as keys.

    Keys that meet no other in a bit array twice their number are marked there; the others try
    the next, smaller array. A key's slot is the number of marks before its own.
    """

    def __init__(self, marks: list[np.ndarray]) -> None:
        self.marks = marks
        counts = np.cumsum([0, *(int(m.sum()) for m in marks)])
        self.ranks = [np.cumsum(m, dtype=np.int32) + (before - 1) for m, before in zip(marks, counts)]

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) + mix(np.full(1, level + 1, np.uint64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct keys."""
        marks: list[np.ndarray] = []
        while len(keys):
            at = cls.places(keys, len(marks), 2 * len(keys))
            marks.append(np.bincount(at, minlength=2 * len(keys)) == 1)
            keys = keys[~marks[-1][at]]
        return cls(marks)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot, or -1, for keys that are not in the set."""
        slots, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (marks, ranks) in enumerate(zip(self.marks, self.ranks)):
            at = self.places(keys[open_], level, len(marks))
            marked = marks[at]
            slots[open_[marked]] = ranks[at[marked]]
            open_ = open_[~marked]
        return slots


def _segment(pairs: np.ndarray, segments: int) -> np.ndarray:
    return (mix(pairs.view(np.uint64)) % np.uint64(segments)).astype(np.int64)


def _with_segment(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("segment", pa.array(_segment(batch.column("pair").to_numpy(), segments)))


def _slot_order(rows: pa.Table) -> pa.Table:
    """One row for a segment: its pairs in the order of their slots."""
    pairs = np.unique(rows.column("pair").to_numpy())
    ordered = np.empty_like(pairs)
    ordered[PerfectHash.of(pairs)(pairs)] = pairs
    return pa.table({"segment": rows.column("segment")[:1], "pairs": _long_lists([ordered])})


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array(arrays, pa.list_(pa.int64()))


def pair_counts(found: DataFrame, segments: int) -> DataFrame:
    """Sum `links` over equal `pair`s: one row for each segment of pairs, with `segment`, `pairs` and `links` in slot order."""
    distinct = found.select("pair").distinct()
    dealt = lambda rows, schema: rows.mapInArrow(lambda batches: _with_segment(batches, segments), f"{schema}, segment BIGINT")
    slots = written(dealt(distinct, "pair BIGINT").groupBy("segment").applyInArrow(_slot_order, "segment BIGINT, pairs ARRAY<BIGINT>"), "pair-slots")

    def vector(rows: pa.Table, own: pa.Table) -> pa.Table:
        """The links of one branch as a dense vector."""
        pairs, total = own.column("pairs")[0].values.to_numpy(), np.zeros(len(own.column("pairs")[0]), np.int64)
        np.add.at(total, PerfectHash.of(pairs)(rows.column("pair").to_numpy()), rows.column("links").to_numpy())
        return pa.table({"segment": own.column("segment"), "branch": own.column("branch"), "links": _long_lists([total])})

    def added(rows: pa.Table) -> pa.Table:
        total = np.sum([v.values.to_numpy() for v in rows.column("links")], 0)
        return pa.table({"segment": rows.column("segment")[:1], "branch": rows.column("branch")[:1], "links": _long_lists([total])})

    branches = max(1, -(-found.count() // (segments * HELD_PAIRS)))
    rows = dealt(found, "pair BIGINT, links BIGINT").withColumn("branch", F.pmod(F.spark_partition_id(), F.lit(branches)).cast("bigint"))
    copies = slots.withColumn("branch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(branches - 1).cast("bigint"))))
    vectors = rows.groupBy("segment", "branch").cogroup(copies.groupBy("segment", "branch")).applyInArrow(vector, "segment BIGINT, branch BIGINT, links ARRAY<BIGINT>")
    while branches > 1:
        branches = -(-branches // BRANCHES)
        vectors = vectors.withColumn("branch", F.floor(F.col("branch") / BRANCHES)).groupBy("segment", "branch").applyInArrow(added, "segment BIGINT, branch BIGINT, links ARRAY<BIGINT>")
    return slots.join(vectors.drop("branch"), "segment")


def _look_up(sizes: tuple[np.ndarray, np.ndarray], tables: dict[int, tuple[np.ndarray, np.ndarray]], highest: np.ndarray, segments: int, last: bool) -> Callable:
    """Adds the counts of the pairs in some segments to each text's; the last pass also describes the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {s: PerfectHash.of(pairs) for s, (pairs, _) in tables.items()}
        for batch in batches:
            for rows, texts, a_first, b_first in _aligned(batch, sizes):
                pairs, which = np.unique(texts.pairs(), return_inverse=True)
                counts, own = np.zeros(len(pairs), np.int64), _segment(pairs, segments)
                for s, (known, links) in tables.items():
                    asked = np.flatnonzero(own == s)
                    slots = hashes[s](pairs[asked])
                    right = (slots >= 0) & (known[slots] == pairs[asked])
                    counts[asked[right]] = links[slots[right]]
                best = (counts > 0) & (counts == highest[pairs & 0xFFFFFFFF])
                # each text's links lie between the bytes where it begins and ends
                link = np.searchsorted(texts.ends, np.append(0, texts.a_ends)[a_first], "right")
                total = lambda values: np.diff(np.append(0, np.cumsum(values[which]))[link])
                sums = [pa.array(rows.column(name).to_numpy() + total(v)) for name, v in (("n_best", best.astype(np.int64)), ("count_sum", counts))]
                if not last:
                    yield pa.RecordBatch.from_arrays([*rows.columns[:3], *sums], rows.schema.names)
                    continue
                together = np.searchsorted(texts.common, np.append(0, texts.a_ends)[a_first], "right")
                sizes_ = [pa.array(np.diff(x).astype(np.int64)) for x in (a_first, b_first, together, link)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *sizes_, *sums, texts.groups(a_first + b_first)], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return run


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and a sentencepiece model (B) in every whole text.

    `byte_level` is a JSON file and `pieces` a model file, both read once by the driver. Texts
    get a space in front and no special tokens. Returns for each row `doc_id`, the numbers of
    tokens `n_a` and `n_b`, `n_groups` (shortest runs of both that cover the same bytes),
    `n_links` (overlapping tokens), `count_sum` (over the links, how many links of the corpus have the same two ids),
    `n_best` (links whose count is the highest of their B id) and `groups` as `a1,a2|b1;a3|b2,b3`.

    A null or empty text, or one that either tokenizer changes, has no tokens. Rows without an id, and rows that
    repeat one, count like all others.
    """
    with open(byte_level, encoding="utf-8") as file:
        spec = file.read()
    with open(pieces, "rb") as file:
        model = file.read()
    sizes = tuple(np.array([len(t) for t in side.tokens]) for side in _tokenizers(spec, model))
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    coded = written(rows.mapInArrow(lambda batches: _encoded(batches, spec, model), CODED), "coded-texts")
    found = written(coded.select("a", "b").mapInArrow(lambda batches: _linked_pairs(batches, sizes), "pair BIGINT, links BIGINT"), "linked-pairs")
    segments = max(1, -(-found.select("pair").distinct().count() // SEGMENT_PAIRS))
    counts = written(pair_counts(found, segments), "pair-counts")

    # one number for each token of B, so no larger than its vocabulary
    each = counts.select(F.explode(F.arrays_zip("pairs", "links")).alias("x")).groupBy(F.col("x.pairs").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")).agg(F.max("x.links").alias("links"))
    highest = np.zeros(len(sizes[1]), np.int64)
    for row in each.collect():
        highest[row["b"]] = row["links"]
    step = max(1, PASS_PAIRS // SEGMENT_PAIRS)
    for start in range(0, segments, step):
        part = counts.where(F.col("segment").between(start, start + step - 1)).select("segment", "pairs", "links").toArrow()
        tables = {s.as_py(): (pairs.values.to_numpy(), links.values.to_numpy()) for s, pairs, links in zip(*part.columns)}
        last = start + step >= segments
        schema = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT, count_sum BIGINT, groups STRING" if last else CODED
        coded = coded.mapInArrow(_look_up(sizes, tables, highest, segments, last), schema)
        coded = coded if last else written(coded, "coded-texts")
    return coded
