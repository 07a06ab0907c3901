"""Counts a byte-level BPE tokenizer's tokens without tokenizing: the tokenizer compiled into transducers.

Texts are cut into pieces by one transducer, whose chunk state maps compose by a parallel
prefix scan (`pieces`). A second, deterministic transducer reads a piece's bytes; each of its
transitions carries the change in the number of tokens, so a piece's count is the sum along
its path. Its states are compiled when a text first reaches them.

The second transducer rests on two facts about merges: the last token of a byte string's
encoding determines the rest, and a sequence of tokens is an encoding exactly when each two
neighbours are the encoding of their own bytes. A state therefore holds, for each earlier
position from which a longer token could still grow, the bytes read since, the last token
before it, and how many tokens fewer there were.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers.pre_tokenizers import ByteLevel

from chartwatch.llm.pieces import Splitter
from chartwatch.llm.words import slices

#: Pieces and states that a Python worker keeps before it starts afresh; bounds memory, never results.
KEPT_PIECES = 1 << 20
KEPT_STATES = 1 << 17
NEVER = 1 << 60


class Transducer:
    """Token counts of single pieces under the merges of a byte-level BPE tokenizer."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(merges)])}
        # the tokens at a token's end and start while it is merged together, each with the rank at which it is used up
        self.ends = {bytes([b]): ((bytes([b]), NEVER),) for b in range(256)}
        self.starts = dict(self.ends)
        for rank, (left, right) in enumerate(merges):
            if left + right not in self.ends and self._crossing(left, right) == (left, right):
                for side, part in ((self.ends, right), (self.starts, left)):
                    side[left + right] = (*side[part][:-1], (part, rank), (left + right, NEVER))
        self.growing = {t[:k] for t in self.ends for k in range(1, len(t))}
        self.forget()

    def _crossing(self, left: bytes, right: bytes) -> tuple[bytes, bytes] | None:
        """The first merge between the two neighbouring tokens while their bytes are encoded; none if both stay."""
        if left not in self.ends or right not in self.starts:
            return b"", b""
        ends, starts, i, j = self.ends[left], self.starts[right], 0, 0
        while True:
            (x, x_until), (y, y_until) = ends[i], starts[j]
            rank = self.ranks.get((x, y), NEVER)
            if rank < x_until and rank <= y_until and rank < NEVER:
                return x, y
            if x_until == y_until == NEVER:
                return None
            i, j = (i + 1, j) if x_until <= y_until else (i, j + 1)

    def forget(self) -> None:
        self.paths = [((b"", b"", 0),)]
        self.states = {self.paths[0]: 0}
        #: By state and byte: the next state, and the change in the number of tokens plus 128 in the last eight bits.
        self.steps: dict[int, int] = {}

    def _compile(self, state: int, byte: int) -> int:
        """Add the transition from a state by a byte."""
        paths = [(read + bytes([byte]), last, count) for read, last, count in self.paths[state >> 8]]
        for token, last, count in paths:
            if token in self.ends and (not last or self._crossing(last, token) is None):
                break
        more = count + 1
        after = (*((read, last, count - more) for read, last, count in paths if read in self.growing), (b"", token, 0))
        if after not in self.states:
            self.states[after] = len(self.paths)
            self.paths.append(after)
        self.steps[state | byte] = step = self.states[after] << 8 | more + 128
        return step

    def count(self, piece: bytes) -> int:
        if len(self.paths) > KEPT_STATES:
            self.forget()
        get, state, total = self.steps.get, 0, 0
        for byte in piece:
            step = get(state | byte) or self._compile(state, byte)
            total += step & 255
            state = step & ~255
        return total - 128 * len(piece)


def _bytes_of(token: str, alphabet: dict[str, int]) -> bytes:
    return bytes(alphabet[c] for c in token)


class _Counter:
    """Token counts of slices of texts; remembers the counts of pieces between slices."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or model.get("ignore_merges") or spec["normalizer"] or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split["add_prefix_space"]:
            raise ValueError("not a byte-level BPE tokenizer without normalizer and prefix space")
        # the printable character that stands for each byte in the file
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        alphabet = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer([(_bytes_of(a, alphabet), _bytes_of(b, alphabet)) for a, b in merges])
        self.special = {t["content"].encode() for t in spec["added_tokens"]}
        self.split = Splitter(tuple(self.special))
        self.known: dict[int, int] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        starts, text = self.split.starts(data, offsets), data.tobytes()
        hashes, first, which = np.unique(self.split.hashes(data, starts), return_index=True, return_inverse=True)
        ends = np.append(starts[1:], len(data))[first].tolist()
        counts = []
        for h, a, b in zip(hashes.tolist(), starts[first].tolist(), ends):
            if h not in self.known:
                piece = text[a:b]
                self.known[h] = 1 if piece in self.special else self.transducer.count(piece)
            counts.append(self.known[h])
        total = np.append(0, np.cumsum(np.array(counts, np.int64)[which]))
        return np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(1)
def _counter(tokenizer: str) -> _Counter:
    return _Counter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    `tokenizer` is the JSON file of a byte-level BPE tokenizer, read once by the driver. Its
    added tokens count as one wherever their strings occur; none are added at the ends. A null
    or empty text has 0 tokens. A column already called `count` is replaced; others stay.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(spec)
        for batch in batches:
            found = [counter(data, offsets) for _, data, offsets in slices(batch.column(text))]
            kept = [i for i, n in enumerate(batch.schema.names) if n.lower() != count.lower()]
            column = pa.array(np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), column], [*(batch.schema.names[i] for i in kept), count])

    fields = [f for f in docs.schema if f.name.lower() != count.lower()]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(count, T.LongType())]))
