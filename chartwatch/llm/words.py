"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than space and the control characters tab to carriage
return. Its hash is a polynomial in the word's bytes, read off one running sum over the
text, so the cost is a few vector operations per byte however long the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds the working memory to about 40 times as much.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base, and of its inverse modulo 2 ** 64."""
    out = np.ones((2, n), np.uint64)
    out[0, 1:], out[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return np.multiply.accumulate(out[0]), np.multiply.accumulate(out[1])


class WordHasher:
    """Hashes the words of text slices; keeps the tables of powers between calls.

    `separators` says for each byte whether it lies between words.
    """

    def __init__(self, separators: np.ndarray = _SPACE) -> None:
        self._between = separators
        self._up, self._down = powers(1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of the texts `data[offsets[i]:offsets[i + 1]]`, in order, and each text's first word (one more entry than texts)."""
        n = len(data)
        if len(self._up) <= n:
            self._up, self._down = powers(n + 1)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = ~self._between[data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # a text's first byte starts a word even when the previous text ended without a space
        cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        starts[cuts] = ends[cuts] = True
        first, last = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[:n], out=sums[1:])
        hashes = mix((sums[last] - sums[first]) * self._down[first])
        return hashes, np.searchsorted(first, offsets)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins (one more entry than texts); a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes, as (first text, bytes, offsets from 0)."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a string column in runs of about `size` bytes."""
    return cut(*text_bytes(column), size)


def take_runs(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `values[offsets[i]:offsets[i + 1]]` for each i of `index`, end to end, and each run's end."""
    lengths = (offsets[1:] - offsets[:-1])[index]
    ends = np.cumsum(lengths)
    at = np.repeat(offsets[:-1][index] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
    return values[at], ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; fewer words count as one run, none give no run."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    size = min(size, len(words))
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words[k : k + n]
    return np.unique(mix(total))
