"""Removes lines that repeat an earlier line of the corpus, exactly or up to one small edit.

Edits are counted in words, or in characters where a line has few words: a short line, or one in
a script without spaces. Two lines are one unit apart when one was replaced, added or left out. Such lines meet under
the hash of a variant with one unit deleted: both lose the unit at the same place, or the longer
line loses its extra unit and equals the shorter. A variant therefore also says which place it
lost, so that all lines under one key are truly neighbours and the earliest of them decides for
all; no pairs are formed. One of a line's halves is untouched by a single edit, so only
lines that share a half with another line emit variants, and only of the other half.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.storage import written
from chartwatch.llm.words import WordHasher, mix, powers, slices, take_runs

#: From so many words on, an edit is a word; below, a character. Lines with fewer characters than the second number are
#: hardly the same with one of them changed, and only go as exact repeats.
WORDS, CHARACTERS = 6, 12
#: Texts are hashed in slices of about so many bytes.
SLICE = 1 << 19
_HALF, _PLACE, _SHORTER = (np.uint64(x) for x in (0x51ED27, 0xA5B357, 0xC2B2AE))


class _Runs:
    """Hashes of any run of the words of a slice, from one running sum."""

    def __init__(self, words: np.ndarray) -> None:
        self.up, self.down = powers(len(words) + 2)
        self.sums = np.append(np.uint64(0), np.cumsum(words * self.up[: len(words)]))

    def raw(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (self.sums[last] - self.sums[first]) * self.down[first]

    def without(self, first: np.ndarray, last: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The run from first to last, less the word at `at`."""
        return self.raw(first, at) + self.raw(at + 1, last) * self.up[at - first]


def _characters(data: np.ndarray, breaks: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the characters of some lines, each with the white space before it, and how many each line has."""
    text, ends = take_runs(data, breaks, lines)
    text = text + 32 * ((text >= 65) & (text <= 90)).astype(np.uint8)
    white = (text == 32) | (text >= 9) & (text <= 13)
    at = np.flatnonzero(~white & (text & 0xC0 != 0x80))
    after, code, inside = np.append(text, np.zeros(3, np.uint8)), text[at].astype(np.uint64), np.ones(len(at), bool)
    for k in (1, 2, 3):
        inside &= after[at + k] & 0xC0 == 0x80
        code = np.where(inside, code << np.uint64(8) | after[at + k], code)
    first = np.searchsorted(at, np.append(0, ends))
    spaced = np.append(False, white)[at]
    spaced[first[:-1][np.diff(first) > 0]] = False
    return mix(code << np.uint64(1) | spaced.astype(np.uint64)), np.diff(first)


def _units(data: np.ndarray, breaks: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the units of all lines, each line's first unit, and whether it has enough for a near repeat."""
    n = np.diff(first)
    short = (n > 0) & (n < WORDS)
    characters, counts = _characters(data, breaks, np.flatnonzero(short))
    sizes = n.copy()
    sizes[short] = counts
    units, by_character = np.empty(sizes.sum(), np.uint64), np.repeat(short, sizes)
    units[by_character], units[~by_character] = characters, words[np.repeat(~short, n)]
    return units, np.append(0, np.cumsum(sizes)), sizes >= np.where(short, CHARACTERS, WORDS)


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with words: where it is, its hash, and, if it is long enough, the keys of its halves (first halves, then last halves)."""
    hasher = WordHasher()
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), SLICE):
            breaks = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1, offsets[-1:]]))
            words, first = hasher(data, breaks)
            units, first_unit, long = _units(data, breaks, words, first)
            text = np.searchsorted(offsets, breaks[:-1], "right") - 1
            line = np.arange(len(text)) - np.searchsorted(text, text)
            # a break at a text's last byte ends with an empty line that has no words
            filled = np.diff(first) > 0
            a, b, text, line, long = (x[filled] for x in (first[:-1], first[1:], text, line, long))
            hashes = mix(_Runs(words).raw(a, b) + (b - a).astype(np.uint64)).view(np.int64)
            ends = np.append(0, np.cumsum(4 * long)).astype(np.int32)
            runs, a, b = _Runs(units), first_unit[:-1][filled][long], first_unit[1:][filled][long]
            n = b - a
            keys = []
            for base in (n, n - 1):
                half, size = base // 2, base.astype(np.uint64) * _HALF
                keys += [(runs.raw(a, a + half), size), (runs.raw(b - base + half, b), size + np.uint64(1))]
            keys = np.stack([mix(h ^ mix(tag)) for h, tag in (keys[0], keys[2], keys[1], keys[3])], 1).view(np.int64)
            where = batch.select(["id", "version"]).slice(row, len(offsets) - 1).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [where.column("id"), where.column("version"), pa.array(line.astype(np.int32)), pa.array(hashes),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))],
                ["id", "version", "line", "hash", "halves"],
            )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line under the hashes of its variants; `role` 0: a unit lost at this place, 1: the line itself, 2: the line less a unit."""
    hasher = WordHasher()
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), 1 << 18):
            part = batch.slice(row, len(offsets) - 1)
            units, first, _ = _units(data, offsets, *hasher(data, offsets))
            runs, a, n = _Runs(units), first[:-1], np.diff(first)
            which = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(which)) - a[which]
            middle = (n[which] - 1) // 2
            same_start, same_end = (part.column(c).to_numpy(zero_copy_only=False)[which] for c in ("same_start", "same_end"))
            wanted = same_start & (at >= middle) | same_end & (at <= middle)
            which, at = which[wanted], at[wanted]
            less = runs.without(a[which], a[which] + n[which], a[which] + at)
            size = n[which].astype(np.uint64)
            keys = [mix(less ^ mix(size * _PLACE + at.astype(np.uint64))), mix(runs.raw(a, a + n) ^ mix(n.astype(np.uint64) * _SHORTER)), mix(less ^ mix((size - np.uint64(1)) * _SHORTER))]
            owner = np.concatenate([which, np.arange(len(n)), which])
            role = np.repeat(np.arange(3, dtype=np.int8), [len(which), len(n), len(which)])
            rows = part.select(["id", "line", "hash"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(role), *rows.columns], ["key", "role", "id", "line", "hash"])


def units_of(line: str) -> list:
    """The words of a line, or its characters with the white space before them if it has few words."""
    words = line.encode().lower().split()
    return words if len(words) >= WORDS else re.findall(" ?[^ ]", b" ".join(words).decode())


def distance_at_most_one(a: list, b: list) -> bool:
    """Whether two lists differ by one replaced, added or missing unit at most."""
    start = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[start + i :] == b[start + j :] for i, j in ((1, 1), (1, 0), (0, 1), (0, 0)))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = (map(units_of, batch.column(c).to_pylist()) for c in ("text", "other"))
        yield batch.select(["hash"]).filter(pa.array([distance_at_most_one(a, b) for a, b in zip(*lines)], pa.bool_()))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that an earlier line already says.

    Lines are compared by their words, in lower case for A to Z. Earlier means a smaller key, then
    a smaller line number; a line goes when any earlier line has the same words or is one unit apart, whether or
    not that one stays. A unit is a word in lines of six words or more, and a character with the white space before it in others, of which
    they need twelve. Lines without words stay. All columns stay; `lines_dropped` is added, or replaced. A null text
    stays null. Rows without a key come last. Rows that repeat key and text count as one document.
    """
    last = (1 << 63) - 1
    own = F.coalesce(F.col(key).cast("bigint"), F.lit(last)).alias("id"), F.xxhash64(text).alias("version")
    texts = docs.select(*own, F.col(text).alias("text"))
    lines = written(texts.mapInArrow(_halves, "id BIGINT, version BIGINT, line INT, hash BIGINT, halves ARRAY<BIGINT>"), "lines")
    firsts = written(lines.groupBy("hash").agg(F.min(F.struct("id", "version", "line")).alias("first")), "first-lines")

    halves = lines.select("hash", F.posexplode("halves").alias("part", "half"))
    common = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("half")
    sharing = halves.join(common, "half").groupBy("hash").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    sharing = sharing.select("hash", (F.col("low") < 2).alias("same_start"), (F.col("high") > 1).alias("same_end"))
    places = written(firsts.join(sharing, "hash").select("hash", "first.*", "same_start", "same_end"), "sharing-lines")
    split = texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    split = written(split.join(places, ["id", "version", "line"]).dropDuplicates(["hash"]).drop("version"), "sharing-texts")

    variants = split.mapInArrow(_variants, "key BIGINT, role TINYINT, id BIGINT, line INT, hash BIGINT")
    place = F.struct("id", "line", "hash")
    earliest = variants.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), *(F.min(F.when(F.col("role") == r, place)).alias(f"first_{r}") for r in range(3)))
    earliest = earliest.where("low < high").drop("low", "high")
    other = F.when(F.col("role") == 0, F.col("first_0")).when(F.col("role") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    pairs = variants.join(earliest, "key").withColumn("other", other).where(F.col("other") < place)
    pairs = pairs.groupBy("hash").agg(F.min("other").alias("other")).select("hash", F.col("other.hash").alias("other_hash"))
    known = split.select("hash", "text")
    pairs = pairs.join(known, "hash").join(known.toDF("other_hash", "other"), "other_hash")
    near = written(pairs.select("hash", "text", "other").mapInArrow(_verified, "hash BIGINT"), "near-lines").withColumn("near", F.lit(True))

    gone = lines.join(firsts.join(near, "hash", "left"), "hash").where(F.col("near") | (F.struct("id", "version", "line") != F.col("first")))
    gone = gone.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("line").alias("_gone"))
    rows = docs.drop("lines_dropped").withColumns({"_id": own[0], "_version": own[1]}).join(gone, ["_id", "_version"], "left")
    # the numbers that stay are found by hashing, so the work follows a text's length however many lines it has
    stay = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    kept = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(F.transform(stay(lines), lambda k: F.get(lines, k)), "\n"))[0]
    rows = rows.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
    return rows.withColumn("lines_dropped", F.coalesce(F.size("_gone"), F.lit(0))).select(*docs.drop("lines_dropped").columns, "lines_dropped")
