"""Near-duplicate documents: links between texts that share most of their word runs.

A text's signature has one value for each of 64 hash functions: the smallest hash of its
five-word runs. Each value posts the document in the list of that coordinate and value. Two
texts of similarity 0.75 share about 48 values, so pairs with fewer than 32 are not looked at:

* Values that no other text has are skipped, and with them every text left with fewer than 32.
* Of the others, a text is listed only under its rarest values, so many that a pair with 32
  common values must meet in a list (prefix). Frequent values are only compared, never listed.
* The common values of texts that meet are counted on their whole signatures.

What remains is confirmed on the full sets of word runs. Lists can be long, and pairs within
them are never written out. First every text is compared with the most typical text of its
lists, which ties large groups of copies together. Then only texts outside a list's main group
are compared with the rest, in blocks of bounded size, and asked once for each group whether
any of its members is similar enough. No link between different groups is lost that way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwatch.llm.components import components
from chartwatch.llm.storage import release, written
from chartwatch.llm.words import WordHasher, mix, shingles, slices

#: Words in a run, and the least similarity of a link as a percentage of common runs.
RUN_WORDS = 5
LEAST_PERCENT = 75
#: Hash functions of a signature (64 fit the bits of a long), and how many values a candidate pair must share.
#: A pair at the least similarity shares fewer with a chance of about one in 100,000.
COORDINATES = 64
MATCHES = 32
#: Texts of either side that one task compares at once, and bytes of text that it hashes at once.
BLOCK_ROWS, SLICE = 512, 1 << 19

_MULTIPLY = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_ADD = mix(np.arange(1001, COORDINATES + 1001, dtype=np.uint64))


def _run_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct word runs of each text."""
    for _, data, offsets in slices(texts, SLICE):
        words, first = hasher(data, offsets)
        for a, b in zip(first[:-1], first[1:]):
            yield shingles(words[a:b], RUN_WORDS)


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: `doc_id`, `n_shingles`, `set_hash` (of the set of runs) and `signature` (null without runs)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1), SLICE):
                words, first = hasher(data, offsets)
                sets = [shingles(words[a:b], RUN_WORDS) for a, b in zip(first[:-1], first[1:])]
                sizes = np.array([len(s) for s in sets])
                digests = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
                values = np.zeros((len(sets), COORDINATES), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    runs, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                    for k in range(COORDINATES):
                        values[full, k] = mix(np.minimum.reduceat(runs * _MULTIPLY[k] + _ADD[k], starts) + _ADD[k])
                signature = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), pa.array(values.view(np.int64).reshape(-1)), mask=pa.array(sizes == 0)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), signature],
                    ["doc_id", "n_shingles", "set_hash", "signature"],
                )

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id BIGINT, n_shingles BIGINT, set_hash BIGINT, signature ARRAY<BIGINT>")


def _listed(nodes: DataFrame) -> DataFrame:
    """Texts that share enough values with others.

    Returns `node`, `signature`, `weight` (how many texts share its values, over all values) and
    `prefix` (a bit for each coordinate whose value lists the text).
    """
    values = nodes.select("node", "set_hash", F.posexplode("signature").alias("coordinate", "value"))
    shared = values.groupBy("value").count().where(F.col("count") > 1)
    mine = values.join(shared, "value").groupBy("node", "set_hash")
    mine = mine.agg(F.sort_array(F.collect_list(F.struct("count", "value", "coordinate"))).alias("mine"))
    mine = mine.where(F.size("mine") >= MATCHES)
    rarest = F.slice("mine", F.lit(1), F.size("mine") - (MATCHES - 1))
    prefix = F.aggregate(rarest, F.lit(0).cast("bigint"), lambda bits, v: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), v["coordinate"])))
    weight = F.aggregate("mine", F.lit(0).cast("bigint"), lambda total, v: total + v["count"])
    return nodes.join(mine.select("node", "set_hash", prefix.alias("prefix"), weight.alias("weight")), ["node", "set_hash"]).drop("set_hash")


def _side_by_side(
    asks: DataFrame, members: DataFrame, group: str, details: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `compare` on the asks and the members of each group, in blocks of bounded size.

    A group of any size is spread over tasks: its asks and its members are dealt into blocks, and
    each block of asks meets each block of members once. Both tables have the columns `group`, `id`
    and the same others. `details` holds what is to be compared, by `id`; it joins the rows only once
    they are dealt, so that texts and signatures aren't moved to count a group.
    """
    blocks = lambda rows, name: rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(asks, "ask_blocks").join(blocks(members, "member_blocks"), group)

    def dealt(rows: DataFrame, own: str, other: str, asking: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        return rows.join(sizes, group).select(F.col(group).alias("group"), own_block, every, F.lit(asking).alias("asking"), *(c for c in rows.columns if c != group))

    both = dealt(asks, "ask", "member", True).unionByName(dealt(members, "member", "ask", False)).join(details, "id")

    def run(rows: pa.Table) -> pa.Table:
        asking = rows.column("asking")
        return compare(rows.filter(asking), rows.filter(pa.compute.invert(asking)))

    return both.groupBy("group", "ask_block", "member_block").applyInArrow(run, schema)


def _confirmed(asks: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """One link (`a`, `b`) from each asking text to a member of the group asked about, where any is similar enough.

    `asks` and `members` have the columns `group` and `id`.
    """

    def compare(asking: pa.Table, others: pa.Table) -> pa.Table:
        hasher = WordHasher()
        sides = [(t.column("id").to_numpy(), [*_run_sets(t.column("text").combine_chunks(), hasher)]) for t in (asking, others)]
        turned = len(sides[0][1]) < len(sides[1][1])
        (ids, sets), (other_ids, other_sets) = sides[::-1] if turned else sides
        links: dict[int, int] = {}
        if sets and other_sets:
            runs, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
            starts = np.cumsum(sizes) - sizes
            for other, own in zip(other_ids.tolist(), other_sets):
                hits = own[np.minimum(np.searchsorted(own, runs), len(own) - 1)] == runs
                common = np.add.reduceat(hits.astype(np.int64), starts)
                for i in ids[100 * common >= LEAST_PERCENT * (sizes + len(own) - common)].tolist():
                    a, b = (other, i) if turned else (i, other)
                    if a != b:
                        links.setdefault(a, b)
        return pa.table({"a": pa.array(links.keys(), pa.int64()), "b": pa.array(links.values(), pa.int64())})

    return _side_by_side(asks, members, "group", texts, compare, "a BIGINT, b BIGINT")


def _open_questions(lists: DataFrame, signed: DataFrame) -> DataFrame:
    """Texts and other groups (`id`, `group`) that share enough values in some list.

    `lists` has a row for each text in each list: `value`, `id`, `component` and `main`, the component
    of the list's most typical text. Texts of the main component only answer. `signed` has the
    `signature` and `prefix` of each `id`.
    """

    def compare(asking: pa.Table, others: pa.Table) -> pa.Table:
        def side(t: pa.Table) -> tuple[np.ndarray, ...]:
            signature = t.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
            bits = t.column("prefix").to_numpy()[:, None] >> np.arange(COORDINATES) & 1 > 0
            return t.column("id").to_numpy(), t.column("component").to_numpy(), signature, bits

        found = set()
        if len(asking) and len(others):
            value, main = asking.column("group")[0].as_py(), asking.column("main")[0].as_py()
            ids, own, signatures_, bits = side(others)
            for i, component, signature, prefix in zip(*side(asking)):
                same = signatures_ == signature
                # the pair belongs to the smallest value that lists both texts
                elsewhere = (same & bits & prefix & (signature < value)).any(1)
                enough = (same.sum(1) >= MATCHES) & ~elsewhere & (own != component) & ((own == main) | (ids < i))
                found.update((int(i), int(c)) for c in np.unique(own[enough]))
        return pa.table({"id": pa.array([x[0] for x in found], pa.int64()), "group": pa.array([x[1] for x in found], pa.int64())})

    lists = lists.withColumnRenamed("value", "list")
    asks = lists.where(F.col("component") != F.col("main"))
    return _side_by_side(asks, lists, "list", signed, compare, "id BIGINT, `group` BIGINT").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Words are runs of anything but spaces and control characters, in lower case for A to Z. A
    text stands for the set of its five-word runs, or for all its words if it has fewer. Texts are
    linked when at least 75 per cent of their joint runs are common. Returns for each row
    `doc_id`, `n_shingles` (size of the set), `component_id` (the smallest id that links lead to,
    its own included) and `kept`, true for that document.

    A null text, or one without words, links with nothing. Rows without an id link with nothing
    and stay, with a null `component_id`. Rows that repeat an id count as one document.
    """
    sets = written(signatures(docs, key, text), "signatures")
    full = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = written(full.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("node")), "classes")
    nodes = full.join(classes, ["set_hash", "n_shingles"]).where(F.col("doc_id") == F.col("node"))
    nodes = written(nodes.dropDuplicates(["set_hash", "n_shingles"]).select("node", "set_hash", "signature"), "nodes")
    listed = written(_listed(nodes).withColumnRenamed("node", "id"), "listed")
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    texts = written(texts.join(listed.select("id").distinct(), "id", "left_semi"), "listed-texts")

    release(docs.sparkSession)
    lists = listed.select("id", "prefix", "weight", F.posexplode("signature").alias("coordinate", "value"))
    lists = lists.where(F.call_function("shiftright", "prefix", F.col("coordinate")).bitwiseAND(F.lit(1)) == 1).select("value", "id", "weight")
    lists = written(lists, "lists")
    typical = written(lists.groupBy("value").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top")).select("value", (-F.col("top.id")).alias("hub")), "hubs")
    pairs = lists.join(typical, "value").where(F.col("id") != F.col("hub")).select("id", "hub").distinct()
    one, other = (listed.select(F.col("id").alias(n), F.col("signature").alias(f"{n}_signature")) for n in ("id", "hub"))
    same = F.size(F.filter(F.zip_with("id_signature", "hub_signature", lambda x, y: x == y), lambda x: x))
    stars = pairs.join(one, "id").join(other, "hub").where(same >= MATCHES).select("id", F.col("hub").alias("group")).distinct()
    stars = written(stars, "stars")
    hubs = stars.select("group").distinct().withColumn("id", F.col("group"))
    links = written(_confirmed(stars, hubs, texts), "star-links")

    release(docs.sparkSession)
    groups = components(links)
    release(docs.sparkSession)
    member = listed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).drop("weight")
    member = written(member, "members")
    own = member.groupBy("id").agg(F.min("component").alias("component"))
    placed = lists.join(own, "id")
    top = F.max(F.struct("weight", (-F.col("id")).alias("id"), "component"))
    mains = placed.groupBy("value").agg(top["component"].alias("main"), F.min("component").alias("least"), F.max("component").alias("most"))
    mains = mains.where(F.col("least") != F.col("most")).select("value", "main")
    unsettled = written(placed.join(mains, "value").drop("weight"), "unsettled-lists")
    questions = written(_open_questions(unsettled, member.select("id", "signature", "prefix")), "questions")
    answers = member.select(F.col("component").alias("group"), "id").join(questions.select("group").distinct(), "group")
    answers = written(answers.distinct(), "answers")
    more = written(_confirmed(questions, answers, texts), "more-links")

    release(docs.sparkSession)
    # further links join groups, so only the groups' ids are connected again
    ends = more.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    joined = components(ends.distinct()).toDF("component", "joined")
    groups = own.join(joined, "component", "left").select(F.col("id").alias("node"), F.coalesce("joined", "component").alias("component"))
    found = sets.join(classes, ["set_hash", "n_shingles"], "left").join(groups, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with all their columns; rows without an id stay too."""
    gone = near_duplicates(docs, key, text).where(~F.col("kept")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[key].cast("bigint") == gone["_gone"], "left_anti")
