"""Even, stable placement of documents into shards by a lookup table.

Every shard has its own preference order over the slots of a table of prime size, a
permutation given by an offset and a step. The shards take turns, each claiming its most
preferred free slot, until the table is full. Slots are therefore shared evenly, and when a
shard joins or leaves, few of the other slots change hands. A document's key is hashed to a
slot, so placement is one look-up, whatever the number of shards.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table; a prime, and at least a hundred times the number of shards for shares within about one per cent.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in `shards` of the shard that claimed it.

    The table depends on the shards' names only, not on their order.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one for each slot")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    table: list[int] = [-1] * slots
    turns = sorted(range(len(shards)), key=lambda s: shards[s])
    at = {s: zlib.crc32(b"offset " + shards[s].encode()) % slots for s in turns}
    step = {s: zlib.crc32(b"step " + shards[s].encode()) % (slots - 1) + 1 for s in turns}
    for claimed in range(slots):
        shard = turns[claimed % len(turns)]
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        table[at[shard]] = shard
    return table


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """The slot of a key: a hash of its text, so equal keys of any type meet; null has a slot of its own."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0null"))), F.lit(slots)).cast("int")


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add each row's `slot` and `shard`; columns already called so are replaced.

    The table has `slots` rows whatever the data, so it is always small enough to broadcast.
    Every row gets a shard: a null key is hashed like any other, and repeated keys share a shard.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(slot, shards[s]) for slot, s in enumerate(lookup_table(shards, slots))], "slot INT, shard STRING")
    return docs.drop("slot", "shard").withColumn("slot", slot_of(key, slots)).join(F.broadcast(table), "slot").select(*docs.drop("slot", "shard").columns, "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: list[str], key: str = "doc_id", files: int = 1) -> None:
    """Write each shard to its own folder `shard=NAME` below `path`, as `files` Parquet files or a few more."""
    placed = assign_shards(docs, shards, key)
    placed.repartition(len(shards) * files, "shard", F.col("slot") % files).drop("slot").write.partitionBy("shard").parquet(path)
