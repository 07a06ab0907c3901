"""Replay: the membership history many daily runs build up, computed in one job.

Running the daily diff run after run is a loop over time in which each run
reads what the previous one wrote. The replay computes the same rows with
windows instead of a loop.

For each playlist take its complete runs in time order. A run *writes a batch*
when it has members or the state before it has members (an earlier complete
run with members, or a stored latest batch with a row not 'out'). Number the
written batches b = 1, 2, ... per playlist; the stored latest batch is b = 0
with its rows not 'out' as members. Then, per pair (playlist, artist; null
ids equal) ordered by the batches where it is a member:

* a member at b is ``stay`` when its previous membership is at b-1 or b-2
  (an artist who left at b-1 still has an ``out`` row in the latest batch),
  or, at b = 1, when the stored batch holds the pair with any status;
  otherwise ``in``. With ``reentry="in"`` only b-1 counts.
* a member at b that is not a member at b+1 gets an ``out`` row at batch b+1,
  with its names at b, if batch b+1 exists (it always does when there is a
  later complete run).

Runs may have been missed between stored batches. A stored batch then is the state for the runs
after it, whatever was replayed before. So a playlist's runs are cut into segments, one after each
stored batch, and every segment is replayed from its own batch (``segments``); all of them at once.

Every window is keyed by a playlist's segment (one row per complete run) or by a pair in it
(one row per batch of that pair), so no group grows with the data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import non_out

UNIT = ["playlist_id", "segment"]
NAMES = ["playlist_id", "playlist_name", "artist_id", "artist_name"]


def segments(complete_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Number each (playlist_id, run_ts) by the playlist's latest stored date before it.

    ``segment`` is that date in epoch microseconds, or the smallest number when there is none.
    """
    runs = complete_runs.select("playlist_id", "run_ts").distinct()
    stored = history.select("playlist_id", F.col("date").alias("run_ts")).distinct()
    both = runs.withColumn("_stored", F.lit(False)).unionByName(stored.withColumn("_stored", F.lit(True)))
    both = both.withColumn("_at", F.unix_micros("run_ts"))
    before = Window.partitionBy("playlist_id").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("_stored"), F.col("_at"))).over(before)
    return both.withColumn("segment", F.coalesce(latest, F.lit(-(1 << 63)))).where(~F.col("_stored")).select(*UNIT, "run_ts")


def written_batches(complete_runs: DataFrame, snapshot: DataFrame, start_state: DataFrame) -> DataFrame:
    """(playlist_id, segment, run_ts, b) of every complete run that writes a batch."""
    filled = snapshot.select("playlist_id", "run_ts").distinct().withColumn("_members", F.lit(True))
    base = (start_state.where(non_out("status")).select(*UNIT).distinct()
            .withColumn("_base_members", F.lit(True)))
    runs = (complete_runs.select(*UNIT, "run_ts").distinct()
            .join(filled, ["playlist_id", "run_ts"], "left")
            .join(base, UNIT, "left")
            .withColumn("_members", F.coalesce("_members", F.lit(False))))
    seq = Window.partitionBy(*UNIT).orderBy("run_ts")
    prev = F.coalesce(F.lag("_members").over(seq), F.coalesce("_base_members", F.lit(False)))
    runs = runs.withColumn("_writes", F.col("_members") | prev)
    upto = seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = runs.withColumn("b", F.sum(F.col("_writes").cast("int")).over(upto))
    return runs.where("_writes").select(*UNIT, "run_ts", "b")


def replay_membership(complete_runs: DataFrame, snapshot: DataFrame, start_state: DataFrame,
                      reentry: str = "stay") -> DataFrame:
    """All rows the daily diff would write for the given runs, in one pass.

    ``complete_runs``: (playlist_id, segment, run_ts) of complete landings to replay,
    empty ones included. ``snapshot``: distinct (playlist_id, playlist_name,
    artist_id, artist_name, run_ts) of their credits. ``start_state``: the
    stored batch that each playlist's segment starts from (membership columns and ``segment``).
    Without ``segment`` in either, each playlist is one segment.
    Output: snapshot columns (artist_id, artist_name, playlist_id,
    playlist_name, date, status).
    """
    if reentry not in ("stay", "in"):
        raise ValueError("reentry must be 'stay' or 'in'")
    if "segment" not in complete_runs.columns:
        complete_runs, start_state = (t.withColumn("segment", F.lit(0)) for t in (complete_runs, start_state))
    following = F.lead("run_ts").over(Window.partitionBy(*UNIT).orderBy("b"))
    batches = written_batches(complete_runs, snapshot, start_state).withColumn("_next_date", following)
    members = (snapshot.join(batches, ["playlist_id", "run_ts"])
               .select(*NAMES, "segment", "b", F.col("run_ts").alias("date"), "_next_date", F.lit(True).alias("_new"),
                       F.lit(True).alias("_member"), F.lit(False).alias("_stored")))
    first = batches.where(F.col("b") == 1).select(*UNIT, F.col("run_ts").alias("_next_date"))
    stored = (start_state.groupBy(*NAMES, "segment").agg(F.max(non_out("status")).alias("_member"))
              .join(first, UNIT, "left")
              .select(*NAMES, "segment", F.lit(0).alias("b"), F.lit(None).cast("timestamp").alias("date"), "_next_date",
                      F.lit(False).alias("_new"), "_member", F.lit(True).alias("_stored")))
    pair = Window.partitionBy(*UNIT, "artist_id")
    order = pair.orderBy("b")
    member_b = F.when(F.col("_member"), F.col("b"))
    rows = members.unionByName(stored).withColumns({
        "_prev_b": F.max(member_b).over(order.rangeBetween(Window.unboundedPreceding, -1)),
        "_next_b": F.min(member_b).over(order.rangeBetween(1, Window.unboundedFollowing)),
        "_in_stored": F.max("_stored").over(pair),
    })

    reach = 1 if reentry == "in" else 2
    stay = (F.col("b") - F.col("_prev_b")) <= reach
    if reentry == "stay":
        stay = stay | ((F.col("b") == 1) & F.col("_in_stored"))
    stay = F.coalesce(stay, F.lit(False))
    leaves = F.col("_member") & (F.col("_next_b").isNull() | (F.col("_next_b") != F.col("b") + 1)) & F.col("_next_date").isNotNull()
    # a member's row and its later 'out' row come from one pass over the pairs
    kept = F.when(F.col("_new"), F.struct("date", F.when(stay, "stay").otherwise("in").alias("status")))
    out = F.when(leaves, F.struct(F.col("_next_date").alias("date"), F.lit("out").alias("status")))
    return (rows.select(*NAMES, F.explode(F.array_compact(F.array(kept, out))).alias("_row"))
            .select("artist_id", "artist_name", "playlist_id", "playlist_name", "_row.date", "_row.status"))
