"""Questions over the stored membership history.

A *batch* is one playlist's rows at one ``date``: every member of that run
plus an ``out`` row per leaver. A *pair* is (playlist_id, artist_id) with null
artist ids equal; windows partitioned by the pair group nulls together, so
every pair-level operator here is null-safe by construction.

Per-playlist maxima are aggregates (combined map-side, one small row per
playlist) joined back on (playlist_id, date); per-pair logic uses windows
partitioned by the pair, whose groups are bounded by the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.functions import instant, non_out, utc_date

PAIR = ["playlist_id", "artist_id"]


def last_run_date(history: DataFrame, watched: DataFrame) -> DataFrame:
    """The greatest stored date per watched playlist, null when it has no rows."""
    last = history.groupBy("playlist_id").agg(F.max("date").alias("last_date"))
    return watched.select("playlist_id").join(last, "playlist_id", "left")


def latest_batch(history: DataFrame, watched: DataFrame | None = None,
                 before: int | dt.datetime | None = None) -> DataFrame:
    """Every row at each playlist's own greatest date (before ``before``), outs included.

    With ``watched``, only those playlists; an unseen playlist gives no rows.
    """
    h = history
    if before is not None:
        h = h.where(F.col("date") < instant(before))
    last = h.groupBy("playlist_id").agg(F.max("date").alias("date"))
    if watched is not None:
        last = last.join(watched.select("playlist_id"), "playlist_id", "left_semi")
    return h.join(last, ["playlist_id", "date"], "left_semi").select(*history.columns)


def playlist_history(history: DataFrame, playlist_id: str, at: int | dt.datetime | None = None) -> DataFrame:
    """All rows of one playlist (exact, case-sensitive id), or those at one timestamp."""
    h = history.where(F.col("playlist_id") == F.lit(playlist_id))
    if at is not None:
        h = h.where(F.col("date") == instant(at))
    return h


def changes_between(history: DataFrame, start, end, inclusive: bool = True) -> DataFrame:
    """Arrivals and departures stored in a time range: status differs from 'stay'.

    A null status is dropped (it is not known to differ). ``inclusive`` keeps
    rows on either bound; otherwise both bounds are open.
    """
    d = F.col("date")
    in_range = (d >= instant(start)) & (d <= instant(end)) if inclusive else (d > instant(start)) & (d < instant(end))
    return history.where(in_range & (F.col("status") != "stay"))


def status_counts(changes: DataFrame) -> DataFrame:
    """Rows per status value present (only 'in' and 'out' can appear after changes_between)."""
    return changes.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def state_as_of(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """The latest rows of every pair strictly before ``ts``; ties at that date all kept."""
    h = history.where(F.col("date") < instant(ts))
    last = F.max("date").over(Window.partitionBy(*PAIR))
    return h.withColumn("_last", last).where(F.col("date") == F.col("_last")).drop("_last")


def batch_index(history: DataFrame) -> DataFrame:
    """(playlist_id, date, b): each playlist's distinct dates numbered 1.. in time order."""
    dates = history.select("playlist_id", "date").distinct()
    return dates.withColumn("b", F.row_number().over(Window.partitionBy("playlist_id").orderBy("date")))


def pair_presence(history: DataFrame) -> DataFrame:
    """(playlist_id, artist_id, b, date): batches in which a pair has a row not 'out'."""
    idx = batch_index(history)
    present = history.where(non_out("status")).select("playlist_id", "artist_id", "date").distinct()
    return present.join(idx, ["playlist_id", "date"])


def spells(presence: DataFrame) -> DataFrame:
    """Maximal runs of consecutive batches in which a pair is present.

    Gaps and islands: within a pair, ``b - row_number`` is constant along a run.
    """
    w = Window.partitionBy(*PAIR).orderBy("b")
    island = presence.withColumn("_island", F.col("b") - F.row_number().over(w))
    return (island.groupBy("playlist_id", "artist_id", "_island")
            .agg(F.min("date").alias("spell_start"), F.max("date").alias("spell_end"),
                 F.count(F.lit(1)).alias("batches"), F.max("b").alias("last_b"))
            .drop("_island"))


def membership_spells(history: DataFrame) -> DataFrame:
    """Continuous stays of each pair: first and last batch date and batch count."""
    return spells(pair_presence(history)).drop("last_b")


def artist_playlist_tenure(history: DataFrame) -> DataFrame:
    """Per pair: number of separate stays, batches present in all, the longest stay in
    batches, and the first and last batch present."""
    return (spells(pair_presence(history)).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("stays"), F.sum("batches").alias("batches"),
                 F.max("batches").alias("longest_stay"), F.min("spell_start").alias("first_present"),
                 F.max("spell_end").alias("last_present")))


def current_members(history: DataFrame, watched: DataFrame) -> DataFrame:
    """Members of each watched playlist per its latest batch, with the start of their current spell."""
    h = history.join(watched.select("playlist_id"), "playlist_id", "left_semi")
    latest = latest_batch(h).where(non_out("status")).select(
        "playlist_id", "playlist_name", "artist_id", "artist_name").distinct()
    last_b = batch_index(h).groupBy("playlist_id").agg(F.max("b").alias("last_b"))
    current = (spells(pair_presence(h)).join(last_b, ["playlist_id", "last_b"])
               .select("playlist_id", "artist_id", F.col("spell_start").alias("since")))
    return latest.join(current, [latest.playlist_id == current.playlist_id,
                                 latest.artist_id.eqNullSafe(current.artist_id)], "left").select(
        latest.playlist_id, latest.playlist_name, latest.artist_id, latest.artist_name, current.since)


def reentry_events(history: DataFrame) -> DataFrame:
    """Pairs that came back after a stored departure: number of returns and the latest.

    A return is a date with an 'in' or 'stay' row while the pair's previous
    date had only 'out' rows.
    """
    per_date = history.groupBy("playlist_id", "artist_id", "date").agg(
        F.max(F.col("status").isin("in", "stay")).alias("_back"),
        F.min(F.coalesce(F.col("status") == "out", F.lit(False))).alias("_only_out"))
    prev_only_out = F.lag("_only_out").over(Window.partitionBy(*PAIR).orderBy("date"))
    returns = per_date.withColumn("_prev", prev_only_out).where(
        F.coalesce(F.col("_back"), F.lit(False)) & F.coalesce(F.col("_prev"), F.lit(False)))
    return returns.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("returns"),
                                      F.max("date").alias("last_return"))


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Rows that break the history's own rules, one row per (id, issue).

    The previous batch of a row is its playlist's greatest earlier date. With
    each row's batch number ``b``, a range frame of exactly ``b - 1`` over the
    pair's rows reads the pair's state in the previous batch.
    """
    rows = history.join(batch_index(history), ["playlist_id", "date"])
    prev = Window.partitionBy(*PAIR).orderBy("b").rangeBetween(-1, -1)
    rows = rows.withColumns({
        "_prev_rows": F.count(F.lit(1)).over(prev),
        "_prev_present": F.coalesce(F.max(non_out("status").cast("int")).over(prev), F.lit(0)),
    })
    s = F.col("status")
    issues = F.array_compact(F.array(
        F.when(s.isNull(), F.lit("null_status")),
        F.when(F.col("artist_id").isNull(), F.lit("null_artist_id")),
        F.when((s == "stay") & (F.col("_prev_rows") == 0), F.lit("stay_without_prior")),
        F.when((s == "in") & (F.col("_prev_present") == 1), F.lit("in_with_prior")),
        F.when((s == "out") & (F.col("_prev_present") == 0), F.lit("out_without_prior")),
    ))
    return rows.select("id", F.explode(issues).alias("issue"))


def history_rerun_cleanup(history: DataFrame) -> DataFrame:
    """Keep only each playlist's earliest batch per UTC calendar day.

    The earliest date per (playlist, day) is an aggregate combined map-side and
    joined back, so no task buffers a whole playlist-day of rows.
    """
    first = (history.groupBy("playlist_id", utc_date("date").alias("_day"))
             .agg(F.min("date").alias("date")).drop("_day"))
    return history.join(first, ["playlist_id", "date"], "left_semi").select(*history.columns)


def membership_timeline(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Members of each playlist before and after every stored batch and complete landing.

    ``landed`` has ``playlist_id``, ``run_ts`` and ``artist_id``, with a row of
    null ``artist_id`` for each complete landing, so that empty ones count. A batch and
    a landing at one instant are one state with the members of both.
    ``members_before`` is null at a playlist's first state.
    """
    stored = history.where(F.col("date").isNotNull()).select(
        "playlist_id", F.col("date").alias("run_ts"), F.when(non_out("status"), F.col("artist_id")).alias("artist_id"))
    states = (stored.unionByName(landed.select(*stored.columns)).groupBy("playlist_id", "run_ts")
              .agg(F.array_sort(F.collect_set("artist_id")).alias("members_after")))
    before = F.lag("members_after").over(Window.partitionBy("playlist_id").orderBy("run_ts"))
    return states.select("playlist_id", "run_ts", before.alias("members_before"), "members_after")


def presence_intervals(history: DataFrame) -> DataFrame:
    """When artists were in playlists: ``since`` the first batch of a stay, ``until`` the first batch without the artist (null: none yet)."""
    stays = spells(pair_presence(history))
    following = batch_index(history).select("playlist_id", (F.col("b") - 1).alias("last_b"), F.col("date").alias("until"))
    return (stays.where(F.col("artist_id").isNotNull()).join(following, ["playlist_id", "last_b"], "left")
            .select("playlist_id", "artist_id", F.col("spell_start").alias("since"), "until"))


def playlists_at(readings: DataFrame, intervals: DataFrame, days: int = 7) -> DataFrame:
    """Every reading (``artist_id``, ``date``) with the playlists the artist was in then; one row with nulls if in none.

    Intervals are dealt into bins of some days and meet only the readings of the same artist and bin, so a
    popular artist's readings are not all compared with all of the artist's stays.
    """
    bin_of = lambda date: F.floor(F.unix_seconds(date) / (86400 * days))
    readings = readings.withColumn("_bin", bin_of("date"))
    last = readings.agg(F.max("_bin")).first()[0] or 0
    ends = F.least(F.coalesce(bin_of("until"), F.lit(last)), F.lit(last))
    binned = intervals.where(bin_of("since") <= last).select("*", F.explode(F.sequence(bin_of("since"), ends)).alias("_bin"))
    inside = (readings["date"] >= binned["since"]) & (binned["until"].isNull() | (readings["date"] < binned["until"]))
    same = (readings["artist_id"] == binned["artist_id"]) & (readings["_bin"] == binned["_bin"])
    return readings.join(binned, same & inside, "left").select(
        *(readings[c] for c in readings.columns if c != "_bin"), binned["playlist_id"], binned["since"])


def uptakes(history: DataFrame) -> DataFrame:
    """When each playlist first took up each artist; artists of a playlist's first batch may have been there before and are left out."""
    began = history.groupBy("playlist_id").agg(F.min("date").alias("_began"))
    taken = (history.where(non_out("status") & F.col("artist_id").isNotNull())
             .groupBy("playlist_id", "artist_id").agg(F.min("date").alias("date")))
    return taken.join(began, "playlist_id").where(F.col("date") > F.col("_began")).drop("_began")


def ahead_of_others(taken: DataFrame, least: int = 2) -> DataFrame:
    """Ordered pairs of playlists where one took up at least ``least`` artists at an earlier date than the other.

    Each artist's uptakes are a sequence of sets of playlists, one set per date; the pairs are its frequent patterns of length two.
    """
    dated = taken.groupBy("artist_id", "date").agg(F.collect_set("playlist_id").alias("playlists"))
    ordered = F.sort_array(F.collect_list(F.struct("date", "playlists")))["playlists"]
    sequences = dated.groupBy("artist_id").agg(ordered.alias("sequence")).where(F.size("sequence") > 1).select("sequence")
    count = max(1, sequences.count())
    found = PrefixSpan(minSupport=min(1.0, (least - 0.5) / count), maxPatternLength=2).findFrequentSequentialPatterns(sequences)
    return found.where((F.size("sequence") == 2) & (F.col("freq") >= least)).select(
        F.col("sequence")[0][0].alias("leader"), F.col("sequence")[1][0].alias("follower"), F.col("freq").alias("artists"))
