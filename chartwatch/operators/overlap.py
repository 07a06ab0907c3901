"""Set overlaps at one run: artist co-occurrence and playlist Jaccard similarity.

Co-occurrence counts the pairs of every playlist but the largest, which is looked up instead. Jaccard
similarity is an exact set-similarity join built with prefix filtering instead of
emitting every pair inside a group. Members of each set are sorted by one
global order that puts frequent elements last; a pair that meets the
threshold must share an element among the first few of both sets (the
prefix), so candidate pairs are generated from prefixes only and then
verified exactly. The set members and the candidate pairs are computed once,
since each is read several times. The most popular artist sorts last and is never used to
generate candidates, so no task enumerates all pairs of a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwatch.sources.store import assign_row_ids, materialize


def _ranked(members: DataFrame, set_col: str, elem_col: str) -> DataFrame:
    """Members with set size and each element's position in its set (rare elements first)."""
    freq = members.groupBy(elem_col).agg(F.count(F.lit(1)).alias("_freq"))
    m = members.join(freq, elem_col)
    in_set = Window.partitionBy(set_col)
    pos = F.row_number().over(in_set.orderBy("_freq", elem_col))
    return m.withColumns({"_size": F.count(F.lit(1)).over(in_set), "_pos": pos})


def _verify(candidates: DataFrame, members: DataFrame, a: str, b: str, set_col: str,
            elem_col: str, sizes: DataFrame) -> DataFrame:
    """Exact overlap |A ∩ B| of candidate pairs, expanding the smaller set and probing the other."""
    c = (candidates.join(sizes.select(F.col(set_col).alias(a), F.col("_size").alias("_size_a")), a)
         .join(sizes.select(F.col(set_col).alias(b), F.col("_size").alias("_size_b")), b))
    small_first = F.col("_size_a") <= F.col("_size_b")
    c = c.withColumns({"_x": F.when(small_first, F.col(a)).otherwise(F.col(b)),
                       "_y": F.when(small_first, F.col(b)).otherwise(F.col(a))})
    mx = members.select(F.col(set_col).alias("_x"), F.col(elem_col).alias("_e"))
    my = members.select(F.col(set_col).alias("_y"), F.col(elem_col).alias("_e"))
    shared = (c.join(mx, "_x").join(my, ["_y", "_e"], "left_semi")
              .groupBy(a, b).agg(F.count(F.lit(1)).alias("shared")))
    return shared.join(c.select(a, b, "_size_a", "_size_b"), [a, b])


def artist_cooccurrence(members: DataFrame, min_shared: int = 2) -> DataFrame:
    """Pairs artist_a < artist_b found together in at least ``min_shared`` member sets, two or more.

    ``members``: distinct (playlist_id, artist_id). Every playlist's pairs are counted, combined
    map-side, with artists as numbers in the order of their ids. The largest playlist's pairs are not
    listed: a pair that counts shares another playlist too, so it only has to be looked up whether both are in the largest.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be 2 or more")
    sizes = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("_size"))
    largest = F.broadcast(sizes.orderBy(F.desc("_size"), "playlist_id").limit(1).select(F.col("playlist_id").alias("_largest")))
    flagged = members.join(largest, F.col("playlist_id") == F.col("_largest"), "left")
    artists = flagged.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_sets"), F.count("_largest").cast("int").alias("_in_largest"))
    artists = materialize(assign_row_ids(artists.where(F.col("_sets") >= min_shared).drop("_sets"), ["artist_id"], 0, "_n"))
    sets = materialize(flagged.where(F.col("_largest").isNull()).join(artists, "artist_id").select("playlist_id", "_n"))
    pairs = sets.withColumnRenamed("_n", "_a").join(sets.withColumnRenamed("_n", "_b"), "playlist_id").where(F.col("_a") < F.col("_b"))
    counts = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_others")).where(F.col("_others") >= min_shared - 1)
    for side in ("a", "b"):
        named = artists.select(F.col("_n").alias(f"_{side}"), F.col("artist_id").alias(f"artist_{side}"), F.col("_in_largest").alias(f"_in_{side}"))
        counts = counts.join(named, f"_{side}")
    shared = F.col("_others") + F.col("_in_a") * F.col("_in_b")
    return counts.select("artist_a", "artist_b", shared.alias("shared")).where(F.col("shared") >= min_shared)


def playlist_jaccard(members: DataFrame, num: int = 3, den: int = 10) -> DataFrame:
    """Pairs playlist_a < playlist_b with Jaccard(artist sets) >= num/den, and their overlap.

    ``members``: distinct (playlist_id, artist_id). A set of size n keeps a
    prefix of n - ceil(t n) + 1 artists, artists ordered by how many playlists
    hold them (most frequent last); sizes outside [t n, n / t] are skipped.
    """
    ranked = materialize(_ranked(members.select(F.col("playlist_id").alias("_set"),
                                                F.col("artist_id").alias("_elem")), "_set", "_elem"))
    need = F.floor((F.col("_size") * num + den - 1) / den)
    prefix = ranked.where(F.col("_pos") <= F.col("_size") - need + 1).select("_set", "_elem", "_size")
    left = prefix.select(F.col("_set").alias("playlist_a"), "_elem", F.col("_size").alias("_na"))
    right = prefix.select(F.col("_set").alias("playlist_b"), "_elem", F.col("_size").alias("_nb"))
    candidates = (left.join(right, "_elem")
                  .where((F.col("playlist_a") < F.col("playlist_b"))
                         & (F.col("_na") * num <= F.col("_nb") * den)
                         & (F.col("_nb") * num <= F.col("_na") * den))
                  .select("playlist_a", "playlist_b").distinct())
    candidates = materialize(candidates)
    sizes = ranked.select("_set", "_size").distinct()
    verified = _verify(candidates, ranked.select("_set", "_elem"), "playlist_a", "playlist_b",
                       "_set", "_elem", sizes)
    union = F.col("_size_a") + F.col("_size_b") - F.col("shared")
    return (verified.where(F.col("shared") * den >= union * num)
            .select("playlist_a", "playlist_b", "shared", (F.col("shared") / union).alias("jaccard")))
