"""Prefix-filtered set-similarity joins against all-pairs brute force on built member sets."""

from __future__ import annotations

import itertools
import random

import pytest

from chartwatch.operators import overlap


def _members():
    """Made-up memberships: a hot artist in every playlist, one huge playlist,
    pairs exactly on the Jaccard threshold, and many small random sets."""
    rng = random.Random(7)
    sets = {f"p{i:02d}": {f"a{rng.randrange(40):02d}" for _ in range(rng.randrange(1, 9))} for i in range(30)}
    sets["big"] = {f"a{i:02d}" for i in range(35)}
    # With the hot artist added: |t1 ∩ t2| = 3 and |t1 ∪ t2| = 10, Jaccard exactly 0.3.
    sets["t1"] = {"x1", "x2"}
    sets["t2"] = {"x1", "x2", "y1", "y2", "y3", "y4", "y5", "y6", "y7"}
    sets["u1"] = {"z1"}
    for s in sets.values():
        s.add("hot")
    return sets


def _df(spark, sets):
    rows = [(p, a) for p, members in sets.items() for a in members]
    return spark.createDataFrame(rows, "playlist_id string, artist_id string")


@pytest.mark.parametrize("min_shared", [2, 3])
def test_cooccurrence_equals_all_pairs(spark, min_shared):
    sets = _members()
    playlists_of = {}
    for p, members in sets.items():
        for a in members:
            playlists_of.setdefault(a, set()).add(p)
    want = sorted((a, b, len(playlists_of[a] & playlists_of[b]))
                  for a, b in itertools.combinations(sorted(playlists_of), 2)
                  if len(playlists_of[a] & playlists_of[b]) >= min_shared)
    got = sorted(tuple(r) for r in overlap.artist_cooccurrence(_df(spark, sets), min_shared).collect())
    assert got == want


def test_cooccurrence_counts_pairs_without_looking_them_up_in_playlists_again(spark):
    pairs = overlap.artist_cooccurrence(_df(spark, _members()), 2)
    assert "LeftSemi" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_jaccard_equals_all_pairs(spark):
    sets = _members()
    want = []
    for a, b in itertools.combinations(sorted(sets), 2):
        inter, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if inter * 10 >= union * 3:
            want.append((a, b, inter, round(inter / union, 9)))
    got = sorted((r.playlist_a, r.playlist_b, r.shared, round(r.jaccard, 9))
                 for r in overlap.playlist_jaccard(_df(spark, sets), 3, 10).collect())
    assert got == sorted(want)
    assert ("t1", "t2", 3, 0.3) in got
