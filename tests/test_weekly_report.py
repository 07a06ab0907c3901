"""The weekly report of artists against a plain count over the run-by-run history."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import brute
from chartwatch.plans import popularity
from comparing import assert_bags_equal, bag, data_dir, duck, spark_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_weekly_report_equals_a_plain_count(spark, name):
    base = data_dir(name)
    monday = lambda t: t.astimezone(dt.timezone.utc).date() - dt.timedelta(days=t.astimezone(dt.timezone.utc).weekday())
    stored = [(h["playlist_id"], h["playlist_name"], h["artist_id"], h["artist_name"], h["date"], h["status"]) for h in brute._rows(base, "membership_history")]
    weeks, last = defaultdict(list), {}
    for row in stored + brute.backfill(base):
        if row[2] is not None:
            weeks[row[2], monday(row[4])].append(row)
    for artist, run, value, _ in sorted(duck(base).execute(popularity.ARTIST_POPULARITY_TIMELINE_SQL).fetchall(), key=lambda r: r[1]):
        last[artist, monday(run)] = value
    want = []
    for (artist, week), rows in weeks.items():
        latest = max(r[4] for r in rows)
        names = sorted(r[3] for r in rows if r[4] == latest and r[3] is not None)
        now, before = last.get((artist, week)), last.get((artist, week - dt.timedelta(days=7)))
        came, went = (len({(r[0], r[4]) for r in rows if r[5] == status}) for status in ("in", "out"))
        want.append((artist, week, names[0] if names else None, came, went, len({r[0] for r in rows if r[5] != "out"}),
                     now, None if now is None or before is None else now - before))
    assert_bags_equal(spark_rows(popularity.artist_weekly_report(spark, base)), bag(want))
