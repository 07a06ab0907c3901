"""Every job that has an SQL restatement, compared as a bag with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from chartwatch.plans import common, daily, history_reports, landing_reports, membership, popularity, storage
from chartwatch.streaming import credits, landings
from comparing import assert_same_bag, data_dir, duck

MODULES = [membership, history_reports, popularity, landing_reports, storage, daily, landings, credits]


def _cases():
    cases = []
    for mod in MODULES:
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_") or hasattr(common, name):
                continue
            job = name[:-4].lower()
            if callable(getattr(mod, job, None)):
                cases.append(pytest.param(mod, job, id=job))
    return cases


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 65


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("mod, job", CASES)
def test_job_matches_sql(spark, tables, mod, job):
    base, con = tables
    df = getattr(mod, job)(spark, base)
    assert_same_bag(df, con, getattr(mod, job.upper() + "_SQL"))
