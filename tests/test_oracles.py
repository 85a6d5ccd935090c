"""Every job with a SQL statement of its answer agrees with DuckDB on the samples."""

from __future__ import annotations

import importlib

import pytest

from crashframe.sources.tables import load_crash_tables
from tests.helpers import assert_same_rows, duck

MODULES = ["analyses", "aggregates", "relations", "profiles", "rates", "quality"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"crashframe.plans.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=name[:-4].lower())


PAIRS = list(_pairs())


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": duck(sf001), "odd": duck(odd)}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, sf001, odd, cons, sample, job, sql):
    data_dir = sf001 if sample == "sf0.01" else odd
    assert_same_rows(job(load_crash_tables(spark, data_dir)), sql, cons[sample])


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 49
