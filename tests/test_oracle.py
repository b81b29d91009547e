"""Every query with reference SQL returns exactly the rows of that SQL
(run by DuckDB over the same tables) on the smallest test tables."""

from __future__ import annotations

import pytest

from epitally.plans import audits, breakdowns, curves, feed, history, jobs, reports, requests, series, shares, storage, streams
from tests.helpers import rows_of, rows_sql

MODULES = (reports, audits, series, history, breakdowns, curves, requests, feed, jobs, storage, streams)
# Least-squares fits sum doubles in an order that depends on partitioning, so
# they agree with the SQL only to rounding; tests/test_series.py compares them
# with a tolerance.
ROUNDED = {"case_growth_rate"}


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                if sql is not None and name not in ROUNDED:
                    yield pytest.param(getattr(module, attr), sql, id=name)


@pytest.mark.parametrize("run,sql", list(_pairs()))
def test_matches_reference_sql(spark, duck, small_tables, run, sql):
    assert rows_of(run(spark, small_tables)) == rows_sql(duck, sql)
