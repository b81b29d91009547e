"""Typed-feed totals, ranges and rates on small invented rows, plus laws that
hold on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epitally.operators import RangeRejected, check_range, validate_range
from epitally.plans import reports
from epitally.sources import daily_reports, populations
from tests.fixtures import (
    DAILY_ROWS,
    DAILY_SCHEMA,
    POPULATION_ROWS,
    POPULATION_SCHEMA,
    Q1,
    Q2_RANGE_A,
    Q2_RANGE_B,
    Q3,
    Q4_RANGE_A,
)
from tests.helpers import as_dict, rows_of


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(DAILY_ROWS, DAILY_SCHEMA)


@pytest.fixture(scope="module")
def regs(spark):
    return spark.createDataFrame(POPULATION_ROWS, POPULATION_SCHEMA)


def test_window_totals(daily):
    assert as_dict(reports.total_cases_by_location(daily), "location", "total_cases") == Q1


def test_window_totals_without_world(daily):
    got = as_dict(reports.total_cases_without_world(daily), "location", "total_cases")
    assert got == {k: v for k, v in Q1.items() if k.lower() != "world"}


def test_range_totals(daily):
    a = reports.deaths_in_range(daily, "2020-01-01", "2020-03-31")
    assert as_dict(a, "location", "total_deaths") == Q2_RANGE_A
    b = reports.deaths_in_range(daily, "2019-12-01", "2020-01-01")
    assert as_dict(b, "location", "total_deaths") == Q2_RANGE_B
    c = reports.cases_in_range(daily, "2020-01-01", "2020-03-31")
    assert as_dict(c, "location", "total_cases") == Q4_RANGE_A


def test_rates(daily, regs):
    assert as_dict(reports.cases_per_million(daily, regs), "location", "cases_per_million") == Q3
    missing = as_dict(reports.missing_population(daily, regs), "location", "total_cases")
    assert set(missing) == {"Gamma", "International", "WORLD", "World", "alpha"}


@pytest.mark.parametrize(
    "start,end,reason",
    [
        ("2020-01-01", "2020-03-31", None),
        ("2019-12-01", "2020-01-01", None),
        ("2020-04-08", "2020-05-01", None),
        ("2020-03-01", "2020-03-01", "not_before"),
        ("2020-03-02", "2020-03-01", "not_before"),
        ("2019-11-01", "2019-12-31", "too_early"),
        ("2020-04-09", "2020-05-01", "too_late"),
        ("2020/01/01", "2020-03-01", "bad_format"),
        (None, "2020-03-01", "bad_format"),
    ],
)
def test_range_rules(start, end, reason):
    assert check_range(start, end)[2] == reason
    if reason is None:
        validate_range(start, end)
    else:
        with pytest.raises(RangeRejected) as err:
            validate_range(start, end)
        assert err.value.reason == reason


def test_rejected_range_raises_before_reading(daily):
    with pytest.raises(RangeRejected):
        reports.deaths_in_range(daily, "2020-04-09", "2020-05-01")


def test_order_of_rows_does_not_matter(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    shuffled = daily.repartition(7, F.rand(seed=3))
    assert rows_of(reports.total_cases_by_location(daily)) == rows_of(
        reports.total_cases_by_location(shuffled)
    )


def test_adjacent_ranges_add_up(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    whole = as_dict(reports.cases_in_range(daily, "2020-01-01", "2020-04-08"), "location", "total_cases")
    first = as_dict(reports.cases_in_range(daily, "2020-01-01", "2020-02-15"), "location", "total_cases")
    second = as_dict(reports.cases_in_range(daily, "2020-02-16", "2020-04-08"), "location", "total_cases")
    for loc, total in whole.items():
        parts = [p[loc] for p in (first, second) if p.get(loc) is not None]
        assert total == (sum(parts) if parts else None)
    # The full covered period equals the fixed-window total.
    assert whole == as_dict(reports.total_cases_by_location(daily), "location", "total_cases")


def test_window_and_out_of_window_split_the_input(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    inside = daily.filter(F.col("date").between("2020-01-01", "2020-04-08"))
    assert inside.count() + reports.out_of_window_rows(daily).count() == daily.count()


def test_rate_and_missing_cover_every_location(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    regs = populations(spark, small_tables)
    rated = {r[0] for r in reports.cases_per_million(daily, regs).select("location").collect()}
    missing = {r[0] for r in reports.missing_population(daily, regs).select("location").collect()}
    every = {r[0] for r in daily.filter("location is not null").select("location").distinct().collect()}
    assert not rated & missing
    assert rated | missing == every
