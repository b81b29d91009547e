"""Clean reports, past states of the feed and second readings of its lines,
with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epitally.operators import (
    case_total_history,
    clean_reports,
    forecast_backtest,
    nowcast_cases,
    range_request_check,
    recovered_lines,
    request_totals,
)
from epitally.plans.feed import add_recovered_lines
from epitally.plans.storage import apply_arrival_days
from epitally.sinks.merge import read_totals
from tests.helpers import rows_of

REPORTS = "report_id long, date date, location string, new_cases long, new_deaths long, reported_at timestamp"
REGISTRY = (
    "line_no long, area_code string, location string, continent string, population_year int, population long"
)


def _reports(spark, *rows):
    """Reports from (date, location, cases, arrival day); deaths are 0."""
    day = dt.date.fromisoformat
    return spark.createDataFrame(
        [
            (i, d and day(d), place, cases, 0, dt.datetime.combine(day(arrived), dt.time(12)))
            for i, (d, place, cases, arrived) in enumerate(rows)
        ],
        REPORTS,
    )


def test_clean_reports_have_one_spelling_and_no_copies(spark):
    daily = _reports(
        spark,
        ("2020-02-01", "Ayland", 1, "2020-02-02"),
        ("2020-02-01", "AYLAND ", 2, "2020-02-02"),
        ("2020-02-02", "AYLAND ", 3, "2020-02-03"),
        ("2020-02-01", "WORLD", 4, "2020-02-02"),
        ("2020-02-01", "World", None, "2020-02-02"),
        ("2020-02-01", "beeland", 5, "2020-02-02"),
        (None, "Ayland", 6, "2020-02-02"),
        ("2020-02-01", None, 7, "2020-02-02"),
        ("2020-02-01", "Ayland", 2**32 - 8, "2020-02-02"),
    )
    regs = spark.createDataFrame(
        [(1, "BEE", "Beeland", None, 2019, 10), (2, "BEE", "BeeLand", None, 2019, 11), (3, "BEE", "BEELAND", None, 2019, None)],
        REGISTRY,
    )
    clean, unusable = clean_reports(daily.unionByName(daily), regs)
    spelled = ["AYLAND ", "AYLAND ", "AYLAND ", "WORLD", "WORLD", "BeeLand"]
    assert [r.location for r in clean.orderBy("report_id").collect()] == spelled
    assert [r.reason for r in unusable.orderBy("report_id").collect()] == ["no_date", "no_location", "bad_count"]
    assert rows_of(clean_reports(clean, regs)[0]) == rows_of(clean)
    assert clean_reports(daily.limit(0), regs)[0].count() == 0


def test_unusable_reports_are_found_without_reading_all_reports_again(spark):
    day, at = dt.date(2020, 2, 1), dt.datetime(2020, 2, 2)
    unusable = [
        (1, None, "A", 1, 1, at, "no_date"),
        (1, None, None, 1, 1, at, "no_date"),
        (None, None, None, None, None, None, "no_date"),
        (2, day, None, 2**40, 1, at, "no_location"),
        (3, day, "a", None, -(2**40), at, "bad_count"),
        (4, day, "a", None, -(2**40), at, "bad_count"),
    ]
    usable = [(5, day, "a", None, None, at), (5, day, "a", 1, None, at), (None, day, "A", 1, 1, None), (6, day, "", 1, 1, at)]
    daily = spark.createDataFrame([r[:6] for r in unusable] * 2 + usable * 2, REPORTS)
    clean, found = clean_reports(daily, spark.createDataFrame([], REGISTRY))
    assert found.columns == [*daily.columns, "reason"]
    assert rows_of(found) == sorted(unusable, key=repr)
    # Unusable reports don't count for the spelling: "a" has two usable ones and "A" one.
    assert rows_of(clean) == sorted([(*r[:2], r[2].lower(), *r[3:]) for r in usable], key=repr)
    assert set(found.inputFiles()).isdisjoint(clean.inputFiles())


def test_total_history_keeps_every_state(spark):
    daily = _reports(
        spark,
        ("2020-02-01", "A", None, "2020-02-02"),
        ("2020-02-01", "A", 5, "2020-02-04"),
        ("2020-02-02", "A", 3, "2020-02-06"),
        ("2020-02-03", "A", -3, "2020-02-06"),
        ("2020-02-04", "A", 1, "2020-02-09"),
        ("2020-05-01", "A", 9, "2020-05-02"),
    )
    day = dt.date
    assert rows_of(case_total_history(daily)) == [
        ("A", day(2020, 2, 2), day(2020, 2, 3), None),
        ("A", day(2020, 2, 4), day(2020, 2, 8), 5),
        ("A", day(2020, 2, 9), None, 6),
    ]


def test_expected_cases_follow_known_delays_only(spark):
    # Every day, 80 cases are reported at once and 20 two days later.
    days = [(dt.date(2020, 1, 1) + dt.timedelta(n)) for n in range(99)]
    rows = [(str(d), "A", n, str(d + dt.timedelta(late))) for d in days for n, late in ((80, 0), (20, 2))]
    result = {r.date: r for r in nowcast_cases(_reports(spark, *rows)).collect()}
    newest = result[days[-1]]
    assert (newest.reported_cases, newest.final_cases) == (80, 100)
    assert newest.expected_cases == pytest.approx(100, rel=0.02)
    assert result[days[0]].expected_cases == pytest.approx(100, rel=0.001)

    more = [*rows, (str(days[-1]), "A", 5000, "2020-05-01")]
    changed = {r.date: r for r in nowcast_cases(_reports(spark, *more)).collect()}
    assert changed[days[-1]].final_cases == 5100
    assert {d: r.expected_cases for d, r in changed.items()} == {d: r.expected_cases for d, r in result.items()}


def test_backtest_uses_what_was_known(spark):
    days = [str(dt.date(2020, 1, 2) + dt.timedelta(n)) for n in range(14)]
    rows = [(d, "A", 10, d) for d in days] + [("2020-01-05", "A", 100, "2020-01-12"), ("2020-01-16", "B", 1, "2020-01-16")]
    result = forecast_backtest(_reports(spark, *rows), last="2020-01-15")
    found = {(str(r.cutoff), r.location): r for r in result.collect()}
    assert set(found) == {("2020-01-08", "A"), ("2020-01-15", "A")}
    first, second = found["2020-01-08", "A"], found["2020-01-15", "A"]
    assert (first.baseline_cases, first.actual_cases) == (70, 70)
    assert (second.baseline_cases, second.actual_cases) == (70, 0)
    assert first.forecast_cases > 0


def test_backtest_forecasts_the_week_after_the_cutoff(spark):
    days = [str(dt.date(2020, 1, 2) + dt.timedelta(n)) for n in range(7)]
    result = forecast_backtest(_reports(spark, *[(d, "A", 70, d) for d in days]), last="2020-01-22")
    found = {str(r.cutoff): r for r in result.collect()}
    assert [found[c].baseline_cases for c in ("2020-01-08", "2020-01-15", "2020-01-22")] == [490, 0, 0]
    # Silent for a week or two: nothing is expected of the week after.
    assert found["2020-01-08"].forecast_cases > 400
    assert (found["2020-01-15"].forecast_cases, found["2020-01-22"].forecast_cases) == (0, 0)


LINES = {
    '2020-02-01,"Ay, Isle of",5,1,9,9': ("Ay, Isle of", 5, 1),
    "2020-02-01,A, 12 ,0.00,1,1": ("A", 12, 0),
    '2020-02-01,"A" b,1.0,2': ('"A" b', 1, 2),
    '"2020-2-1",,-3.0,"4"': ("", -3, 4),
    '2020-02-01,"A,5.0,1': ('"A', 5, 1),
    "2020-02-01,A,5.5,1": None,
    "2020-02-01,A,5.,1": None,
    "2020-02-01,A,,1": None,
    "soon,A,5.0,1": None,
    ",A,5.0,1": None,
    "": None,
}


def test_lines_recovered_once(spark, scratch):
    lines = spark.createDataFrame(
        [(i, "f", i + 1, value) for i, value in enumerate(LINES)], "line_id long, file_name string, line_no long, value string"
    )
    expected = [(i, *v) for i, v in enumerate(LINES.values()) if v]
    assert rows_of(recovered_lines(lines).select("line_id", "location", "new_cases", "new_deaths")) == expected

    recovered_lines(lines.limit(0)).write.parquet(f"{scratch}/reports")
    for run in ("first", "second"):
        add_recovered_lines(lines, f"{scratch}/reports", f"{scratch}/{run}")
        assert spark.read.parquet(f"{scratch}/reports").count() == len(expected)
        assert spark.read.parquet(f"{scratch}/{run}").count() == len(LINES) - len(expected)


def test_requested_totals_with_a_stray_date(spark):
    daily = _reports(
        spark,
        ("0202-03-01", "A", 1000, "2020-03-02"),
        ("2020-02-01", "A", 1, "2020-02-02"),
        ("2020-02-03", "A", 2, "2020-02-04"),
        ("2020-02-05", "A", 4, "2020-02-06"),
        ("2020-02-03", "B", None, "2020-02-04"),
    )
    requests = spark.createDataFrame(
        [
            (1, "2020-02-01", "2020-02-03", "cases"),
            (2, "2020-02-02", "9999-12-31", "cases"),
            (3, "2020-02-06", "2020-02-09", "cases"),
            (4, "2020-02-04", "2020-02-05", "deaths"),
        ],
        "request_id long, start_text string, end_text string, measure string",
    )
    totals = request_totals(range_request_check(requests), daily)
    assert rows_of(totals.select("request_id", "location", "total")) == [
        (1, "A", 3), (1, "B", None), (2, "A", 6), (2, "B", None), (4, "A", 0),
    ]


def test_later_merges_read_only_later_arrivals(spark, scratch):
    daily = _reports(spark, ("2020-02-01", "A", 1, "2020-02-02"), ("2020-02-01", "A", 2, "2020-02-05"))
    apply_arrival_days(spark, f"{scratch}/totals", daily, through=dt.date(2020, 2, 3))
    # A merged day is not read again, so this fault in it does no harm.
    fault = F.when(F.col("reported_at") < "2020-02-03", F.raise_error(F.lit("read again"))).otherwise(F.col("new_cases"))
    apply_arrival_days(spark, f"{scratch}/totals", daily.withColumn("new_cases", fault.cast("long")))
    assert [(r.location, r.total_cases) for r in read_totals(spark, f"{scratch}/totals").collect()] == [("A", 3)]
