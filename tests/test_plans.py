"""Physical-plan properties that matter at scale: filters and columns reach
the Parquet scan, aggregation is partial before the shuffle, the population
lookup is broadcast, no cartesian products and no Python in the hot path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from epitally.operators import range_request_check, report_line_check, request_totals
from epitally.plans import reports, series
from epitally.sources import daily_reports, range_requests, report_lines
from tests.helpers import rows_of


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_window_total_pushes_date_filter_and_prunes_columns(spark, small_tables):
    df = reports.run_total_cases_by_location(spark, small_tables)
    text = _formatted(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01)" in text
    assert "LessThanOrEqual(date,2020-04-08)" in text
    assert "ReadSchema: struct<date:date,location:string,new_cases:bigint>" in text
    assert "partial_sum" in text
    assert "Python" not in text


def test_rate_broadcasts_the_checked_lookup(spark, small_tables):
    text = _plan(reports.run_cases_per_million(spark, small_tables))
    assert "BroadcastHashJoin" in text
    assert "partial_sum" in text


def test_request_totals_use_equi_joins_only(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    checked = range_request_check(range_requests(spark, small_tables))
    text = _plan(request_totals(checked, daily))
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text


def test_requests_for_one_range_are_looked_up_together(spark):
    # Made-up requests: 40 for one range, one of them without an id and one listed twice.
    day = dt.date
    ids = [None, *range(38), 37]
    checked = spark.createDataFrame(
        [(i, day(2020, 2, 2), day(2020, 2, 9), True, "cases") for i in ids] + [(99, day(2020, 2, 9), None, False, "cases")],
        "request_id long, start_date date, end_date date, accepted boolean, measure string",
    )
    daily = spark.createDataFrame(
        [(day(2020, 2, 1), "A", 1, 1), (day(2020, 2, 2), "A", 2, 1), (day(2020, 2, 9), "A", 4, 1), (day(2020, 2, 3), "B", None, 1),
         (day(2020, 2, 1), "C", 8, 1), (day(2020, 2, 3), None, 8, 1), (None, "A", 8, 1)],
        "date date, location string, new_cases long, new_deaths long",
    )
    totals = request_totals(checked, daily)
    assert rows_of(totals) == sorted(((i, "cases", *t) for i in ids for t in (("A", 6), ("B", None))), key=repr)
    # The lookups give one row per location for up to 16 requests; only then are their ids told apart.
    text = _plan(totals)
    assert text.index("inline(requests") < text.index("BroadcastHashJoin")


def test_line_parse_stays_in_generated_code(spark, small_tables):
    text = _plan(report_line_check(report_lines(spark, small_tables)))
    assert "WholeStageCodegen" in text or "*(" in text
    assert "Python" not in text


def test_series_windows_run_on_the_aggregated_series(spark, small_tables):
    text = _formatted(series.run_cumulative_cases(spark, small_tables))
    # The window sits above the aggregate, so it sees one row per location and day.
    assert text.index("Window") < text.index("HashAggregate")
