"""Rules with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epitally.functions.dates import lenient_date, parse_lenient_date
from epitally.operators.lines import quarantine_report
from epitally.operators.timeseries import case_forecast, case_growth_rate
from epitally.plans.jobs import cases_job, classified_feed, totals_and_quarantine
from epitally.plans.reports import population_coverage
from epitally.plans.streams import file_stream
from epitally.sinks.tsv import check_output_path, read_tsv, write_sorted_tsv
from epitally.streaming import latest_on_time_series, on_time_series_updates, publish_batches


@pytest.mark.parametrize(
    ("text", "date"),
    [
        ("9999-12-31", dt.date(9999, 12, 31)),
        ("9999-12-32", None),
        ("9999-13-1", None),
        ("9998-24-31 noon", dt.date(9999, 12, 31)),
        ("-2020-01-01", None),
        ("+12020-1-1", None),
        ("2020-02-30", dt.date(2020, 3, 1)),
        ("2020-0-0", dt.date(2019, 11, 30)),
    ],
)
def test_dates_reach_the_end_of_the_calendar_and_have_no_sign(spark, text, date):
    assert parse_lenient_date(text) == date
    row = spark.createDataFrame([(text,)], "t string").select(lenient_date("t").cast("string")).first()
    assert row[0] == (date.isoformat() if date else None)


def test_output_may_not_overlap_an_input(spark, scratch):
    for day in ("jan", "feb"):
        os.makedirs(f"{scratch}/data/{day}")
        with open(f"{scratch}/data/{day}/day.csv", "w") as file:
            file.write("x\n")
    for output, source in (
        (f"{scratch}/data/jan", f"{scratch}/data/*/day.csv"),
        (f"file:{scratch}/data", f"{scratch}/data"),
        (f"{scratch}/data/out", f"file://{scratch}/data"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            check_output_path(spark, output, [source])
    check_output_path(spark, f"{scratch}/data-out", [f"{scratch}/data"])


def test_text_output_reads_back_with_odd_line_ends_in_names(spark, scratch):
    rows = [("A B", 1), ("C\u0085D", 2), ("plain", None)]
    write_sorted_tsv(spark.createDataFrame(rows, "location string, n long"), "location", "n", f"{scratch}/out")
    assert sorted(map(tuple, read_tsv(spark, f"{scratch}/out", "location", "n", "long").collect())) == sorted(rows)


def test_bad_lines_after_world_lines_keep_their_numbers(spark, scratch):
    with open(f"{scratch}/feed.csv", "w") as file:
        file.write("date,location,new_cases,new_deaths\n2020-02-01,World,5,0\n2020-02-01,A,x,0\n2020-02-01,A,4,0\n")
    result = cases_job(spark, f"{scratch}/feed.csv", f"{scratch}/out", include_world=False)
    assert [tuple(r) for r in result.collect()] == [("A", 4)]
    bad = spark.read.parquet(f"{scratch}/out.quarantine").collect()
    assert [(r.line_no, r.value) for r in bad] == [(3, "2020-02-01,A,x,0")]


def test_job_aggregation_does_not_sort_lines(spark, small_tables, monkeypatch):
    plans = []

    def keep_plan(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr("epitally.plans.jobs.materialize", keep_plan)
    classified, _ = classified_feed(spark, f"{small_tables}/report_lines.parquet")
    totals_and_quarantine(classified, F.lit(True), F.lit(False), "new_cases", "total", False)
    assert "SortAggregate" not in plans[0]


def test_on_time_stream_equals_batch_whatever_the_file_order(spark, scratch):
    rows = [
        [(1, "2020-02-01", "A", 5, 1, "2020-02-02 00:00:00"), (2, "2021-01-01", "A", 1, 0, "2020-02-02 00:00:00")],
        [(3, "2020-02-10", "A", 7, 0, "2020-02-11 00:00:00")],
        [(4, "2020-02-01", "A", 2, 0, "2020-02-08 00:00:00"), (5, "2020-02-01", "A", 9, 0, "2020-02-09 00:00:00")],
        [(6, "2020-02-02", "B", None, None, "2020-02-20 00:00:00")],
    ]
    for i, part in enumerate(rows):
        spark.createDataFrame(
            part, "report_id long, date string, location string, new_cases long, new_deaths long, reported_at string"
        ).selectExpr(
            "report_id", "date(date) date", "location", "new_cases", "new_deaths", "timestamp(reported_at) reported_at"
        ).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = on_time_series_updates(file_stream(spark, f"{scratch}/in", files_per_batch=1))
        publish_batches(stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
    found = latest_on_time_series(spark, f"{scratch}/out").orderBy("location", "date").collect()
    assert [(r.location, str(r.date), r.cases, r.on_time_reports, r.late_reports, r.is_final) for r in found] == [
        ("A", "2020-02-01", 7, 2, 1, True),
        ("A", "2020-02-10", 7, 1, 0, True),
        ("A", "2021-01-01", 1, 1, 0, False),
        ("B", "2020-02-02", None, 0, 1, True),
    ]


def _series(spark, counts):
    rows = [("A", dt.date(2020, 1, 2) + dt.timedelta(days=i), n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "location string, date date, cases long")


def test_flat_totals_never_double(spark):
    row = case_growth_rate(_series(spark, [700] + [0] * 30)).first()
    assert (row.growth_rate, row.doubling_days) == (0.0, None)


def test_forecast_follows_growth_and_ignores_wrapped_corrections(spark):
    counts = [round(1000 * 1.1**i) for i in range(30)]
    first = case_forecast(_series(spark, counts)).orderBy("horizon").first()
    assert first.forecast_cases == pytest.approx(1000 * 1.1**30, rel=0.05)
    steady = [100] * 29 + [2**32 - 100]
    assert max(r.forecast_cases for r in case_forecast(_series(spark, steady)).collect()) < 200


def test_quarantine_report_names_the_first_broken_rule(spark):
    lines = [
        "date,location,new_cases,new_deaths",
        "2020-02-01,A,1,0",
        "soon,A,1,0",
        "2020-02-01",
        "2020-02-01,A,x,0",
        "2020-05-01,A,x,0",
    ]
    df = spark.createDataFrame(
        [(i, "f", i + 1, v) for i, v in enumerate(lines)], "line_id long, file_name string, line_no long, value string"
    )
    found = {(r.job, r.line_no): r.reason for r in quarantine_report(df).collect()}
    dated = {3: "bad_date", 4: "no_location", 5: "bad_count"}
    expected = {(job, n): why for job in ("cases_job", "cases_job_without_world", "cases_range_job") for n, why in dated.items()}
    expected |= {("deaths_job", 3): "bad_date", ("deaths_job", 4): "no_location"}
    expected |= {("rates_job", 4): "no_location", ("rates_job", 5): "bad_count", ("rates_job", 6): "bad_count"}
    assert found == expected
    row = quarantine_report(df).where("job = 'deaths_job'").first()
    assert (row.job_quarantined, row.file_lines, row.file_quarantined) == (2, 6, 4)


def test_population_coverage_by_continent(spark):
    daily = spark.createDataFrame(
        [("A", 5), ("A", None), ("B", 7), ("C", 1), ("D", 2), ("World", 99), (None, 3)], "location string, new_cases long"
    )
    regs = spark.createDataFrame(
        [(1, "A", "X", 10), (2, "A", "Y", None), (3, "B", "X", None), (4, "D", "Y", 0)],
        "line_no long, location string, continent string, population long",
    ).selectExpr("*", "2020 as population_year", "'' as area_code")
    found = {r.continent: tuple(r)[1:] for r in population_coverage(daily, regs).collect()}
    assert found == {"X": (2, 1, 12, 7), "Y": (1, 1, 2, 0), None: (1, 0, 1, 1)}
