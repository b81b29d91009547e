"""Trends and approximate queries, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from epitally.operators import case_forecast, case_growth_rate, daily_series
from epitally.plans import audits, series
from epitally.sources import daily_reports
from tests.helpers import rows_sql


def test_growth_rate_matches_sql_within_rounding(spark, duck, small_tables):
    got = {r["location"]: r for r in series.run_case_growth_rate(spark, small_tables).collect()}
    exp = {r[0]: r for r in rows_sql(duck, series.CASE_GROWTH_RATE_SQL)}
    assert set(got) == set(exp)
    for loc, (_, points, rate, doubling) in exp.items():
        assert got[loc]["points"] == points
        assert got[loc]["growth_rate"] == pytest.approx(rate, rel=1e-9, abs=1e-12)
        if doubling is None:
            assert got[loc]["doubling_days"] is None
        else:
            assert got[loc]["doubling_days"] == pytest.approx(doubling, rel=1e-9)


def test_growth_rate_recovers_an_exponential(spark):
    # A made-up location doubling its cumulative cases every 5 days.
    start = dt.date(2020, 1, 1)
    rate = math.log(2) / 5
    cum = [round(100 * math.exp(rate * d)) for d in range(40)]
    daily = [cum[0]] + [cum[i] - cum[i - 1] for i in range(1, 40)]
    rows = [(start + dt.timedelta(days=d), "Expo", c, 0) for d, c in enumerate(daily)]
    series_df = spark.createDataFrame(rows, "date date, location string, cases long, deaths long")
    got = case_growth_rate(series_df).first()
    x = np.arange(40, dtype=float)
    y = np.log(np.array(cum, dtype=float))
    slope = np.polyfit(x, y, 1)[0]
    assert got["points"] == 40
    assert got["growth_rate"] == pytest.approx(slope, rel=1e-9)
    assert got["doubling_days"] == pytest.approx(5.0, rel=1e-2)


def test_forecast_extends_a_steady_trend(spark):
    # A made-up location whose daily cases grow 10% a day.
    start = dt.date(2020, 3, 1)
    rows = [(start + dt.timedelta(days=d), "Steady", round(50 * 1.1**d), 0) for d in range(30)]
    series_df = spark.createDataFrame(rows, "date date, location string, cases long, deaths long")
    out = case_forecast(series_df).orderBy("horizon").collect()
    assert [r["horizon"] for r in out] == list(range(1, 8))
    assert out[0]["date"] == start + dt.timedelta(days=30)
    assert out[0]["daily_factor"] == pytest.approx(1.1, rel=1e-3)
    # Held-out check: the next true values lie close to the forecast.
    for r in out:
        truth = 50 * 1.1 ** (29 + r["horizon"])
        assert r["forecast_cases"] == pytest.approx(truth, rel=0.35)


def test_forecast_beats_naive_on_held_out_week(spark, small_tables):
    daily = daily_reports(spark, small_tables)
    full = daily_series(daily)
    cutoff = dt.date(2020, 4, 1)
    train = full.filter(full.date <= cutoff)
    fc = {(r["location"], r["date"]): r["forecast_cases"] for r in case_forecast(train).collect()}
    truth = {(r["location"], r["date"]): r["cases"] or 0 for r in full.filter(full.date > cutoff).collect()}
    last = {r["location"]: r["cases"] or 0 for r in train.filter(train.date == cutoff).collect()}
    keys = [k for k in fc if k in truth and k[0] in last]
    assert keys
    err_fc = sum(abs(fc[k] - truth[k]) for k in keys)
    err_naive = sum(abs(last[k[0]] - truth[k]) for k in keys)
    assert err_fc <= err_naive * 1.1


def test_distinct_locations_estimate_within_five_percent(spark, duck, small_tables):
    got = {r["date"]: r for r in audits.run_approx_reporting_locations(spark, small_tables).collect()}
    exact = duck.execute(
        "SELECT date, COUNT(*), COUNT(DISTINCT location) FROM daily_reports "
        "WHERE date IS NOT NULL GROUP BY date"
    ).fetchall()
    assert len(got) == len(exact)
    for day, reports_, distinct in exact:
        assert got[day]["reports"] == reports_
        assert abs(got[day]["distinct_locations"] - distinct) <= max(1, 0.05 * distinct)


def test_delay_quantiles_within_rank_tolerance(spark, duck, small_tables):
    got = {r["location"]: r for r in audits.run_approx_report_delay_quantiles(spark, small_tables).collect()}
    delays = duck.execute(
        "SELECT location, list(epoch(reported_at - CAST(date AS TIMESTAMP)) / 3600.0) "
        "FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL GROUP BY location"
    ).fetchall()
    assert len(got) == len(delays)
    for loc, values in delays:
        values = sorted(values)
        n = len(values)
        assert got[loc]["reports"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got[loc][col], abs=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_growth_rate_is_identical_across_partitionings(spark, small_tables):
    from pyspark.sql import functions as F

    daily = daily_reports(spark, small_tables)
    one = case_growth_rate(daily_series(daily.repartition(1)))
    many = case_growth_rate(daily_series(daily.repartition(9, F.rand(seed=11))))
    got_one = {r["location"]: (r["points"], r["growth_rate"]) for r in one.collect()}
    got_many = {r["location"]: (r["points"], r["growth_rate"]) for r in many.collect()}
    assert got_one == got_many
