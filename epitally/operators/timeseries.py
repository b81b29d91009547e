"""Time-series operators over the per-location daily series.

They all start from ``daily_series`` (one row per location and day), so a
window partitioned by location holds one row per reported day of that
location: its size is bounded by the length of the calendar, not by how many
reports the location sent. A location with a third of all reports costs the
same here as any other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.constants import WINDOW_END, WINDOW_START, as_date
from epitally.operators.filters import date_between, is_world


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def first_case_date(series: DataFrame) -> DataFrame:
    """Per location: first reported day, first day with cases > 0 and the days between."""
    return (
        series.groupBy("location")
        .agg(
            F.min("date").alias("first_report_date"),
            F.min(F.when(F.col("cases") > 0, F.col("date"))).alias("first_case_date"),
        )
        .withColumn(
            "days_to_first_case", F.datediff("first_case_date", "first_report_date").cast("int")
        )
    )


def cumulative_cases(series: DataFrame) -> DataFrame:
    """Running totals of cases and deaths per location by date, nulls as 0."""
    upto = Window.partitionBy("location").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return series.select(
        "location",
        "date",
        "cases",
        "deaths",
        F.sum(_zero("cases")).over(upto).alias("cumulative_cases"),
        F.sum(_zero("deaths")).over(upto).alias("cumulative_deaths"),
    )


def seven_day_average(series: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of cases and deaths; missing days count as 0."""
    last7 = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return series.select(
        "location",
        "date",
        (F.sum(_zero("cases")).over(last7) / F.lit(7.0)).alias("avg_cases"),
        (F.sum(_zero("deaths")).over(last7) / F.lit(7.0)).alias("avg_deaths"),
    )


def daily_top_locations(series: DataFrame, n: int = 5) -> DataFrame:
    """Per date, the ``n`` locations with most cases, World left out.

    Ties go to the location first in byte order.
    """
    ranked = Window.partitionBy("date").orderBy(F.col("cases").desc(), F.col("location").asc())
    return (
        series.filter(~is_world("location") & F.col("cases").isNotNull())
        .select("date", "location", "cases", F.row_number().over(ranked).alias("rank"))
        .filter(F.col("rank") <= n)
        .select("date", "rank", "location", "cases")
    )


def reporting_gaps(series: DataFrame) -> DataFrame:
    """Per location: first and last day, reported days, missing days and the longest gap."""
    prev = Window.partitionBy("location").orderBy("date")
    gaps = series.select(
        "location",
        "date",
        (F.datediff(F.col("date"), F.lag("date").over(prev)) - 1).alias("gap"),
    )
    return gaps.groupBy("location").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("report_days"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("missing_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def case_growth_rate(
    series: DataFrame,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    min_cases: int = 100,
    min_points: int = 5,
) -> DataFrame:
    """Exponential growth rate of cumulative cases per location, by least squares.

    Fit points are the location's reported days in ``start..end`` whose
    cumulative cases since ``start`` are at least ``min_cases``; x is days since
    ``start`` and y the natural log of the cumulative count. Locations with
    fewer than ``min_points`` points give no row. The slope is
    ``(n*Sxy - Sx*Sy) / (n*Sxx - Sx^2)`` with the sums taken exactly.
    """
    upto = Window.partitionBy("location").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    points = (
        series.filter(date_between("date", start, end))
        .select("location", "date", F.sum(_zero("cases")).over(upto).alias("cum"))
        .filter(F.col("cum") >= min_cases)
        .select(
            "location",
            F.datediff(F.col("date"), F.lit(as_date(start))).cast("decimal(9,0)").alias("x"),
            F.log(F.col("cum").cast("double")).cast("decimal(24,18)").alias("y"),
        )
    )
    # The slope is that of y less its first value, which is 0 throughout for
    # flat totals, so that these get a rate of exactly 0.
    start_y = F.min_by("y", "x").over(Window.partitionBy("location"))
    points = points.withColumn("y", F.col("y") - start_y)
    # Sums of decimals are exact, so they do not depend on the order in which
    # partial sums are merged: the fit is the same on every run and any
    # partitioning. Only the closing formula runs in doubles.
    sums = (
        points.groupBy("location")
        .agg(
            F.count(F.lit(1)).cast("int").alias("points"),
            F.sum("x").cast("double").alias("sx"),
            F.sum(F.col("x") * F.col("x")).cast("double").alias("sxx"),
            F.sum("y").cast("double").alias("sy"),
            F.sum(F.col("x") * F.col("y")).cast("double").alias("sxy"),
        )
        .filter(F.col("points") >= min_points)
    )
    n = F.col("points").cast("double")
    spread = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(
        spread != 0, (n * F.col("sxy") - F.col("sx") * F.col("sy")) / spread
    )
    fit = sums.select("location", "points", slope.alias("growth_rate"))
    return fit.withColumn(
        "doubling_days",
        F.when(F.col("growth_rate") > 0, F.lit(math.log(2.0)) / F.col("growth_rate")),
    )


#: Bounds of the forecast's trend: see ``case_forecast``.
SMALL_COUNT = 1.0
MAX_DAILY_GROWTH = 1.15
TREND_KEPT = 0.95


def case_forecast(
    series: DataFrame, horizon: int = 7, trend_days: int = 7, keys: Sequence[str] = ("location",)
) -> DataFrame:
    """Forecast daily cases per location for the ``horizon`` days after its last date.

    With other ``keys``, each combination of them is a series of its own.

    The level is the trailing seven-day mean at the location's last reported
    date (missing days as 0), which describes the day in the middle of that
    week. The trend is the daily growth factor between that mean and the mean
    ``trend_days`` earlier, ``(now / before) ** (1 / trend_days)``. One case
    a day is added to both, so that small numbers give no steep trend, and the
    factor stays within ``MAX_DAILY_GROWTH``. The trend carries the level from
    the middle of the week to the last date, and from there on fades by
    ``TREND_KEPT`` a day. A forecast is never below 0.
    """
    day = F.unix_date("date")
    last7 = Window.partitionBy(*keys).orderBy(day).rangeBetween(-6, 0)
    before7 = Window.partitionBy(*keys).orderBy(day).rangeBetween(
        -6 - trend_days, -trend_days
    )
    # Some corrections arrive as 2**32 less a little; no day has 2**31 cases.
    wraps = F.floor((_zero("cases") + (1 << 31)) / (1 << 32))
    cases = _zero("cases") - wraps * (1 << 32)
    smoothed = series.select(
        *keys,
        "date",
        (F.sum(cases).over(last7) / F.lit(7.0)).alias("level"),
        (F.sum(cases).over(before7) / F.lit(7.0)).alias("earlier"),
    )
    latest = smoothed.groupBy(*keys).agg(
        F.max_by(F.struct("date", "level", "earlier"), "date").alias("at")
    )
    now, before = F.greatest("at.level", F.lit(0.0)), F.greatest("at.earlier", F.lit(0.0))
    growth = F.pow((now + SMALL_COUNT) / (before + SMALL_COUNT), F.lit(1.0 / trend_days))
    factor = F.least(F.greatest(growth, F.lit(1 / MAX_DAILY_GROWTH)), F.lit(MAX_DAILY_GROWTH))
    steps = latest.select(
        *keys,
        F.col("at.date").alias("last_date"),
        F.col("at.level").alias("level"),
        factor.alias("daily_factor"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"),
    )
    # The sum of a fading trend over the days ahead, after the half week behind.
    days_of_trend = 3 + TREND_KEPT * (1 - F.pow(F.lit(TREND_KEPT), F.col("horizon"))) / (1 - TREND_KEPT)
    return steps.select(
        *keys,
        F.date_add("last_date", F.col("horizon")).alias("date"),
        "horizon",
        F.greatest(
            F.col("level") * F.pow(F.col("daily_factor"), days_of_trend), F.lit(0.0)
        ).alias("forecast_cases"),
        "level",
        "daily_factor",
    )
