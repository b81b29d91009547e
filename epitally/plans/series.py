"""Daily, weekly and monthly series per location and the trends built on them.

``daily_series`` collapses the feed to one row per location and day with one
partially aggregated shuffle. Every other query here starts from that series,
so its windows are partitioned by location over at most one row per calendar
day - bounded by the length of the reporting period, whatever the volume of
reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import (
    case_forecast,
    case_growth_rate,
    cumulative_cases,
    daily_series,
    daily_top_locations,
    first_case_date,
    month_start,
    reporting_gaps,
    seven_day_average,
    sum_by_period,
    week_start,
)
from epitally.sources import daily_reports


def weekly_cases(daily: DataFrame) -> DataFrame:
    """Cases and deaths per location and week (weeks start on Monday)."""
    return sum_by_period(daily, week_start(), "week_start")


def monthly_cases(daily: DataFrame) -> DataFrame:
    """Cases and deaths per location and calendar month."""
    return sum_by_period(daily, month_start(), "month")


def run_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_series(daily_reports(spark, tables_dir))


def run_weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_cases(daily_reports(spark, tables_dir))


def run_monthly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_cases(daily_reports(spark, tables_dir))


def run_cumulative_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_cases(daily_series(daily_reports(spark, tables_dir)))


def run_seven_day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seven_day_average(daily_series(daily_reports(spark, tables_dir)))


def run_daily_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_top_locations(daily_series(daily_reports(spark, tables_dir)))


def run_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting_gaps(daily_series(daily_reports(spark, tables_dir)))


def run_first_case_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_case_date(daily_series(daily_reports(spark, tables_dir)))


def run_case_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_growth_rate(daily_series(daily_reports(spark, tables_dir)))


def run_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_forecast(daily_series(daily_reports(spark, tables_dir)))


# Reference SQL over the tables as views.

DAILY_SERIES_SQL = """
SELECT location, date, CAST(SUM(new_cases) AS BIGINT) AS cases,
       CAST(SUM(new_deaths) AS BIGINT) AS deaths, COUNT(*) AS reports
FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY location, date
"""

WEEKLY_CASES_SQL = """
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(SUM(new_cases) AS BIGINT) AS cases, CAST(SUM(new_deaths) AS BIGINT) AS deaths
FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY 1, 2
"""

MONTHLY_CASES_SQL = """
SELECT location, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(SUM(new_cases) AS BIGINT) AS cases, CAST(SUM(new_deaths) AS BIGINT) AS deaths
FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL
GROUP BY 1, 2
"""

CUMULATIVE_CASES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT location, date, cases, deaths,
  CAST(SUM(COALESCE(cases, 0)) OVER (PARTITION BY location ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_cases,
  CAST(SUM(COALESCE(deaths, 0)) OVER (PARTITION BY location ORDER BY date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_deaths
FROM s
"""

SEVEN_DAY_AVERAGE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT location, date,
  CAST(SUM(COALESCE(cases, 0)) OVER w AS DOUBLE) / 7.0 AS avg_cases,
  CAST(SUM(COALESCE(deaths, 0)) OVER w AS DOUBLE) / 7.0 AS avg_deaths
FROM s
WINDOW w AS (PARTITION BY location ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

DAILY_TOP_LOCATIONS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), r AS (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY cases DESC, location ASC)
         AS INTEGER) AS rank, location, cases
  FROM s WHERE lower(location) <> 'world' AND cases IS NOT NULL
)
SELECT * FROM r WHERE rank <= 5
"""

REPORTING_GAPS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), g AS (
  SELECT location, date,
         date_diff('day', lag(date) OVER (PARTITION BY location ORDER BY date), date) - 1 AS gap
  FROM s
)
SELECT location, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS report_days,
       CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS missing_days,
       CAST(COALESCE(MAX(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY location
"""

FIRST_CASE_DATE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), f AS (
  SELECT location, MIN(date) AS first_report_date,
         MIN(date) FILTER (WHERE cases > 0) AS first_case_date
  FROM s GROUP BY location
)
SELECT location, first_report_date, first_case_date,
       CAST(date_diff('day', first_report_date, first_case_date) AS INTEGER) AS days_to_first_case
FROM f
"""

CASE_GROWTH_RATE_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), c AS (
  SELECT location, date,
         SUM(COALESCE(cases, 0)) OVER (PARTITION BY location ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM s WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
), p AS (
  SELECT location, CAST(date_diff('day', DATE '2020-01-01', date) AS DOUBLE) AS x,
         ln(CAST(cum AS DOUBLE)) AS y
  FROM c WHERE cum >= 100
), f AS (
  SELECT location, CAST(COUNT(*) AS INTEGER) AS points, regr_slope(y, x) AS growth_rate
  FROM p GROUP BY location HAVING COUNT(*) >= 5
)
SELECT location, points, growth_rate,
       CASE WHEN growth_rate > 0 THEN ln(2.0) / growth_rate END AS doubling_days
FROM f
"""
