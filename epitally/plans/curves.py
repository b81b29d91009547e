"""Case curves of locations, for comparing and watching their outbreaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import clean_reports
from epitally.operators.curves import (
    growth_phases,
    leading_locations,
    net_daily_series,
    outbreak_waves,
    reproduction_number,
)
from epitally.plans.history import CLEAN_REPORTS_SQL
from epitally.sources import daily_reports, populations


def run_net_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = clean_reports(daily_reports(spark, tables_dir), populations(spark, tables_dir))
    return net_daily_series(clean)


def run_reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reproduction_number(run_net_daily_series(spark, tables_dir))


def run_outbreak_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outbreak_waves(run_net_daily_series(spark, tables_dir))


def run_growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_phases(run_net_daily_series(spark, tables_dir))


def run_leading_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_locations(run_net_daily_series(spark, tables_dir))


# Reference SQL over the tables as views.

NET_DAILY_SERIES_SQL = f"""
WITH clean AS ({CLEAN_REPORTS_SQL}), by_day AS (
  SELECT location, date, COALESCE(SUM(new_cases), 0) AS reported FROM clean GROUP BY 1, 2
), totals AS (
  SELECT *, SUM(reported) OVER (PARTITION BY location ORDER BY date) AS total FROM by_day
), lowest AS (
  SELECT *, MIN(total) OVER (PARTITION BY location ORDER BY date
                             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS kept
  FROM totals
)
SELECT location, date, CAST(reported AS BIGINT) AS reported_cases,
       CAST(kept - COALESCE(lag(kept) OVER (PARTITION BY location ORDER BY date), 0) AS BIGINT) AS net_cases
FROM lowest
"""

REPRODUCTION_NUMBER_SQL = f"""
WITH s AS ({NET_DAILY_SERIES_SQL}), days AS (
  SELECT DISTINCT l.location, CAST(s.date + n AS DATE) AS date
  FROM s JOIN (SELECT location, MAX(date) AS last_date FROM s GROUP BY 1) l USING (location),
       (SELECT CAST(unnest(range(0, 11)) AS INTEGER) AS n)
  WHERE s.date + n <= l.last_date
), sums AS (
  SELECT d.location, d.date,
         COALESCE(SUM(s.net_cases) FILTER (WHERE s.date > d.date - 7), 0) AS recent,
         SUM(s.net_cases) FILTER (WHERE s.date <= d.date - 4) AS earlier
  FROM days d JOIN s ON s.location = d.location AND s.date BETWEEN d.date - 10 AND d.date
  GROUP BY 1, 2
)
SELECT location, date, CAST(recent AS BIGINT) AS recent_cases, CAST(earlier AS BIGINT) AS earlier_cases,
       CAST(recent AS DOUBLE) / CAST(earlier AS DOUBLE) AS reproduction_number
FROM sums WHERE earlier > 0
"""

OUTBREAK_WAVES_SQL = f"""
WITH s AS ({NET_DAILY_SERIES_SQL}), active AS (
  SELECT location, date FROM s
  QUALIFY net_cases > 0 AND net_cases * 10 >= MAX(net_cases) OVER (PARTITION BY location)
), opened AS (
  SELECT *, COALESCE(date - lag(date) OVER (PARTITION BY location ORDER BY date) > 7, TRUE) AS opens FROM active
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE opens) OVER (PARTITION BY location ORDER BY date) AS wave FROM opened
), waves AS (
  SELECT location, MIN(date) AS start_date, MAX(date) AS end_date, COUNT(*) AS active_days
  FROM numbered GROUP BY location, wave
)
SELECT w.location, w.start_date, w.end_date, w.active_days, CAST(SUM(s.net_cases) AS BIGINT) AS cases,
       MIN(s.date) FILTER (WHERE s.net_cases = p.peak) AS peak_date, CAST(MAX(p.peak) AS BIGINT) AS peak_cases
FROM waves w JOIN s ON s.location = w.location AND s.date BETWEEN w.start_date AND w.end_date
JOIN (SELECT w.location, w.start_date, MAX(s.net_cases) AS peak FROM waves w
      JOIN s ON s.location = w.location AND s.date BETWEEN w.start_date AND w.end_date GROUP BY 1, 2) p
  ON p.location = w.location AND p.start_date = w.start_date
GROUP BY 1, 2, 3, 4
"""
