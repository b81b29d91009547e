"""Clean reports, and what the feed looked like on past days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import case_total_history, clean_reports, forecast_backtest, nowcast_cases
from epitally.sources import daily_reports, populations
from epitally.workspace import work_path


def store_clean_reports(daily: DataFrame, regs: DataFrame, output_path: str) -> DataFrame:
    """Write ``<output>/reports`` and ``<output>/quarantine`` (with reasons); returns the former.

    ``output_path`` must not exist yet.
    """
    clean, unusable = clean_reports(daily, regs)
    clean.write.parquet(f"{output_path}/reports")
    unusable.write.parquet(f"{output_path}/quarantine")
    return daily.sparkSession.read.parquet(f"{output_path}/reports")


def run_clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_clean_reports(
        daily_reports(spark, tables_dir), populations(spark, tables_dir), work_path(spark, "clean-reports")
    )


def run_case_total_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_total_history(daily_reports(spark, tables_dir))


def run_nowcast_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = clean_reports(daily_reports(spark, tables_dir), populations(spark, tables_dir))
    return nowcast_cases(clean)


def run_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, _ = clean_reports(daily_reports(spark, tables_dir), populations(spark, tables_dir))
    return forecast_backtest(clean)


# Reference SQL over the tables as views.

CLEAN_REPORTS_SQL = """
WITH once AS (
  SELECT DISTINCT * FROM daily_reports
  WHERE date IS NOT NULL AND location IS NOT NULL
    AND COALESCE(new_cases BETWEEN -2147483648 AND 2147483647, TRUE)
    AND COALESCE(new_deaths BETWEEN -2147483648 AND 2147483647, TRUE)
), named AS (
  SELECT location, lower(trim(nfc_normalize(location))) AS canonical, COUNT(*) AS reports
  FROM once GROUP BY location
), registry AS (
  SELECT lower(trim(nfc_normalize(location))) AS canonical, arg_max(location, line_no) AS location
  FROM populations WHERE population IS NOT NULL AND location IS NOT NULL GROUP BY 1
), commonest AS (
  SELECT canonical, location FROM named
  QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY reports DESC, location) = 1
)
SELECT o.report_id, o.date, COALESCE(r.location, c.location) AS location,
       o.new_cases, o.new_deaths, o.reported_at
FROM once o JOIN named n USING (location) JOIN commonest c ON c.canonical = n.canonical
LEFT JOIN registry r ON r.canonical = n.canonical
"""

CASE_TOTAL_HISTORY_SQL = """
WITH arrivals AS (
  SELECT location, CAST(reported_at AS DATE) AS valid_from, SUM(new_cases) AS cases
  FROM daily_reports
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND location IS NOT NULL
  GROUP BY 1, 2
), totals AS (
  SELECT location, valid_from,
         CAST(SUM(cases) OVER (PARTITION BY location ORDER BY valid_from) AS BIGINT) AS total_cases
  FROM arrivals
), changed AS (
  SELECT * FROM totals
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY valid_from) = 1
    OR total_cases IS DISTINCT FROM lag(total_cases) OVER (PARTITION BY location ORDER BY valid_from)
)
SELECT location, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY location ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       total_cases
FROM changed
"""
