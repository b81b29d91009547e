"""Rates and totals that stay comparable: by the population of the time, and at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions import per_million
from epitally.operators import case_totals_by_level, daily_series, join_population_as_of, latest_populations
from epitally.plans.reports import rate_sql
from epitally.plans.series import DAILY_SERIES_SQL
from epitally.sources import daily_reports, populations


def daily_rates_as_of(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Daily cases per million people, by the population figure of each date's year."""
    known = join_population_as_of(daily_series(daily), regs)
    return known.select(
        "location",
        "date",
        "cases",
        "population_year",
        "population",
        per_million("cases", "population").alias("cases_per_million"),
    )


def run_daily_rates_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rates_as_of(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_case_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_totals_by_level(daily_reports(spark, tables_dir), latest_populations(populations(spark, tables_dir)))


# Reference SQL over the tables as views.

DAILY_RATES_AS_OF_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}), figures AS (
  SELECT location, population_year, arg_max(population, line_no) AS population
  FROM populations WHERE population IS NOT NULL GROUP BY 1, 2
)
SELECT s.location, s.date, s.cases, f.population_year, f.population,
       {rate_sql("s.cases", "f.population")} AS cases_per_million
FROM s JOIN figures f ON f.location = s.location AND f.population_year <= year(s.date)
QUALIFY row_number() OVER (PARTITION BY s.location, s.date ORDER BY f.population_year DESC) = 1
"""

CASE_TOTALS_BY_LEVEL_SQL = """
WITH r AS (
  SELECT continent, d.location, CAST(date_trunc('month', date) AS DATE) AS month, new_cases
  FROM daily_reports d
  LEFT JOIN (
    SELECT location, arg_max(struct_pack(c := continent), line_no).c AS continent
    FROM populations WHERE population IS NOT NULL GROUP BY 1
  ) p ON p.location = d.location
  WHERE lower(d.location) IS DISTINCT FROM 'world'
)
SELECT CASE GROUPING(continent, location, month)
         WHEN 0 THEN 'location_month' WHEN 1 THEN 'location' WHEN 2 THEN 'continent_month'
         WHEN 3 THEN 'continent' WHEN 6 THEN 'month' ELSE 'all' END AS level,
       continent, location, month, CAST(SUM(new_cases) AS BIGINT) AS total_cases, COUNT(*) AS reports
FROM r
GROUP BY GROUPING SETS ((continent, location, month), (continent, location), (continent, month),
                        (continent), (month), ())
"""
