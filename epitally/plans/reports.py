"""Totals, ranges and rates over the typed report feed.

Location texts are exact keys everywhere: letter case, trailing spaces and
Unicode form all tell locations apart, and ``World`` is an ordinary location
(a published aggregate, so adding it to the others counts every case twice).
Rows with a null location are ignored, repeated rows each count, and null
counts add nothing.

Plans: the window and range totals are a pushed-down date filter, a partial
aggregate, one shuffle of one row per location and task, and a final
aggregate. Rates aggregate first and then join the one-row-per-location
population lookup, broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.constants import DEFAULT_RANGE_END, DEFAULT_RANGE_START, WINDOW_END, WINDOW_START
from epitally.functions import per_million, signed_ratio
from epitally.operators import (
    checked_broadcast,
    exclude_world,
    filter_date_range,
    filter_fixed_window,
    join_population,
    latest_populations,
    sum_by_location,
)
from epitally.operators import missing_population as _without_population
from epitally.operators import out_of_window_rows as _out_of_window
from epitally.operators.filters import is_world
from epitally.operators.spelling import similar_names
from epitally.sources import daily_reports, populations
from epitally.workspace import materialize


def total_cases_by_location(daily: DataFrame, include_world: bool = True) -> DataFrame:
    """Cases per location over 2020-01-01..2020-04-08, World included by default."""
    rows = exclude_world(filter_fixed_window(daily), include_world)
    return sum_by_location(rows, "new_cases", "total_cases")


def total_cases_without_world(daily: DataFrame) -> DataFrame:
    """``total_cases_by_location`` without locations equal to world in any case."""
    return total_cases_by_location(daily, include_world=False)


def deaths_in_range(
    daily: DataFrame, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END
) -> DataFrame:
    """Deaths per location over a validated range; raises ``RangeRejected`` first."""
    return sum_by_location(filter_date_range(daily, start, end), "new_deaths", "total_deaths")


def cases_in_range(
    daily: DataFrame, start: str = DEFAULT_RANGE_START, end: str = DEFAULT_RANGE_END
) -> DataFrame:
    """Cases per location over a validated range; raises ``RangeRejected`` first."""
    return sum_by_location(filter_date_range(daily, start, end), "new_cases", "total_cases")


def _rate(daily: DataFrame, regs: DataFrame, measure: str, name: str) -> DataFrame:
    totals = sum_by_location(daily, measure, "_total")
    joined = join_population(totals, latest_populations(regs), bound_by=regs)
    return joined.select("location", per_million("_total", "population").alias(name))


def cases_per_million(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Cases over all dates per million people; locations without a population drop."""
    return _rate(daily, regs, "new_cases", "cases_per_million")


def deaths_per_million(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Deaths over all dates per million people."""
    return _rate(daily, regs, "new_deaths", "deaths_per_million")


def cases_per_million_in_window(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Cases per million counting only the covered period, with total and population."""
    totals = total_cases_by_location(daily)
    joined = join_population(totals, latest_populations(regs), bound_by=regs)
    return joined.select(
        "location",
        "total_cases",
        "population",
        per_million("total_cases", "population").alias("cases_per_million"),
    )


def deaths_per_case(daily: DataFrame) -> DataFrame:
    """Deaths divided by cases per location over the covered period."""
    rows = filter_fixed_window(daily).filter(F.col("location").isNotNull())
    totals = rows.groupBy("location").agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    return totals.withColumn("deaths_per_case", signed_ratio("total_deaths", "total_cases"))


def missing_population(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Locations the rate query drops for want of an exactly matching population."""
    totals = sum_by_location(daily, "new_cases", "total_cases")
    return _without_population(totals, latest_populations(regs), bound_by=regs)


def misspelled_locations(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Locations without a population whose name is one or two typing errors away from a registry name."""
    registry = latest_populations(regs).select(F.col("location").alias("registry_location"), "population")
    # Written first: the few totals are needed for the search and again for the result.
    missing = materialize(missing_population(daily, regs), "missing-populations")
    return similar_names(missing, registry).select(
        "location", "registry_location", "distance", "total_cases", "population"
    )


def unreported_populations(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Registry locations that never appear in the feed under the same text."""
    reported = daily.filter(F.col("location").isNotNull()).select("location").distinct()
    return latest_populations(regs).join(reported, "location", "left_anti").select(
        "location", "population"
    )


def cases_by_continent(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Covered-period cases per registry continent; unmatched locations are left out."""
    joined = join_population(total_cases_by_location(daily), latest_populations(regs), bound_by=regs)
    return joined.groupBy("continent").agg(
        F.sum("total_cases").alias("total_cases"),
        F.count(F.lit(1)).alias("locations"),
        F.sum("population").alias("population"),
    )


def location_summary(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Per location: window cases, range deaths, all cases, population and rate.

    One pass over the reports computes the three totals with conditional sums,
    so the feed is scanned and shuffled once.
    """
    from epitally.operators import date_between, validate_range

    lo, hi = validate_range(DEFAULT_RANGE_START, DEFAULT_RANGE_END)
    in_window = date_between("date", WINDOW_START, WINDOW_END)
    in_range = date_between("date", lo, hi)
    totals = (
        daily.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.sum(F.when(in_window, F.col("new_cases"))).alias("window_cases"),
            F.sum(F.when(in_range, F.col("new_deaths"))).alias("range_deaths"),
            F.sum("new_cases").alias("all_cases"),
        )
    )
    pops = checked_broadcast(
        latest_populations(regs).select("location", "population"), bound_by=regs
    )
    return totals.join(pops, "location", "left").select(
        "location",
        "window_cases",
        "range_deaths",
        "all_cases",
        "population",
        F.when(F.col("population").isNotNull(), per_million("all_cases", "population")).alias(
            "cases_per_million"
        ),
    )


def top_rates(daily: DataFrame, regs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest finite cases-per-million rates, ranked; ties by location."""
    rates = cases_per_million(daily, regs).filter(
        F.col("cases_per_million").isNotNull()
        & ~F.isnan("cases_per_million")
        & (F.abs(F.col("cases_per_million")) != F.lit(float("inf")))
    )
    # A distributed top-n: every task keeps its best n rows and only those
    # are merged, so the ranking window below sees at most n rows.
    best = rates.orderBy(F.col("cases_per_million").desc(), F.col("location").asc()).limit(n)
    order = Window.orderBy(F.col("cases_per_million").desc(), F.col("location").asc())
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "location", "cases_per_million"
    )


def out_of_window_rows(daily: DataFrame) -> DataFrame:
    """Report rows the covered-period total leaves out, unchanged."""
    return _out_of_window(daily)


# Runners: read the tables under ``tables_dir`` and run the query.

def run_total_cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_cases_by_location(daily_reports(spark, tables_dir))


def run_total_cases_without_world(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_cases_without_world(daily_reports(spark, tables_dir))


def run_deaths_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_in_range(daily_reports(spark, tables_dir))


def run_cases_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_in_range(daily_reports(spark, tables_dir))


def run_cases_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_deaths_per_million(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_per_million(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_cases_per_million_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_per_million_in_window(
        daily_reports(spark, tables_dir), populations(spark, tables_dir)
    )


def run_deaths_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_per_case(daily_reports(spark, tables_dir))


def population_coverage(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Per continent: reporting locations, those with a population, and the cases without one.

    World is left out. A location without a population takes the continent of
    its last registry line; without any line its continent is null.
    """
    totals = daily.where(F.col("location").isNotNull() & ~is_world("location")).groupBy("location").agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases")
    )
    known = latest_populations(regs).select("location", F.col("continent").alias("kept"), F.lit(True).alias("known"))
    last = regs.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.max_by("continent", "line_no").alias("last")
    )
    has_population = F.coalesce("known", F.lit(False))
    return (
        totals.join(last.join(known, "location", "left"), "location", "left")
        .groupBy(F.when(has_population, F.col("kept")).otherwise(F.col("last")).alias("continent"))
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.count_if(has_population).alias("with_population"),
            F.sum("cases").alias("total_cases"),
            F.coalesce(F.sum(F.when(~has_population, F.col("cases"))), F.lit(0)).alias("cases_without_population"),
        )
    )


def run_population_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_coverage(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_missing_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_population(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_misspelled_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return misspelled_locations(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_unreported_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreported_populations(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_cases_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases_by_continent(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_location_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_summary(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_top_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rates(daily_reports(spark, tables_dir), populations(spark, tables_dir))


def run_out_of_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_window_rows(daily_reports(spark, tables_dir))


# Reference SQL over the tables as views, an independent statement of each
# query's result used by the tests.

LATEST_POPULATIONS_CTE = """
latest_populations AS (
  SELECT location, population, population_year, continent, area_code, line_no
  FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM populations
    WHERE population IS NOT NULL AND location IS NOT NULL
  ) WHERE rn = 1
)"""


def rate_sql(total: str, population: str) -> str:
    return (
        f"CASE WHEN {population} = 0 THEN CAST({total} AS DOUBLE) * CAST('Infinity' AS DOUBLE) "
        f"ELSE CAST({total} AS DOUBLE) / {population} * 1000000 END"
    )


TOTAL_CASES_BY_LOCATION_SQL = """
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM daily_reports
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND location IS NOT NULL
GROUP BY location
"""

TOTAL_CASES_WITHOUT_WORLD_SQL = """
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM daily_reports
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND location IS NOT NULL
  AND lower(location) <> 'world'
GROUP BY location
"""

DEATHS_IN_RANGE_SQL = """
SELECT location, CAST(SUM(new_deaths) AS BIGINT) AS total_deaths
FROM daily_reports
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31' AND location IS NOT NULL
GROUP BY location
"""

CASES_IN_RANGE_SQL = """
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM daily_reports
WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31' AND location IS NOT NULL
GROUP BY location
"""

LATEST_POPULATIONS_SQL = f"""
WITH {LATEST_POPULATIONS_CTE}
SELECT * FROM latest_populations
"""

CASES_PER_MILLION_SQL = f"""
WITH {LATEST_POPULATIONS_CTE},
totals AS (
  SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total
  FROM daily_reports WHERE location IS NOT NULL GROUP BY location
)
SELECT t.location, {rate_sql("t.total", "p.population")} AS cases_per_million
FROM totals t JOIN latest_populations p ON t.location = p.location
"""

DEATHS_PER_MILLION_SQL = f"""
WITH {LATEST_POPULATIONS_CTE},
totals AS (
  SELECT location, CAST(SUM(new_deaths) AS BIGINT) AS total
  FROM daily_reports WHERE location IS NOT NULL GROUP BY location
)
SELECT t.location, {rate_sql("t.total", "p.population")} AS deaths_per_million
FROM totals t JOIN latest_populations p ON t.location = p.location
"""

CASES_PER_MILLION_IN_WINDOW_SQL = f"""
WITH {LATEST_POPULATIONS_CTE},
totals AS ({TOTAL_CASES_BY_LOCATION_SQL})
SELECT t.location, t.total_cases, p.population,
       {rate_sql("t.total_cases", "p.population")} AS cases_per_million
FROM totals t JOIN latest_populations p ON t.location = p.location
"""

DEATHS_PER_CASE_SQL = """
WITH totals AS (
  SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
         CAST(SUM(new_deaths) AS BIGINT) AS total_deaths
  FROM daily_reports
  WHERE date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08' AND location IS NOT NULL
  GROUP BY location
)
SELECT location, total_cases, total_deaths,
       CASE WHEN total_cases = 0 THEN CAST(total_deaths AS DOUBLE) * CAST('Infinity' AS DOUBLE)
            ELSE CAST(total_deaths AS DOUBLE) / total_cases END AS deaths_per_case
FROM totals
"""

MISSING_POPULATION_SQL = f"""
WITH {LATEST_POPULATIONS_CTE}
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
FROM daily_reports
WHERE location IS NOT NULL
  AND location NOT IN (SELECT location FROM latest_populations)
GROUP BY location
"""

UNREPORTED_POPULATIONS_SQL = f"""
WITH {LATEST_POPULATIONS_CTE}
SELECT location, population FROM latest_populations
WHERE location NOT IN (SELECT location FROM daily_reports WHERE location IS NOT NULL)
"""

CASES_BY_CONTINENT_SQL = f"""
WITH {LATEST_POPULATIONS_CTE},
totals AS ({TOTAL_CASES_BY_LOCATION_SQL})
SELECT p.continent, CAST(SUM(t.total_cases) AS BIGINT) AS total_cases,
       COUNT(*) AS locations, CAST(SUM(p.population) AS BIGINT) AS population
FROM totals t JOIN latest_populations p ON t.location = p.location
GROUP BY p.continent
"""

LOCATION_SUMMARY_SQL = f"""
WITH {LATEST_POPULATIONS_CTE},
totals AS (
  SELECT location,
    CAST(SUM(CASE WHEN date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
                  THEN new_cases END) AS BIGINT) AS window_cases,
    CAST(SUM(CASE WHEN date BETWEEN DATE '2020-01-01' AND DATE '2020-03-31'
                  THEN new_deaths END) AS BIGINT) AS range_deaths,
    CAST(SUM(new_cases) AS BIGINT) AS all_cases
  FROM daily_reports WHERE location IS NOT NULL GROUP BY location
)
SELECT t.location, t.window_cases, t.range_deaths, t.all_cases, p.population,
       CASE WHEN p.population IS NOT NULL THEN {rate_sql("t.all_cases", "p.population")} END
         AS cases_per_million
FROM totals t LEFT JOIN latest_populations p ON t.location = p.location
"""

TOP_RATES_SQL = f"""
WITH rates AS ({CASES_PER_MILLION_SQL})
SELECT CAST(row_number() OVER (ORDER BY cases_per_million DESC, location ASC) AS INTEGER) AS rank,
       location, cases_per_million
FROM rates
WHERE cases_per_million IS NOT NULL AND NOT isnan(cases_per_million)
  AND NOT isinf(cases_per_million)
ORDER BY rank
LIMIT 10
"""

OUT_OF_WINDOW_ROWS_SQL = """
SELECT report_id, date, location, new_cases, new_deaths, reported_at
FROM daily_reports
WHERE date IS NULL OR date < DATE '2020-01-01' OR date > DATE '2020-04-08'
"""
