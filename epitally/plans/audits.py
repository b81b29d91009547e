"""Data-quality views over the report feed and the population registry.

They explain where totals come from: redelivered copies that every total
counts again, negative corrections, late backfills that change past totals,
location texts that split one place into several keys, registry lines that
supersede each other, and the gap between the published World aggregate and
the other locations.

Report-level views dedupe by ``report_id`` after filtering, so only the few
matching rows are shuffled. Name canonicalisation runs on distinct location
texts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions import canonical_location
from epitally.operators import (
    checked_broadcast,
    dated_rows,
    delay_days,
    delay_hours,
    late_flag,
    latest_populations,
    population_conflicts,
    sum_by_location,
    world_check_by_date,
)
from epitally.operators import missing_population as _without_population
from epitally.sources import daily_reports, populations
from epitally.workspace import materialize

# Relative standard deviation of the distinct-location estimate; 1% keeps the
# estimate within 5% of the exact count with a wide margin.
DISTINCT_RSD = 0.01
# Accuracy of the delay quantile sketches: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def duplicate_reports(daily: DataFrame) -> DataFrame:
    """Report ids delivered more than once, with the cases counted beyond one copy."""
    return (
        daily.groupBy("report_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("new_cases").alias("_cases"))
        .filter(F.col("copies") > 1)
        .select(
            "report_id",
            "copies",
            ((F.col("copies") - 1) * F.col("_cases")).alias("extra_cases"),
        )
    )


def negative_corrections(daily: DataFrame) -> DataFrame:
    """Reports with a negative case or death count, one row per report id."""
    return (
        daily.filter((F.col("new_cases") < 0) | (F.col("new_deaths") < 0))
        .select("report_id", "date", "location", "new_cases", "new_deaths")
        .dropDuplicates(["report_id"])
    )


def late_reports(daily: DataFrame) -> DataFrame:
    """Reports that arrived more than seven days after the start of their date."""
    return (
        daily.filter(F.col("date").isNotNull() & late_flag(daily))
        .select(
            "report_id",
            "location",
            "date",
            "reported_at",
            "new_cases",
            delay_days().cast("int").alias("delay_days"),
        )
        .dropDuplicates(["report_id"])
    )


def report_delay_by_location(daily: DataFrame) -> DataFrame:
    """Per location: reports, late reports, late and all cases, and the late share."""
    late = late_flag(daily)
    zero = F.lit(0).cast("bigint")
    totals = (
        dated_rows(daily)
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count(F.when(late, F.lit(1))).alias("late_reports"),
            F.coalesce(F.sum(F.when(late, F.col("new_cases"))), zero).alias("late_cases"),
            F.coalesce(F.sum("new_cases"), zero).alias("all_cases"),
        )
    )
    return totals.withColumn(
        "late_share",
        F.when(
            F.col("all_cases") != 0,
            F.col("late_cases").cast("double") / F.col("all_cases").cast("double"),
        ),
    )


def _location_counts(daily: DataFrame) -> DataFrame:
    return (
        daily.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def case_variants(daily: DataFrame) -> DataFrame:
    """Location texts whose canonical form (NFC, trimmed, lower case) is shared."""
    # Written first: Spark would otherwise move the Python step below the
    # aggregation, onto every report.
    named = materialize(_location_counts(daily), "location-counts").select(
        "location", canonical_location("location").alias("canonical"), "reports"
    )
    shared = named.groupBy("canonical").agg(F.count(F.lit(1)).alias("_texts")).filter(
        F.col("_texts") > 1
    )
    return named.join(shared.select("canonical"), "canonical", "left_semi").select(
        "location", "canonical", "reports"
    )


def population_name_mismatches(daily: DataFrame, regs: DataFrame) -> DataFrame:
    """Feed locations without a population whose canonical name matches a registry name."""
    latest = latest_populations(regs)
    missing = _without_population(
        sum_by_location(daily, "new_cases", "total_cases"), latest, bound_by=regs
    )
    missing = materialize(missing.select("location", "total_cases"), "unmatched-locations").select(
        "location", "total_cases", canonical_location("location").alias("canonical")
    )
    registry = latest.select(
        F.col("location").alias("registry_location"),
        "population",
        canonical_location("location").alias("canonical"),
    )
    return (
        missing.join(checked_broadcast(registry, bound_by=regs), "canonical")
        .filter(F.col("location") != F.col("registry_location"))
        .select("location", "registry_location", "total_cases", "population")
    )


def approx_reporting_locations(daily: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date: exact report count and estimated distinct locations (HyperLogLog++)."""
    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.approx_count_distinct("location", rsd).alias("distinct_locations"),
        )
    )


def approx_report_delay_quantiles(
    daily: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per location: report count and approximate median and 90th percentile delay in hours.

    The quantile sketch merges partially before the shuffle, so a location
    with a large share of the reports sends one sketch per task.
    """
    rows = dated_rows(daily).select("location", delay_hours(daily).alias("delay"))
    return (
        rows.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "location",
            "reports",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
        )
    )


def run_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_reports(daily_reports(spark, tables_dir))


def run_negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_corrections(daily_reports(spark, tables_dir))


def run_late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_reports(daily_reports(spark, tables_dir))


def run_report_delay_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_delay_by_location(daily_reports(spark, tables_dir))


def run_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_variants(daily_reports(spark, tables_dir))


def run_population_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_name_mismatches(
        daily_reports(spark, tables_dir), populations(spark, tables_dir)
    )


def run_population_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population_conflicts(populations(spark, tables_dir))


def run_world_check_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return world_check_by_date(daily_reports(spark, tables_dir))


def run_approx_reporting_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_reporting_locations(daily_reports(spark, tables_dir))


def run_approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_report_delay_quantiles(daily_reports(spark, tables_dir))


# Reference SQL over the tables as views.

_LATE = "reported_at > CAST(date AS TIMESTAMP) + INTERVAL 7 DAY"
_CANONICAL = (
    "lower(trim(nfc_normalize({0}), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
)

DUPLICATE_REPORTS_SQL = """
SELECT report_id, COUNT(*) AS copies, CAST((COUNT(*) - 1) * MAX(new_cases) AS BIGINT) AS extra_cases
FROM daily_reports GROUP BY report_id HAVING COUNT(*) > 1
"""

NEGATIVE_CORRECTIONS_SQL = """
SELECT DISTINCT report_id, date, location, new_cases, new_deaths
FROM daily_reports WHERE new_cases < 0 OR new_deaths < 0
"""

LATE_REPORTS_SQL = f"""
SELECT DISTINCT report_id, location, date, reported_at, new_cases,
       CAST(date_diff('day', date, CAST(reported_at AS DATE)) AS INTEGER) AS delay_days
FROM daily_reports WHERE date IS NOT NULL AND {_LATE}
"""

REPORT_DELAY_BY_LOCATION_SQL = f"""
WITH r AS (
  SELECT location, new_cases, {_LATE} AS late
  FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL
), t AS (
  SELECT location, COUNT(*) AS reports, COUNT(*) FILTER (WHERE late) AS late_reports,
         CAST(COALESCE(SUM(new_cases) FILTER (WHERE late), 0) AS BIGINT) AS late_cases,
         CAST(COALESCE(SUM(new_cases), 0) AS BIGINT) AS all_cases
  FROM r GROUP BY location
)
SELECT *, CASE WHEN all_cases <> 0 THEN CAST(late_cases AS DOUBLE) / CAST(all_cases AS DOUBLE) END
  AS late_share
FROM t
"""

CASE_VARIANTS_SQL = f"""
WITH c AS (
  SELECT location, {_CANONICAL.format("location")} AS canonical, COUNT(*) AS reports
  FROM daily_reports WHERE location IS NOT NULL GROUP BY location
)
SELECT location, canonical, reports FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) > 1)
"""

POPULATION_CONFLICTS_SQL = """
WITH latest AS (
  SELECT location, population FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM populations WHERE population IS NOT NULL AND location IS NOT NULL
  ) WHERE rn = 1
), r AS (
  SELECT location, population,
         COUNT(*) OVER (PARTITION BY location) AS entries,
         row_number() OVER (PARTITION BY location ORDER BY line_no) AS rf,
         row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rl
  FROM populations WHERE location IS NOT NULL
)
SELECT f.location, f.entries, f.population AS first_population,
       l.population AS last_population, k.population AS kept_population
FROM r f JOIN r l ON f.location = l.location AND l.rl = 1
LEFT JOIN latest k ON k.location = f.location
WHERE f.rf = 1 AND f.entries > 1
"""

POPULATION_NAME_MISMATCHES_SQL = f"""
WITH latest AS (
  SELECT location, population FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY line_no DESC) AS rn
    FROM populations WHERE population IS NOT NULL AND location IS NOT NULL
  ) WHERE rn = 1
), missing AS (
  SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases
  FROM daily_reports
  WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM latest)
  GROUP BY location
)
SELECT m.location, p.location AS registry_location, m.total_cases, p.population
FROM missing m JOIN latest p
  ON {_CANONICAL.format("m.location")} = {_CANONICAL.format("p.location")}
WHERE m.location <> p.location
"""

WORLD_CHECK_BY_DATE_SQL = """
WITH t AS (
  SELECT date,
    CAST(COALESCE(SUM(new_cases) FILTER (WHERE location = 'World'), 0) AS BIGINT) AS world_cases,
    CAST(COALESCE(SUM(new_cases) FILTER (WHERE location IS NOT NULL AND lower(location) <> 'world'), 0)
         AS BIGINT) AS other_cases,
    CAST(COALESCE(SUM(new_deaths) FILTER (WHERE location = 'World'), 0) AS BIGINT) AS world_deaths,
    CAST(COALESCE(SUM(new_deaths) FILTER (WHERE location IS NOT NULL AND lower(location) <> 'world'), 0)
         AS BIGINT) AS other_deaths
  FROM daily_reports WHERE date IS NOT NULL GROUP BY date
)
SELECT date, world_cases, other_cases, world_cases - other_cases AS gap_cases,
       world_deaths, other_deaths, world_deaths - other_deaths AS gap_deaths
FROM t
"""
