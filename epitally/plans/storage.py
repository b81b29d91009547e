"""Stored forms of the feed: a date-partitioned report table and a totals
table maintained by merging arrival days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.sinks.clustered import read_clustered_reports, store_clustered_reports
from epitally.sinks.merge import applied_batches, merge_arrivals, read_totals
from epitally.sinks.partitioned import read_stored_reports, store_reports_by_date
from epitally.sources import daily_reports
from epitally.workspace import work_path


def run_store_reports_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feed by date in a new work folder and read the table back."""
    daily = daily_reports(spark, tables_dir)
    path = work_path(spark, "store_reports_by_date")
    store_reports_by_date(daily, path)
    return read_stored_reports(spark, path, daily.schema)


def run_clustered_report_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the feed by date and location in a new work folder and read the table back."""
    path = work_path(spark, "clustered-reports")
    store_clustered_reports(daily_reports(spark, tables_dir), path)
    return read_clustered_reports(spark, path)


def apply_arrival_days(
    spark: SparkSession, table_path: str, daily: DataFrame, through: _dt.date | None = None
) -> int:
    """Merge the arrivals after the last applied day, up to and including day
    ``through`` (all if None).

    Days are applied whole and in order. Both bounds are literals, so that the
    scan skips what was merged before.
    """
    applied = applied_batches(spark, table_path)
    last = applied.agg(F.max("batch_day")).first()[0] if applied is not None else None
    if last is not None:
        daily = daily.where(F.col("reported_at") >= F.lit(last + _dt.timedelta(days=1)).cast("timestamp"))
    if through is not None:
        daily = daily.where(F.col("reported_at") < F.lit(through + _dt.timedelta(days=1)).cast("timestamp"))
    return merge_arrivals(spark, table_path, daily)


def run_upsert_location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the totals table in a new work folder in two merges, in day order.

    The first merge applies the arrival days of the first half of the feed's
    arrival period; the second reads and adds only what arrived after them.
    """
    daily = daily_reports(spark, tables_dir)
    path = work_path(spark, "upsert_location_totals")
    span = daily.agg(
        F.min(F.to_date("reported_at")).alias("first"), F.max(F.to_date("reported_at")).alias("last")
    ).first()
    if span is not None and span["first"] is not None:
        middle = span["first"] + (span["last"] - span["first"]) / 2
        apply_arrival_days(spark, path, daily, through=middle)
    apply_arrival_days(spark, path, daily)
    totals = read_totals(spark, path)
    if totals is None:
        return daily.limit(0).select(
            "location",
            F.col("new_cases").alias("total_cases"),
            F.col("new_deaths").alias("total_deaths"),
            F.lit(0).cast("bigint").alias("reports"),
            F.col("reported_at").alias("last_reported_at"),
        )
    return totals


STORE_REPORTS_BY_DATE_SQL = """
SELECT report_id, date, location, new_cases, new_deaths, reported_at FROM daily_reports
"""

UPSERT_LOCATION_TOTALS_SQL = """
SELECT location, CAST(SUM(new_cases) AS BIGINT) AS total_cases,
       CAST(SUM(new_deaths) AS BIGINT) AS total_deaths, COUNT(*) AS reports,
       MAX(reported_at) AS last_reported_at
FROM daily_reports WHERE location IS NOT NULL GROUP BY location
"""
