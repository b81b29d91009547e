"""Typed tables of the report domain.

Each table is stored as ``<tables_dir>/<name>.parquet``. Readers return the
table lazily and select nothing themselves: Catalyst prunes the columns and
pushes the filters of whatever query is built on top into the Parquet scan.

* ``daily_reports``: report_id, date, location, new_cases, new_deaths,
  reported_at - one row per delivered report, in arrival order.
* ``report_lines``: line_id, file_name, line_no, value - raw feed lines.
* ``populations``: line_no, area_code, location, continent, population_year,
  population - the population registry; later lines supersede earlier ones.
* ``population_lines``: line_no, value - the raw population file.
* ``range_requests``: request_id, requested_at, start_text, end_text, measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "daily_reports",
    "report_lines",
    "populations",
    "population_lines",
    "range_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_reports")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "populations")


def population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "population_lines")


def range_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "range_requests")
