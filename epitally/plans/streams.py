"""The streaming jobs, run over a table until its input is used up.

Each runner streams a table's Parquet files (``maxFilesPerTrigger`` at a time)
with ``Trigger.AvailableNow``, keeps its checkpoint and outputs in a new work
folder under the session's checkpoint folder and returns the final result.
Pointed at a folder that keeps receiving files and started without
``available_now``, the same jobs run continuously.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.lines import LINE_COLUMNS, TYPED_COLUMNS
from epitally.plans.audits import WORLD_CHECK_BY_DATE_SQL as STREAMING_WORLD_CHECK_SQL
from epitally.plans.feed import PARSE_REPORT_LINES_SQL as STREAMING_LINE_INGEST_SQL
from epitally.plans.reports import TOTAL_CASES_BY_LOCATION_SQL as STREAMING_CASES_BY_LOCATION_SQL
from epitally.streaming import (
    batch_writer,
    ingest_line_stream,
    latest_on_time_series,
    latest_rows,
    location_totals_updates,
    on_time_series_updates,
    publish_batches,
    read_ingested,
    world_check_updates,
)
from epitally.streaming.silence import current_silences, watch_silences
from epitally.sources import table_path
from epitally.workspace import work_path

WORLD_CHECK_VALUES = (
    "world_cases",
    "other_cases",
    "gap_cases",
    "world_deaths",
    "other_deaths",
    "gap_deaths",
)


def _stream_path(path: str) -> str:
    """``path`` as a file-stream source path.

    A stream source watches a folder or a glob; a single local file becomes a
    glob that matches exactly that file.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local or not os.path.isfile(local):
        return path
    folder, name = os.path.split(local)
    escaped = re.sub(r"([\\\[\]*?{}])", r"\\\1", name[:-1])
    return f"{folder}/{escaped}[{name[-1]}]"


def file_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """A stream of the Parquet files at ``path``, in arrival order.

    ``files_per_batch`` bounds a batch; every batch has a fixed cost and an
    output folder of its own, so large feeds want large batches.
    """
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(_stream_path(path))
    )


def stream_location_totals(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Stream ``source`` into running window totals; return the latest per location."""
    query = publish_batches(
        location_totals_updates(file_stream(spark, source)), f"{work}/out", f"{work}/checkpoint",
        writer=batch_writer(f"{work}/out", ["location"]),
    )
    query.awaitTermination()
    return latest_rows(spark, f"{work}/out", ["location"], ["total_cases"])


def stream_world_check(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Stream ``source`` into the per-day World check; return the latest per date."""
    query = publish_batches(
        world_check_updates(file_stream(spark, source)), f"{work}/out", f"{work}/checkpoint",
        writer=batch_writer(f"{work}/out", ["date"]),
    )
    query.awaitTermination()
    return latest_rows(spark, f"{work}/out", ["date"], list(WORLD_CHECK_VALUES))


def stream_on_time_series(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Stream ``source`` into the on-time series; return its latest state."""
    query = publish_batches(
        on_time_series_updates(file_stream(spark, source)), f"{work}/out", f"{work}/checkpoint",
        writer=batch_writer(f"{work}/out", ["location", "date"]),
    )
    query.awaitTermination()
    return latest_on_time_series(spark, f"{work}/out")


def stream_silences(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Stream ``source`` into alerts for silent locations; return them as they stand."""
    watch_silences(file_stream(spark, source), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return current_silences(spark, f"{work}/out")


def stream_line_ingest(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Ingest the feed-line files at ``source``; return the typed table."""
    query = ingest_line_stream(
        file_stream(spark, source), f"{work}/typed", f"{work}/quarantine", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return read_ingested(spark, f"{work}/typed", TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    """The quarantine table of ``stream_line_ingest``."""
    return read_ingested(spark, f"{work}/quarantine", LINE_COLUMNS)


def run_streaming_cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_location_totals(
        spark, table_path(tables_dir, "daily_reports"), work_path(spark, "streaming_totals")
    )


def run_streaming_world_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_world_check(
        spark, table_path(tables_dir, "daily_reports"), work_path(spark, "streaming_world")
    )


def run_streaming_daily_series_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_on_time_series(
        spark, table_path(tables_dir, "daily_reports"), work_path(spark, "streaming_on_time")
    ).drop("is_final")


def run_silent_location_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_silences(spark, table_path(tables_dir, "daily_reports"), work_path(spark, "silences"))


def run_streaming_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_line_ingest(
        spark, table_path(tables_dir, "report_lines"), work_path(spark, "streaming_ingest")
    )


# Reference SQL over the tables as views.

STREAMING_DAILY_SERIES_ON_TIME_SQL = """
WITH r AS (
  SELECT location, date, new_cases, new_deaths,
         reported_at > CAST(date AS TIMESTAMP) + INTERVAL 7 DAY AS late
  FROM daily_reports WHERE date IS NOT NULL AND location IS NOT NULL
)
SELECT location, date,
       CAST(SUM(new_cases) FILTER (WHERE NOT late) AS BIGINT) AS cases,
       CAST(SUM(new_deaths) FILTER (WHERE NOT late) AS BIGINT) AS deaths,
       COUNT(*) FILTER (WHERE NOT late) AS on_time_reports,
       COUNT(*) FILTER (WHERE late) AS late_reports
FROM r GROUP BY location, date
"""

SILENT_LOCATION_ALERTS_SQL = """
WITH arrivals AS (
  SELECT DISTINCT lower(trim(nfc_normalize(location))) AS location, reported_at
  FROM daily_reports WHERE location IS NOT NULL
), pauses AS (
  SELECT location, reported_at AS silent_from,
         lead(reported_at) OVER (PARTITION BY location ORDER BY reported_at) AS silent_until
  FROM arrivals
)
SELECT * FROM pauses
WHERE COALESCE(silent_until, (SELECT MAX(reported_at) FROM arrivals)) > silent_from + INTERVAL 72 HOUR
"""
