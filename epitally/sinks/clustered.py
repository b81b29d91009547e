"""A report table whose files each hold few dates and few locations.

Dates and locations are graded by the share of reports that come before them.
The bits of both grades, taken in turn, number the cells of a grid so that
neighbouring numbers are near each other in both directions. Files are ranges
of these numbers. A query for one date or one location skips most of them by
the smallest and largest values that each file records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.operators.joins import checked_broadcast
from epitally.sinks.partitioned import REPORT_COLUMNS
from epitally.workspace import materialize

#: Grades have so many bits.
GRADE_BITS = 10
ROWS_PER_FILE = 2_000_000
LEAST_FILES = 64


def _graded(rows: DataFrame, column: str, shift: int) -> DataFrame:
    """``column``'s values and the bits of their grades, two places apart from ``shift`` on.

    There is one row per value: a calendar of dates, or the known locations.
    """
    counts = materialize(rows.groupBy(column).agg(F.count("*").alias("n")), "value-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    before = F.sum("n").over(Window.orderBy(column)) - F.col("n")
    grade = F.floor(before * (1 << GRADE_BITS) / total).cast("long")
    bits = [F.shiftleft(F.shiftright(grade, i).bitwiseAND(F.lit(1)), 2 * i + shift) for i in range(GRADE_BITS)]
    cell: Column = sum(bits[1:], bits[0])
    return counts.where(F.col(column).isNotNull()).select(F.col(column).alias(f"of_{column}"), cell.alias(f"{column}_cell"))


def store_clustered_reports(daily: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``daily`` to ``path``, replacing what is there.

    All rows are kept as they are, copies and nulls included. ``files`` is
    about one for every ROWS_PER_FILE rows, and at least LEAST_FILES, if not given.
    """
    files = files or max(LEAST_FILES, -(-daily.count() // ROWS_PER_FILE))
    dates, locations = (_graded(daily, c, shift) for c, shift in (("date", 0), ("location", 1)))
    placed = (
        daily.select(*REPORT_COLUMNS)
        .join(checked_broadcast(dates), F.col("date") == F.col("of_date"), "left")
        .join(checked_broadcast(locations), F.col("location") == F.col("of_location"), "left")
        .withColumn("cell", F.coalesce("date_cell", F.lit(0)) + F.coalesce("location_cell", F.lit(0)))
    )
    # The further keys let a cell that is large by itself span several files.
    keys = ["cell", "location", "date", "report_id"]
    placed.repartitionByRange(files, *keys).sortWithinPartitions(*keys).select(*REPORT_COLUMNS).write.mode(
        "overwrite"
    ).parquet(path)


def read_clustered_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored reports, each with the ``file`` that holds it."""
    return spark.read.parquet(path).select(*REPORT_COLUMNS, F.col("_metadata.file_name").alias("file"))
