"""Report storage partitioned by report date.

Range jobs that read the stored table filter on ``date``, and Spark prunes
the partitions outside the range, so they read only the days they need.

Writes replace only the date partitions present in the input (dynamic
partition overwrite); other stored dates are kept, so re-running a delivery
leaves the same table. Null dates go to a partition of their own.

Before writing, rows are rebalanced by date: with adaptive execution the
shuffle produces partitions of the advisory size, splitting a busy day over
several tasks and files and merging quiet days, so files stay near a target
size whether a day holds a thousand rows or a terabyte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REPORT_COLUMNS = ("report_id", "date", "location", "new_cases", "new_deaths", "reported_at")


def store_reports_by_date(daily: DataFrame, path: str, partition_column: str = "date") -> None:
    """Write ``daily`` under ``path`` partitioned by date, replacing only its dates."""
    (
        daily.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def read_stored_reports(
    spark: SparkSession, path: str, schema: StructType, columns: tuple[str, ...] = REPORT_COLUMNS
) -> DataFrame:
    """The stored table with the original column types and order."""
    return spark.read.schema(schema).parquet(path).select(*columns)
