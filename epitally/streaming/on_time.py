"""The daily series of on-time reports, with the late ones counted apart.

A report is on time when it arrives at most seven days after the start of its
day. That depends on the report alone, so every batch updates the rows it
touches, whatever order files arrive in, and a late or redelivered report is
counted whenever it comes. A day is final once some report has arrived more
than seven days after it: from then on only late reports can follow in a feed
that delivers in order.

The running state has one row per location and day, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.constants import LATE_AFTER_DAYS
from epitally.operators import dated_rows, late_flag
from epitally.streaming.publish import latest_rows

_VALUES = ("cases", "deaths", "on_time_reports", "late_reports", "last_reported_at")


def on_time_series_updates(reports: DataFrame) -> DataFrame:
    """Update-mode stream of the rows per location and day that a batch changes."""
    late = late_flag(reports)
    return (
        dated_rows(reports.withColumn("_late", late))
        .groupBy("location", "date")
        .agg(
            F.sum(F.when(~F.col("_late"), F.col("new_cases"))).alias("cases"),
            F.sum(F.when(~F.col("_late"), F.col("new_deaths"))).alias("deaths"),
            F.count_if(~F.col("_late")).alias("on_time_reports"),
            F.count_if("_late").alias("late_reports"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )


def latest_on_time_series(spark: SparkSession, output_path: str) -> DataFrame:
    """The published series as it stands, with ``is_final`` for days that have passed."""
    rows = latest_rows(spark, output_path, ["location", "date"], _VALUES)
    read_until = rows.agg(F.max("last_reported_at")).first()[0]
    passed = F.lit(read_until) > F.date_add("date", LATE_AFTER_DAYS).cast("timestamp")
    return rows.drop("last_reported_at").withColumn("is_final", F.coalesce(passed, F.lit(False)))
