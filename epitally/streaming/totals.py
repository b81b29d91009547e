"""Running totals kept as streaming aggregation state.

Both aggregations are keyed by small, bounded keys (locations, report dates),
so their state stays small however long the feed runs. No row is dropped for
arriving late: a backfill updates its key when it arrives, and the updated
rows are published after each batch (update output mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators import filter_fixed_window, world_check_by_date


def location_totals_updates(reports: DataFrame) -> DataFrame:
    """Streaming cases total per location over the covered period."""
    return (
        filter_fixed_window(reports)
        .filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum("new_cases").alias("total_cases"))
    )


def world_check_updates(reports: DataFrame) -> DataFrame:
    """Streaming per-date World aggregate against the sum of the other locations."""
    return world_check_by_date(reports)
