"""Exact positions of rows in a sorted table, found without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.operators.joins import checked_broadcast
from epitally.workspace import materialize


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` plus ``at``, the position in their group (from 0), and ``size``, the group's row count.

    ``group`` has no nulls; rows ascend by ``order``, and equal ones stand in any
    order. Rows are dealt to tasks by ranges of their sort keys, so a large
    group, or many equal rows, spreads over many tasks. Only the row counts of
    a group's tasks are added up together. Columns named ``row`` or ``part``
    are replaced.
    """
    # Written first: finding the ranges reads the rows once more. Both writes
    # also fix the row numbers, should a task be run again.
    known = materialize(rows, "unplaced").withColumn("row", F.monotonically_increasing_id())
    keys = [group, *order, "row"]
    dealt = known.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The upper bits of these numbers hold the task, the lower ones count its rows.
    dealt = materialize(dealt.withColumn("row", F.monotonically_increasing_id()), "in-order")
    dealt = dealt.withColumn("part", F.shiftright("row", 33))
    parts = Window.partitionBy(group)
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    firsts = materialize(
        firsts.select(
            group,
            "part",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(parts).alias("size"),
        ),
        "task-positions",
    )
    return (
        dealt.join(checked_broadcast(firsts), [group, "part"])
        .withColumn("at", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )
