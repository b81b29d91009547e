"""Joining rows with facts about their keys when some keys are very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one in so many of the rows, so there are fewer common keys than this.
COMMON_SHARE = 10_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each ``key`` and counts its rows in ``n``.

    Rows whose key is common stay where they are and meet a broadcast of the
    few common keys; only the others are dealt by key. So no task gets all rows
    of a common key. Both tables are read more than once. Rows with a null key,
    or one without facts, are left out, and so is ``n``.
    """
    limit = (facts.agg(F.sum("n")).first()[0] or 0) / COMMON_SHARE
    common = F.broadcast(facts.where(F.col("n") > limit).drop("n"))
    others = rows.join(common.select(key), key, "left_anti").join(facts.where(F.col("n") <= limit).drop("n"), key)
    return rows.join(common, key).unionByName(others)
