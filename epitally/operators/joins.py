"""Joins of per-location totals with the population lookup.

The lookup is one row per location, but its size is still checked before it
is broadcast: ``checked_broadcast`` counts at most ``max_rows + 1`` rows and
only then adds the broadcast hint. A larger lookup falls back to a shuffled
join, which adaptive execution can still turn into a broadcast at run time.
Totals are aggregated before the join, so the join probes one row per
location, never one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup broadcast to every task: about 20 MB of location rows.
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The rows counted are those of ``bound_by`` when given - a table with at
    least as many rows as ``df``, such as the registry a one-row-per-location
    lookup is built from, which is cheaper to count than the lookup itself.
    Otherwise call it on small or materialised inputs: the check runs ``df``
    up to ``max_rows + 1`` rows.
    """
    counted = df if bound_by is None else bound_by
    if counted.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_population(
    totals: DataFrame, populations: DataFrame, bound_by: DataFrame | None = None
) -> DataFrame:
    """Inner join on the exact location text; unmatched locations are dropped.

    ``bound_by`` is an optional table with at least as many rows as
    ``populations`` to count for the broadcast check (see ``checked_broadcast``).
    """
    return totals.join(checked_broadcast(populations, bound_by=bound_by), "location", "inner")


def missing_population(
    totals: DataFrame, populations: DataFrame, bound_by: DataFrame | None = None
) -> DataFrame:
    """The totals ``join_population`` drops: locations with no population."""
    keys = populations.select("location")
    return totals.join(checked_broadcast(keys, bound_by=bound_by), "location", "left_anti")


def join_population_as_of(series: DataFrame, registry: DataFrame) -> DataFrame:
    """``series`` (location, date, ...) with the population that held in each date's year.

    That is the location's figure of the latest ``population_year`` not after
    the year; of several lines for a year, the last one counts. Dates before a
    location's first figure are dropped. Figures for later years never change
    earlier dates. Each figure holds until the next one's year, so the join
    needs no comparison of all figures.
    """
    figures = registry.where("population is not null and location is not null").groupBy("location", "population_year")
    by_year = Window.partitionBy("location").orderBy("population_year")
    held = figures.agg(F.max_by("population", "line_no").alias("population")).withColumn(
        "until_year", F.lead("population_year").over(by_year)
    )
    year = F.year("date")
    holds = (F.col("population_year") <= year) & (F.col("until_year").isNull() | (year < F.col("until_year")))
    joined = series.join(checked_broadcast(held.withColumnRenamed("location", "of"), bound_by=registry), (F.col("location") == F.col("of")) & holds)
    return joined.drop("of", "until_year")
