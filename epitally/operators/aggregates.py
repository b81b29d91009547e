"""Aggregations over typed report rows.

All of them are plain ``groupBy().agg()`` with sums and counts, which Spark
runs as a partial aggregate before the shuffle and a final one after it. A
location that holds a large share of all reports therefore sends one partial
row per task across the network, not its reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.constants import LATE_AFTER_DAYS, WORLD
from epitally.operators.filters import is_world
from epitally.operators.joins import checked_broadcast


def sum_by_location(df: DataFrame, measure: str, alias: str) -> DataFrame:
    """64-bit sum of ``measure`` per exact location text; null locations are ignored.

    Null values add nothing; a location whose values are all null gets null.
    """
    return (
        df.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.sum(measure).alias(alias))
    )


def dated_rows(daily: DataFrame) -> DataFrame:
    """Rows with a non-null date and location, the input of every time series."""
    return daily.filter(F.col("date").isNotNull() & F.col("location").isNotNull())


def daily_series(daily: DataFrame) -> DataFrame:
    """One row per location and date: summed cases and deaths and the report count."""
    return (
        dated_rows(daily)
        .groupBy("location", "date")
        .agg(
            F.sum("new_cases").alias("cases"),
            F.sum("new_deaths").alias("deaths"),
            F.count(F.lit(1)).alias("reports"),
        )
    )


def sum_by_period(daily: DataFrame, period: Column, name: str) -> DataFrame:
    """Cases and deaths per location and calendar period (week or month start)."""
    return (
        dated_rows(daily)
        .groupBy("location", period.alias(name))
        .agg(F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"))
    )


def week_start(date: str = "date") -> Column:
    """The Monday on or before ``date``."""
    return F.date_trunc("week", F.col(date)).cast("date")


def month_start(date: str = "date") -> Column:
    """The first day of the calendar month of ``date``."""
    return F.trunc(F.col(date), "month")


def _timestamp_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def day_start(df: DataFrame, date: str = "date", like: str = "reported_at", days: int = 0) -> Column:
    """Midnight at the start of ``date`` (plus ``days``), typed like ``like``."""
    return F.date_add(F.col(date), days).cast(_timestamp_type(df, like))


def late_flag(df: DataFrame, days: int = LATE_AFTER_DAYS) -> Column:
    """True when a report arrived more than ``days`` days after the start of its date."""
    return F.col("reported_at") > day_start(df, days=days)


def delay_days(date: str = "date", reported_at: str = "reported_at") -> Column:
    """Calendar days from the report's date to the day it arrived."""
    return F.datediff(F.to_date(F.col(reported_at)), F.col(date))


def delay_hours(df: DataFrame) -> Column:
    """Hours from midnight at the start of the report's date to its arrival."""
    micros = F.timestamp_diff("MICROSECOND", day_start(df), F.col("reported_at"))
    return micros / F.lit(3_600_000_000.0)


def world_check_by_date(daily: DataFrame) -> DataFrame:
    """Per date: the published World sums, the sums of the other locations and the gaps.

    ``World`` must match exactly; rows equal to world in other letter case are
    in neither sum. Sums over no values are 0.
    """
    world = F.col("location") == F.lit(WORLD)
    other = F.col("location").isNotNull() & ~is_world("location")

    def total(cond: Column, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(measure))), F.lit(0).cast("bigint"))

    return (
        daily.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            total(world, "new_cases").alias("world_cases"),
            total(other, "new_cases").alias("other_cases"),
            total(world, "new_deaths").alias("world_deaths"),
            total(other, "new_deaths").alias("other_deaths"),
        )
        .select(
            "date",
            "world_cases",
            "other_cases",
            (F.col("world_cases") - F.col("other_cases")).alias("gap_cases"),
            "world_deaths",
            "other_deaths",
            (F.col("world_deaths") - F.col("other_deaths")).alias("gap_deaths"),
        )
    )


#: The columns of each level of ``case_totals_by_level``.
LEVELS = {
    "location_month": ("continent", "location", "month"),
    "location": ("continent", "location"),
    "continent_month": ("continent", "month"),
    "continent": ("continent",),
    "month": ("month",),
    "all": (),
}


def case_totals_by_level(daily: DataFrame, continents: DataFrame) -> DataFrame:
    """Case totals by continent, location and month, with all their subtotals.

    ``continents`` has one row per location. World is left out, since it repeats
    the cases of the others. Reports are summed by location and month first;
    the subtotals are made from those few rows in one pass. ``level`` tells a
    subtotal from a missing date, location or continent.
    """
    by_month = (
        daily.where(F.coalesce(~is_world("location"), F.lit(True)))
        .groupBy("location", month_start().alias("month"))
        .agg(F.sum("new_cases").alias("cases"), F.count("*").alias("n"))
    )
    known = by_month.join(checked_broadcast(continents.select("location", "continent")), "location", "left")
    columns = ("continent", "location", "month")
    # A grouping id has a bit for every column that is summed over, the last column's lowest.
    ids = {sum(1 << (2 - i) for i, c in enumerate(columns) if c not in kept): level for level, kept in LEVELS.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ids.items() for x in pair]), F.grouping_id().cast("int"))
    return (
        known.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns)
        .agg(level.alias("level"), F.sum("cases").alias("total_cases"), F.sum("n").alias("reports"))
        .select("level", *columns, "total_cases", "reports")
    )
