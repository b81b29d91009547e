"""What was known when: totals as of past days, cases still to come, and how
the forecast would have done.

Reports arrive up to weeks after the day they describe. All operators here
first sum them per location, report date and arrival day, so what follows
grows with the calendar and not with the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.constants import WINDOW_END, WINDOW_START, as_date
from epitally.operators.filters import date_between, is_world
from epitally.operators.timeseries import case_forecast
from epitally.workspace import materialize

#: Share of all known cases that is added, as on time, to the evidence on each
#: delay: long delays are seen on few days only.
ON_TIME_PRIOR = 0.02
#: Most that a single day of delay may add, as a share of the cases by then.
MAX_LATE_SHARE = 0.5


def case_total_history(daily: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Every state that a location's case total for ``start..end`` has had.

    A state holds from ``valid_from`` to ``valid_to``, null for the present
    one. It is the total of the reports that had arrived by the end of a day.
    """
    arrivals = (
        daily.where(date_between("date", start, end) & F.col("location").isNotNull())
        .groupBy("location", F.to_date("reported_at").alias("valid_from"))
        .agg(F.sum("new_cases").alias("cases"))
    )
    days = Window.partitionBy("location").orderBy("valid_from")
    totals = arrivals.select("location", "valid_from", F.sum("cases").over(days).alias("total_cases"))
    before = F.lag(F.struct("total_cases")).over(days)
    changed = totals.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.total_cases").eqNullSafe(F.col("total_cases"))
    )
    valid_to = F.date_sub(F.lead("valid_from").over(days), 1)
    return changed.select("location", "valid_from", valid_to.alias("valid_to"), "total_cases")


def _growth_after(known: DataFrame) -> DataFrame:
    """Per ``age`` in days: the log factor by which a day's cases still grow.

    ``known`` has cases by date, delay and the date's present age. A day of
    delay counts only on dates that are old enough to have seen it.
    """
    total = known.agg(F.sum("cases").cast("double")).scalar()
    seen = (
        known.select("delay", "cases", F.explode(F.sequence("delay", "age")).alias("by_delay"))
        .groupBy("by_delay")
        .agg(
            F.sum("cases").alias("cases"),
            F.coalesce(F.sum(F.when(F.col("delay") == F.col("by_delay"), F.col("cases"))), F.lit(0)).alias("late"),
        )
        .where("by_delay > 0")
    )
    evidence = F.col("cases") + total * ON_TIME_PRIOR
    share = F.when(evidence > 0, F.greatest(F.least(F.col("late") / evidence, F.lit(MAX_LATE_SHARE)), F.lit(0.0)))
    # Decimals add up to the same sum in any order.
    growth = F.negative(F.log(1 - F.coalesce(share, F.lit(0.0)))).cast("decimal(24,18)")
    return (
        seen.select(growth.alias("growth"), F.explode(F.sequence(F.lit(0), F.col("by_delay") - 1)).alias("age"))
        .groupBy("age")
        .agg(F.sum("growth").cast("double").alias("growth"))
    )


def nowcast_cases(reports: DataFrame, start: str = WINDOW_START, as_of: str = WINDOW_END) -> DataFrame:
    """Cases per location and day as reported by the end of ``as_of``, as
    expected once all reports are in, and as they finally were.

    ``reports`` are clean reports. The expectation multiplies the reported
    cases by the growth that earlier days showed from the same age on. It is
    learned over all locations together, from reports known by then. World is
    left out.
    """
    today = F.lit(as_date(as_of))
    delay = F.greatest(F.datediff(F.to_date("reported_at"), "date"), F.lit(0))
    sums = materialize(
        reports.where(date_between("date", start, as_of) & ~is_world("location"))
        .groupBy("location", "date", delay.alias("delay"))
        .agg(F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases"))
        .withColumn("age", F.datediff(today, "date")),
        "cases-by-delay",
    )
    is_known = F.col("delay") <= F.col("age")
    pooled = sums.where(is_known).groupBy("date", "delay", "age").agg(F.sum("cases").alias("cases"))
    by_day = sums.groupBy("location", "date").agg(
        F.sum(F.when(is_known, F.col("cases"))).alias("reported"), F.sum("cases").alias("final")
    )
    days = (
        sums.where(is_known)
        .select("location")
        .distinct()
        .select("location", F.explode(F.sequence(F.lit(as_date(start)), today)).alias("date"))
    )
    reported = F.coalesce("reported", F.lit(0))
    return (
        days.join(by_day, ["location", "date"], "left")
        .withColumn("age", F.datediff(today, "date"))
        .join(_growth_after(pooled), "age", "left")
        .select(
            "location",
            "date",
            reported.alias("reported_cases"),
            (reported * F.exp(F.coalesce("growth", F.lit(0.0)))).alias("expected_cases"),
            F.coalesce("final", F.lit(0)).alias("final_cases"),
        )
    )


def forecast_backtest(
    reports: DataFrame, first: str = "2020-01-08", last: str = WINDOW_END
) -> DataFrame:
    """The seven-day forecast at every seventh day from ``first`` to ``last``,
    next to what happened and to the week before.

    ``reports`` are clean reports. At a cutoff only reports count that are
    dated and had arrived by its end. The actual cases of the week after it
    count whenever they arrived.
    """
    start, end = F.lit(as_date(first)), F.lit(as_date(last))
    cutoffs = F.sequence(start, end, F.expr("interval 7 days"))
    known_from = F.greatest("date", F.to_date("reported_at"))
    sums = materialize(
        reports.groupBy("location", "date", known_from.alias("known_from")).agg(F.sum("new_cases").alias("cases")),
        "cases-by-arrival",
    )
    known = materialize(
        sums.select(
            F.explode(F.filter(cutoffs, lambda day: day >= F.col("known_from"))).alias("cutoff"),
            "location",
            "date",
            "cases",
        )
        .groupBy("cutoff", "location", "date")
        .agg(F.sum("cases").alias("cases")),
        "known-at-cutoffs",
    )
    keys = ["cutoff", "location"]
    # A series ends at its cutoff, with empty days if the location fell silent
    # before, or the forecast would be for an earlier week.
    ends = known.select(*keys, F.col("cutoff").alias("date"), F.lit(0).cast("long").alias("cases")).distinct()
    until_cutoff = known.unionByName(ends).groupBy(*keys, "date").agg(F.sum("cases").alias("cases"))
    forecast = case_forecast(until_cutoff, keys=keys).groupBy(*keys).agg(F.sum("forecast_cases").alias("forecast_cases"))
    last_week = F.when(F.col("date") > F.date_sub("cutoff", 7), F.col("cases"))
    baseline = known.groupBy(*keys).agg(F.coalesce(F.sum(last_week), F.lit(0)).alias("baseline_cases"))
    # A day belongs to the week after exactly one cutoff.
    cutoff = F.date_sub("date", 1 + F.pmod(F.datediff("date", start) - 1, F.lit(7)))
    actual = (
        sums.where(F.col("date").between(F.date_add(start, 1), F.date_add(end, 7)))
        .groupBy(cutoff.alias("cutoff"), "location")
        .agg(F.sum("cases").alias("actual"))
    )
    return (
        baseline.join(forecast, keys)
        .join(actual, keys, "left")
        .select(*keys, "forecast_cases", "baseline_cases", F.coalesce("actual", F.lit(0)).alias("actual_cases"))
    )
