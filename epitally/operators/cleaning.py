"""The clean report table: every report once, one spelling per location.

Names are compared by their canonical form (see ``functions.names``), which is
worked out for distinct location texts only, never for every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions import canonical_location
from epitally.operators.joins import checked_broadcast
from epitally.operators.populations import latest_populations
from epitally.workspace import materialize

REPORT_COLUMNS = ("report_id", "date", "location", "new_cases", "new_deaths", "reported_at")
COUNT_RANGE = (-(2**31), 2**31 - 1)


def report_fault() -> Column:
    """The first reason why a report cannot be used, null if it can be."""
    too_large = ~F.col("new_cases").between(*COUNT_RANGE) | ~F.col("new_deaths").between(*COUNT_RANGE)
    return (
        F.when(F.col("date").isNull(), "no_date")
        .when(F.col("location").isNull(), "no_location")
        .when(too_large, "bad_count")
    )


def counts_and_unusable(once: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable reports per ``location``, unusable reports with their ``reason``).

    Both come from one aggregation, so the reports are read once for them: usable
    ones are counted by location, and each unusable one is a group of its own.
    """
    usable = F.col("reason").isNull()
    groups = once.groupBy(
        F.when(usable, F.col("location")).alias("location"),
        F.when(~usable, F.struct(*REPORT_COLUMNS, "reason")).alias("unusable"),
    ).agg(F.count("*").alias("reports"))
    # Written also because Spark would otherwise move the Python step of the
    # canonical names below the aggregation, onto every report.
    groups = materialize(groups, "location-counts")
    counts = groups.where("unusable is null").select("location", "reports")
    return counts, groups.where("unusable is not null").select("unusable.*")


def respelled_locations(counts: DataFrame, regs: DataFrame) -> DataFrame:
    """``location`` texts to replace, each with its ``spelling``.

    ``counts`` has the number of ``reports`` per location. A canonical form
    takes the spelling of its last registry line with a population, else that
    of most reports; ties go to the first in byte order.
    """
    alike = Window.partitionBy("canonical").orderBy(F.desc("reports"), "location")
    named = counts.withColumn("canonical", canonical_location("location")).withColumn(
        "commonest", F.first("location").over(alike)
    )
    registered = (
        materialize(latest_populations(regs).select("location", "line_no"), "registry-names")
        .withColumn("canonical", canonical_location("location"))
        .groupBy("canonical")
        .agg(F.max_by("location", "line_no").alias("registered"))
    )
    spelled = named.join(registered, "canonical", "left")
    return spelled.select("location", F.coalesce("registered", "commonest").alias("spelling")).where(
        "location <> spelling"
    )


def clean_reports(daily: DataFrame, regs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean reports, unusable reports with their ``reason``).

    Copies of a report are equal in every column and give one row. The order
    of rows does not matter, and cleaning clean reports changes nothing.
    """
    once = daily.select(*REPORT_COLUMNS).distinct().withColumn("reason", report_fault())
    once = materialize(once, "single-reports")
    counts, unusable = counts_and_unusable(once)
    respelled = materialize(respelled_locations(counts, regs), "respelled-locations")
    usable = once.where(F.col("reason").isNull()).drop("reason")
    clean = usable.join(checked_broadcast(respelled), "location", "left").withColumn(
        "location", F.coalesce("spelling", "location")
    )
    return clean.select(*REPORT_COLUMNS), unusable
