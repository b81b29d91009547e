"""The population lookup: typed registry, raw population file and audits.

The last line for a location wins, even when its figure is smaller or zero, so
the lookup has exactly one row per location and a join with it never
multiplies rows. "Last" is the highest ``line_no``; ``max_by`` picks it in one
partial-plus-final aggregation without sorting the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions import field, field_count, split_fields, strict_count

POPULATION_FIELDS = 5
LOCATION_FIELD = 1
POPULATION_FIELD = 4


def _last_per_location(rows: DataFrame, values: list[str], order: str = "line_no") -> DataFrame:
    kept = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(order)).alias("_last")
    return rows.groupBy("location").agg(kept).select(
        "location", *[F.col(f"_last.{c}").alias(c) for c in values]
    )


def latest_populations(populations: DataFrame) -> DataFrame:
    """One registry row per location: the highest ``line_no`` with a population."""
    rows = populations.filter(F.col("population").isNotNull() & F.col("location").isNotNull())
    return _last_per_location(
        rows, ["population", "population_year", "continent", "area_code", "line_no"]
    )


def population_conflicts(populations: DataFrame) -> DataFrame:
    """Registry locations on more than one line, with first, last and kept figures."""
    grouped = (
        populations.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.min_by("population", "line_no").alias("first_population"),
            F.max_by("population", "line_no").alias("last_population"),
        )
        .filter(F.col("entries") > 1)
    )
    kept = latest_populations(populations).select(
        "location", F.col("population").alias("kept_population")
    )
    return grouped.join(kept, "location", "left")


def classify_population_lines(lines: DataFrame) -> DataFrame:
    """Population file lines with ``location``, ``population`` and a drop ``reason``.

    Reasons, the first that applies: ``first_line`` (the lowest ``line_no``,
    whatever it holds), ``empty``, ``short`` (fewer than five fields, trailing
    empty fields not counted) and ``bad_population`` (field 4 is not a signed
    64-bit integer). Kept lines have a null reason.
    """
    first_line_no = lines.select(F.min("line_no")).scalar()
    fields = split_fields("value", POPULATION_FIELDS)
    n_fields = field_count("value", POPULATION_FIELDS)
    population = strict_count(field(fields, POPULATION_FIELD), bits=64)
    location = F.when(n_fields > LOCATION_FIELD, field(fields, LOCATION_FIELD))
    reason = (
        F.when(F.col("line_no") == first_line_no, F.lit("first_line"))
        .when(F.col("value") == "", F.lit("empty"))
        .when(n_fields < POPULATION_FIELDS, F.lit("short"))
        .when(population.isNull(), F.lit("bad_population"))
    )
    return lines.select(
        "line_no",
        "value",
        location.alias("location"),
        F.when(reason.isNull(), population).alias("population"),
        reason.alias("reason"),
    )


def population_line_parse(lines: DataFrame) -> DataFrame:
    """Kept population lines: line_no, location (field 1 verbatim), population."""
    return (
        classify_population_lines(lines)
        .filter(F.col("reason").isNull())
        .select("line_no", "location", "population")
    )


def population_line_check(lines: DataFrame) -> DataFrame:
    """Population lines that are dropped or unreadable, with the reason."""
    return (
        classify_population_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("line_no", "value", "reason", "location")
    )


def latest_population_lines(parsed: DataFrame) -> DataFrame:
    """One population per location from parsed lines: the last line wins."""
    return _last_per_location(parsed, ["population", "line_no"])
