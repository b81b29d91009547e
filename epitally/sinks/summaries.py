"""One small summary per report date, from which distinct locations of any range follow.

A summary is a sketch of the location texts that have a report for the date.
Sketches can be united, and repeats change nothing: a report that arrives again,
or a merge that runs again, leaves them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from epitally.workspace import materialize

#: Sketches of 2**14 cells: a standard error of 0.8 % on large counts, almost none on small ones.
SKETCH_BITS = 14
_SCHEMA = "sketch binary, date date"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame | None:
    """``date`` and ``sketch`` of every summarised date, None if there are none yet."""
    try:
        return spark.read.schema(_SCHEMA).parquet(path)
    except AnalysisException:
        return None


def add_to_summaries(spark: SparkSession, path: str, reports: DataFrame) -> None:
    """Add ``reports`` (date, location) to the summaries at ``path``.

    Only the summaries of dates in ``reports`` are read and replaced.
    """
    dated = reports.where("date is not null and location is not null")
    new = materialize(dated.groupBy("date").agg(F.hll_sketch_agg("location", SKETCH_BITS).alias("sketch")), "new-summaries")
    stored = stored_summaries(spark, path)
    if stored is not None:
        touched = stored.join(F.broadcast(new.select("date")), "date", "left_semi")
        new = new.unionByName(touched).groupBy("date").agg(F.hll_union_agg("sketch").alias("sketch"))
        new = materialize(new, "merged-summaries")
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def distinct_locations(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (start_date, end_date, ...) plus ``distinct_locations``, an estimate.

    Summaries of 1, 2, 4, ... neighbouring dates are united once. Two of them,
    which may share dates, cover any range. There is one summary per date, so
    this table is bounded by the calendar, and one task unites it.
    """
    by_date = Window.orderBy("date")
    numbered = summaries.select((F.row_number().over(by_date) - 1).alias("at"), "date", "sketch")
    dates = numbered.agg(F.sort_array(F.collect_list("date"))).first()[0]
    spans, by_number = numbered.select("at", F.col("sketch").alias("s0")), Window.orderBy("at")
    levels = max(len(dates), 1).bit_length()
    for level in range(1, levels):
        following = F.lead(f"s{level - 1}", 1 << (level - 1)).over(by_number)
        spans = spans.withColumn(f"s{level}", F.hll_union(f"s{level - 1}", following))
    blocks = F.array(*[F.struct(F.lit(n).alias("level"), F.col(f"s{n}").alias("sketch")) for n in range(levels)])
    spans = materialize(spans.select("at", F.inline(blocks)).where("sketch is not null"), "united-summaries")

    known = F.array(*map(F.lit, dates)).cast("array<date>")
    distinct = ranges.select("start_date", "end_date").distinct()
    first = F.size(F.filter(known, lambda d: d < F.col("start_date")))
    last = F.size(F.filter(known, lambda d: d <= F.col("end_date"))) - 1
    asked = distinct.withColumn("first", first).withColumn("last", last).where("first <= last")
    # The largest power of two that fits: one less than the length in binary digits.
    asked = asked.withColumn("level", F.length(F.bin(F.col("last") - F.col("first") + 1)) - 1)
    second = F.col("last") + 1 - F.call_function("shiftleft", F.lit(1), F.col("level"))
    both = asked.select("start_date", "end_date", "level", F.explode(F.array("first", second)).alias("at"))
    found = both.join(spans, ["level", "at"]).groupBy("start_date", "end_date").agg(F.hll_union_agg("sketch").alias("sketch"))
    found = found.select("start_date", "end_date", F.hll_sketch_estimate("sketch").alias("estimate"))
    return ranges.join(found, ["start_date", "end_date"], "left").select(
        *ranges.columns, F.coalesce("estimate", F.lit(0)).alias("distinct_locations")
    )
