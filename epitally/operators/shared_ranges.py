"""Requested ranges compared with each other: which share days, and which contain others.

Requests are first counted by measure and range, so what follows grows with
the calendar. Neither question needs a join of ranges with ranges:

* Ranges that share no day with a range end before it or start after it. Both
  are counts up to a day, so the rest are those that overlap.
* Ranges that contain a range start no later and end no earlier. Start days are
  numbered, and blocks of 1, 2, 4, ... of them let any "no later than" be put
  together from a few whole blocks. In a block, a running minimum over falling
  end days gives the narrowest range that reaches far enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.workspace import materialize

_RANGE = ("measure", "start_date", "end_date")


def _overlaps(ranges: DataFrame) -> DataFrame:
    """``ranges`` plus ``overlapping``: requests that share a day with each, itself included."""
    days = ranges.select("measure", F.col("end_date").alias("day"), F.col("n").alias("ends"), F.lit(0).alias("starts"))
    days = days.unionByName(ranges.select("measure", F.col("start_date").alias("day"), F.lit(0).alias("ends"), F.col("n").alias("starts")))
    by_day = Window.partitionBy("measure").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        days.groupBy("measure", "day")
        .agg(F.sum("ends").alias("ends"), F.sum("starts").alias("starts"))
        .select(
            "measure",
            "day",
            F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("ended"),
            F.sum("starts").over(by_day).alias("started"),
        )
    )
    ended = counts.select("measure", F.col("day").alias("start_date"), "ended")
    started = counts.select("measure", F.col("day").alias("end_date"), "started")
    both = ranges.join(ended, ["measure", "start_date"]).join(started, ["measure", "end_date"])
    return both.withColumn("overlapping", F.col("started") - F.col("ended")).drop("started", "ended")


def _narrowest_containers(ranges: DataFrame) -> DataFrame:
    """``ranges`` plus ``container``: the first request of the narrowest other range that contains each."""
    starts = ranges.select("measure", "start_date").distinct()
    rank = F.row_number().over(Window.partitionBy("measure").orderBy("start_date")) - 1
    ranked = materialize(ranges.join(starts.withColumn("rank", rank), ["measure", "start_date"]), "ranked-ranges")
    levels = F.sequence(F.lit(0), F.lit((ranked.agg(F.max("rank")).first()[0] or 0).bit_length()))
    width = F.struct(F.datediff("end_date", "start_date").alias("days"), F.col("first_id").alias("id"))
    containers = ranked.select(
        "measure",
        "end_date",
        F.explode(F.transform(levels, lambda k: F.struct(k.alias("level"), _shifted(F.col("rank"), k).alias("block")))).alias("at"),
        F.lit(1).alias("turn"),
        width.alias("container"),
    )

    def asked(starts_before: Column, turn: int) -> DataFrame:
        """One row for each block that makes up the first ``starts_before`` start days."""
        bits = F.filter(levels, lambda k: _shifted(starts_before, k) % 2 == 1)
        blocks = F.transform(bits, lambda k: F.struct(k.alias("level"), (_shifted(starts_before, k) - 1).alias("block")))
        return ranked.select(*_RANGE, F.explode(blocks).alias("at"), F.lit(turn).alias("turn"))

    # Other ranges start earlier and end no earlier, or start no later and end later.
    # Among equal end days, the turn decides which ranges a question has already seen.
    questions = asked(F.col("rank"), 2).unionByName(asked(F.col("rank") + 1, 0))
    seen = Window.partitionBy("measure", "at").orderBy(F.desc("end_date"), "turn").rowsBetween(Window.unboundedPreceding, 0)
    answers = (
        questions.unionByName(containers, allowMissingColumns=True)
        .withColumn("container", F.min("container").over(seen))
        .where("turn <> 1")
        .groupBy(*_RANGE)
        .agg(F.min("container")["id"].alias("container"))
    )
    return ranges.join(answers, list(_RANGE), "left")


def _shifted(number: Column, bits: Column) -> Column:
    return F.call_function("shiftright", number.cast("int"), bits)


def overlapping_requests(checked: DataFrame) -> DataFrame:
    """Per accepted request: how many others of its measure share a day with it, and the narrowest that contains it.

    ``checked`` is the output of ``range_request_check``. An equal range
    contains a range; of equally narrow ones, the lowest request id counts.
    """
    requests = materialize(checked.where("accepted").select("request_id", *_RANGE), "accepted-requests")
    ids = F.array_sort(F.collect_set("request_id"))
    lowest = requests.withColumn("place", F.row_number().over(Window.partitionBy(*_RANGE).orderBy("request_id"))).where("place <= 2")
    firsts = lowest.groupBy(*_RANGE).agg(ids.alias("ids")).select(
        *_RANGE, F.get("ids", F.lit(0)).alias("first_id"), F.get("ids", F.lit(1)).alias("second_id")
    )
    counts = requests.groupBy(*_RANGE).agg(F.count("*").alias("n"))
    ranges = materialize(counts.join(firsts, list(_RANGE)), "requested-ranges")
    known = _narrowest_containers(_overlaps(ranges))
    same = F.when(F.col("request_id") == F.col("first_id"), F.col("second_id")).otherwise(F.col("first_id"))
    return requests.join(known, list(_RANGE)).select(
        "request_id", (F.col("overlapping") - 1).alias("overlaps"), F.coalesce(same, "container").alias("containing_request_id")
    )
