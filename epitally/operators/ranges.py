"""Requested date ranges: validation and totals for many ranges at once.

A range is checked in this order, the first failure being the reason:

* ``bad_format``  - a bound does not parse by the lenient date rule;
* ``not_before``  - start is not strictly before end (one-day ranges fail);
* ``too_early``   - the range ends before the covered period starts;
* ``too_late``    - the range starts after the covered period ends;
* ``bad_measure`` - the measure is not exactly ``cases`` or ``deaths``.

A range that only partly overlaps the covered period is accepted as given,
without clamping.

``request_totals`` answers every accepted request in one plan. Instead of a
range join of requests with report rows, it sums the reports once into a
per-location daily series, turns that into running totals, and answers each
request with two lookups: total = running(end) - running(start - 1). Running
totals are kept only for the days that requests name, so a stray date in the
feed costs one row and not a calendar. Requests for the same measure and range
share these lookups.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.constants import MEASURE_COLUMNS, WINDOW_END, WINDOW_START, as_date
from epitally.functions import date_parts, parse_lenient_date, rolled_date
from epitally.operators.aggregates import dated_rows
from epitally.operators.compute import with_computed
from epitally.operators.joins import checked_broadcast
from epitally.workspace import materialize

REASONS = ("bad_format", "not_before", "too_early", "too_late", "bad_measure")


class RangeRejected(ValueError):
    """A requested range broke a rule; ``reason`` names the first one."""

    def __init__(self, reason: str, start: str | None, end: str | None):
        super().__init__(f"range {start!r}..{end!r} rejected: {reason}")
        self.reason = reason


def check_range(
    start: str | None,
    end: str | None,
    measure: str | None = None,
    period_start: str = WINDOW_START,
    period_end: str = WINDOW_END,
    check_measure: bool = False,
) -> tuple[_dt.date | None, _dt.date | None, str | None]:
    """(start date, end date, reason or None) for one requested range."""
    lo, hi = parse_lenient_date(start), parse_lenient_date(end)
    if lo is None or hi is None:
        return lo, hi, "bad_format"
    if not lo < hi:
        return lo, hi, "not_before"
    if hi < as_date(period_start):
        return lo, hi, "too_early"
    if lo > as_date(period_end):
        return lo, hi, "too_late"
    if check_measure and measure not in MEASURE_COLUMNS:
        return lo, hi, "bad_measure"
    return lo, hi, None


def validate_range(start: str, end: str) -> tuple[_dt.date, _dt.date]:
    """Parsed (start, end) of an accepted range; raises ``RangeRejected`` otherwise."""
    lo, hi, reason = check_range(start, end)
    if reason is not None:
        raise RangeRejected(reason, start, end)
    return lo, hi


def range_reason(start: Column, end: Column, measure: Column,
                 period_start: str = WINDOW_START, period_end: str = WINDOW_END) -> Column:
    """Column form of ``check_range``'s reason over parsed dates."""
    return (
        F.when(start.isNull() | end.isNull(), F.lit("bad_format"))
        .when(start >= end, F.lit("not_before"))
        .when(end < F.lit(as_date(period_start)), F.lit("too_early"))
        .when(start > F.lit(as_date(period_end)), F.lit("too_late"))
        .when(~F.coalesce(measure.isin(*MEASURE_COLUMNS), F.lit(False)), F.lit("bad_measure"))
    )


def range_request_check(requests: DataFrame) -> DataFrame:
    """One row per request id: parsed dates, ``accepted`` and the first ``reason``.

    Resubmitted requests are identical copies and give one row. The
    request's ``measure`` is kept for ``request_totals``.
    """
    parts = requests.dropDuplicates(["request_id"]).select(
        "request_id",
        "measure",
        date_parts("start_text").alias("_start"),
        date_parts("end_text").alias("_end"),
    )
    parsed = with_computed(
        parts,
        ["request_id", "measure"],
        {"start_date": rolled_date("_start"), "end_date": rolled_date("_end")},
    )
    reason = range_reason(F.col("start_date"), F.col("end_date"), F.col("measure"))
    checked = with_computed(
        parsed, ["request_id", "start_date", "end_date", "measure"], {"reason": reason}
    )
    return checked.select(
        "request_id",
        "start_date",
        "end_date",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "measure",
    )


RUNNING = ("rows", "cases", "cases_n", "deaths", "deaths_n")
#: The locations of a day are looked up in so many parts, since most requests
#: may end on the same day.
DAY_PARTS = 16
#: So many requests for one range are answered together. More would save little
#: and put much of the output into few tasks when most requests ask for one range.
ANSWERED_TOGETHER = 16


def running_totals(daily: DataFrame, days: Column) -> DataFrame:
    """Per location and day of the array ``days``: row counts, sums and non-null
    counts of both measures over all reports dated up to it, materialised.

    A location has no row for days before its first report.
    """
    series = dated_rows(daily).groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("new_cases").alias("cases"),
        F.count("new_cases").alias("cases_n"),
        F.sum("new_deaths").alias("deaths"),
        F.count("new_deaths").alias("deaths_n"),
    )
    by_day = Window.partitionBy("location").orderBy("date")
    running = series.select(
        "location",
        "date",
        F.lead("date").over(by_day).alias("next_date"),
        *[F.sum(F.coalesce(c, F.lit(0))).over(by_day).alias(c) for c in RUNNING],
    ).withColumn("days", days)
    # A running total holds from its date until the location's next one.
    holds = F.filter(
        "days",
        lambda day: (day >= F.col("date")) & (F.col("next_date").isNull() | (day < F.col("next_date"))),
    )
    return materialize(running.select("location", F.explode(holds).alias("day"), *RUNNING), "running-totals")


def _asked_days(checked: DataFrame) -> DataFrame:
    """Per accepted request, the two days whose running totals answer it."""
    return checked.where("accepted").select(
        "request_id", "measure", F.col("end_date").alias("last_day"), F.date_sub("start_date", 1).alias("day_before")
    )


def requested_running_totals(checked: DataFrame, daily: DataFrame) -> DataFrame:
    """``running_totals`` on the days that answer the accepted requests."""
    named = _asked_days(checked).select(F.explode(F.array("last_day", "day_before")).alias("day"))
    return running_totals(daily, named.agg(F.collect_set("day")).scalar())


def first_requests(checked: DataFrame) -> DataFrame:
    """Per measure and range of the accepted requests, the one with the smallest id.

    All requests for that measure and range have its answer.
    """
    return checked.where("accepted").groupBy("measure", "start_date", "end_date", "accepted").agg(
        F.min("request_id").alias("request_id")
    )


def _asked_ranges(checked: DataFrame) -> DataFrame:
    """The accepted requests by measure and range, with up to ``ANSWERED_TOGETHER`` ids in a row."""
    asked = ["measure", "last_day", "day_before"]
    place = F.row_number().over(Window.partitionBy(*asked).orderBy("request_id"))
    # In structs, since a list of bare ids would leave out a null one.
    return (
        _asked_days(checked)
        .withColumn("batch", F.floor((place - 1) / ANSWERED_TOGETHER))
        .groupBy(*asked, "batch")
        .agg(F.collect_list(F.struct("request_id")).alias("requests"))
    )


def request_totals(checked: DataFrame, daily: DataFrame, running: DataFrame | None = None) -> DataFrame:
    """Per accepted request and location with rows in its range: the measure's total.

    ``checked`` is the output of ``range_request_check``. Null values add
    nothing and a location whose values in range are all null gets null.
    ``running`` is what ``requested_running_totals`` gave for these requests
    or more; without it, it is made here.
    """
    if running is None:
        running = requested_running_totals(checked, daily)
    # Each request expands to one row per location, so requests are dealt out
    # to the session's shuffle width: given explicitly, adaptive execution
    # keeps it, and a small table does not produce all answers in one task.
    width = int(checked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1)))
    asked = _asked_ranges(checked).withColumn("part", parts).repartition(
        width, "measure", "last_day", "day_before", "batch", "part"
    )
    part = F.pmod(F.hash("location"), F.lit(DAY_PARTS))
    at_end = running.select(
        part.alias("part"), "location", F.col("day").alias("last_day"), F.struct(*RUNNING).alias("upto")
    )
    at_start = running.select("location", F.col("day").alias("day_before"), F.struct(*RUNNING).alias("before"))
    pairs = asked.join(checked_broadcast(at_end), ["last_day", "part"]).join(
        checked_broadcast(at_start), ["location", "day_before"], "left"
    )

    def within(name: str) -> Column:
        return F.col(f"upto.{name}") - F.coalesce(F.col(f"before.{name}"), F.lit(0))

    total = F.when(
        F.col("measure") == "cases", F.when(within("cases_n") > 0, within("cases"))
    ).otherwise(F.when(within("deaths_n") > 0, within("deaths")))
    answers = pairs.where(within("rows") > 0).select(
        "measure", "location", total.cast("bigint").alias("total"), F.inline("requests")
    )
    return answers.select("request_id", "measure", "location", "total")
