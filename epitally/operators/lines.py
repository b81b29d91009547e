"""Classification of raw feed lines.

Layout: ``date,location,new_cases,new_deaths,total_cases,total_deaths``; the
totals are never read. A line containing ``new_cases`` (in that letter case)
anywhere is a header, wherever it appears in the file. Fields are split by the
rule in ``functions.fields``, dates by the lenient rule and counts by the
strict 32-bit rule.

``classify_report_lines`` adds every derived column once; parsing, the
per-job break flags and the file audit are filters and aggregates over it, so
each is a single pass over the lines with no shuffle until an aggregation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.constants import (
    DEFAULT_RANGE_END,
    DEFAULT_RANGE_START,
    HEADER_MARKER,
    WINDOW_END,
    WINDOW_START,
)
from epitally.functions import date_parts, field, plain_date, rolled_date, strict_count
from epitally.functions.fields import without_trailing_commas
from epitally.operators.compute import with_computed
from epitally.operators.filters import date_between, is_world
from epitally.workspace import materialize

REPORT_FIELDS = 4
TYPED_COLUMNS = ("line_id", "file_name", "line_no", "date", "location", "new_cases", "new_deaths")
LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def classify_report_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Lines with ``is_header``, ``has_location``, ``location``, ``date``,
    ``new_cases`` and ``new_deaths`` (null where a rule breaks).

    The work is staged - trim, split, pick fields, type - so each intermediate
    is computed once per line. The typed values leave through a one-row
    ``inline`` generator: a filter on them (parse, quarantine, break flags)
    is then evaluated on the computed values instead of being pushed down
    and re-derived from the raw text for every condition (see
    ``operators.compute``). Columns named in ``carry`` are kept as well.
    """
    keep = [*LINE_COLUMNS, *carry]
    trimmed = lines.select(*keep, without_trailing_commas(F.col("value")).alias("_trim"))
    split = trimmed.select(
        *keep,
        F.split("_trim", ",", REPORT_FIELDS + 1).alias("_fields"),
        (F.col("_trim") == "").alias("_empty"),
    )
    n_fields = F.when(F.col("_empty"), F.lit(0)).otherwise(F.size("_fields"))
    picked = split.select(
        *keep,
        n_fields.alias("_n"),
        F.when(n_fields > 1, field(F.col("_fields"), 1)).alias("_f1"),
        F.when(n_fields > 2, field(F.col("_fields"), 2)).alias("_f2"),
        F.when(n_fields > 3, field(F.col("_fields"), 3)).alias("_f3"),
    )
    # Field 0 is the text before the first comma. Most dates are plain and
    # take the fast path; the full lenient rule (regular expressions, calendar
    # roll-over) runs only for the rest. Its pattern holds no comma, so
    # matching it at the start of the line is the same as matching field 0.
    fast = picked.select(
        *keep,
        "_n",
        "_f1",
        "_f2",
        "_f3",
        plain_date(F.substring_index("value", ",", 1)).alias("_plain_date"),
    )
    parts = fast.select(
        *keep,
        "_n",
        "_f1",
        "_plain_date",
        F.when(F.col("_plain_date").isNull(), date_parts("value")).alias("_date_parts"),
        strict_count("_f2").alias("_cases"),
        strict_count("_f3").alias("_deaths"),
    )
    return with_computed(
        parts,
        keep,
        {
            "is_header": F.col("value").contains(HEADER_MARKER),
            "has_location": F.col("_n") > 1,
            "location": F.col("_f1"),
            "date": F.coalesce(F.col("_plain_date"), rolled_date("_date_parts")),
            "new_cases": F.col("_cases"),
            "new_deaths": F.col("_deaths"),
        },
    )


def parsed_ok() -> Column:
    """A non-header line that yields a typed report row."""
    return (
        ~F.col("is_header")
        & F.col("date").isNotNull()
        & F.col("has_location")
        & F.col("new_cases").isNotNull()
        & F.col("new_deaths").isNotNull()
    )


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Typed report rows from feed lines; lines that do not parse are left out."""
    return classify_report_lines(lines).filter(parsed_ok()).select(*TYPED_COLUMNS)


def quarantined_report_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines that ``parse_report_lines`` rejects, verbatim."""
    classified = classify_report_lines(lines)
    return classified.filter(~F.col("is_header") & ~parsed_ok()).select(*LINE_COLUMNS)


def breaks_measure(
    measure: str, start: str | _dt.date, end: str | _dt.date
) -> Column:
    """A line that stops a date-filtered job summing ``measure`` over ``start..end``.

    The date must parse; a line dated inside the range must also have a
    location and a valid count of the measure. Headers never break.
    """
    in_range = date_between("date", start, end)
    return ~F.col("is_header") & (
        F.col("date").isNull()
        | (in_range & (~F.col("has_location") | F.col(measure).isNull()))
    )


def breaks_cases_without_world(start: str = WINDOW_START, end: str = WINDOW_END) -> Column:
    """Like ``breaks_measure('new_cases')``, but world lines are dropped first.

    A line with no location breaks before its location can be compared.
    """
    return ~F.col("is_header") & (
        ~F.col("has_location")
        | (~is_world("location") & breaks_measure("new_cases", start, end))
    )


def breaks_rates() -> Column:
    """A line that stops the all-dates rate job: no location or a bad case count."""
    return ~F.col("is_header") & (~F.col("has_location") | F.col("new_cases").isNull())


def report_line_check(
    lines: DataFrame,
    window_start: str = WINDOW_START,
    window_end: str = WINDOW_END,
    range_start: str = DEFAULT_RANGE_START,
    range_end: str = DEFAULT_RANGE_END,
) -> DataFrame:
    """Lines that would stop at least one job, with one flag per job."""
    flagged = classify_report_lines(lines).select(
        *LINE_COLUMNS,
        breaks_measure("new_cases", window_start, window_end).alias("breaks_cases"),
        breaks_cases_without_world(window_start, window_end).alias("breaks_cases_no_world"),
        breaks_measure("new_deaths", range_start, range_end).alias("breaks_deaths"),
        breaks_rates().alias("breaks_rates"),
    )
    return flagged.filter(
        F.col("breaks_cases")
        | F.col("breaks_cases_no_world")
        | F.col("breaks_deaths")
        | F.col("breaks_rates")
    )


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per feed file: line, header, blank and quarantined counts, first-line header
    flag and last line number."""
    classified = classify_report_lines(lines)

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("is_header")).alias("header_lines"),
        count_if(F.col("value") == "").alias("blank_lines"),
        count_if(~F.col("is_header") & ~parsed_ok()).alias("quarantined_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("is_header"))), F.lit(False)).alias(
            "starts_with_header"
        ),
        F.max("line_no").alias("last_line_no"),
    )


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Every line that a job quarantines, with the first rule it breaks.

    One row per job and line, next to how many lines the job quarantines in
    that file and the file's own audit figures.
    """
    no_date = (F.col("date").isNull(), "bad_date")
    no_location = (~F.col("has_location"), "no_location")
    jobs = {
        "cases_job": (breaks_measure("new_cases", WINDOW_START, WINDOW_END), (no_date, no_location)),
        "cases_job_without_world": (breaks_cases_without_world(), (no_location, no_date)),
        "deaths_job": (
            breaks_measure("new_deaths", DEFAULT_RANGE_START, DEFAULT_RANGE_END), (no_date, no_location)
        ),
        "cases_range_job": (
            breaks_measure("new_cases", DEFAULT_RANGE_START, DEFAULT_RANGE_END), (no_date, no_location)
        ),
        "rates_job": (breaks_rates(), (no_location,)),
    }

    def broken(job: str, breaks: Column, rules: tuple[tuple[Column, str], ...]) -> Column:
        reason = F.coalesce(*[F.when(rule, F.lit(name)) for rule, name in rules], F.lit("bad_count"))
        return F.when(breaks, F.struct(F.lit(job).alias("job"), reason.alias("reason")))

    entries = F.array_compact(F.array(*[broken(job, *rules) for job, rules in jobs.items()]))
    unparsed = ~F.col("is_header") & ~parsed_ok()
    # Lines are parsed once; only the faulty ones are kept for the steps below.
    faulty = materialize(
        classify_report_lines(lines)
        .select(*LINE_COLUMNS, entries.alias("entries"), F.coalesce(unparsed, F.lit(False)).alias("unparsed"))
        .where((F.size("entries") > 0) | F.col("unparsed")),
        "faulty-lines",
    )
    rows = faulty.select(*LINE_COLUMNS, F.inline("entries"))
    per_job = rows.groupBy("job", "file_name").agg(F.count("*").alias("job_quarantined"))
    per_file = faulty.groupBy("file_name").agg(F.count_if("unparsed").alias("file_quarantined"))
    sizes = lines.groupBy("file_name").agg(F.count("*").alias("file_lines"))
    return rows.join(per_job.join(per_file.join(sizes, "file_name"), "file_name"), ["job", "file_name"]).select(
        "job", "file_name", "line_id", "line_no", "value", "reason", "job_quarantined", "file_lines", "file_quarantined"
    )
