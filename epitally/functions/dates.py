"""The feed's lenient date rule, as a column and as a scalar.

A date is digits, ``-``, digits, ``-``, digits; anything after the last digits
is ignored, so ``2020-02-01 12:00`` is a date. Parts need no padding
(``2020-2-1``). Months and days out of range roll over on the calendar:
``2020-02-30`` is 2020-03-01 and ``2020-13-01`` is 2021-01-01. Any other text
is unparseable and gives null.

The column form is used on data; the scalar form checks the caller's range
arguments before a job reads any data. Both implement the same rule and the
tests check them against each other.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEAD = r"^([0-9]+)-([0-9]+)-([0-9]+)"
_HEAD_RE = re.compile(_HEAD)

# Dates that would leave the calendar's years 1 to 9999 are unparseable.
_MAX_YEAR = 9999


def date_parts(text: Column | str) -> Column:
    """Struct of the year, month and day digits of ``text``; null if no match.

    One regular expression finds the leading ``digits-digits-digits``; a
    split on ``-`` then gives the parts. Computing the parts once as a column
    lets a staged projection reference them without repeating the work.
    """
    col = F.col(text) if isinstance(text, str) else text
    head = F.regexp_extract(col, _HEAD, 0)
    parts = F.split(head, "-", 3)

    def number(part: Column) -> Column:
        # Whole digit run, leading zeros allowed; too long to fit gives null.
        unpadded = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.when(F.length(unpadded) <= 18, unpadded.cast("long"))

    return F.when(
        head != "",
        F.struct(
            number(parts[0]).alias("y"),
            number(parts[1]).alias("m"),
            number(parts[2]).alias("d"),
        ),
    )


def rolled_date(parts: Column | str) -> Column:
    """Date of a ``date_parts`` struct, rolling months and days over the calendar."""
    p = F.col(parts) if isinstance(parts, str) else parts
    year, month, day = p["y"], p["m"], p["d"]
    # A month part moves whole years first, then the day part moves days.
    year_reached = year + F.floor((month - 1) / 12)
    first_of_month = F.when(
        (year >= 1) & year_reached.between(1, _MAX_YEAR),
        F.add_months(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), (month - 1).cast("int")),
    )
    days_left = F.datediff(F.lit(_dt.date.max), first_of_month)
    return F.when(day - 1 <= days_left, F.date_add(first_of_month, (day - 1).cast("int")))


def plain_date(text: Column | str) -> Column:
    """Fast path: ``text`` that is exactly a valid ``year-month-day`` date.

    Where this is not null it equals the lenient rule's result; the regular
    expressions of the full rule are needed only where it is null.
    """
    col = F.col(text) if isinstance(text, str) else text
    # A signed year is a date to Spark, but not to the rule.
    return F.when(F.substring(col, 1, 1).between("0", "9"), F.try_to_date(col, "yyyy-M-d"))


def lenient_date(text: Column | str) -> Column:
    """Date parsed from ``text`` by the lenient rule, null if unparseable."""
    return F.coalesce(plain_date(text), rolled_date(date_parts(text)))


def parse_lenient_date(text: str | None) -> _dt.date | None:
    """Scalar form of ``lenient_date`` for validating arguments."""
    if text is None:
        return None
    m = _HEAD_RE.match(text)
    if m is None:
        return None
    year, month, day = (int(g) for g in m.groups())
    if max(year, month, day) >= 10**18:
        return None
    years_moved, month_index = divmod(month - 1, 12)
    if year < 1 or not 1 <= year + years_moved <= _MAX_YEAR:
        return None
    first = _dt.date(year + years_moved, month_index + 1, 1)
    if day - 1 > (_dt.date.max - first).days:
        return None
    return first + _dt.timedelta(days=day - 1)
