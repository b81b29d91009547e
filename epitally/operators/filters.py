"""Row filters and projections on typed report rows.

Date bounds are built as date literals so that Catalyst pushes them into the
Parquet scan (``PushedFilters`` shows them) and skips row groups outside the
window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.constants import MEASURE_COLUMNS, WINDOW_END, WINDOW_START, as_date


def date_between(column: str | Column, start: str | _dt.date, end: str | _dt.date) -> Column:
    """``start <= column <= end`` with date literals; null dates are false."""
    col = F.col(column) if isinstance(column, str) else column
    return col.between(F.lit(as_date(start)), F.lit(as_date(end)))


def _letter_case_variants(word: str) -> list[str]:
    variants = [""]
    for ch in word:
        variants = [v + c for v in variants for c in {ch.lower(), ch.upper()}]
    return sorted(variants)


# Every spelling of "world" in any letter case (32 texts). Only ASCII letters
# change case to these, so membership equals a case-insensitive comparison.
_WORLD_SPELLINGS = _letter_case_variants("world")


def is_world(column: str | Column = "location") -> Column:
    """True where the location equals ``world`` ignoring letter case.

    A set lookup over the case variants; it needs no per-row case mapping.
    """
    col = F.col(column) if isinstance(column, str) else column
    return col.isin(*_WORLD_SPELLINGS)


def filter_fixed_window(
    daily: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Rows dated within the covered period, both ends included."""
    return daily.filter(date_between("date", start, end))


def filter_date_range(daily: DataFrame, start: str, end: str) -> DataFrame:
    """Rows dated within a caller's range after checking it.

    The range is validated first (see ``operators.ranges.validate_range``);
    a rejected range raises ``RangeRejected`` before any data is read.
    """
    from epitally.operators.ranges import validate_range

    lo, hi = validate_range(start, end)
    return daily.filter(date_between("date", lo, hi))


def exclude_world(df: DataFrame, include_world: bool = True, column: str = "location") -> DataFrame:
    """Drop rows whose location is ``world`` in any letter case, unless included.

    ``World `` with a trailing space is a different location and is kept.
    """
    if include_world:
        return df
    return df.filter(~is_world(column))


def out_of_window_rows(
    daily: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """The rows the covered-period filter discards: null dates and dates outside it."""
    return daily.filter(F.col("date").isNull() | ~date_between("date", start, end))
