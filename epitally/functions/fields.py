"""Comma-separated field access with the feed's splitting rule.

Fields are the texts between commas, taken verbatim: quotes and spaces carry no
meaning, so a quoted location containing a comma shifts every later field.
Trailing empty fields do not exist (``"a,b,,"`` has two fields), which is what
decides whether a short line has a population or a count at all.

Only the first few fields are ever needed, so the split is bounded: the last
array element swallows the rest of the line and a multi-kilobyte note costs
one string, not thousands of array entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_trailing_commas(value: Column) -> Column:
    """``value`` with its trailing commas (trailing empty fields) removed."""
    return F.rtrim(value, F.lit(","))


def split_fields(value: Column | str, needed: int) -> Column:
    """Array of the first ``needed`` fields of ``value`` (plus one for the rest).

    Trailing empty fields are removed before splitting, so ``size`` of the
    result is the field count up to ``needed + 1``.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.split(without_trailing_commas(col), ",", needed + 1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a ``split_fields`` array, null when missing."""
    return F.get(fields, index)


def field_count(value: Column | str, needed: int) -> Column:
    """Number of fields of ``value``, counted up to ``needed + 1``.

    An empty line has no fields.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.when(without_trailing_commas(col) == "", F.lit(0)).otherwise(
        F.size(split_fields(col, needed))
    )
