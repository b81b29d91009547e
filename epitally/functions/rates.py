"""Rate arithmetic with floating-point semantics.

Rates are computed in doubles, dividing first and multiplying second, so the
last digits match the original jobs. A zero denominator gives ``Infinity``,
``-Infinity`` or ``NaN`` by the sign of the numerator rather than an error,
which is what double division does outside ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.constants import PER_MILLION


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; a zero denominator gives +-Inf or NaN."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den == 0, num * F.lit(float("inf"))).otherwise(num / den)


def per_million(total: Column | str, population: Column | str) -> Column:
    """``total / population * 1,000,000`` in doubles, in that order."""
    return signed_ratio(total, population) * F.lit(PER_MILLION)
