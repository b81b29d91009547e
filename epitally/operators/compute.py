"""Computing derived columns once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests and substitutes their definitions. For deep text parsing (fields, then
date parts, then a rolled-over date) every condition then re-derives the
value from the raw text, and the generated code can outgrow the JVM's method
limit. Emitting the derived values through a one-row ``inline`` generator
makes them values of their own: later filters test them directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, keep: Sequence[str], computed: dict[str, Column]) -> DataFrame:
    """``df``'s ``keep`` columns plus ``computed`` columns, each evaluated once per row."""
    values = F.struct(*[expr.alias(name) for name, expr in computed.items()])
    return df.select(*keep, F.inline(F.array(values)))
