"""Second reading of quarantined feed lines.

Some lines fail only because a quoted location holds a comma, or because a
count is padded or written as ``5.0``. They are read again under rules that
allow these three things and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions import date_parts, plain_date, rolled_date, strict_count
from epitally.operators.compute import with_computed
from epitally.operators.lines import LINE_COLUMNS, TYPED_COLUMNS

# Each field with the comma before it. A quoted field ends at a quote that a
# comma or the end of the line follows; a quote without such an end is text.
_FIELDS = r""",("(?s:.*?)"(?=,|\z)|[^,]*)"""


def _unquoted(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")


def _repaired_count(field: str) -> Column:
    """A count without the spaces around it and without a zero decimal part."""
    return strict_count(F.regexp_replace(F.trim(field), r"\.0+\z", ""))


def recovered_lines(quarantined: DataFrame) -> DataFrame:
    """Typed reports from ``quarantined`` lines that pass the second reading."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_FIELDS), F.lit(1))
    split = with_computed(quarantined, LINE_COLUMNS, {"fields": fields})
    texts = {name: _unquoted(F.get("fields", F.lit(i))) for i, name in enumerate(("day", "location", "cases", "deaths"))}
    # In steps, so that each value is worked out once (see ``compute``).
    parts = with_computed(
        with_computed(split, LINE_COLUMNS, texts),
        [*LINE_COLUMNS, "location"],
        {
            "plain": plain_date("day"),
            "parts": date_parts("day"),
            "new_cases": _repaired_count("cases"),
            "new_deaths": _repaired_count("deaths"),
        },
    )
    typed = with_computed(
        parts,
        [*LINE_COLUMNS, "location", "new_cases", "new_deaths"],
        {"date": F.coalesce("plain", rolled_date("parts"))},
    )
    return typed.dropna(subset=["date", "location", "new_cases", "new_deaths"]).select(*TYPED_COLUMNS)
