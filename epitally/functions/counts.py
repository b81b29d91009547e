"""The feed's strict integer rule for counts and populations.

A count is an optional ``+`` or ``-`` followed by ASCII digits and nothing
else, and it must fit in signed 32 bits (64 bits for populations). Empty text,
padding spaces, decimals such as ``5.0`` and words such as ``x`` break the
rule. Leading zeros are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = r"^[+-]?[0-9]+\z"
_INT32 = (-(2**31), 2**31 - 1)


def strict_count(text: Column | str, bits: int = 32) -> Column:
    """``bigint`` value of ``text`` under the strict rule, null when broken."""
    col = F.col(text) if isinstance(text, str) else text
    if bits not in (32, 64):
        raise ValueError(f"bits must be 32 or 64, not {bits}")
    # Very long digit strings may still fit once their leading zeros go.
    unpadded = F.regexp_replace(col, r"^([+-]?)0+(?=[0-9])", "$1").try_cast("bigint")
    value = F.when(col.rlike(_SHAPE), F.coalesce(col.try_cast("bigint"), unpadded))
    if bits == 64:
        return value
    return F.when(value.between(*_INT32), value)
