"""Column expressions shared by the operators.

Each function returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation. The one exception is
``canonical_location``, a vectorised pandas UDF applied only to distinct
location texts.
"""

from epitally.functions.counts import strict_count
from epitally.functions.dates import (
    date_parts,
    lenient_date,
    parse_lenient_date,
    plain_date,
    rolled_date,
)
from epitally.functions.fields import field, field_count, split_fields
from epitally.functions.names import canonical_location, canonical_text
from epitally.functions.rates import per_million, signed_ratio

__all__ = [
    "canonical_location",
    "canonical_text",
    "date_parts",
    "field",
    "field_count",
    "lenient_date",
    "parse_lenient_date",
    "per_million",
    "plain_date",
    "rolled_date",
    "signed_ratio",
    "split_fields",
    "strict_count",
]
