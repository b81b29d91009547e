"""Canonical location names for finding spelling variants.

The canonical form is the text in Unicode NFC, with surrounding white space
(of any Unicode kind) removed, in lower case. Spark has no Unicode normalisation built-in, so this is
a vectorised pandas UDF. Callers apply it to distinct location texts (a few
hundred values), never to every report row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def canonical_text(text: str | None) -> str | None:
    """Canonical form of one name: NFC, stripped, lower case."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(StringType())
def _canonical_udf(names: pd.Series) -> pd.Series:
    return names.map(canonical_text, na_action="ignore")


def canonical_location(location: Column | str) -> Column:
    """Column of canonical names; apply after reducing to distinct names."""
    col = F.col(location) if isinstance(location, str) else location
    return _canonical_udf(col)
