"""Fixed values of the report domain.

The covered period and the header marker come from how the original batch jobs
treat their input: the cases job counts reports dated 2020-01-01 to 2020-04-08
inclusive, a range request must overlap that period, and any line that contains
the text ``new_cases`` is a header line.
"""

from __future__ import annotations

import datetime as _dt

# Covered reporting period, first and last day inclusive.
WINDOW_START = "2020-01-01"
WINDOW_END = "2020-04-08"

# Default range for the deaths and cases range jobs when none is given.
DEFAULT_RANGE_START = "2020-01-01"
DEFAULT_RANGE_END = "2020-03-31"

# A feed line containing this text (case-sensitive) is a header line.
HEADER_MARKER = "new_cases"

# The published world aggregate location.
WORLD = "World"

# A report is late when it arrives more than this many days after the start
# of the day it describes.
LATE_AFTER_DAYS = 7

# Scale for rates per million people.
PER_MILLION = 1_000_000.0

# Measures a range request may ask for, and the report column of each.
MEASURE_COLUMNS = {"cases": "new_cases", "deaths": "new_deaths"}


def as_date(value: str | _dt.date) -> _dt.date:
    """Return ``value`` as a ``datetime.date`` (ISO text or a date)."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)
