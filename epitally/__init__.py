"""epitally: daily case and death report analytics on Spark.

The library turns delimited report feeds, a population registry and requested
date ranges into per-location totals, rates, time series and audit tables.
Every operator is a DataFrame-in, DataFrame-out function built from Spark's own
expressions, so Catalyst can push filters into the scan, prune columns and
aggregate partially before any shuffle.

Sub-packages:

* ``sources``   - readers for typed tables and raw delimited lines.
* ``functions`` - column expressions: field splitting, date and count rules,
  rate arithmetic, location-name canonicalisation.
* ``operators`` - filters, aggregations, joins, line classification, range
  validation and time-series windows.
* ``plans``     - the end-to-end queries and jobs.
* ``sinks``     - sorted tab-separated output, date-partitioned storage and a
  merge-by-batch totals table.
* ``streaming`` - Structured Streaming versions of the running totals.
"""

from epitally.constants import (
    HEADER_MARKER,
    LATE_AFTER_DAYS,
    WINDOW_END,
    WINDOW_START,
    WORLD,
)

__all__ = ["HEADER_MARKER", "LATE_AFTER_DAYS", "WINDOW_END", "WINDOW_START", "WORLD"]
