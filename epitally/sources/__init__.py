"""Readers for the report domain's inputs.

``tables`` reads the typed tables (Parquet or any format Spark reads);
``lines`` reads raw delimited files as lines with their file name and line
number, which the feed jobs and the population parser need.
"""

from epitally.sources.lines import (
    number_lines,
    read_feed_lines,
    scan_lines,
    scan_unnumbered_lines,
    split_offsets,
)
from epitally.sources.tables import (
    TABLE_NAMES,
    daily_reports,
    population_lines,
    populations,
    range_requests,
    read_table,
    report_lines,
    table_path,
)

__all__ = [
    "TABLE_NAMES",
    "daily_reports",
    "number_lines",
    "population_lines",
    "populations",
    "range_requests",
    "read_feed_lines",
    "read_table",
    "report_lines",
    "scan_lines",
    "scan_unnumbered_lines",
    "split_offsets",
    "table_path",
]
