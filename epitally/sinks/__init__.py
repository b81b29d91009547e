"""Writers: sorted tab-separated results, date-partitioned report storage and
an idempotent merge-by-batch totals table."""

from epitally.sinks.tsv import check_output_path, read_tsv, write_sorted_tsv

__all__ = ["check_output_path", "read_tsv", "write_sorted_tsv"]
