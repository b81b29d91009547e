"""Structured Streaming jobs over the report feed.

* ``totals``  - running per-location window totals and the per-day World
  check, kept as streaming aggregation state and published after each batch.
* ``on_time`` - the daily series counting only reports that arrived within
  seven days, with the late ones counted apart and days marked final once
  only late reports can follow.
* ``ingest``  - raw feed files to a typed table and a quarantine table.

Every job writes through ``foreachBatch`` into a folder per batch id with
overwrite, so a batch replayed after a failure replaces its own output: with
the checkpointed offsets and state this gives exactly-once results across
restarts.
"""

from epitally.streaming.ingest import ingest_line_stream, read_ingested, text_feed_stream
from epitally.streaming.on_time import latest_on_time_series, on_time_series_updates
from epitally.streaming.publish import batch_writer, latest_rows, publish_batches, read_published
from epitally.streaming.totals import location_totals_updates, world_check_updates

__all__ = [
    "batch_writer",
    "ingest_line_stream",
    "latest_on_time_series",
    "latest_rows",
    "location_totals_updates",
    "on_time_series_updates",
    "publish_batches",
    "read_ingested",
    "read_published",
    "text_feed_stream",
    "world_check_updates",
]
