"""Ingesting raw feed files as they arrive.

Each micro-batch of new feed lines is classified once (the batch is cached
for the two writes), its typed rows are written to ``<typed>/batch_id=<n>``
and its rejected non-header lines to ``<quarantine>/batch_id=<n>``. Header
lines go to neither. A replayed batch overwrites its own folders, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epitally.operators.lines import LINE_COLUMNS, TYPED_COLUMNS, classify_report_lines, parsed_ok


def ingest_batch(typed_path: str, quarantine_path: str):
    """A ``foreachBatch`` function splitting lines into typed and quarantined rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_report_lines(batch).persist()
        try:
            ok = parsed_ok()
            classified.filter(ok).select(*TYPED_COLUMNS).write.mode("overwrite").parquet(
                f"{typed_path}/batch_id={batch_id}"
            )
            classified.filter(~F.col("is_header") & ~ok).select(*LINE_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    return write


def ingest_line_stream(
    lines: DataFrame,
    typed_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of feed lines (line_id, file_name, line_no, value)."""
    w = (
        lines.select(*LINE_COLUMNS)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(ingest_batch(typed_path, quarantine_path))
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def text_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of feed lines (line_id, file_name, line_no, value) from text files
    arriving whole in ``folder``.

    Each file is read as one value and split into lines at ``\\r\\n``,
    ``\\r`` or ``\\n`` (a final line end starts no extra line; an empty
    file has no lines), numbered from 1. ``line_id`` is a 64-bit hash of file
    name and line number, so a replayed batch gets the same ids. Suited to
    delivery files that fit in one task's memory; larger archives are better
    streamed as line tables.
    """
    files = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("_text"))
        .filter(F.col("_text") != "")
    )
    body = F.regexp_replace("_text", "(\r\n|\r|\n)\\z", "")
    lines = files.select(
        "file_name", F.posexplode(F.split(body, "\r\n|\r|\n")).alias("_pos", "value")
    )
    line_no = (F.col("_pos") + 1).cast("bigint")
    return lines.select(
        F.xxhash64("file_name", line_no).alias("line_id"),
        "file_name",
        line_no.alias("line_no"),
        "value",
    )


def read_ingested(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """The rows written so far to a typed or quarantine table."""
    return spark.read.parquet(path).select(*columns)
