"""Raw delimited files as numbered lines.

``scan_lines`` reads a file, a folder (recursively) or a glob of text files
and returns one row per line with the file it came from and its 1-based line
number in that file. Line numbers are exact even when Spark splits a large
file into many tasks or packs several small files into one task:

1. every line gets ``monotonically_increasing_id`` (ordered within a task) and
   the start offset of its file split from ``_metadata``;
2. a small aggregate per (file, split) gives each split's line count and first
   id, and a running sum over a file's splits gives the lines before it; this
   table (one row per split) is written once to the checkpoint folder;
3. a line's number is lines-before-split plus its position in the split,
   found by a broadcast join with the split table once its row count is
   checked, so lines are never shuffled for it.

Only step 2 shuffles, and it shuffles one row per split, not per line. The
files are read twice: once to count lines per split, once to number them.
Jobs that need numbers only for a few lines (the quarantined ones) read the
files once: they take the split counts from the same aggregation as their
totals and number just those lines (see ``plans.jobs``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.operators.joins import checked_broadcast
from epitally.workspace import materialize

LINE_COLUMNS = ("line_id", "file_name", "line_no", "value")


def scan_unnumbered_lines(spark: SparkSession, path: str, files: Sequence[str] | None = None) -> DataFrame:
    """Lines of the text files at ``path`` as (line_id, file_name, split_start, value).

    With ``files``, only those with these names are opened.

    ``line_id`` increases along each task's lines and is unique within one
    scan; with ``split_offsets`` it gives line numbers (``number_lines``).
    Files are read as UTF-8; lines end at ``\\n``, ``\\r\\n`` or ``\\r``,
    which are not part of ``value``.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    if files is not None:
        text = text.where(F.col("_metadata.file_path").isin(*files))
    return (
        text.select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value"),
        )
    )


def split_offsets(split_counts: DataFrame) -> DataFrame:
    """Per (file_name, split_start): ``first_id`` and ``lines_before``, from a
    table of ``split_lines`` and ``first_id`` per split."""
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return split_counts.select(
        "file_name",
        "split_start",
        "first_id",
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("lines_before"),
    )


def number_lines(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """``rows`` (with line_id, file_name, split_start) with their 1-based ``line_no``."""
    numbered = rows.join(checked_broadcast(offsets), ["file_name", "split_start"])
    return numbered.withColumn(
        "line_no", F.col("lines_before") + F.col("line_id") - F.col("first_id") + 1
    ).drop("split_start", "first_id", "lines_before")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as (line_id, file_name, line_no, value)."""
    raw = scan_unnumbered_lines(spark, path)
    counts = raw.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("line_id").alias("first_id")
    )
    offsets = materialize(split_offsets(counts), "line-splits")
    return number_lines(raw, offsets).select(*LINE_COLUMNS)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the session's cores if its scan has fewer splits.

    Parsing text is CPU work per line. A line table that arrives as one
    unsplittable file would otherwise be parsed by one task; spreading it by
    line id costs a shuffle of that small input. Inputs with at least as many
    splits as cores - every large input - are returned unchanged, with no
    shuffle. Call it on a plain scan: the check then only plans the scan
    (on a plan with a shuffle, adaptive execution would run that stage).
    """
    cores = spark_cores(df.sparkSession)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "line_id")
    return df


def spark_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Feed lines from ``path``: a Parquet line table or raw text files.

    A path ending in ``.parquet`` is read as a table with the columns of
    ``LINE_COLUMNS`` (the form in which delivered feed files are archived);
    anything else is scanned as text with ``scan_lines``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spread_small_input(spark.read.parquet(path).select(*LINE_COLUMNS))
    # Text files split at block boundaries, so large feeds are already spread.
    return scan_lines(spark, path)
