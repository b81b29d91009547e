"""Each feed file's share of the case totals, kept in a table of its own.

A feed file that is corrected or withdrawn changes the totals, but only its
own share. The table at ``store`` grows by one version for each run that finds
a change:

* ``shares/version=<n>``     - per file and location, the cases in the files that run read;
* ``quarantine/version=<n>`` - the lines of these files that cannot be used;
* ``files/version=<n>``      - every file of the feed, what it looked like, and
  the version that holds its share.

The last of these decides which shares count. Nothing written earlier is
changed, and a run that breaks off leaves the version before it in force. Only
one run may write at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.constants import WINDOW_END, WINDOW_START
from epitally.operators import checked_broadcast, date_between
from epitally.operators.lines import LINE_COLUMNS, breaks_measure
from epitally.plans.feed import CLASSIFIED_LINES_CTE
from epitally.plans.jobs import classified_feed, totals_and_quarantine
from epitally.sinks import check_output_path, read_tsv, write_sorted_tsv
from epitally.sinks.merge import commit_version, latest_version
from epitally.sources import table_path
from epitally.workspace import materialize, work_path

SHARE_COLUMNS = ("file_name", "location", "total_cases", "lines")


def feed_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``stamp`` of every feed file; a changed file has another stamp.

    For text files that is size and time of change, which takes no reading. An
    archived line table keeps no such times, so there it is a checksum: its
    lines are read, though not parsed.
    """
    if path.rstrip("/").endswith(".parquet"):
        line = F.xxhash64("line_no", "value").cast("decimal(20,0)")
        stamp = F.concat_ws("-", F.count("*"), F.sum(line))
        return spark.read.parquet(path).groupBy("file_name").agg(stamp.alias("stamp"))
    about = F.concat_ws("-", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("_metadata.file_path").alias("file_name"), about.alias("stamp"))


def refresh_shares(spark: SparkSession, input_path: str, store: str) -> int:
    """Bring the shares at ``store`` up to date with the feed; return their version.

    Only files that are new or changed are parsed.
    """
    check_output_path(spark, store, (input_path,))
    version = latest_version(spark, store)
    following = 0 if version is None else version + 1
    now = feed_files(spark, input_path)
    if version is None:
        listed = now.withColumn("read_in", F.lit(following))
    else:
        known = spark.read.parquet(f"{store}/files/version={version}")
        same = known.withColumnRenamed("stamp", "old_stamp")
        read_in = F.when(F.col("stamp") == F.col("old_stamp"), F.col("read_in")).otherwise(following)
        listed = now.join(same, "file_name", "left").select("file_name", "stamp", read_in.alias("read_in"))
    listed = materialize(listed, "feed-files")
    changed = listed.where(F.col("read_in") == following)
    # Names of files, which Spark's own listing of the feed holds in memory as well.
    names = [row.file_name for row in changed.select("file_name").collect()]
    if version is None:
        _read_shares(spark, input_path, None, store, following)
    elif names:
        _read_shares(spark, input_path, names, store, following)
    elif listed.count() == known.count():
        return version
    listed.write.mode("overwrite").parquet(f"{store}/files/version={following}")
    commit_version(spark, store, following)
    return following


def _read_shares(spark: SparkSession, input_path: str, names: list[str] | None, store: str, version: int) -> None:
    """Write the shares and the unusable lines of the files called ``names``, or of all."""
    classified, number_later = classified_feed(spark, input_path, names)
    breaks = breaks_measure("new_cases", WINDOW_START, WINDOW_END)
    counted = ~F.col("is_header") & date_between("date", WINDOW_START, WINDOW_END) & ~breaks
    shares, bad = totals_and_quarantine(
        classified, counted, breaks, "new_cases", "total_cases", number_later, by_file=True
    )
    shares.select(*SHARE_COLUMNS).write.mode("overwrite").parquet(f"{store}/shares/version={version}")
    bad.write.mode("overwrite").parquet(f"{store}/quarantine/version={version}")


def _in_force(spark: SparkSession, store: str, part: str) -> DataFrame:
    """Rows of ``part`` that belong to the files of the feed as they are now."""
    version = latest_version(spark, store)
    if version is None:
        raise ValueError(f"no shares are stored at {store!r}")
    files = spark.read.parquet(f"{store}/files/version={version}")
    files = files.select("file_name", F.col("read_in").alias("version"))
    return spark.read.parquet(f"{store}/{part}").join(checked_broadcast(files), ["file_name", "version"])


def current_shares(spark: SparkSession, store: str) -> DataFrame:
    """Cases and counted lines per feed file and location, as of the last run."""
    return _in_force(spark, store, "shares").select(*SHARE_COLUMNS)


def current_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The lines of the feed's files that the totals cannot use, as of the last run."""
    return _in_force(spark, store, "quarantine").select(*LINE_COLUMNS)


def publish_totals(spark: SparkSession, store: str, output_path: str) -> DataFrame:
    """Write the totals per location as one sorted file, from the stored shares alone."""
    totals = current_shares(spark, store).groupBy("location").agg(F.sum("total_cases").alias("total_cases"))
    write_sorted_tsv(totals, "location", "total_cases", output_path, (store,))
    return read_tsv(spark, output_path, "location", "total_cases", "bigint")


def run_totals_by_feed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the shares of the archived feed in a new work folder, publish the totals, return the shares."""
    work = work_path(spark, "feed-shares")
    refresh_shares(spark, table_path(tables_dir, "report_lines"), f"{work}/store")
    publish_totals(spark, f"{work}/store", f"{work}/totals")
    return current_shares(spark, f"{work}/store")


TOTALS_BY_FEED_FILE_SQL = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_name, location, CAST(SUM(new_cases) AS BIGINT) AS total_cases, COUNT(*) AS lines
FROM classified
WHERE NOT is_header AND date BETWEEN DATE '2020-01-01' AND DATE '2020-04-08'
  AND has_location AND new_cases IS NOT NULL
GROUP BY file_name, location
"""
