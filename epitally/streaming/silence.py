"""Alerts for locations that stop reporting, kept right whatever order reports are read in.

A spell is a time in which a location reported at least every three days. The
state is the list of spells, one row for each; a batch of reports adds spells
of its own, and those that touch are joined. Silences lie between spells, and
after a location's last one if others have reported since. As spells are sets
of arrival times, a batch that runs again, or a report that comes again,
changes nothing.

Every batch writes its state and its changes to folders of their own:

* ``spells/batch_id=<n>``  - all spells after the batch, what the next one starts from;
* ``changes/batch_id=<n>`` - alerts ``raised``, ``closed``, ``corrected`` or ``withdrawn`` by it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from epitally.functions import canonical_location
from epitally.streaming.publish import publish_batches
from epitally.workspace import materialize

LONGEST_PAUSE = dt.timedelta(hours=72)


def reporting_spells(reports: DataFrame) -> DataFrame:
    """``location`` (canonical form), ``first`` and ``last`` arrival of the spells in ``reports``."""
    # At most one row per location and day; written first so that only these get their names normalised.
    days = materialize(
        reports.where("location is not null")
        .groupBy("location", F.to_date("reported_at").alias("day"))
        .agg(F.min("reported_at").alias("first"), F.max("reported_at").alias("last")),
        "arrival-days",
    )
    return joined_spells(days.select(canonical_location("location").alias("location"), "first", "last"))


def joined_spells(spells: DataFrame) -> DataFrame:
    """``spells`` with those that overlap, or lie no more than three days apart, made one."""
    times = Window.partitionBy("location").orderBy("first", "last")
    reach = F.max("last").over(times.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("reach").isNull() | (F.col("first") > F.col("reach") + LONGEST_PAUSE)
    numbered = spells.withColumn("reach", reach).withColumn("spell", F.count_if(begins).over(times))
    return numbered.groupBy("location", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("spell")


def silences(spells: DataFrame) -> DataFrame:
    """``location``, ``silent_from`` and ``silent_until`` (null while it lasts) of all silences."""
    newest = F.lit(spells.agg(F.max("last")).first()[0])
    following = F.lead("first").over(Window.partitionBy("location").orderBy("first"))
    return spells.select("location", F.col("last").alias("silent_from"), following.alias("silent_until")).where(
        F.col("silent_until").isNotNull() | (newest > F.col("silent_from") + LONGEST_PAUSE)
    )


def _changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """What became of each alert: one row for every one that is new, different or gone."""
    if before is None:
        return after.withColumn("change", F.lit("raised"))
    old = before.select("location", "silent_from", F.col("silent_until").alias("old_until"), F.lit(True).alias("was"))
    both = old.join(after.withColumn("is", F.lit(True)), ["location", "silent_from"], "full")
    change = (
        F.when(F.col("was").isNull(), "raised")
        .when(F.col("is").isNull(), "withdrawn")
        .when(F.col("old_until").isNull() & F.col("silent_until").isNotNull(), "closed")
        .when(~F.col("old_until").eqNullSafe(F.col("silent_until")), "corrected")
    )
    return both.select(*after.columns, change.alias("change")).where("change is not null")


def _spells_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The spells that the batch before ``batch_id`` left."""
    try:
        return spark.read.parquet(f"{path}/spells/batch_id={batch_id - 1}")
    except AnalysisException:
        if batch_id > 0:
            raise
        return None


def silence_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that brings spells and alerts at ``path`` up to date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known, new = _spells_before(spark, path, batch_id), reporting_spells(batch)
        spells = new if known is None else joined_spells(known.unionByName(new))
        own = f"{path}/spells/batch_id={batch_id}"
        spells.write.mode("overwrite").parquet(own)
        changes = _changes(None if known is None else silences(known), silences(spark.read.parquet(own)))
        changes.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")

    return write


def watch_silences(reports: DataFrame, path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start watching a stream of reports; see the module's description for what it writes."""
    arrivals = reports.select("location", "reported_at")
    return publish_batches(arrivals, path, checkpoint_path, "append", available_now, silence_writer(path))


def current_silences(spark: SparkSession, path: str) -> DataFrame:
    """All alerts as they stand after the last batch."""
    last = spark.read.parquet(f"{path}/spells").agg(F.max("batch_id")).first()[0]
    if last is None:
        # Batches without any report leave no spells.
        return silences(spark.read.parquet(f"{path}/spells").drop("batch_id"))
    return silences(spark.read.parquet(f"{path}/spells/batch_id={last}"))
