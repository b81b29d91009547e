"""Publishing streaming results batch by batch, exactly once.

``publish_batches`` writes each micro-batch's output to
``<output>/batch_id=<n>/`` with overwrite. A batch that is replayed after a
failure (same id, same input, as the checkpoint guarantees) replaces its own
folder, so nothing is lost or written twice. ``latest_rows`` reads the
published updates back and keeps, per key, the row of the highest batch.

A stream that updates rows by key also writes, with every hundredth batch, all
rows as they then stand to ``<output>.snapshots/batch_id=<n>/``. A reader starts
from the last of these, so what it reads does not grow with the stream's age.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

#: Batches from one snapshot to the next.
SNAPSHOT_EVERY = 100


def batch_writer(
    output_path: str, keys: Sequence[str] = (), snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder.

    With ``keys``, a batch updates the rows with these keys, and snapshots are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
        if keys and batch_id > 0 and batch_id % snapshot_every == 0:
            values = [c for c in batch.columns if c not in keys]
            rows = latest_rows(batch.sparkSession, output_path, keys, values)
            rows.write.mode("overwrite").parquet(f"{_snapshots(output_path)}/batch_id={batch_id}")

    return write


def publish_batches(
    stream: DataFrame,
    output_path: str,
    checkpoint_path: str,
    output_mode: str = "update",
    available_now: bool = True,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start writing ``stream`` batch by batch; returns the running query.

    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running on new input.
    """
    w = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(writer or batch_writer(output_path))
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_published(spark: SparkSession, output_path: str) -> DataFrame:
    """All published batch outputs, with their ``batch_id``."""
    return spark.read.parquet(output_path)


def _snapshots(output_path: str) -> str:
    return f"{output_path.rstrip('/')}.snapshots"


def _batch_ids(batches: DataFrame) -> set[int]:
    """Ids of the batches that have a folder, from the names of the files alone."""
    return {int(found[1]) for name in batches.inputFiles() if (found := re.search(r"/batch_id=(\d+)/", name))}


def last_snapshot(spark: SparkSession, output_path: str) -> int | None:
    """The batch of the last snapshot that is sure to be whole.

    A batch starts when the one before has been written with all that belongs
    to it, so a snapshot counts once a later batch is there.
    """
    try:
        taken = _batch_ids(spark.read.parquet(_snapshots(output_path)))
    except AnalysisException:
        return None
    newest = max(_batch_ids(read_published(spark, output_path)))
    return max((n for n in taken if n < newest), default=None)


def latest_rows(
    spark: SparkSession, output_path: str, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Per key, the values published by the highest batch id."""
    published = read_published(spark, output_path)
    start = last_snapshot(spark, output_path)
    if start is not None:
        snapshot = spark.read.parquet(f"{_snapshots(output_path)}/batch_id={start}")
        published = published.where(F.col("batch_id") > start).unionByName(snapshot.withColumn("batch_id", F.lit(start)))
    last = F.max_by(F.struct(*[F.col(v) for v in values]), "batch_id").alias("_last")
    return published.groupBy(*keys).agg(last).select(
        *keys, *[F.col(f"_last.{v}").alias(v) for v in values]
    )
