"""Text files in one folder per key: ``<path>/<key>=<value>/part-*``.

This is the layout of Spark's partitioned text writer, which also writes it on
remote storage. On a local or mounted file system without Hadoop's native
library, that writer starts several processes for every file to set
permissions, which takes far longer than writing a small file. There, the
tasks that hold the sorted lines write the files themselves.
"""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.sinks.tsv import qualified_path
from epitally.workspace import materialize

# Ship this module's code with the tasks, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The folder of rows without a key, as Spark names it.
_NO_KEY = "__HIVE_DEFAULT_PARTITION__"
_FILE = "part-00000.txt"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
    """The lines of each batch joined by key; a key whose lines go on in the next batch comes again."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column(0))
        bounds = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, batch.column(1).cast(pa.binary())), b"")
        yield from zip(runs.values.to_pylist(), texts.to_pylist(), strict=True)


def _write_file(folder: str, key: str, value: int | None, texts: Iterable[bytes]) -> None:
    """Write the file of one key.

    It gets its name when it is whole, so that a task that is repeated or runs
    twice never leaves part of one.
    """
    place = f"{folder}/{key}={_NO_KEY if value is None else value}"
    os.makedirs(place, exist_ok=True)
    draft = f"{place}/.{uuid.uuid4().hex}"
    with open(draft, "xb") as file:
        file.writelines(texts)
    os.replace(draft, f"{place}/{_FILE}")


def _write_lines(batches: Iterator[pa.RecordBatch], key: str, folder: str) -> Iterator[pa.RecordBatch]:
    """Write the file of each key from its lines and return the keys."""
    for value, texts in groupby(_texts(batches), itemgetter(0)):
        _write_file(folder, key, value, (text for _, text in texts))
        yield pa.record_batch([pa.array([value], pa.int64())], [key])


def _copy_files(batches: Iterator[pa.RecordBatch], key: str, folder: str) -> Iterator[pa.RecordBatch]:
    """Write the file of each key as a copy of that of its ``first`` and return the keys."""
    for batch in batches:
        pairs = zip(batch.column("first").to_pylist(), batch.column(key).to_pylist(), strict=True)
        for first, values in groupby(pairs, itemgetter(0)):
            with open(f"{folder}/{key}={first}/{_FILE}", "rb") as file:
                text = file.read()
            for _, value in values:
                _write_file(folder, key, value, [text])
        yield batch.select([key])


def write_sorted_folders(lines: DataFrame, alike: DataFrame, key: str, path: str) -> DataFrame:
    """Write one sorted file per ``key``, a long, from the column ``value`` of ``lines``.

    ``alike`` has every key with the key ``first`` whose lines it shares, its
    own or another's; ``lines`` needs only the lines of the latter. Keys
    without lines get no file. The folder at ``path`` is replaced; as with
    Spark's own writers, it is whole once it holds ``_SUCCESS``. Returns the
    keys that have a file.

    Rows are hashed by key into the session's shuffle width - given
    explicitly, so adaptive execution does not merge them into a few tasks
    that would write every folder serially - and each key's rows land in one
    task, hence one file.
    """
    spark = lines.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(rows: DataFrame) -> DataFrame:
        # The sort is on the written line itself: a sort key that the final
        # projection drops does not survive the writer's own ordering by key.
        return rows.repartition(width, key).sortWithinPartitions(key, "value")

    scheme, _, folder = qualified_path(spark, path).partition(":")
    if scheme != "file":
        of = lines.select(F.col(key).alias("of"), "value")
        every = alike.join(of, F.col("first").eqNullSafe(F.col("of"))).select(key, "value")
        dealt(every).write.mode("overwrite").partitionBy(key).text(path)
        return every.select(key).distinct()
    # No rows: this only replaces what the folder held.
    (
        spark.createDataFrame([], f"{key} long, value string")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(key)
        .text(path)
    )
    ended = dealt(lines).select(key, F.concat("value", F.lit("\n")).cast("binary").alias("value"))
    write = partial(_write_lines, key=key, folder=folder)
    written = materialize(ended.mapInArrow(write, f"{key} long"), "written-files")
    others = alike.where(~F.col(key).eqNullSafe(F.col("first"))).join(written.withColumnRenamed(key, "first"), "first")
    copy = partial(_copy_files, key=key, folder=folder)
    others = others.select(key, "first").repartition(width, key).sortWithinPartitions("first")
    copied = materialize(others.mapInArrow(copy, f"{key} long"), "copied-files")
    os.makedirs(folder, exist_ok=True)
    open(f"{folder}/_SUCCESS", "wb").close()
    return written.union(copied)
