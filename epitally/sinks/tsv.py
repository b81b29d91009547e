"""Sorted ``key<TAB>value`` text output, as the batch jobs publish results.

The output folder is replaced as a whole and holds one text file with no
header and no quoting: keys are written verbatim, longs as digits and doubles
at full precision (``Infinity``, ``-Infinity`` and ``NaN`` included), in
ascending byte order of the key.

Results are one row per location, so the single file is written after the
aggregation: the final stage moves only the small result into one task,
never the report rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Any character but the tab may stand in a value, also those that end lines elsewhere.
LINE_PATTERN = r"(?s)\A(.*)\t([^\t]*)\z"


def _places(spark: SparkSession, path: str) -> list[str]:
    """``path`` and all that its wild cards match, written out with their file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [status.getPath() for status in files.globStatus(hadoop_path) or ()]
    return [files.makeQualified(p).toString().rstrip("/") for p in (hadoop_path, *found)]


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute path with its file system, such as ``file:/data/out``."""
    return _places(spark, path)[0]


def check_output_path(spark: SparkSession, output: str, inputs: Iterable[str] = ()) -> None:
    """Refuse an output folder that equals, contains or lies in one of ``inputs``.

    Replacing such a folder would delete the input before it is read, or the
    next run would read the result as input.
    """
    out = qualified_path(spark, output)
    for src in inputs:
        for place in _places(spark, str(src)) if src is not None else ():
            if f"{place}/".startswith(f"{out}/") or f"{out}/".startswith(f"{place}/"):
                raise ValueError(f"output path {output!r} and input {src!r} overlap at {place}")


def write_sorted_tsv(
    df: DataFrame, key: str, value: str, path: str, inputs: Iterable[str] = ()
) -> None:
    """Write ``key<TAB>value`` lines of ``df`` into one sorted file at ``path``.

    The folder at ``path`` is replaced. A null value is written as an empty
    field.
    """
    check_output_path(df.sparkSession, path, inputs)
    line = F.concat(F.col(key), F.lit("\t"), F.coalesce(F.col(value).cast("string"), F.lit("")))
    (
        df.select(F.col(key).alias("_key"), line.alias("value"))
        .repartition(1)
        .sortWithinPartitions("_key")
        .select("value")
        .write.mode("overwrite")
        .text(path)
    )


def read_tsv(
    spark: SparkSession, path: str, key: str, value: str, value_type: str
) -> DataFrame:
    """Read ``key<TAB>value`` lines back as typed columns."""
    lines = spark.read.text(path)
    raw = F.regexp_extract("value", LINE_PATTERN, 2)
    return lines.select(
        F.regexp_extract("value", LINE_PATTERN, 1).alias(key),
        F.when(raw == "", F.lit(None)).otherwise(raw.cast(value_type)).alias(value),
    )
