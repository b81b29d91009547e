"""A totals table keyed by location, maintained by merging batches of arrivals.

The table is small (one row per location) and versioned under one folder:

* ``snapshots/version=<n>/`` - the whole table after merge ``n`` (Parquet);
* ``applied/version=<n>/``   - the batch keys (arrival days) merge ``n`` applied;
* ``commits/version=<n>/``   - written last; a version without it is ignored.

A merge reads the latest committed snapshot and the applied batch keys, drops
the rows of batches already applied, aggregates the rest per location (a
partial aggregate before the shuffle, so a busy location costs one row per
task), adds them to the snapshot and writes the next version. Re-applying a
batch therefore changes nothing, and readers always see a complete snapshot
while a merge runs. Only merges write here, one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from epitally.workspace import materialize

TOTALS_COLUMNS = ("location", "total_cases", "total_deaths", "reports", "last_reported_at")
_COMMIT_SCHEMA = StructType([StructField("committed", LongType()), StructField("version", LongType())])
_APPLIED_SCHEMA = StructType([StructField("batch_day", DateType()), StructField("version", LongType())])

def _read_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None

def latest_version(spark: SparkSession, table_path: str) -> int | None:
    """Highest committed version of the table, None if nothing is committed."""
    commits = _read_or_none(spark, f"{table_path}/commits", _COMMIT_SCHEMA)
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])

def commit_version(spark: SparkSession, table_path: str, version: int) -> None:
    """Make ``version`` the one that readers see; call it after all else is written."""
    spark.range(1).select(F.lit(1).cast("long").alias("committed")).write.mode("overwrite").parquet(
        f"{table_path}/commits/version={version}"
    )

def read_totals(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed snapshot, None if the table has none yet."""
    version = latest_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(f"{table_path}/snapshots/version={version}").select(*TOTALS_COLUMNS)

def applied_batches(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Batch keys applied by committed versions."""
    version = latest_version(spark, table_path)
    if version is None:
        return None
    applied = spark.read.schema(_APPLIED_SCHEMA).parquet(f"{table_path}/applied")
    return applied.filter(F.col("version") <= version).select("batch_day")

def merge_arrivals(
    spark: SparkSession, table_path: str, arrivals: DataFrame, batch_key: str = "reported_at"
) -> int:
    """Merge report rows into the totals table, one batch per arrival day.

    Rows whose arrival day was applied before are skipped. Returns the new
    committed version (the current one when nothing new was applied).
    """
    version = latest_version(spark, table_path)
    keyed = arrivals.withColumn("batch_day", F.to_date(F.col(batch_key)))
    if version is not None:
        keyed = keyed.join(applied_batches(spark, table_path), "batch_day", "left_anti")
    keyed = keyed.filter(F.col("location").isNotNull())
    # One pass over the arrivals: per day and location, materialised (days
    # times locations rows), then both the applied days and the increments
    # come from this small table.
    by_day = materialize(
        keyed.groupBy("batch_day", "location").agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum("new_deaths").alias("total_deaths"),
            F.count(F.lit(1)).alias("reports"),
            F.max("reported_at").alias("last_reported_at"),
        ),
        "arrival-day-sums",
    )
    new_days = by_day.select("batch_day").distinct()
    if new_days.isEmpty():
        return version if version is not None else -1
    increments = by_day.groupBy("location").agg(
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("reports").alias("reports"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    current = read_totals(spark, table_path)
    merged = increments if current is None else current.unionByName(increments)
    table = merged.groupBy("location").agg(
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("reports").alias("reports"),
        F.max("last_reported_at").alias("last_reported_at"),
    )
    nxt = 0 if version is None else version + 1
    table.write.mode("overwrite").parquet(f"{table_path}/snapshots/version={nxt}")
    new_days.write.mode("overwrite").parquet(f"{table_path}/applied/version={nxt}")
    commit_version(spark, table_path, nxt)
    return nxt
