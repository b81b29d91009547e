"""Helpers that carry scale decisions: work folders, the broadcast size check,
the small-input spread and computing values once."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from epitally.operators import checked_broadcast
from epitally.operators.compute import with_computed
from epitally.sources.lines import spread_small_input
from epitally.workspace import checkpoint_root, materialize, work_path


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_materialize_writes_once_and_reads_back(spark):
    df = spark.range(10).withColumn("twice", F.col("id") * 2)
    back = materialize(df, "helper-test")
    assert sorted(back.collect()) == sorted(df.collect())
    assert "FileScan parquet" in _plan(back)


def test_broadcast_only_below_the_row_bound(spark):
    small = spark.range(5).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(100).select((F.col("id") % 5).alias("k"))
    hinted = facts.join(checked_broadcast(small, max_rows=10), "k")
    assert "BroadcastHashJoin" in _plan(hinted)
    assert checked_broadcast(big, max_rows=10) is big


def test_spread_keeps_inputs_that_already_have_enough_splits(spark):
    many = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism).withColumnRenamed(
        "id", "line_id"
    )
    assert spread_small_input(many) is many
    one = spark.range(0, 1000, numPartitions=1).withColumnRenamed("id", "line_id")
    spread = spread_small_input(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(spread.collect()) == sorted(one.collect())


def test_computed_values_are_not_pushed_below_the_generator(spark):
    df = spark.createDataFrame([("a,1",), ("b,x",)], "value string")
    computed = with_computed(df, ["value"], {"n": F.split("value", ",")[1].try_cast("int")})
    filtered = computed.filter(F.col("n").isNotNull())
    assert [r["value"] for r in filtered.collect()] == ["a,1"]
    assert "Generate" in _plan(filtered)
