"""Alerts for silent locations under any order of arrival, and the clustered report
store. All reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from epitally.plans.streams import file_stream, stream_silences
from epitally.sinks.clustered import read_clustered_reports, store_clustered_reports
from epitally.sources import daily_reports
from epitally.streaming.silence import current_silences, watch_silences
from tests.helpers import rows_of

START = dt.datetime(2020, 3, 1)


def _plain(rows):
    times = {}
    for place, at in rows:
        if place is not None:
            times.setdefault(place.strip().lower(), set()).add(at)
    newest, pause, found = max(max(t) for t in times.values()), dt.timedelta(hours=72), []
    for place, own in times.items():
        own = sorted(own)
        found += [(place, a, b) for a, b in zip(own, own[1:], strict=False) if b - a > pause]
        found += [(place, own[-1], None)] if newest - own[-1] > pause else []
    return sorted(found, key=repr)


def test_alerts_depend_only_on_what_was_read(spark, scratch):
    rnd = random.Random(3)
    rows = [(rnd.choice(["A", "a ", "B", "C", None]), START + dt.timedelta(hours=12 * rnd.randrange(150))) for _ in range(120)]
    # Exactly three days are no silence yet.
    rows += [("D", START), ("D", START + dt.timedelta(hours=72)), ("D", START + dt.timedelta(hours=145))]
    rnd.shuffle(rows)
    source, work, read = f"{scratch}/reports", f"{scratch}/work", []
    for n, part in enumerate((rows[:40], rows[40:41], rows[41:90], rows[90:] + rows[:9])):
        read += part
        spark.createDataFrame(part, "location string, reported_at timestamp_ntz").coalesce(1).write.mode("append").parquet(source)
        # Every run starts again from saved progress.
        assert rows_of(stream_silences(spark, source, work)) == _plain(read), n

    # The changes add up to the alerts: none is lost, repeated or withdrawn twice.
    alerts = {}
    for r in spark.read.parquet(f"{work}/out/changes").orderBy("batch_id").collect():
        key = (r.location, r.silent_from)
        assert (key in alerts) == (r.change != "raised")
        alerts[key] = r.silent_until
        if r.change == "withdrawn":
            del alerts[key]
    assert sorted(((*k, v) for k, v in alerts.items()), key=repr) == _plain(rows)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    rows = [("A", START), ("B", START + dt.timedelta(days=9))]
    spark.createDataFrame(rows, "location string, reported_at timestamp_ntz").write.parquet(f"{scratch}/reports")
    for checkpoint in ("first", "lost"):
        stream = file_stream(spark, f"{scratch}/reports")
        watch_silences(stream, f"{scratch}/out", f"{scratch}/{checkpoint}").awaitTermination()
        assert rows_of(current_silences(spark, f"{scratch}/out")) == [("a", START, None)]
        assert spark.read.parquet(f"{scratch}/out/changes").count() == 1


def test_clustered_files_hold_few_dates_and_locations(spark, small_tables, scratch):
    daily = daily_reports(spark, small_tables)
    for _ in range(2):
        store_clustered_reports(daily, f"{scratch}/store")
    stored = read_clustered_reports(spark, f"{scratch}/store")
    assert rows_of(stored.drop("file")) == rows_of(daily)
    files = stored.select("file").distinct().count()
    assert files >= 60
    for column in ("date", "location"):
        spans = stored.groupBy("file").agg(F.min(column).alias("low"), F.max(column).alias("high"))
        values = daily.select(column).distinct().where(F.col(column).isNotNull())
        held = values.join(spans, F.col(column).between(F.col("low"), F.col("high"))).count()
        assert held / values.count() < 0.4 * files
    assert read_clustered_reports(spark, f"{scratch}/store").where("date is null").count() == daily.where("date is null").count()


def test_one_large_cell_spans_several_files(spark, scratch):
    rows = spark.range(1000).select(
        F.col("id").alias("report_id"), F.lit(dt.date(2020, 3, 1)).alias("date"), F.lit("A").alias("location"),
        F.lit(1).alias("new_cases"), F.lit(0).alias("new_deaths"), F.lit(START).alias("reported_at"),
    )
    store_clustered_reports(rows, f"{scratch}/store", files=10)
    sizes = [r["count"] for r in read_clustered_reports(spark, f"{scratch}/store").groupBy("file").count().collect()]
    assert len(sizes) > 5 and max(sizes) < 300
