"""Date-partitioned storage, the merge-by-day totals table and the streaming
jobs, including restarts from saved progress."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from epitally.operators import quarantined_report_lines
from epitally.plans import feed, reports, streams
from epitally.plans.audits import world_check_by_date
from epitally.sinks.merge import latest_version, merge_arrivals, read_totals
from epitally.sinks.partitioned import read_stored_reports, store_reports_by_date
from epitally.sources import daily_reports, report_lines
from epitally.streaming import batch_writer, latest_rows, location_totals_updates, publish_batches
from epitally.streaming.publish import last_snapshot
from tests.helpers import rows_of


def test_store_replaces_only_present_dates(spark, small_tables, scratch):
    daily = daily_reports(spark, small_tables)
    path = os.path.join(scratch, "stored")
    store_reports_by_date(daily, path)
    assert rows_of(read_stored_reports(spark, path, daily.schema)) == rows_of(daily)
    # Rewriting one date with changed counts keeps every other date.
    day = dt.date(2020, 3, 1)
    changed = daily.filter(F.col("date") == F.lit(day)).withColumn("new_cases", F.lit(7).cast("long"))
    store_reports_by_date(changed, path)
    stored = read_stored_reports(spark, path, daily.schema)
    assert rows_of(stored.filter(F.col("date") != F.lit(day))) == rows_of(
        daily.filter(F.col("date") != F.lit(day))
    )
    assert rows_of(stored.filter(F.col("date") == F.lit(day))) == rows_of(changed)
    nulls = stored.filter(F.col("date").isNull()).count()
    assert nulls == daily.filter(F.col("date").isNull()).count()
    # Reading one date reads only its partition.
    one = read_stored_reports(spark, path, daily.schema).filter(F.col("date") == F.lit(dt.date(2020, 2, 3)))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one.explain()
    assert "PartitionFilters: [isnotnull(date" in plan.getvalue()
    assert rows_of(one) == rows_of(daily.filter(F.col("date") == F.lit(dt.date(2020, 2, 3))))


def test_merge_is_idempotent_per_arrival_day(spark, small_tables, scratch):
    daily = daily_reports(spark, small_tables)
    path = os.path.join(scratch, "totals")
    arrival = F.to_date("reported_at")
    days = sorted(r[0] for r in daily.select(arrival).distinct().collect())
    mid = days[len(days) // 2]
    v0 = merge_arrivals(spark, path, daily.filter(arrival <= F.lit(mid)))
    again = merge_arrivals(spark, path, daily.filter(arrival == F.lit(mid)))
    assert again == v0 == latest_version(spark, path)
    merge_arrivals(spark, path, daily)
    expected = (
        daily.filter(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum("new_deaths").alias("total_deaths"),
            F.count(F.lit(1)).alias("reports"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )
    assert rows_of(read_totals(spark, path)) == rows_of(expected)


def _split_into_files(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, one folder per part,
    returning the part folders in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def test_streaming_totals_survive_restart(spark, small_tables, scratch):
    daily = daily_reports(spark, small_tables)
    staged = os.path.join(scratch, "staged")
    parts = _split_into_files(spark, daily, staged, 4, "report_id")
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    work = os.path.join(scratch, "work")

    def deliver(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(source, f"{i:02d}-{name}"))

    def run():
        stream = streams.file_stream(spark, source, files_per_batch=1)
        publish_batches(location_totals_updates(stream), f"{work}/out", f"{work}/ckpt").awaitTermination()

    deliver(0)
    deliver(1)
    run()  # first run, then a stop
    deliver(2)
    deliver(3)
    run()  # restart from the saved progress
    got = latest_rows(spark, f"{work}/out", ["location"], ["total_cases"])
    assert rows_of(got) == rows_of(reports.total_cases_by_location(daily))
    assert spark.read.parquet(f"{work}/out").select("batch_id").distinct().count() == 4


def test_reading_starts_from_the_last_whole_snapshot(spark, scratch):
    out = os.path.join(scratch, "out")
    write = batch_writer(out, ["location"], snapshot_every=3)
    # Made-up updates: batch n changes one location and adds another.
    batches = [[("Alpha", n), (f"L{n}", n)] for n in range(8)]
    expected = {}
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "location string, total_cases long"), n)
        expected |= dict(rows)
        # The snapshot of this very batch may still be half written, so it isn't used yet.
        assert last_snapshot(spark, out) == (None if n < 4 else 3 if n < 7 else 6)
        assert dict(latest_rows(spark, out, ["location"], ["total_cases"]).collect()) == expected
    write(spark.createDataFrame(batches[7], "location string, total_cases long"), 7)
    latest = latest_rows(spark, out, ["location"], ["total_cases"])
    assert dict(latest.collect()) == expected
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        latest.explain()
    assert "PartitionFilters: [isnotnull(batch_id" in plan.getvalue()


def test_streaming_world_check_and_on_time_series(spark, small_tables, scratch):
    daily = daily_reports(spark, small_tables)
    parts = _split_into_files(spark, daily, os.path.join(scratch, "staged"), 3, "report_id")
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    for i, folder in enumerate(parts):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, name), os.path.join(source, f"{i:02d}-{name}"))
    world = streams.stream_world_check(spark, source, os.path.join(scratch, "w"))
    assert rows_of(world) == rows_of(world_check_by_date(daily))

    series = streams.stream_on_time_series(spark, source, os.path.join(scratch, "s"))
    late = F.col("reported_at") > F.date_add("date", 7).cast("timestamp_ntz")
    rows = daily.filter(F.col("date").isNotNull() & F.col("location").isNotNull())
    expected = rows.groupBy("location", "date").agg(
        F.sum(F.when(~late, F.col("new_cases"))).alias("cases"),
        F.sum(F.when(~late, F.col("new_deaths"))).alias("deaths"),
        F.count(F.when(~late, F.lit(1))).alias("on_time_reports"),
        F.count(F.when(late, F.lit(1))).alias("late_reports"),
    )
    assert rows_of(series.drop("is_final")) == rows_of(expected)


def test_streaming_line_ingest(spark, small_tables, scratch):
    lines = report_lines(spark, small_tables)
    source = os.path.join(scratch, "feed")
    lines.repartition(3, "file_name").write.parquet(source)
    work = os.path.join(scratch, "ingest")
    typed = streams.stream_line_ingest(spark, source, work)
    assert rows_of(typed) == rows_of(feed.parse_report_lines(lines))
    quarantine = streams.read_quarantine(spark, work)
    assert rows_of(quarantine) == rows_of(quarantined_report_lines(lines))


def test_line_ingest_resumes_without_skipping_or_repeating(spark, small_tables, scratch):
    lines = report_lines(spark, small_tables)
    staged = os.path.join(scratch, "staged")
    lines.repartition(4, "file_name").write.parquet(staged)
    parts = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    work = os.path.join(scratch, "ingest")
    half = len(parts) // 2
    for name in parts[:half]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    streams.stream_line_ingest(spark, source, work)
    for name in parts[half:]:
        os.link(os.path.join(staged, name), os.path.join(source, name))
    typed = streams.stream_line_ingest(spark, source, work)
    assert rows_of(typed) == rows_of(feed.parse_report_lines(lines))
    assert typed.count() == typed.select("line_id").distinct().count()


def test_text_feed_files_stream_into_the_typed_table(spark, scratch):
    from epitally.sources import scan_lines
    from epitally.streaming import ingest_line_stream, text_feed_stream
    from tests.fixtures import FEED_TEXT

    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    # Made-up delivery files: one with CRLF line ends and a bad line, one empty.
    files = {
        "a.csv": FEED_TEXT,
        "b.csv": FEED_TEXT.replace("\n", "\r\n") + "2020-02-01,Alpha,x,1\r\n\r\n",
        "c.csv": "",
    }
    work = os.path.join(scratch, "work")
    for i, (name, text) in enumerate(files.items()):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
        if i == 0:
            ingest_line_stream(
                text_feed_stream(spark, folder), f"{work}/typed", f"{work}/q", f"{work}/ckpt"
            ).awaitTermination()
    ingest_line_stream(
        text_feed_stream(spark, folder), f"{work}/typed", f"{work}/q", f"{work}/ckpt"
    ).awaitTermination()
    lines = scan_lines(spark, folder)
    cols = ["file_name", "line_no", "date", "location", "new_cases", "new_deaths"]
    typed = spark.read.parquet(f"{work}/typed").select(*cols)
    assert rows_of(typed) == rows_of(feed.parse_report_lines(lines).select(*cols))
    bad = spark.read.parquet(f"{work}/q").select("file_name", "line_no", "value")
    assert rows_of(bad) == rows_of(quarantined_report_lines(lines).select("file_name", "line_no", "value"))
