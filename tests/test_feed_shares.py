"""Shares of feed files in the totals: corrected, withdrawn and unchanged files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epitally.__main__ import main
from epitally.plans import jobs, shares
from tests.fixtures import FEED_TEXT
from tests.helpers import rows_of


def _deliver(folder: str, name: str, text: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write(text)


def _same_as_job(spark, feed, store, scratch, run):
    """Totals from the stored shares equal a job that reads the whole feed."""
    published = shares.publish_totals(spark, store, os.path.join(scratch, f"published{run}"))
    assert rows_of(published) == rows_of(jobs.cases_job(spark, feed, os.path.join(scratch, f"job{run}")))


def test_only_changed_files_are_read_again(spark, scratch):
    feed, store = os.path.join(scratch, "feed"), os.path.join(scratch, "store")
    os.makedirs(feed)
    # Made-up deliveries; the names hold characters that paths write in another way.
    _deliver(feed, "a.csv", FEED_TEXT)
    _deliver(feed, "b [1] %20.csv", "2020-02-01,Alpha,5,0\n2020-02-01,Beta,6,0\nno date,Beta,7,0\n")
    _deliver(feed, "c.csv", "2020-02-01,Gone,1,0\n")
    assert shares.refresh_shares(spark, feed, store) == 0
    _same_as_job(spark, feed, store, scratch, 0)
    assert [tuple(r) for r in shares.current_quarantine(spark, store).select("line_no", "value").collect()] == [
        (3, "no date,Beta,7,0")
    ]

    # Nothing changed: no new version.
    assert shares.refresh_shares(spark, feed, store) == 0

    # One file is corrected and loses a location, one is withdrawn, one is new.
    _deliver(feed, "b [1] %20.csv", "2020-02-01,Alpha,50,0\n")
    os.remove(os.path.join(feed, "c.csv"))
    _deliver(feed, "d.csv", "2020-02-02,New,2,0\n2020-02-02,New,2,0\n")
    assert shares.refresh_shares(spark, feed, store) == 1
    read = spark.read.parquet(f"{store}/shares").where("version = 1")
    assert rows_of(read.select("location", "total_cases", "lines")) == [("Alpha", 50, 1), ("New", 4, 2)]
    _same_as_job(spark, feed, store, scratch, 1)
    assert shares.current_quarantine(spark, store).count() == 0

    # Withdrawing alone reads nothing.
    os.remove(os.path.join(feed, "d.csv"))
    assert shares.refresh_shares(spark, feed, store) == 2
    assert spark.read.parquet(f"{store}/shares").where("version = 2").count() == 0
    _same_as_job(spark, feed, store, scratch, 2)


def test_an_interrupted_run_changes_nothing(spark, scratch, monkeypatch):
    feed, store = os.path.join(scratch, "feed"), os.path.join(scratch, "store")
    os.makedirs(feed)
    _deliver(feed, "a.csv", "2020-02-01,Alpha,5,0\n")
    shares.refresh_shares(spark, feed, store)
    before = rows_of(shares.current_shares(spark, store))
    _deliver(feed, "a.csv", "2020-02-01,Alpha,500,0\n")
    with monkeypatch.context() as broken:
        broken.setattr(shares, "commit_version", lambda *_: 1 / 0)
        try:
            shares.refresh_shares(spark, feed, store)
        except ZeroDivisionError:
            pass
    assert rows_of(shares.current_shares(spark, store)) == before
    assert shares.refresh_shares(spark, feed, store) == 1
    assert [r.total_cases for r in shares.current_shares(spark, store).collect()] == [500]


def test_line_tables_and_an_empty_one(spark, scratch):
    lines = spark.createDataFrame(
        [(1, "a", 1, "2020-02-01,Alpha,5,0"), (2, "b", 1, "2020-02-01,Alpha,6,0")],
        "line_id long, file_name string, line_no long, value string",
    )
    empty, path = os.path.join(scratch, "none.parquet"), os.path.join(scratch, "lines.parquet")
    lines.limit(0).write.parquet(empty)
    shares.refresh_shares(spark, empty, os.path.join(scratch, "none"))
    assert shares.current_shares(spark, os.path.join(scratch, "none")).count() == 0

    store = os.path.join(scratch, "store")
    lines.write.parquet(path)
    shares.refresh_shares(spark, path, store)
    changed = F.when(F.col("file_name") == "b", "2020-02-01,Beta,7,0").otherwise(F.col("value"))
    lines.withColumn("value", changed).write.mode("overwrite").parquet(path)
    assert shares.refresh_shares(spark, path, store) == 1
    assert rows_of(shares.current_shares(spark, store)) == [("a", "Alpha", 5, 1), ("b", "Beta", 7, 1)]
    assert spark.read.parquet(f"{store}/shares").where("version = 1").count() == 1


def test_command_reads_changed_files_and_publishes(spark, scratch):
    feed, store, output = (os.path.join(scratch, name) for name in ("feed", "store", "output"))
    os.makedirs(feed)
    _deliver(feed, "a.csv", "2020-02-01,Alpha,5,0\n")
    assert main(["refresh-cases", feed, store, output]) == 0
    _deliver(feed, "b.csv", "2020-02-01,Alpha,6,0\n")
    assert main(["refresh-cases", feed, store, output]) == 0
    assert [r.value for r in spark.read.text(output).collect()] == ["Alpha\t11"]
