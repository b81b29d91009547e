"""The batch jobs on raw text files: headers, quarantine, sorted single-file
output, overwrite and exact line numbers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from epitally.operators import RangeRejected
from epitally.plans import jobs
from epitally.sources import scan_lines
from tests.fixtures import FEED_TEXT, POPULATION_TEXT, Q1, Q2_RANGE_A, Q4_RANGE_A
from tests.helpers import as_dict


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _output_lines(folder: str) -> list[str]:
    files = [f for f in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1, files
    with open(files[0], encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_cases_job_reads_folder_and_writes_one_sorted_file(spark, scratch):
    feed = _write(scratch, "in/feed/day1/cases.csv", FEED_TEXT)
    out = os.path.join(scratch, "out")
    got = as_dict(jobs.cases_job(spark, os.path.dirname(os.path.dirname(feed)), out), "location", "total_cases")
    assert got == Q1
    lines = _output_lines(out)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert "World\t4294967294" in lines
    assert "Beta d'Or (North)\t7" in lines


def test_cases_job_without_world(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    got = as_dict(
        jobs.cases_job(spark, feed, os.path.join(scratch, "out"), include_world=False),
        "location",
        "total_cases",
    )
    assert got == {k: v for k, v in Q1.items() if k.lower() != "world"}


def test_range_jobs(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    deaths = jobs.deaths_job(spark, feed, "2020-01-01", "2020-03-31", os.path.join(scratch, "d"))
    assert as_dict(deaths, "location", "total_deaths") == Q2_RANGE_A
    cases = jobs.cases_range_job(spark, feed, "2020-01-01", "2020-03-31", os.path.join(scratch, "c"))
    assert as_dict(cases, "location", "total_cases") == Q4_RANGE_A


def test_rejected_range_leaves_output_untouched(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    out = _write(scratch, "out/keep.txt", "kept")
    with pytest.raises(RangeRejected):
        jobs.deaths_job(spark, feed, "2020-03-01", "2020-03-01", os.path.dirname(out))
    assert os.path.exists(out)


def test_rates_job_with_population_file(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    pops = _write(scratch, "pop/populations.csv", POPULATION_TEXT)
    got = as_dict(jobs.rates_job(spark, feed, pops, os.path.join(scratch, "out")), "location", "cases_per_million")
    assert got == {"Alpha": 152000.0, "Beta d'Or (North)": 8652.65760197775, "Nil": "NaN", "Zeta": float("inf")}
    assert "Zeta\tInfinity" in _output_lines(os.path.join(scratch, "out"))


def test_breaking_lines_are_quarantined_with_position(spark, scratch):
    # Made-up bad lines: a bad date, a non-integer count and a blank line.
    text = FEED_TEXT + "not-a-date,Alpha,1,1\n2020-02-01,Alpha,x,1\n\n2020-02-01,Alpha,1\n"
    feed = _write(scratch, "in/cases.csv", text)
    out = os.path.join(scratch, "out")
    got = as_dict(jobs.cases_job(spark, feed, out), "location", "total_cases")
    assert got["Alpha"] == Q1["Alpha"] + 1  # the three-field line counts for cases
    quarantine = spark.read.parquet(out + ".quarantine").collect()
    assert sorted((r["line_no"], r["value"]) for r in quarantine) == [
        (19, "not-a-date,Alpha,1,1"),
        (20, "2020-02-01,Alpha,x,1"),
        (21, ""),
    ]


def test_rerun_replaces_output(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    out = os.path.join(scratch, "out")
    _write(scratch, "out/part-stale.txt", "Stale\t1\n")
    jobs.cases_job(spark, feed, out)
    jobs.cases_job(spark, feed, out)
    assert not any("Stale" in line for line in _output_lines(out))


def test_output_may_not_contain_input(spark, scratch):
    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    with pytest.raises(ValueError):
        jobs.cases_job(spark, feed, os.path.join(scratch, "in"))


def test_line_numbers_are_exact_across_splits(spark, scratch):
    body = "".join(f"2020-01-{1 + i % 28:02d},Loc{i % 7},{i},0\n" for i in range(5000))
    _write(scratch, "in/a.csv", body)
    _write(scratch, "in/b.csv", body[:1000])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = scan_lines(spark, os.path.join(scratch, "in"))
        got = {(os.path.basename(r["file_name"]), r["line_no"]): r["value"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {}
    for name, text in (("a.csv", body), ("b.csv", body[:1000])):
        for n, line in enumerate(text.splitlines(), start=1):
            expected[(name, n)] = line
    assert got == expected
    assert lines.select(F.countDistinct("line_id")).first()[0] == len(expected)


def test_command_line_runs_a_job_and_rejects_bad_ranges(spark, scratch):
    from epitally.__main__ import main

    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    out = os.path.join(scratch, "cli-out")
    assert main(["cases-job", feed, out, "--no-world"]) == 0
    assert "World\t4294967294" not in _output_lines(out)
    assert main(["deaths-job", feed, "2020-03-02", "2020-03-01", os.path.join(scratch, "x")]) == 2
    assert not os.path.exists(os.path.join(scratch, "x"))


def test_request_totals_write_one_sorted_file_per_request(spark, small_tables, scratch):
    from epitally.operators import range_request_check, request_totals
    from epitally.plans.feed import read_request_totals, write_request_totals
    from epitally.sources import daily_reports, range_requests

    checked = range_request_check(range_requests(spark, small_tables))
    totals = request_totals(checked, daily_reports(spark, small_tables))
    out = os.path.join(scratch, "requests")
    write_request_totals(checked, totals, out)
    folders = glob.glob(os.path.join(out, "totals", "request_id=*"))
    assert len(folders) == checked.filter("accepted").join(totals.select("request_id").distinct(), "request_id").count()
    for folder in folders:
        lines = _output_lines(folder)
        keys = [line.split("\t")[0] for line in lines]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    back = read_request_totals(spark, out)
    assert sorted(back.collect()) == sorted(totals.select("request_id", "location", "total").collect())
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    assert rejected.count() == checked.filter(~checked.accepted).count()


@pytest.mark.parametrize("remote", [False, True])
def test_requests_for_one_range_share_its_answer(spark, scratch, remote):
    from epitally.operators import first_requests, range_request_check, request_totals
    from epitally.plans.feed import read_request_totals, write_request_totals

    # Made-up reports and requests; many locations, so that one answer fills several batches.
    daily = spark.range(2500).selectExpr(
        "date'2020-02-01' as date", "concat('é', id) as location", "if(id = 7, null, id) as new_cases", "0L as new_deaths"
    )
    asked = [(5, "2020-02-01", "2020-02-03", "cases"), (3, "2020-02-01", "2020-2-3", "cases"), (9, "2020-02-01", "2020-02-03", "deaths"),
             (4, "2020-03-01", "2020-03-02", "cases"), (2, "2020-03-01", "2020-03-02", "cases"), (1, "2020-02-03", "2020-02-01", "cases")]
    checked = range_request_check(spark.createDataFrame(asked, "request_id long, start_text string, end_text string, measure string"))
    firsts = first_requests(checked)
    assert sorted(r.request_id for r in firsts.collect()) == [2, 3, 9]
    out = f"{scratch}/out"
    if remote:
        # A path that only Hadoop's file systems can open.
        spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.epitally-test.link./to", f"file://{scratch}")
        out = "viewfs://epitally-test/to/out"
    _write(scratch, "out/totals/request_id=77/part-00000.txt", "Old\t1\n")
    write_request_totals(checked, request_totals(firsts, daily), out)
    folders = {os.path.basename(f): _output_lines(f) for f in glob.glob(f"{scratch}/out/totals/request_id=*")}
    assert sorted(folders) == ["request_id=3", "request_id=5", "request_id=9"]
    assert folders["request_id=3"] == folders["request_id=5"] == sorted(f"é{i}\t{'' if i == 7 else i}" for i in range(2500))
    assert os.path.exists(f"{scratch}/out/totals/_SUCCESS")
    assert sorted(r.request_id for r in spark.read.parquet(f"{out}/without_reports").collect()) == [2, 4]
    every = request_totals(checked, daily).select("request_id", "location", "total")
    assert sorted(read_request_totals(spark, out).collect(), key=str) == sorted(every.collect(), key=str)


def test_job_output_sorted_on_a_real_feed(spark, small_tables, scratch):
    out = os.path.join(scratch, "cases")
    got = jobs.cases_job(spark, os.path.join(small_tables, "report_lines.parquet"), out)
    keys = [line.split("\t")[0] for line in _output_lines(out)]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert len(keys) == got.count()


def test_cases_job_reads_a_glob(spark, scratch):
    half = FEED_TEXT.splitlines(keepends=True)
    _write(scratch, "in/a.csv", "".join(half[:8]))
    _write(scratch, "in/b.csv", "".join(half[8:]))
    _write(scratch, "in/skip.txt", "2020-02-01,Skipped,5,0\n")
    got = as_dict(
        jobs.cases_job(spark, os.path.join(scratch, "in", "*.csv"), os.path.join(scratch, "out")),
        "location",
        "total_cases",
    )
    assert got == Q1


def test_crlf_feed_lines(spark, scratch):
    path = os.path.join(scratch, "in", "crlf.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "wb") as fh:
        fh.write(FEED_TEXT.replace("\n", "\r\n").encode("utf-8"))
    got = as_dict(jobs.cases_job(spark, path, os.path.join(scratch, "out")), "location", "total_cases")
    assert got == Q1
    numbered = scan_lines(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in numbered] == list(range(1, 19))
    assert numbered[1]["value"] == "2019-12-31,Alpha,27,1"


def test_quarantine_numbers_are_exact_across_splits(spark, scratch):
    lines = ["date,location,new_cases,new_deaths"]
    bad = {}
    for i in range(2, 6001):
        if i % 997 == 0:
            # A made-up unreadable count.
            lines.append(f"2020-02-01,Loc{i % 5},x,0")
            bad[i] = lines[-1]
        else:
            lines.append(f"2020-02-{1 + i % 28:02d},Loc{i % 5},1,0")
    feed = _write(scratch, "in/big.csv", "\n".join(lines) + "\n")
    _write(scratch, "in/small.csv", "date,location,new_cases,new_deaths\n2020-02-01,Loc9,x,0\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        out = os.path.join(scratch, "out")
        got = as_dict(jobs.cases_job(spark, os.path.dirname(feed), out), "location", "total_cases")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sum(got.values()) == 5999 - len(bad)
    quarantine = spark.read.parquet(out + ".quarantine").collect()
    found = {(os.path.basename(r["file_name"]), r["line_no"]): r["value"] for r in quarantine}
    expected = {("big.csv", n): v for n, v in bad.items()}
    expected[("small.csv", 2)] = "2020-02-01,Loc9,x,0"
    assert found == expected


def test_quarantine_equals_flagged_lines(spark, small_tables, scratch):
    from epitally.operators import report_line_check
    from epitally.sources import report_lines

    out = os.path.join(scratch, "cases")
    jobs.cases_job(spark, os.path.join(small_tables, "report_lines.parquet"), out)
    quarantine = spark.read.parquet(out + ".quarantine")
    flagged = report_line_check(report_lines(spark, small_tables)).filter("breaks_cases")
    assert sorted(quarantine.collect()) == sorted(
        flagged.select("line_id", "file_name", "line_no", "value").collect()
    )


def test_command_line_rates_job(spark, scratch):
    from epitally.__main__ import main

    feed = _write(scratch, "in/cases.csv", FEED_TEXT)
    pops = _write(scratch, "pop/populations.csv", POPULATION_TEXT)
    out = os.path.join(scratch, "rates")
    assert main(["rates-job", feed, pops, out, "--quarantine", os.path.join(scratch, "bad")]) == 0
    assert "Vatican" not in "".join(_output_lines(out))
    assert "Beta d'Or (North)\t8652.65760197775" in _output_lines(out)
    assert os.path.isdir(os.path.join(scratch, "bad"))


def test_several_population_files_are_refused(spark, scratch):
    for name in ("a", "b"):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write("head\nx,Alpha,x,x,5\n")
    assert jobs.read_population_file(spark, f"{scratch}/a.csv").count() == 2
    with pytest.raises(ValueError, match="2 population files"):
        jobs.read_population_file(spark, scratch)
