"""Ranges compared with each other, daily summaries and misspelled names, against
plain versions. All requests and names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from epitally.operators import range_request_check
from epitally.operators.shared_ranges import overlapping_requests
from epitally.operators.spelling import similar_names
from epitally.plans.reports import misspelled_locations, missing_population
from epitally.sinks.summaries import add_to_summaries, distinct_locations, stored_summaries
from epitally.sources import daily_reports, populations
from tests.helpers import rows_of


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_all_names_within_two_edits_are_found(spark):
    rnd = random.Random(8)
    words = {"", "a", "ab", "é𝔘", "North Ayland", "A" * 90}
    while len(words) < 150:
        word = list(rnd.choice(sorted(words)))
        for _ in range(rnd.randrange(1, 4)):
            at = rnd.randrange(len(word) + 1)
            word[at : at + rnd.randrange(2)] = rnd.choice(["", "a", "b", "é", "𝔘"])
        words.add("".join(word))
    names, registry = sorted(words)[::2], sorted(words)[1::3] + ["ab"]
    left = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "location string, total_cases long")
    right = spark.createDataFrame([(n,) for n in dict.fromkeys(registry)], "registry_location string")
    expected = {(a, b, _edits(a, b)) for a in names for b in registry if 1 <= _edits(a, b) <= 2}
    found = similar_names(left, right).select("location", "registry_location", "distance").collect()
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_misspelled_locations_keep_totals_and_populations(spark, small_tables):
    daily, regs = daily_reports(spark, small_tables), populations(spark, small_tables)
    totals = {r.location: r.total_cases for r in missing_population(daily, regs).collect()}
    last = regs.where("population is not null").orderBy("line_no").collect()
    known = {r.location: r.population for r in last}
    expected = [(a, b, _edits(a, b), t, p) for a, t in totals.items() for b, p in known.items() if 1 <= _edits(a, b) <= 2]
    assert rows_of(misspelled_locations(daily, regs)) == sorted(expected, key=repr)


def test_overlaps_and_containers_equal_all_pairs(spark):
    rnd = random.Random(6)
    day, requests = dt.date(2020, 1, 1), []
    for i in range(160):
        first = rnd.randrange(30)
        bounds = [str(day + dt.timedelta(n)) for n in (first, first + rnd.choice([1, 2, 9, 25]))]
        requests.append((i, *bounds, rnd.choice(["cases", "cases", "deaths"])))
    requests += [requests[3], (500, "2020-01-02", "9999-12-31", "cases"), (501, "2020-01-02", "2020-01-02", "cases")]
    df = spark.createDataFrame(requests, "request_id long, start_text string, end_text string, measure string")
    accepted = {r[0]: r for r in requests if r[0] != 501}
    expected = []
    for i, a, b, m in accepted.values():
        others = [r for r in accepted.values() if r[0] != i and r[3] == m and r[1] <= b and r[2] >= a]
        sizes = [(dt.date.fromisoformat(r[2]) - dt.date.fromisoformat(r[1]), r[0]) for r in others if r[1] <= a and r[2] >= b]
        expected.append((i, len(others), min(sizes)[1] if sizes else None))
    assert rows_of(overlapping_requests(range_request_check(df))) == sorted(expected, key=repr)
    assert overlapping_requests(range_request_check(df.where("false"))).count() == 0


def test_summaries_answer_ranges_closely_and_read_only_new_reports(spark, scratch):
    rnd = random.Random(4)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(rnd.choice([0, 1, 3, 4, 9, 40])), f"Place {rnd.randrange(3000)}") for _ in range(9000)]
    rows += [(None, "x"), (dt.date(2020, 1, 1), None)]
    reports = spark.createDataFrame(rows, "date date, location string")
    path = f"{scratch}/summaries"
    add_to_summaries(spark, path, reports.where("date < '2020-01-05' or date is null"))
    untouched = spark.read.parquet(path).where("date = '2020-01-01'").select(F.input_file_name()).first()[0]
    for _ in range(2):
        add_to_summaries(spark, path, reports.where("date > '2020-01-03'"))
    assert spark.read.parquet(path).where("date = '2020-01-01'").select(F.input_file_name()).first()[0] == untouched
    assert stored_summaries(spark, path).count() == 6

    days = [dt.date(2019, 12, 20) + dt.timedelta(n) for n in range(0, 60, 3)]
    ranges = [(a, b) for a in days for b in days if a < b]
    df = spark.createDataFrame(ranges, "start_date date, end_date date")
    for r in distinct_locations(stored_summaries(spark, path), df).collect():
        exact = len({p for d, p in rows if d and p and r.start_date <= d <= r.end_date})
        assert abs(r.distinct_locations - exact) <= max(1, 0.05 * exact)
