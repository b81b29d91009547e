"""Column rules: field splitting, lenient dates, strict counts, rates, names."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from epitally.functions import (
    canonical_text,
    field,
    field_count,
    lenient_date,
    parse_lenient_date,
    per_million,
    signed_ratio,
    split_fields,
    strict_count,
)

DATE_CASES = [
    ("2020-02-01", dt.date(2020, 2, 1)),
    ("2020-2-1", dt.date(2020, 2, 1)),
    ("2020-02-30", dt.date(2020, 3, 1)),
    ("2020-13-01", dt.date(2021, 1, 1)),
    ("2020-00-10", dt.date(2019, 12, 10)),
    ("2020-01-00", dt.date(2019, 12, 31)),
    ("2020-01-10 00:00", dt.date(2020, 1, 10)),
    ("2020-01-10T05", dt.date(2020, 1, 10)),
    ("2020-1-7x", dt.date(2020, 1, 7)),
    ("2020/01/05", None),
    ("Jan 5 2020", None),
    ("", None),
    (" 2020-01-05", None),
    ("not-a-date", None),
    ("0-01-01", None),
    ("2020-01-0000000001", dt.date(2020, 1, 1)),
    ("2020-0000000000002-01", dt.date(2020, 2, 1)),
    ("2020-01-99999999999999999999", None),
    ("2020-400-01", dt.date(2053, 4, 1)),
    (None, None),
]


def test_lenient_date_column_and_scalar_agree(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATE_CASES], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", lenient_date("t").alias("d")).collect()}
    for text, expected in DATE_CASES:
        assert got[text] == expected, text
        assert parse_lenient_date(text) == expected, text


COUNT_CASES = [
    ("5", 5), ("+5", 5), ("-5", -5), ("0005", 5), ("-0", 0),
    ("2147483647", 2147483647), ("-2147483648", -2147483648),
    ("2147483648", None), ("-2147483649", None), ("99999999999999999999", None),
    ("00000000000000000000012", 12),
    (" 12", None), ("12 ", None), ("5.0", None), ("x", None), ("", None), ("+", None),
    ("1e3", None), (None, None), ("12\r", None),
]


def test_strict_count_32_bit(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNT_CASES], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", strict_count("t").alias("v")).collect()}
    for text, expected in COUNT_CASES:
        assert got[text] == expected, repr(text)


def test_strict_count_64_bit_accepts_large_values(spark):
    df = spark.createDataFrame([("2147483648",), ("9223372036854775807",), ("9223372036854775808",)], "t string")
    got = [r[0] for r in df.select(strict_count("t", bits=64)).collect()]
    assert got == [2147483648, 9223372036854775807, None]


def test_fields_drop_trailing_empty_fields(spark):
    rows = [("a,b,,",), ("",), (",,,",), ("a,,b",), ("x,y,z,w,5,extra,more",)]
    df = spark.createDataFrame(rows, "v string")
    arr = split_fields("v", 5)
    out = df.select(
        "v", field_count("v", 5).alias("n"), field(arr, 1).alias("f1"), field(arr, 4).alias("f4")
    ).collect()
    got = {r["v"]: (r["n"], r["f1"], r["f4"]) for r in out}
    assert got["a,b,,"] == (2, "b", None)
    assert got[""][0] == 0
    assert got[",,,"][0] == 0
    assert got["a,,b"] == (3, "", None)
    assert got["x,y,z,w,5,extra,more"] == (6, "y", "5")


def test_rates_divide_first_and_handle_zero(spark):
    df = spark.createDataFrame(
        [(1468, 43851043), (7, 809), (5, 0), (-5, 0), (0, 0), (None, 10)], "t long, p long"
    )
    got = [r[0] for r in df.select(per_million("t", "p")).collect()]
    assert got[0] == 33.4769688374345
    assert got[1] == 8652.65760197775
    assert got[2] == math.inf and got[3] == -math.inf and math.isnan(got[4])
    assert got[5] is None
    ratio = [r[0] for r in df.select(signed_ratio("t", "p")).collect()]
    assert ratio[1] == 7 / 809


# Exact rates worked out from published counts and back-solved populations:
# every value differs in its last digits if the rate multiplies first.
EXACT_RATES = [
    ("Algeria", 1468, 43851043, 33.4769688374345),
    ("Australia", 5956, 25499881, 233.56971744299514),
    ("Austria", 12640, 9006400, 1403.4464380884706),
    ("South Sudan", 1, 11193729, 0.08933573432052892),
    ("Vatican", 7, 809, 8652.65760197775),
]


@pytest.mark.parametrize("name,cases,population,rate", EXACT_RATES)
def test_exact_rates(spark, name, cases, population, rate):
    df = spark.createDataFrame([(cases, population)], "t long, p long")
    assert df.select(per_million("t", "p")).first()[0] == rate


def test_canonical_names():
    # NFD "e" plus combining acute accent, made up for the test.
    assert canonical_text("Cote d’Ivé ") == "cote d’ivé"
    assert canonical_text("  WORLD\t") == "world"
    assert canonical_text(None) is None


def test_reference_sql_date_rule_agrees(duck):
    from epitally.plans.feed import _lenient_date_sql

    for text, expected in DATE_CASES:
        got = duck.execute(f"SELECT {_lenient_date_sql('t')} FROM (SELECT ? AS t)", [text]).fetchall()
        assert got[0][0] == expected, text


def test_reference_sql_count_rule_agrees(duck):
    from epitally.plans.feed import _strict_count_sql

    for text, expected in COUNT_CASES:
        got = duck.execute(f"SELECT {_strict_count_sql('t')} FROM (SELECT CAST(? AS VARCHAR) AS t)", [text]).fetchall()
        assert got[0][0] == expected, repr(text)
