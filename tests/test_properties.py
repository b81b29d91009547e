"""Generated inputs for the line rules, checked against independent
computations (one Spark job per generated batch)."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epitally.functions import lenient_date, parse_lenient_date, strict_count


def _calendar(y: int, m: int, d: int) -> dt.date | None:
    """Roll-over computed with numpy month and day arithmetic."""
    if y < 1:
        return None
    month = np.datetime64(f"{y:04d}-01", "M") + np.timedelta64(m - 1, "M")
    day = month.astype("datetime64[D]") + np.timedelta64(d - 1, "D")
    value = day.astype(dt.date)
    if not isinstance(value, dt.date) or not 1 <= value.year <= 9998:
        return None
    return value


parts = st.integers(min_value=0, max_value=400)
suffix = st.sampled_from(["", " 12:00", "T00:00:00", "x", ",rest"])
date_texts = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3000), parts, parts, suffix,
              st.integers(min_value=0, max_value=3)),
    min_size=20, max_size=60,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(date_texts)
def test_date_rule_matches_calendar_arithmetic(spark, samples):
    texts, expected = [], []
    for y, m, d, tail, pad in samples:
        text = f"{y:0{pad + 1}d}-{m}-{d:0{pad}d}{tail}" if pad else f"{y}-{m}-{d}{tail}"
        texts.append(text)
        expected.append(_calendar(y, m, d))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", lenient_date("t").alias("d")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected[i], text
        assert parse_lenient_date(text) == expected[i], text


counts = st.lists(
    st.one_of(
        st.integers(min_value=-(2**40), max_value=2**40).map(str),
        st.integers(min_value=0, max_value=999).map(lambda v: f"+{v}"),
        st.integers(min_value=0, max_value=999).map(lambda v: f"{v:05d}"),
        st.text(alphabet="0123456789 .+-xe", max_size=6),
    ),
    min_size=20, max_size=60,
)


def _count(text: str):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts)
def test_count_rule_matches_python(spark, samples):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(samples)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_count("t").alias("v")).collect()}
    for i, text in enumerate(samples):
        assert got[i] == _count(text), repr(text)
