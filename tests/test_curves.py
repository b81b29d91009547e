"""Case curves against plain versions of their rules. All curves are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from epitally.operators.curves import (
    growth_phases,
    leading_locations,
    net_daily_series,
    outbreak_waves,
    reproduction_number,
    steady_phases,
)
from tests.helpers import rows_of

START = dt.date(2020, 1, 1)


def _day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def _series(spark, curves):
    """Series rows from {location: {day: cases}}."""
    rows = [(place, _day(n), c) for place, curve in curves.items() for n, c in curve.items()]
    return spark.createDataFrame(rows, "location string, date date, net_cases long")


def _random_curves(seed, places, days=99):
    rnd = random.Random(seed)
    return {
        f"P{p}": {n: max(0, int(rnd.gauss(50, 40))) for n in range(days) if rnd.random() < 0.8} for p in range(places)
    }


def test_corrections_come_off_the_days_before(spark):
    rnd = random.Random(9)
    curves = {p: [(n, rnd.choice([5, 9, 0, -3, -12, None])) for n in range(40)] for p in "ABCDEF"}
    curves["Z"] = [(0, -4), (2, 3), (5, -20), (6, 7)]
    reports = spark.createDataFrame(
        [(p, _day(n), c) for p, curve in curves.items() for n, c in curve], "location string, date date, new_cases long"
    )
    expected = []
    for place, curve in curves.items():
        net = [c or 0 for _, c in curve]
        for i in range(1, len(net)):
            missing, net[i] = max(0, -net[i]), max(0, net[i])
            for j in range(i - 1, -1, -1):
                taken = missing if j == 0 else min(missing, max(net[j], 0))
                net[j] -= taken
                missing -= taken
        expected += [(place, _day(n), c or 0, v) for (n, c), v in zip(curve, net, strict=True)]
    assert rows_of(net_daily_series(reports)) == sorted(expected, key=repr)


def test_reproduction_compares_weeks_four_days_apart(spark):
    curves = _random_curves(1, 4) | {"Gap": {0: 7, 30: 5, 33: -9, 34: 1}}
    expected = []
    for place, curve in curves.items():
        for d in range(max(curve) + 1):
            recent, earlier = (sum(curve.get(d - back - n, 0) for n in range(7)) for back in (0, 4))
            if earlier > 0:
                expected.append((place, _day(d), recent, earlier, recent / earlier))
    assert rows_of(reproduction_number(_series(spark, curves))) == sorted(expected, key=repr)


def test_waves_end_after_a_week_without_active_days(spark):
    curves = {"A": {0: 100, 3: 9, 7: 10, 15: 60, 16: 60, 20: 3, 23: 30, 40: 9}, "None": {0: 0, 1: -5}}
    found = outbreak_waves(_series(spark, curves))
    assert rows_of(found) == [
        ("A", _day(0), _day(7), 2, 119, _day(0), 100),
        ("A", _day(15), _day(23), 3, 153, _day(15), 60),
    ]


def _line_cost(y):
    x = np.arange(len(y))
    return float(np.sum((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2))


def _splits(n, shortest):
    yield [n]
    for first in range(shortest, n - shortest + 1):
        for rest in _splits(n - first, shortest):
            yield [first, *rest]


@pytest.mark.parametrize("seed", range(6))
def test_phases_have_the_least_cost_of_all_splits(seed):
    rnd = np.random.default_rng(seed)
    y = np.concatenate([np.linspace(0, rnd.uniform(-6, 6), 12), np.linspace(3, rnd.uniform(-6, 6), 12)]) + rnd.normal(0, 0.2, 24)
    penalty = 3 * math.log(24) * np.mean(np.diff(y, 2) ** 2) / 6
    costs = {}
    for split in _splits(24, 4):
        ends = np.cumsum(split)
        costs[tuple(ends)] = sum(_line_cost(y[e - s : e]) + penalty for s, e in zip(split, ends, strict=True))
    found = steady_phases(y, shortest=4)
    assert tuple(last + 1 for _, last, _ in found) == min(costs, key=costs.get)
    for first, last, slope in found:
        assert slope == pytest.approx(np.polyfit(np.arange(last - first + 1), y[first : last + 1], 1)[0])


def test_steady_curve_is_one_phase(spark):
    curves = {"Flat": {n: 7 for n in range(99)}, "None": {3: 0, 4: -2}, "Once": {50: 3}}
    found = {r.location: r for r in growth_phases(_series(spark, curves)).where("location = 'Flat'").collect()}
    assert (found["Flat"].start_date, found["Flat"].end_date, found["Flat"].growth_rate) == (_day(0), _day(98), 0.0)
    assert "None" not in {r.location for r in growth_phases(_series(spark, curves)).collect()}


def test_leaders_equal_a_plain_version(spark, monkeypatch):
    from epitally.operators import curves as module

    monkeypatch.setattr(module, "BLOCK_LOCATIONS", 4)
    curves = _random_curves(2, 9)
    curves["Late"] = {n + 5: c for n, c in curves["P0"].items() if n + 5 < 99}
    curves |= {"Twin": dict(curves["P0"]), "Flat": {n: 3 for n in range(99)}, "WORLD": curves["P0"]}
    dense = {p: np.array([c.get(n, 0) for n in range(99)], dtype=float) for p, c in curves.items() if p != "WORLD"}
    expected = []
    for name, own in dense.items():
        best = []
        for other, lead in dense.items():
            pairs = [(own[lag:], lead[: 99 - lag], lag) for lag in range(1, 15)]
            found = [(-round(np.corrcoef(a, b)[0, 1], 6), lag) for a, b, lag in pairs if a.std() and b.std()]
            if other != name and found and min(found)[0] < 0:
                best.append((min(found)[0], other, min(found)[1]))
        expected += [(name, n + 1, other, lag, -c) for n, (c, other, lag) in enumerate(sorted(best)[:3])]
    assert rows_of(leading_locations(_series(spark, curves))) == sorted(expected, key=repr)
    assert leading_locations(_series(spark, curves).where("false")).count() == 0
