"""Case curves of locations: corrected series, waves, phases, reproduction and leaders.

All start from ``net_daily_series``, which has one row per location and
reported day. What one location adds to a task is bounded by the calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.constants import WINDOW_END, WINDOW_START, as_date
from epitally.operators.filters import date_between, is_world
from epitally.workspace import materialize


def net_daily_series(reports: DataFrame) -> DataFrame:
    """Daily cases per location in which corrections are taken out of the days before them.

    ``reports`` are clean reports. A negative day becomes 0, and its amount
    comes off the latest earlier days that have cases. Only a location's first
    day can stay negative, with what the others could not cover. So the net
    cases up to a day are the lowest total that the reports show from then on.
    """
    by_day = reports.groupBy("location", "date").agg(F.coalesce(F.sum("new_cases"), F.lit(0)).alias("reported_cases"))
    days = Window.partitionBy("location").orderBy("date")
    so_far = by_day.withColumn("total", F.sum("reported_cases").over(days))
    later = days.rowsBetween(0, Window.unboundedFollowing)
    kept = so_far.withColumn("kept", F.min("total").over(later))
    before = F.coalesce(F.lag("kept").over(days), F.lit(0))
    return kept.select("location", "date", "reported_cases", (F.col("kept") - before).alias("net_cases"))


def reproduction_number(series: DataFrame, spacing: int = 4) -> DataFrame:
    """Cases of seven days over those of the seven days that end ``spacing`` days earlier.

    One row per location and calendar day with earlier cases, up to its last
    day in ``series``. Each day's cases are added to the sums that they belong
    to, so days without reports need no rows.
    """
    days = Window.partitionBy("location")
    spread = series.select(
        "location",
        F.max("date").over(days).alias("last_date"),
        "net_cases",
        "date",
        F.explode(F.sequence(F.lit(0), F.lit(6 + spacing))).alias("after"),
    ).withColumn("date", F.date_add("date", F.col("after")))
    sums = (
        spread.where("date <= last_date")
        .groupBy("location", "date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("after") < 7, F.col("net_cases"))), F.lit(0)).alias("recent_cases"),
            F.sum(F.when(F.col("after") >= spacing, F.col("net_cases"))).alias("earlier_cases"),
        )
        .where("earlier_cases > 0")
    )
    return sums.withColumn("reproduction_number", F.col("recent_cases").cast("double") / F.col("earlier_cases"))


def outbreak_waves(series: DataFrame, gap_days: int = 7, share: int = 10) -> DataFrame:
    """The waves of each location: active days at most ``gap_days`` apart, and all days between them.

    A day is active when it has at least one ``share``-th of the cases of the location's highest day.
    """
    location, days = Window.partitionBy("location"), Window.partitionBy("location").orderBy("date")
    peak = F.max("net_cases").over(location)
    active = (F.col("net_cases") > 0) & (F.col("net_cases") * share >= peak)
    marked = series.withColumn("active_date", F.when(active, F.col("date")))
    last_active = F.last("active_date", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("active_date").isNotNull() & (
        F.col("last_active").isNull() | (F.datediff("date", "last_active") > gap_days)
    )
    numbered = marked.withColumn("last_active", last_active).withColumn("wave", F.count_if(opens).over(days))
    end = F.max("active_date").over(Window.partitionBy("location", "wave"))
    best = F.max(F.struct("net_cases", F.negative(F.unix_date("date")).alias("day")))
    return (
        numbered.withColumn("end_date", end)
        .where((F.col("wave") > 0) & (F.col("date") <= F.col("end_date")))
        .groupBy("location", "wave")
        .agg(
            F.min("active_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count("active_date").alias("active_days"),
            F.sum("net_cases").alias("cases"),
            best.alias("best"),
        )
        .select(
            "location",
            "start_date",
            "end_date",
            "active_days",
            "cases",
            F.date_from_unix_date(F.negative("best.day").cast("int")).alias("peak_date"),
            F.col("best.net_cases").alias("peak_cases"),
        )
    )


def _curves(series: DataFrame, start: str, end: str) -> DataFrame:
    """One row per location: its days after ``start`` (from 0) and their ``cases``, as far as there are reports."""
    day = F.datediff("date", F.lit(as_date(start)))
    return (
        series.where(date_between("date", start, end))
        .groupBy("location")
        .agg(F.array_sort(F.collect_list(F.struct(day.alias("day"), F.col("net_cases").alias("cases")))).alias("curve"))
        .select("location", F.col("curve.day").alias("days"), F.col("curve.cases").alias("cases"))
    )


def _filled(days: np.ndarray, cases: np.ndarray, length: int) -> np.ndarray:
    curve = np.zeros(length, dtype=np.int64)
    curve[np.asarray(days, dtype=np.int64)] = cases
    return curve


#: Total costs that differ by no more than this are equal.
_EQUAL_COST = 1e-9


def steady_phases(y: np.ndarray, shortest: int = 7) -> list[tuple[int, int, float]]:
    """The split of ``y`` into straight lines of least cost: (first, last, slope) of each.

    A line costs its squared residuals and a penalty that grows with the
    curve's noise. ``rest[k][i]`` is the least cost of splitting what begins at
    ``i`` into k lines; the fewest lines, then the earliest ends, win ties.
    """
    n = len(y)
    noise = np.mean((y[:-2] - 2 * y[1:-1] + y[2:]) ** 2) / 6
    penalty = 3 * math.log(n) * noise
    cost, slope = np.full((n + 1, n + 1), np.inf), np.zeros((n + 1, n + 1))
    for i in range(n - shortest + 1):
        # All lines from i on, from running sums around the first value.
        x, v = np.arange(n - i, dtype=float), y[i:] - y[i]
        size = x + 1
        sx, sxx, sv, sxv, svv = (np.cumsum(s) for s in (x, x * x, v, x * v, v * v))
        spread = np.maximum(sxx - sx * sx / size, 1e-300)
        shared = sxv - sx * sv / size
        error = np.maximum(svv - sv * sv / size - shared * shared / spread, 0) + penalty
        cost[i, i + shortest :], slope[i, i + shortest :] = error[shortest - 1 :], (shared / spread)[shortest - 1 :]
    rest = [np.append(np.full(n, np.inf), 0.0)]
    for _ in range(n // shortest):
        rest.append(np.min(cost + rest[-1], axis=1))
    limit = min(r[0] for r in rest) + _EQUAL_COST
    lines = next(k for k, r in enumerate(rest) if r[0] <= limit)
    found, begin, spent = [], 0, 0.0
    for k in range(lines, 0, -1):
        end = int(np.flatnonzero(spent + cost[begin] + rest[k - 1] <= limit)[0])
        found.append((begin, end - 1, float(slope[begin, end])))
        spent, begin = spent + cost[begin, end], end
    return found


def growth_phases(series: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END) -> DataFrame:
    """Each location's curve from ``start`` to ``end`` as phases of steady growth or decline.

    ``growth_rate`` is the daily change of the logarithm of one more than the
    day's cases. Negative and missing days count as none; locations without a
    positive day are left out.
    """
    length = (as_date(end) - as_date(start)).days + 1

    @F.pandas_udf("array<struct<first:int,last:int,growth_rate:double>>")
    def phases(days: pd.Series, cases: pd.Series) -> pd.Series:
        curves = (np.log1p(np.maximum(_filled(d, c, length), 0)) for d, c in zip(days, cases, strict=True))
        return pd.Series(
            [[{"first": a, "last": b, "growth_rate": round(g, 9) + 0.0} for a, b, g in steady_phases(y)] for y in curves]
        )

    curves = _curves(series, start, end).where(F.array_max("cases") > 0)
    found = curves.select("location", F.inline(phases("days", "cases")))
    first_day = F.lit(as_date(start))
    return found.select(
        "location",
        F.date_add(first_day, F.col("first")).alias("start_date"),
        F.date_add(first_day, F.col("last")).alias("end_date"),
        "growth_rate",
    )


#: Locations that are compared with as many others at once.
BLOCK_LOCATIONS = 128


def _lagged_correlations(followers: np.ndarray, leaders: np.ndarray, lag: int) -> np.ndarray:
    """Correlation of every follower with every leader ``lag`` days before it; NaN where one is constant."""
    later, earlier = followers[:, lag:], leaders[:, : leaders.shape[1] - lag]
    n = later.shape[1]
    sum_l, sum_e = later.sum(axis=1), earlier.sum(axis=1)
    var_l = n * (later * later).sum(axis=1) - sum_l**2
    var_e = n * (earlier * earlier).sum(axis=1) - sum_e**2
    shared = n * (later @ earlier.T) - np.outer(sum_l, sum_e)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = shared / np.sqrt(np.outer(var_l, var_e))
    return np.where(np.outer(var_l > 0, var_e > 0), found, np.nan).astype(float).round(6)


def leading_locations(
    series: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END, longest_lag: int = 14, most: int = 3
) -> DataFrame:
    """Per location, the ``most`` others whose curves it follows most closely 1 to ``longest_lag`` days later.

    Locations are compared block by block, and each comparison hands on only
    its best leaders, so no task holds more than two blocks of curves and their
    correlations. World is left out, and days without a row have no cases.
    """
    length = (as_date(end) - as_date(start)).days + 1
    curves = materialize(_curves(series.where(~is_world("location")), start, end), "curves")
    blocks = -(-curves.count() // BLOCK_LOCATIONS) or 1
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    own = F.pmod(F.xxhash64("location"), F.lit(blocks)).cast("int")
    followers = curves.select("*", own.alias("a"), F.explode(numbers).alias("b"))
    # Columns of its own: the two sides come from one table, and Spark may
    # otherwise drop those of this side as unused.
    copied = [F.col(c).alias(c) for c in curves.columns]
    leaders = curves.select(*copied, F.explode(numbers).alias("a"), own.alias("b"))

    def compare(followers: pa.Table, leaders: pa.Table) -> pa.Table:
        names, matrices = [], []
        for side in (followers, leaders):
            rows = sorted(side.to_pylist(), key=lambda r: r["location"].encode())
            names.append([r["location"] for r in rows])
            filled = [_filled(r["days"], r["cases"], length) for r in rows]
            # Sums of products of large counts need more digits than a double has.
            matrices.append(np.array(filled, dtype=np.longdouble).reshape(len(rows), length))
        lags = range(1, min(longest_lag, length - 2) + 1)
        found = np.stack([_lagged_correlations(*matrices, lag) for lag in lags])
        found = np.where(np.isnan(found), -2, found)
        lag, best = found.argmax(axis=0), found.max(axis=0)
        rows = []
        for i, name in enumerate(names[0]):
            order = [j for j in np.argsort(-best[i], kind="stable")[: most + 1] if names[1][j] != name and best[i, j] > 0]
            rows += [(name, names[1][j], int(lag[i, j]) + 1, float(best[i, j])) for j in order[:most]]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        types = (pa.string(), pa.string(), pa.int32(), pa.float64())
        fields = ("location", "leading_location", "lag_days", "correlation")
        return pa.table({f: pa.array(c, t) for f, c, t in zip(fields, columns, types, strict=True)})

    schema = "location string, leading_location string, lag_days int, correlation double"
    found = followers.groupBy("a", "b").cogroup(leaders.groupBy("a", "b")).applyInArrow(compare, schema)
    rank = F.row_number().over(Window.partitionBy("location").orderBy(F.desc("correlation"), "leading_location"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= most)
        .select("location", "rank", "leading_location", "lag_days", "correlation")
    )
