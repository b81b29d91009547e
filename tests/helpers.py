"""Small helpers for comparing result rows."""

from __future__ import annotations

import math


def norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def rows_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def as_dict(df, key: str, value: str) -> dict:
    return {r[key]: norm(r[value]) for r in df.collect()}
