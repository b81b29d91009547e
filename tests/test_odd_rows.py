"""The reference-SQL comparison again on the copy of the tables with nulls,
repeated rows and repeated keys, when that copy is present."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import TABLES
from tests.helpers import rows_of, rows_sql
from tests.test_oracle import _pairs


@pytest.fixture(scope="module")
def odd_tables():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_tables}/{t}.parquet'")
    return con


@pytest.mark.parametrize("run,sql", list(_pairs()))
def test_odd_rows_match_reference_sql(spark, odd_duck, odd_tables, run, sql):
    assert rows_of(run(spark, odd_tables)) == rows_sql(odd_duck, sql)
