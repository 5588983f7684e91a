"""Every job with reference SQL returns exactly the rows that SQL states, at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from encore.plans import jobs
from encore.sources.tables import TABLE_NAMES
from encore.sql import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(name, spark, duck, data_dir):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    expected = duck.execute(f"SELECT {', '.join(cols)} FROM ({SQL[name]})").fetchall()
    assert_same_rows(df.collect(), expected, name)
