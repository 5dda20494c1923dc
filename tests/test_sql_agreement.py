"""Every query that has a DuckDB statement must return the same rows as its Spark job.

The statements in `tripflow/sql` compute each result directly over the raw
tables with a second engine; the Spark jobs build the same result from the
library's operators.  Both run over the sf0.01 tables and over the small odd
copy that carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from tripflow import jobs
from tripflow.sql import oracle_queries

TABLES = ["trip_records", "taxi_zones", "job_runs", "alerts", "file_manifest", "run_attempts"]
QUERIES = oracle_queries()


def _duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if path.is_dir() else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetch_df()
    con.close()
    return out


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        return float(v)
    return str(v)


def _order(x) -> tuple:
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, float):
        return (0, round(x, 6), "")
    return (1, 0.0, x)


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_order(x) for x in r))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _compare(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    cols = list(expected.columns)
    left, right = _rows(got, cols), _rows(expected, cols)
    for g, e in zip(left, right):
        assert all(_same(x, y) for x, y in zip(g, e)), list(zip(cols, g, e))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb(spark, small_dir, name):
    _compare(getattr(jobs, name)(spark, small_dir), _duckdb_result(small_dir, QUERIES[name]))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name):
    _compare(getattr(jobs, name)(spark, odd_dir), _duckdb_result(odd_dir, QUERIES[name]))
