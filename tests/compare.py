"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

LANDED_TABLES = ("schedule_snapshot", "schedule_updates", "team_directory")


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    return v


def _key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.9g}" if isinstance(x, (int, float)) and not isinstance(x, bool) else str(x)) for x in row)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(result: DataFrame, sql: str, folder: str) -> None:
    """Same columns, same number of rows and the same multiset of rows (floats to 9
    significant digits, timestamps in UTC, NaN equal to NaN)."""
    con = _duck(folder)
    cur = con.execute(sql)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    got = result.collect()
    assert result.columns == expected_cols, (result.columns, expected_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = rows_of(got), rows_of(expected)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark  {x}\n duckdb {y}"


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
