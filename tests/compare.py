"""Compare a Spark result with a DuckDB query stating the same result over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
              rel: float = 1e-9) -> None:
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i} col {j}: {a} vs {e}"
            else:
                assert x == y, f"row {i} col {j}: {a} vs {e}"


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return rows_of(duck(folder).execute(sql).fetchall())


def check_against_sql(df, folder: str, sql: str, ordered: bool = False, drop: tuple = ()) -> None:
    if drop:
        df = df.drop(*drop)
    same_rows(spark_rows(df), duck_rows(folder, sql), ordered=ordered)
