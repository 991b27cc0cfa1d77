"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

STAR_TABLES = ("fact_sales", "order_lines", "dim_customer", "dim_product", "dim_sales_rep", "fact_budget", "branch_sales", "exchange_rates")


def duck_connection(star_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAR_TABLES:
        path = os.path.join(star_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, ordered: bool = False):
    left = rows_of(spark_rows)
    right = rows_of(duck_rows)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\nspark {a}\nduck  {b}"


def compare_with_sql(df, sql: str, star_dir: str, rel: float = 1e-9, ordered: bool = False):
    """Collect ``df`` and run ``sql`` in DuckDB; assert equal column names and equal rows."""
    con = duck_connection(star_dir)
    rel_ = con.sql(sql)
    duck_cols = list(rel_.columns)
    duck_rows = rel_.fetchall()
    assert list(df.columns) == duck_cols, f"columns {df.columns} != {duck_cols}"
    spark_rows = [tuple(r) for r in df.collect()]
    assert_same_rows(spark_rows, duck_rows, rel=rel, ordered=ordered)
    return len(spark_rows)
