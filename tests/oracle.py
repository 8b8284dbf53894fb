"""Compare a Spark result with reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("report_lines", "overdue_lists", "edge_exports", "vertex_exports", "number_prefixes")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB structs arrive as dicts in field order; Spark structs as Rows.
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def compare(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    if not ordered:
        spark_rows = sorted(spark_rows, key=_sort_key)
        sql_rows = sorted(sql_rows, key=_sort_key)
    if spark_rows == sql_rows:
        return None
    a, b = set(spark_rows), set(sql_rows)
    only_spark = [r for r in spark_rows if r not in b][:3]
    only_sql = [r for r in sql_rows if r not in a][:3]
    return (f"rows spark={len(spark_rows)} sql={len(sql_rows)}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
