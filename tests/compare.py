"""Comparing a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, rows_of(table)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, rows_of(table)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(table: pa.Table) -> list[tuple]:
    return [tuple(_norm(v) for v in row.values()) for row in table.to_pylist()]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df: DataFrame, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result and the SQL give the same columns and rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if not ordered:
        s_rows, d_rows = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_rows != d_rows:
        missing = [r for r in d_rows if r not in s_rows][:5]
        extra = [r for r in s_rows if r not in d_rows][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; missing {missing}; extra {extra}")
    return len(s_rows)
