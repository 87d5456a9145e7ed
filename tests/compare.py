"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("source_rows", "row_versions", "keyed_rows", "csv_lines", "stream_lines",
          "number_pairs", "gen_requests", "source_deletes")


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables: str, sql: str) -> None:
    """Same column names and the same multiset of rows (floats to 9 digits)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables, sql)
    assert s_names == d_names, (s_names, d_names)
    s, d = normalise(s_rows), normalise(d_rows)
    if s != d:
        extra = list((s - d).items())[:5]
        missing = list((d - s).items())[:5]
        raise AssertionError(f"{sum(s.values())} rows vs {sum(d.values())}; "
                             f"only in Spark: {extra}; only in SQL: {missing}")
