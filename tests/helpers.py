"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

INPUT_TABLES = ("review_records", "category_lines", "classify_requests", "recommend_requests",
                "model_versions", "stop_words")


def data_dir(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str], digits: int = 9) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 9):
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
