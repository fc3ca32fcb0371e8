"""Comparing a Spark result with DuckDB SQL over the same Parquet extracts."""

from __future__ import annotations

import collections
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    rel = con.sql(sql)
    expected_cols, expected = list(rel.columns), rows_of(rel.fetchall())
    got = rows_of(df.collect())
    assert df.columns == expected_cols
    e, g = collections.Counter(expected), collections.Counter(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(missing)} rows missing, e.g. {list(missing)[:3]}; "
        f"{len(extra)} unexpected, e.g. {list(extra)[:3]}")
