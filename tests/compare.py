"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

TABLES = [
    "factory_orders_raw",
    "factory_deliveries_raw",
    "factory_plants",
    "factory_suppliers",
    "factory_materials",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def rows_of_sql(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=_key)


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark={g} sql={w}"


def same_rows(a, b) -> bool:
    """Two DataFrames hold the same rows (as multisets), compared on the driver."""

    def rows(df):
        cols = sorted(df.columns)
        return sorted(tuple((v is None, "" if v is None else repr(_norm(v))) for v in r) for r in df.select(*cols).collect())

    return rows(a) == rows(b)
