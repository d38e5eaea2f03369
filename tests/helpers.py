"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from cardwatch.schemas import RAW_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def assert_same(df, root: str, sql: str, columns: list[str] | None = None):
    cols, expected = duck_rows(root, sql)
    got_df = df.select(*(columns or cols))
    got = rows_of(got_df)
    if got != expected:
        missing = expected - got
        extra = got - expected
        raise AssertionError(f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
                             f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
