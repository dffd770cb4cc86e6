"""Comparing Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row


def norm(value):
    """A hashable, order-normalised form of a collected value."""
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out[tuple(norm(rec[c]) for c in columns)] += 1
    return out


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {len(missing)} rows, e.g. {list(missing)[:3]}; "
        f"extra {len(extra)} rows, e.g. {list(extra)[:3]}")


def duck_con(folder: str, tables):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
