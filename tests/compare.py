"""Helpers to compare Spark results with rows computed another way."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["bakery_lines", "customer_dim", "product_dim", "date_dim",
          "conversion_facts", "order_facts", "salary_pages"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a, b = normalise(s_rows), normalise(d_rows)
    if a != b:
        ca, cb = Counter(a), Counter(b)
        only_spark = list((ca - cb).elements())[:5]
        only_sql = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark {only_spark}; "
                             f"only in SQL {only_sql}")


def exchanges(df):
    """Every exchange in the plan of ``df``, but for broadcasts: its columns and what it deals them by."""
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: (.*)", text.getvalue())
    return [([re.sub(r"#\d+L?", "", c) for c in columns.split(", ")], by) for columns, by in found]


@contextlib.contextmanager
def as_large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        yield
    finally:
        spark.conf.set(name, before)
