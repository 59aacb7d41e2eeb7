"""Compare a Spark DataFrame with a SQL statement run on an embedded engine.

The feed tables of a catalog folder are registered as views under their own
names; rows are compared as multisets after normalising types (timestamps to
text, decimals and doubles to rounded floats), so row order never matters.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 7)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return bool(value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short report of the differences."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark={got_cols} sql={cols}")
    got = normalized(spark_rows(spark_df))
    want = normalized(expected)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        problems.append(
            f"rows differ: spark={sum(got.values())} sql={sum(want.values())}\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
    return "\n".join(problems)
