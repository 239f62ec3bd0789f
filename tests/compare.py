"""Order-insensitive comparison of a Spark result with the rows of a DuckDB SQL statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("view_log", "search_log", "model_replies", "play_log")


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> str | None:
    """None when the results match (same columns, same multiset of rows), else a description."""
    cols, expected = duckdb_rows(sql, root)
    got = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = as_multiset(got), as_multiset(expected)
    if a == b:
        return None
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(got)} vs sql {len(expected)}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
