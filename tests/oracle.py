"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("pings", "cell_area_lines", "residence_lines", "skip_subscribers", "trip_changes",
          "profiles", "profile_inserts", "area_change_lines", "season_pings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def multiset_diff(spark_df, data_dir: str, sql: str) -> tuple[Counter, Counter]:
    cols, expected = duckdb_rows(data_dir, sql)
    got = Counter(spark_rows(spark_df, cols))
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    return got - want, want - got
