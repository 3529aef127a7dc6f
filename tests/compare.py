"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("trip_records", "poi_points", "zones", "authors", "subreddits", "submissions",
          "comments", "entity_rows", "cell_requests")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in r)


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, sql: str, tables_dir: str) -> tuple[list[tuple], list[tuple]]:
    got = spark_df.collect()
    cur = duck(tables_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(spark_df.columns) == want_cols, (list(spark_df.columns), want_cols)
    return rows_of(got), rows_of(want)


def diff(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> str:
    if len(got) != len(want):
        g, w = set(got), set(want)
        return (f"row count {len(got)} != {len(want)}; only got: {sorted(g - w, key=_key)[:5]}; "
                f"only want: {sorted(w - g, key=_key)[:5]}")
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not (
                    isinstance(x, bool) or isinstance(y, bool)):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return ""
