"""Helpers for tests: compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("users", "activity", "activity_like", "reply", "contents", "content_like", "follow",
               "push_fatigue", "feed_pages", "products", "goods", "users_nights", "posts_nights", "links_nights")


def data_dir(*parts: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], *parts)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str) -> str | None:
    """None when equal as multisets (same columns in the same order), else a short description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(tables_dir, sql)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    a, b = normalise(srows), normalise(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return (f"rows differ: spark {len(a)} vs sql {len(b)}; only spark: {sorted(sa - sb, key=_key)[:3]}; "
            f"only sql: {sorted(sb - sa, key=_key)[:3]}")
