"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb

TABLES = (
    "raw_order_lines",
    "bronze_orders",
    "silver_orders",
    "customer_dim",
    "customer_feed",
    "dq_rules",
)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    return canon(duck(base_dir).execute(sql).fetchall())


def assert_same(df, base_dir: str, sql: str) -> None:
    a = spark_rows(df)
    b = duck_rows(base_dir, sql)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} Spark rows, {len(b)} DuckDB rows; "
            f"Spark only: {sorted(sa - sb, key=repr)[:3]}; DuckDB only: {sorted(sb - sa, key=repr)[:3]}"
        )


def normalise_sql(sql: str) -> str:
    return re.sub(r"\s+", " ", sql).strip()
