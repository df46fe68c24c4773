"""Run DuckDB SQL over the stored tables and compare with a Spark result."""

from __future__ import annotations

import math

import duckdb

TABLES = ["raw_frames", "trade_messages", "offset_commits", "mart_trades", "exact_trades",
          "lake_trades", "feed_subscriptions"]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v + 1e-9, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, tables_dir: str):
    got = multiset([tuple(r) for r in spark_df.collect()])
    want = multiset(duck_rows(sql, tables_dir))
    assert len(got) == len(want)
    assert got == want
