"""Comparing a DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb

FEEDS = ("store_sales", "store_weather", "product_promos", "city_events", "event_rules", "product_supply")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:26]
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def assert_same(df, sql_text: str, base_dir: str) -> None:
    """Same columns and the same multiset of rows, floats to six places."""
    got = df.collect()
    cur = duck(base_dir).execute(sql_text)
    want_cols = [c[0] for c in cur.description]
    want = cur.fetchall()
    assert df.columns == want_cols
    a, b = rows_of(got), rows_of(want)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only ours {only_a}; only in the SQL result {only_b}")
