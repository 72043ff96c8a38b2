"""Helpers to compare Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("app_users", "app_events", "initiatives")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if v is None:
        return ("null",)
    return ("str", str(v))


def _key(row):
    return tuple((n[0], n[1] if len(n) > 1 else 0) if n[0] != "num" else ("num", round(n[1], 6)) for n in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, name: str = "") -> None:
    assert list(spark_cols) == list(ref_cols), f"{name}: columns {spark_cols} != {ref_cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)} reference rows"
    for g, w in zip(got, want):
        ok = all(_close(a, b) for a, b in zip(g, w))
        assert ok, f"{name}: row {g} != reference {w}"
