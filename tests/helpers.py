"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "feed_sources", "feed_records", "listings", "listing_batches", "community_content",
    "property_followups", "monitoring_alerts", "kpi_submissions", "watch_lists",
    "alliance_contacts", "export_history", "saved_searches",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(spark_rows, other_rows, ordered: bool = False, tol: float = 1e-6):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in other_rows]
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in r)
        left, right = sorted(left, key=key), sorted(right, key=key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
