"""Queries compared with their DuckDB statements over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

from cartflow.operators.history import PAYMENT_HISTORY_DEDUPE_SQL, PAYMENT_HISTORY_UNION_SQL
from cartflow.operators.messages import REDELIVERY_DEDUPE_SQL, REPUBLISHED_PAYLOADS_SQL
from cartflow.plans import queries as q

TABLES = ["order_messages", "stock_counts", "usd_order_payment_history", "eur_order_payment_history", "gbp_order_payment_history"]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, tuple) or hasattr(v, "__fields__"):
        return tuple(norm(x) for x in v)
    return v


def duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        scan = f"'{path}/*.parquet'" if os.path.isdir(path) else f"'{path}'"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM {scan}")
    return collections.Counter(tuple(norm(x) for x in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize(
    "query,sql",
    [
        (q.redelivery_dedupe, REDELIVERY_DEDUPE_SQL),
        (q.republished_orders, REPUBLISHED_PAYLOADS_SQL),
        (q.payment_history_union, PAYMENT_HISTORY_UNION_SQL),
        (q.payment_history_dedupe, PAYMENT_HISTORY_DEDUPE_SQL),
    ],
)
def test_matches_sql(spark, base, query, sql):
    got = collections.Counter(tuple(norm(x) for x in row) for row in query(spark, base).collect())
    assert got == duck(base, sql)
