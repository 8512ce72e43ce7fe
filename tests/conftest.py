"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import time
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from tests import model

# Python-side datetimes from Spark are local wall-clock times; pin them to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def utc(ts):
    """A datetime as a naive UTC value, whatever its origin."""
    if ts is None or ts.tzinfo is None:
        return ts
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd", "sf0.001-files"])
def base(request, data_root, spark, tmp_path_factory) -> str:
    """A folder of input tables.

    The smallest scale, the copy with odd rows, and the smallest scale with
    its message table split into many files, as large inputs are, so that
    queries take their many-split path.
    """
    name = request.param.removesuffix("-files")
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    if not request.param.endswith("-files"):
        return folder
    copy = tmp_path_factory.mktemp("many-files")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            df = spark.read.parquet(os.path.join(folder, f))
            parts = 12 if f == "order_messages.parquet" else 1
            df.repartition(parts).write.parquet(str(copy / f))
    return str(copy)


@pytest.fixture(scope="session")
def small_base(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _scan(base: str, table: str) -> str:
    path = f"{base}/{table}.parquet"
    return f"'{path}/*.parquet'" if os.path.isdir(path) else f"'{path}'"


def load_messages(base: str) -> dict[int, tuple]:
    """message_id -> (publish_time, payload bytes), one per message id."""
    rows = duckdb.connect().execute(
        f"SELECT message_id, publish_time, payload FROM {_scan(base, 'order_messages')}"
    ).fetchall()
    return {m: (utc(t), bytes(p)) for m, t, p in rows}


def load_stock_counts(base: str) -> dict[str, int | None]:
    rows = duckdb.connect().execute(f"SELECT item_id, on_hand FROM {_scan(base, 'stock_counts')}").fetchall()
    return dict(rows)


@pytest.fixture(scope="session")
def expected():
    """Model results per base folder, computed once."""
    cache: dict[str, dict] = {}

    def get(base: str) -> dict:
        if base not in cache:
            msgs = load_messages(base)
            out = {}
            for m, (t, p) in msgs.items():
                r, e = model.enrich(m, p)
                out[m] = {"publish_time": t, "payload": p, "reason": r, "order": e, "decoded": model.decode(p)}
            cache[base] = out
        return cache[base]

    return get
