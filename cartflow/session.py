"""Session-level helpers: scratch locations and streaming state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when it is unset and
    Spark runs in local mode is a private folder created and registered as the
    checkpoint directory; on a cluster an unset setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cartflow jobs")
    folder = tempfile.mkdtemp(prefix="cartflow-")
    sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run."""
    root = work_root(spark).rstrip("/")
    return f"{root}/cartflow/{name}-{uuid.uuid4().hex[:12]}"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, on local disk and in the checkpoint.

    The redelivery dedupe keeps one key per message id for as long as
    redeliveries may arrive, which can outgrow executor memory; RocksDB
    holds it off-heap and on disk, and changelog checkpointing uploads only
    the changes of each micro-batch.  A query restarted from a checkpoint
    keeps the provider it was started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
