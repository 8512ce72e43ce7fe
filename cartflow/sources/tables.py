"""Batch readers with explicit schemas (no inference).

A table named ``name`` lives at ``{base}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.schemas import MESSAGE_SCHEMA, PAYMENT_TABLE_SCHEMA, PAYMENT_TABLES, STOCK_COUNTS_SCHEMA

ORDER_MESSAGES = "order_messages"
STOCK_COUNTS = "stock_counts"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """Raw deliveries: message_id, publish_time, payload (bytes, untouched)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base, ORDER_MESSAGES))


def read_stock_counts(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(STOCK_COUNTS_SCHEMA).parquet(table_path(base, STOCK_COUNTS))


def read_payment_history(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three stored payment-history tables, keyed by table name."""
    return {t: spark.read.schema(PAYMENT_TABLE_SCHEMA).parquet(table_path(base, t)) for t in PAYMENT_TABLES}
