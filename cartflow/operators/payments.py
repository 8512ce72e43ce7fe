"""Payment records, currency routing and the typed table shape."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.text import strict_bigint
from cartflow.schemas import ADDRESS_PARTS, DEFAULT_CURRENCY_TABLES


def target_table(currency: Column, mapping: Mapping[str, str] = DEFAULT_CURRENCY_TABLES) -> Column:
    """Payment table of a currency code by exact, case-sensitive match; else null."""
    expr = None
    for code, table in mapping.items():
        cond = currency == F.lit(code)
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr if expr is not None else F.lit(None).cast("string")


def route_payments(enriched: DataFrame, mapping: Mapping[str, str] = DEFAULT_CURRENCY_TABLES) -> DataFrame:
    """Each accepted order with the table its currency selects (null: unrouted)."""
    return enriched.select(
        "message_id", "order_currency", target_table(F.col("order_currency"), mapping).alias("target_table")
    )


def payment_records(enriched: DataFrame) -> DataFrame:
    """Payment record of each accepted order, all parts as text."""
    return enriched.select(
        "message_id",
        "order_id",
        F.struct(*[F.col(p) for p in ADDRESS_PARTS]).alias("order_address"),
        "customer_first_name",
        "customer_last_name",
        "customer_ip",
        "cost_total",
    )


def filter_currency(enriched: DataFrame, code: str) -> DataFrame:
    """Payment records of orders whose currency is exactly ``code``."""
    return payment_records(enriched.where(F.col("order_currency") == F.lit(code)))


def typed_columns() -> list[Column]:
    """Payment-table columns conformed to the declared schema.

    Order id, building number and ZIP become 64-bit integers (null unless the
    trimmed text is an optional sign and digits in range); leading zeros are
    lost.  Other parts stay text.
    """
    a = {p: F.col(p) for p in ADDRESS_PARTS}
    address = F.struct(
        strict_bigint(a["order_building_number"]).alias("order_building_number"),
        a["order_street_name"].alias("order_street_name"),
        a["order_city"].alias("order_city"),
        a["order_state_code"].alias("order_state_code"),
        strict_bigint(a["order_zip_code"]).alias("order_zip_code"),
    )
    return [
        strict_bigint(F.col("order_id")).alias("order_id"),
        address.alias("order_address"),
        F.col("customer_first_name"),
        F.col("customer_last_name"),
        F.col("customer_ip"),
        F.col("cost_total").cast("double").alias("cost_total"),
    ]


def text_columns() -> list[Column]:
    """Payment-table columns with order id and address parts as the text they came as."""
    return [
        F.col("order_id"),
        F.struct(*ADDRESS_PARTS).alias("order_address"),
        F.col("customer_first_name"),
        F.col("customer_last_name"),
        F.col("customer_ip"),
        F.col("cost_total").cast("double").alias("cost_total"),
    ]


def typed_payments(enriched: DataFrame, mapping: Mapping[str, str] = DEFAULT_CURRENCY_TABLES) -> DataFrame:
    """Routed accepted orders as typed payment-table rows with ``table_name``."""
    routed = enriched.select("*", target_table(F.col("order_currency"), mapping).alias("table_name"))
    return routed.where(F.col("table_name").isNotNull()).select("message_id", "table_name", *typed_columns())


def unrouted_orders(enriched: DataFrame, mapping: Mapping[str, str] = DEFAULT_CURRENCY_TABLES) -> DataFrame:
    """Accepted orders that no payment table receives, currency as received."""
    return enriched.where(target_table(F.col("order_currency"), mapping).isNull()).select(
        "message_id", "order_id", "order_currency", "cost_total"
    )


