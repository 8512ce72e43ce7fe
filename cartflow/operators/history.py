"""Operators on the stored payment-history tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.schemas import PAYMENT_COLUMNS


def union_tables(
    tables: Mapping[str, DataFrame],
    label: str = "table_name",
    values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stack payment tables into one frame, tagging each row with its source.

    ``values`` maps a table name to the tag written in ``label`` (the table
    name itself by default).  Rows, repeats and nulls are kept as stored.
    """
    frames = [
        df.select(F.lit((values or {}).get(name, name)).alias(label), *PAYMENT_COLUMNS) for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedupe_rows(tagged: DataFrame) -> DataFrame:
    """One row per distinct stored row of each table, with its number of copies.

    Every column counts, nested address fields included; null equals null.
    """
    keys = ["table_name", *PAYMENT_COLUMNS]
    return tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# DuckDB statement of union_tables(label="currency") over the three stored
# payment-history tables.
PAYMENT_HISTORY_UNION_SQL = """
SELECT 'USD' AS currency, * FROM usd_order_payment_history
UNION ALL
SELECT 'EUR' AS currency, * FROM eur_order_payment_history
UNION ALL
SELECT 'GBP' AS currency, * FROM gbp_order_payment_history
"""

# DuckDB statement of dedupe_rows over the three stored payment-history tables.
PAYMENT_HISTORY_DEDUPE_SQL = """
SELECT table_name, order_id, order_address, customer_first_name, customer_last_name,
       customer_ip, cost_total, count(*) AS copies
FROM (
    SELECT 'usd_order_payment_history' AS table_name, * FROM usd_order_payment_history
    UNION ALL
    SELECT 'eur_order_payment_history' AS table_name, * FROM eur_order_payment_history
    UNION ALL
    SELECT 'gbp_order_payment_history' AS table_name, * FROM gbp_order_payment_history
)
GROUP BY ALL
"""


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows of which ``after`` has more or fewer copies than ``before``, and ``change``, how many more.

    Rows are equal if all their columns are, nulls included.
    """
    copies = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
    return copies.groupBy(*before.columns).agg(F.sum("change").alias("change")).where("change <> 0")
