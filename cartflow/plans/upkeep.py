"""Changes to what the order job has stored, made while its stream is stopped or running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.times import parse_customer_time
from cartflow.operators.messages import once_per_message
from cartflow.operators.orders import decode
from cartflow.plans.sinks import ARCHIVE, REJECTS, OrderSinks

PERSONAL_COLUMNS = ["order_address", "customer_first_name", "customer_last_name", "customer_ip"]


def add_order_time(spark: SparkSession, sinks: OrderSinks, messages: DataFrame) -> None:
    """Fill ``order_time`` in the payment rows that were written before the tables had this column.

    ``sinks`` must be ``timed``, as the stream must be from its next start on,
    and ``traced``, since order ids don't tell which of ``messages`` a row comes
    from.  Rows from before this layout keep null.  Doing it again changes nothing.
    """
    if not (sinks.timed and sinks.traced):
        raise ValueError("payment rows need the column order_time and the message_id they come from")
    times = once_per_message(decode(messages).select("message_id", parse_customer_time(F.col("customer_time")).alias("known_time")))

    def fill(rows: DataFrame) -> DataFrame:
        return rows.join(times, "message_id", "left").withColumn("order_time", F.coalesce("order_time", "known_time"))

    sinks.rewrite(spark, {table: fill for table in sinks.tables}, earlier=False)


def erase_customers(spark: SparkSession, sinks: OrderSinks, customers: DataFrame) -> list[str]:
    """Erase the personal data of customers from everything stored, and keep the revenue.

    ``customers`` has their ``customer_ip``, matched as exact text; nulls match
    nothing.  Payment rows lose address, names and IP, those from before this
    layout included.  Messages of these customers leave the archive and the
    rejects.  All of it counts at once, and a stream that repeats a micro-batch
    brings nothing back.  What these customers order later is kept as usual.

    Returns the folders and tables that still hold the data from before.  The
    erasure is complete once the owner of the storage has deleted them.
    """
    listed = customers.select(F.col("customer_ip").alias("listed_ip")).where("listed_ip IS NOT NULL").distinct()

    def blank(rows: DataFrame) -> DataFrame:
        found = rows.join(listed, F.col("customer_ip") == F.col("listed_ip"), "left")
        return found.withColumns({c: F.when(F.col("listed_ip").isNull(), F.col(c)) for c in PERSONAL_COLUMNS})

    def drop(rows: DataFrame) -> DataFrame:
        return decode(rows).join(listed, F.col("customer_ip") == F.col("listed_ip"), "left_anti")

    return sinks.rewrite(spark, {table: blank for table in sinks.tables} | {ARCHIVE: drop, REJECTS: drop})
