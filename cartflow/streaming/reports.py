"""Streaming reports and the landing archive.

Each function starts a query and returns it; results land in folders that
the matching ``read_*`` helper reads back with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartflow.functions.money import sum_cents, to_cents
from cartflow.functions.times import parse_customer_time
from cartflow.operators.messages import dedupe_redeliveries, once_per_message
from cartflow.operators.orders import accepted, classify
from cartflow.operators.payments import target_table
from cartflow.operators.stock import listed_items, stock_updates
from cartflow.schemas import DEFAULT_CURRENCY_TABLES, MESSAGE_SCHEMA
from cartflow.session import use_rocksdb_state
from cartflow.sources.streams import read_message_stream, spread_by_message


def _finish(spark: SparkSession, writer, checkpoint: str, available_now: bool):
    use_rocksdb_state(spark)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_each_batch(path: str):
    # Each micro-batch writes the full current result to its own folder; a
    # replay of the same batch rewrites only that folder.
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    return write


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The result written by the latest micro-batch of a whole-result report."""
    latest = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{path}/batch={latest:012d}")


def start_source_copy(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Copy the raw message stream, redeliveries included, to a Parquet folder.

    The file sink commits each micro-batch in its log, so a restart neither
    skips nor repeats rows.
    """
    stream = read_message_stream(spark, source, file_glob, max_files_per_trigger)
    return _finish(spark, stream.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def start_landing_archive(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Archive each distinct message once, payload bytes exactly as received."""
    stream = dedupe_redeliveries(read_message_stream(spark, source, file_glob, max_files_per_trigger))
    return _finish(spark, stream.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(target)


def start_item_demand(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread_input: bool = False,
) -> StreamingQuery:
    """Running units and orders per item id, rewritten after every micro-batch.

    Redeliveries are dropped by message_id before counting, and both the
    dedupe state and the counts live in the checkpoint, so a restart neither
    loses nor double-counts an order.  State holds one row per item id.
    """
    stream = read_message_stream(spark, source, file_glob, max_files_per_trigger)
    if spread_input:
        stream = spread_by_message(stream)
    orders = accepted(classify(stream)).select("message_id", "order_id", "order_items")
    updates = once_per_message(stock_updates(orders))
    counts = listed_items(updates).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("first").alias("orders")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_each_batch(target))
    return _finish(spark, writer, checkpoint, available_now)


def _routed(stream: DataFrame) -> DataFrame:
    orders = accepted(classify(stream))
    routed = orders.select(
        "message_id",
        "publish_time",
        F.col("customer_time"),
        target_table(F.col("order_currency"), DEFAULT_CURRENCY_TABLES).alias("table_name"),
        to_cents(F.col("cost_total")).alias("cents"),
    ).where(F.col("table_name").isNotNull())
    return once_per_message(routed)


def start_hourly_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread_input: bool = False,
) -> StreamingQuery:
    """One-hour tumbling windows of routed revenue per table, by publish time.

    No watermark: every order counts however late it arrives; the state is
    one row per (hour, table), so it grows with time, not with orders.
    """
    stream = read_message_stream(spark, source, file_glob, max_files_per_trigger)
    routed = _routed(spread_by_message(stream) if spread_input else stream)
    windows = routed.groupBy(F.window("publish_time", "1 hour"), "table_name").agg(
        F.count(F.lit(1)).alias("orders"), sum_cents(F.col("cents")).alias("revenue_cents")
    )
    flat = windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "table_name",
        "orders",
        "revenue_cents",
    )
    writer = flat.writeStream.outputMode("complete").foreachBatch(_write_each_batch(target))
    return _finish(spark, writer, checkpoint, available_now)


def start_late_data_revenue(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread_input: bool = False,
    lateness: str = "2 hours",
    clock_error: str = "1 day",
) -> StreamingQuery:
    """Hourly revenue per table by order event time, closed behind a watermark.

    A window is written once the watermark (latest event time seen minus
    ``lateness``) passes its end.  Orders older than the watermark when they
    arrive are dropped, as are orders without a readable event time.  With
    the dedupe state upstream, Spark judges lateness against the watermark of
    the previous micro-batch, so a row is dropped at most one batch later
    than a single-operator query would drop it.

    An event time more than ``clock_error`` after the publish time comes from
    a wrong customer clock.  Such orders are left out, so that they cannot move
    the watermark past everyone else's; each micro-batch reports their number
    as ``wrong_clocks`` in the observed metric ``event_times``.
    """
    stream = read_message_stream(spark, source, file_glob, max_files_per_trigger)
    routed = _routed(spread_by_message(stream) if spread_input else stream)
    timed = routed.select("*", parse_customer_time(F.col("customer_time")).alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    ahead = F.col("event_time") > F.col("publish_time") + F.expr(f"INTERVAL {clock_error}")
    counted = timed.observe("event_times", F.count_if(ahead).alias("wrong_clocks"))
    windows = (
        counted.where(F.coalesce(~ahead, F.lit(True)))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "table_name")
        .agg(F.count(F.lit(1)).alias("orders"), sum_cents(F.col("cents")).alias("revenue_cents"))
    )
    flat = windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "table_name",
        "orders",
        "revenue_cents",
    )
    writer = flat.writeStream.outputMode("append").format("parquet").option("path", target)
    return _finish(spark, writer, checkpoint, available_now)
