"""Accepted orders whose stock message does not arrive in time, from the order stream and the stock topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartflow.operators.orders import accepted, classify
from cartflow.session import use_rocksdb_state

ORDER = T.StructType([T.StructField("publish_time", T.TimestampType()), T.StructField("order_id", T.StringType())])
FOUND = "message_id bigint, order_id string, publish_time timestamp, on_time boolean"


def start_stock_gaps(
    messages: DataFrame, topic: DataFrame, target: str, checkpoint: str, allowed: str = "60 minutes", available_now: bool = True
) -> StreamingQuery:
    """Match the stream ``messages`` of orders with the stream ``topic`` of stock messages.

    ``topic`` has the ``message_id`` of the order and the time ``arrived``.
    An order is served if a stock message arrived at most ``allowed`` after its
    publish time.  Neither side waits for the other, and orders may be delivered
    days late, so no watermark could tell when to give up on a match.  The state
    therefore keeps, for good, one small row per message id: the order and its
    earliest stock message.  That row also absorbs redeliveries of both, so no
    other state is needed.
    """
    use_rocksdb_state(messages.sparkSession)
    orders = accepted(classify(messages)).select(
        "message_id", F.struct("publish_time", "order_id").alias("order"), F.lit(None).cast("timestamp").alias("arrived")
    )
    sent = topic.select("message_id", F.lit(None).cast(ORDER).alias("order"), "arrived")
    matched = orders.unionByName(sent).groupBy("message_id").agg(F.max("order").alias("order"), F.min("arrived").alias("arrived"))
    on_time = F.coalesce(F.col("arrived") <= F.col("order.publish_time") + F.expr(f"INTERVAL {allowed}"), F.lit(False))
    changed = matched.where(F.col("order").isNotNull()).select("message_id", "order.order_id", "order.publish_time", on_time.alias("on_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A repeated micro-batch writes the same rows to the same folder.
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id:012d}")

    writer = changed.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_stock_gaps(spark: SparkSession, target: str, allowed: str = "60 minutes") -> DataFrame:
    """Orders published more than ``allowed`` ago that no stock message has served in that time.

    While the stream is behind on the topic, orders whose message it has yet to
    read are among them; they leave once it is read.
    """
    due = F.col("publish_time") < F.current_timestamp() - F.expr(f"INTERVAL {allowed}")
    # An order once served stays served, so the order of its rows doesn't matter.
    latest = spark.read.schema(FOUND).parquet(target).where(due).groupBy("message_id", "order_id", "publish_time").agg(F.bool_or("on_time").alias("served"))
    return latest.where(~F.col("served")).drop("served")
