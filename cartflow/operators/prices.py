"""Prices of items over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_changes(entries: DataFrame) -> DataFrame:
    """Cart entries whose price differs from the item's last earlier sale in the same currency.

    ``entries`` has ``message_id``, ``publish_time``, ``position``, ``item_id``,
    ``order_currency`` and ``price``, and is read twice, so pass a stored table.
    Carts are in the order of publish time and then message id; of several
    entries of an item in one cart, the last tells the price to later ones.

    Each hour of an item is put in order by itself.  Only the last sale of each
    hour goes on to the next hours, so the sales of an item that everybody buys
    are never sorted in one task.
    """
    item = ["item_id", "order_currency"]
    hour = F.floor(F.unix_seconds("publish_time") / 3600)
    carts = entries.groupBy(*item, hour.alias("hour"), "publish_time", "message_id").agg(
        F.collect_list(F.struct("position", "price")).alias("entries"), F.max(F.struct("position", "price"))["price"].alias("last_price")
    )
    in_hour = Window.partitionBy(*item, "hour").orderBy("publish_time", "message_id")
    sale = F.struct("message_id", F.col("last_price").alias("price"))
    ordered = carts.withColumn("earlier", F.lag(sale).over(in_hour))

    last_of_hour = entries.groupBy(*item, hour.alias("hour")).agg(F.max(F.struct("publish_time", "message_id", "position", "price")).alias("last"))
    before = last_of_hour.select(*item, "hour", F.lag("last").over(Window.partitionBy(*item).orderBy("hour")).alias("before"))
    first = F.col("earlier").isNull()
    # Of each hour only the first cart looks further back.
    opening = ordered.where(first).join(before, [*item, "hour"]).withColumn("earlier", F.struct("before.message_id", "before.price")).drop("before")
    found = ordered.where(~first).unionByName(opening).withColumn("entry", F.explode("entries"))
    return found.where(F.col("entry.price") != F.col("earlier.price")).select(
        "message_id",
        "entry.position",
        *item,
        "entry.price",
        F.col("earlier.message_id").alias("earlier_message_id"),
        F.col("earlier.price").alias("earlier_price"),
    )
