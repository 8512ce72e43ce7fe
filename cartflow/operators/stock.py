"""Stock-update messages and the stock reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.codec import to_json_text
from cartflow.functions.text import strict_bigint
from cartflow.functions.times import utc_date


def stock_updates(enriched: DataFrame) -> DataFrame:
    """Order id and item ids (cart order, repeats kept) of each accepted order."""
    return enriched.select(
        "message_id",
        "order_id",
        F.transform("order_items", lambda i: i["id"]).alias("item_list"),
        *([F.col("publish_time")] if "publish_time" in enriched.columns else []),
    )


def encode_stock_messages(updates: DataFrame) -> DataFrame:
    """Each stock update as a compact UTF-8 JSON object {order_id, item_list}."""
    return updates.select("message_id", to_json_text(F.col("order_id"), F.col("item_list")).alias("value"))


def stock_updates_per_item(updates: DataFrame) -> DataFrame:
    """One message per cart entry with integer ids: {order_id: n, item_list: [n]}."""
    exploded = updates.select("message_id", "order_id", F.posexplode("item_list").alias("position", "item"))
    typed = exploded.select(
        "message_id",
        F.col("position").cast("int").alias("position"),
        strict_bigint(F.col("order_id")).alias("order_id"),
        strict_bigint(F.col("item")).alias("item_id"),
    )
    return typed.select(
        "*", to_json_text(F.col("order_id"), F.array(F.col("item_id")).alias("item_list")).alias("value")
    )


def listed_items(updates: DataFrame) -> DataFrame:
    """One row per listed item id, with ``first`` = 1 on its first listing in the order.

    Summing ``first`` counts orders without a distinct-count shuffle.
    """
    extra = [F.col("publish_time")] if "publish_time" in updates.columns else []
    exploded = updates.select("message_id", "item_list", *extra, F.posexplode("item_list").alias("pos", "item_id"))
    first = (F.array_position(F.col("item_list"), F.col("item_id")) == F.col("pos") + 1).cast("bigint")
    return exploded.select("message_id", "item_id", *extra, first.alias("first"))


def item_demand(updates: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Units and orders per listed item id, and whether the catalog knows it.

    Aggregates map-side first, so a hot item collapses to one row per task
    before the shuffle.
    """
    demand = listed_items(updates).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("first").alias("orders")
    )
    known = stock_counts.select("item_id", F.lit(True).alias("in_catalog"))
    return demand.join(known, "item_id", "left").select(
        "item_id", "units", "orders", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def unknown_item_ids(updates: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Listed item ids the catalog lacks, with units, orders and first sighting.

    The anti-join against the catalog runs before the aggregation, so
    only unknown ids are aggregated.
    """
    unknown = listed_items(updates).join(stock_counts.select("item_id"), "item_id", "left_anti")
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("first").alias("orders"),
        F.min("publish_time").alias("first_seen"),
    )


def _catalog_units(updates: DataFrame, stock_counts: DataFrame) -> DataFrame:
    known = listed_items(updates).join(stock_counts.select("item_id"), "item_id", "left_semi")
    return known.groupBy("item_id").agg(F.count(F.lit(1)).alias("units"))


def stock_count_apply(updates: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Every catalog row with the units listed against it and the count after."""
    units = _catalog_units(updates, stock_counts)
    merged = stock_counts.select("item_id", "on_hand").join(units, "item_id", "left")
    units_col = F.coalesce(F.col("units"), F.lit(0).cast("bigint"))
    return merged.select(
        "item_id", "on_hand", units_col.alias("units"), (F.col("on_hand") - units_col).alias("on_hand_after")
    )


def updated_stock_table(applied: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """The stock table with the applied counts merged in by item_id.

    Every catalog row is kept; ``on_hand`` becomes the count after the
    updates (null stays null) and ``updated_at`` moves to the time of the
    merge for rows that changed.
    """
    merged = stock_counts.join(applied.select("item_id", "units", "on_hand_after"), "item_id", "left")
    changed = F.col("units") > 0
    return merged.select(
        "item_id",
        "item_name",
        F.when(changed, F.col("on_hand_after")).otherwise(F.col("on_hand")).alias("on_hand"),
        F.when(changed & F.col("on_hand").isNotNull(), F.current_timestamp())
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
    )


def stock_shortfall(applied: DataFrame) -> DataFrame:
    """Items whose count is below zero after the updates, with the units missing."""
    return applied.where(F.col("on_hand_after") < 0).select("*", (-F.col("on_hand_after")).alias("shortfall"))


def daily_units(updates: DataFrame) -> DataFrame:
    """Units listed per item id and UTC publish date; a null item for dates of empty carts."""
    items = updates.select(utc_date(F.col("publish_time")).alias("day"), F.explode_outer("item_list").alias("item_id"))
    return items.groupBy("item_id", "day").agg(F.count("item_id").alias("units"))


def stock_level_daily(daily: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Daily units and end-of-day count of every catalog item, from :func:`daily_units`.

    ``daily`` is read twice, so pass a stored table.  Days run from its first
    to its last date.  The grid is catalog x days, bounded by the catalog size
    and the date range, never by the number of orders.
    """
    # First and last publish date, as one scalar subquery evaluated once.
    bounds = daily.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    days = F.sequence(bounds.getField("first"), bounds.getField("last"))
    grid = stock_counts.select("item_id", "on_hand", F.explode(days).alias("day"))
    levels = grid.join(daily, ["item_id", "day"], "left").select(
        "item_id", "day", "on_hand", F.coalesce(F.col("units"), F.lit(0).cast("bigint")).alias("units")
    )
    to_date = Window.partitionBy("item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return levels.select(
        "item_id", "day", "units", (F.col("on_hand") - F.sum("units").over(to_date)).alias("on_hand_end")
    )


def cart_entries(updates: DataFrame) -> DataFrame:
    """One row per cart entry, each asking for one unit of ``item_id``."""
    return updates.select(
        "message_id", "order_id", "publish_time", F.posexplode("item_list").alias("position", "item_id")
    )


def backorders(entries: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Cart entries left without a unit when stock is given out first published, first served.

    ``entries`` (:func:`cart_entries`) is read twice, so pass a stored table.
    Units asked for are first counted per item and minute, which tells how
    many are ahead of each minute.  Only minutes that stock does not cover are
    then sorted, each by itself, so an item in very many carts never meets in one task.
    """
    minutes = entries.withColumn("minute", F.date_trunc("minute", "publish_time"))
    stocked = stock_counts.where("on_hand IS NOT NULL").select("item_id", F.greatest("on_hand", F.lit(0)).alias("stock"))
    earlier = Window.partitionBy("item_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    short = (
        minutes.groupBy("item_id", "minute")
        .agg(F.count("*").alias("units"))
        .join(stocked, "item_id")
        .withColumn("ahead", F.coalesce(F.sum("units").over(earlier), F.lit(0)) - F.col("stock"))
        .where("ahead + units > 0")
    )
    in_minute = Window.partitionBy("item_id", "minute").orderBy("publish_time", "message_id", "position")
    queued = minutes.join(short, ["item_id", "minute"]).withColumn("queue_no", F.col("ahead") + F.row_number().over(in_minute))
    return queued.where("queue_no > 0").select("message_id", "position", "order_id", "item_id", "publish_time", "queue_no")


def carts(updates: DataFrame) -> DataFrame:
    """The different item ids of each order, in order."""
    return updates.select("message_id", F.sort_array(F.array_distinct("item_list")).alias("ids"))


def bought_together(carts: DataFrame, companions: int = 10) -> DataFrame:
    """The ``companions`` ids most often in the same cart as each item, with their lift.

    ``carts`` (:func:`carts`) is read three times, so pass a stored table.  Each
    pair of a cart is counted once, in one direction, and combined before the shuffle.
    """
    first = carts.select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = first.select("a", F.explode(F.expr("slice(ids, at + 2, size(ids))")).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("together"))
    both_ways = F.array(*[F.struct(F.col(x).alias("item_id"), F.col(y).alias("companion_id")) for x, y in ("ab", "ba")])
    directed = counted.select(F.explode(both_ways).alias("pair"), "together").select("pair.*", "together")
    best = Window.partitionBy("item_id").orderBy(F.desc("together"), "companion_id")
    ranked = directed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)

    orders = carts.select(F.explode("ids").alias("item_id")).groupBy("item_id").agg(F.count("*").alias("orders"))
    companion = orders.select(F.col("item_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    n = carts.agg(F.count("*")).scalar()
    lift = F.col("together").cast("double") * n / (F.col("orders").cast("double") * F.col("companion_orders"))
    return ranked.join(orders, "item_id").join(companion, "companion_id").select(
        "item_id", "rank", "companion_id", "together", lift.alias("lift")
    )


def heavy_hitter_items(updates: DataFrame, share: float = 0.01) -> DataFrame:
    """Item ids listed by more than ``share`` of orders, with their order counts.

    Counts are exact: map-side partial aggregation keeps a hot item cheap.
    """
    per_item = listed_items(updates).groupBy("item_id").agg(F.sum("first").alias("orders"))
    # The number of orders, as a scalar subquery evaluated once.
    n = updates.agg(F.count(F.lit(1))).scalar()
    return per_item.where(F.col("orders") > n * F.lit(share)).select(
        "item_id", F.col("orders").cast("double").alias("orders_estimate")
    )
