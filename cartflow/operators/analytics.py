"""Reports over enriched orders and payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.money import sum_cents, to_cents
from cartflow.functions.times import parse_customer_time, seconds_between, utc_date, utc_hour
from cartflow.schemas import PAYMENT_TABLES, REJECT_REASONS, UNROUTED


def revenue_by_state(typed: DataFrame) -> DataFrame:
    """Orders and revenue (cents) per payment table and state code as split."""
    return typed.groupBy("table_name", F.col("order_address.order_state_code").alias("order_state_code")).agg(
        F.count(F.lit(1)).alias("orders"), sum_cents(to_cents(F.col("cost_total"))).alias("revenue_cents")
    )


def daily_revenue(typed_with_time: DataFrame) -> DataFrame:
    """Orders and revenue (cents) per UTC publish date and payment table."""
    return typed_with_time.groupBy(utc_date(F.col("publish_time")).alias("day"), "table_name").agg(
        F.count(F.lit(1)).alias("orders"), sum_cents(to_cents(F.col("cost_total"))).alias("revenue_cents")
    )


def top_customers_by_spend(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer IPs with the highest spend in each payment table.

    Ties go to the smaller IP text (byte order).  The rank filter lets Spark
    keep only the top ``k`` per table in each task before the shuffle.
    """
    spend = (
        typed.where(F.col("customer_ip").isNotNull())
        .groupBy("table_name", "customer_ip")
        .agg(F.count(F.lit(1)).alias("orders"), sum_cents(to_cents(F.col("cost_total"))).alias("spend_cents"))
    )
    order = Window.partitionBy("table_name").orderBy(F.col("spend_cents").desc(), F.col("customer_ip").asc())
    ranked = spend.select("*", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "table_name", F.col("rank").cast("int").alias("rank"), "customer_ip", "orders", "spend_cents"
    )


def approx_distinct_customers(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer IPs per payment table."""
    return typed.groupBy("table_name").agg(
        F.approx_count_distinct("customer_ip", rsd).cast("double").alias("customers_estimate")
    )


def approx_total_percentiles(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per payment table."""
    q = F.percentile_approx("cost_total", [0.5, 0.9, 0.99], accuracy)
    return typed.groupBy("table_name").agg(q.alias("q")).select(
        "table_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def event_times(decoded_with_time: DataFrame) -> DataFrame:
    """Event time parsed from customer_time and its lag behind publishing."""
    event = parse_customer_time(F.col("customer_time"))
    return decoded_with_time.select(
        "message_id",
        "customer_time",
        event.alias("event_time"),
        "publish_time",
        seconds_between(F.col("publish_time"), event).alias("lag_seconds"),
    )


def approx_lag_percentiles(times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 99th and 99.9th percentile of the lag."""
    lags = times.where(F.col("lag_seconds").isNotNull())
    q = F.percentile_approx("lag_seconds", [0.5, 0.99, 0.999], accuracy)
    return lags.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), F.col("q")[2].alias("p999")
    )


def reject_rate_by_hour(classified: DataFrame) -> DataFrame:
    """Messages, accepted orders and rejects per reason for each UTC hour."""
    reason = F.col("reason")
    counts = [F.count_if(reason == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return classified.groupBy(utc_hour(F.col("publish_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(reason.isNull()).alias("accepted"), *counts
    )


def outcome_counts(classified_routed: DataFrame) -> DataFrame:
    """Messages and total cents per outcome; all nine outcomes, zeros included.

    One global aggregate (combined map-side) then a fixed unpivot, so there is
    no join and no per-outcome pass.
    """
    outcome = F.col("outcome")
    cents = to_cents(F.col("cost_total"))
    accepted_outcomes = [*PAYMENT_TABLES, UNROUTED]
    aggs = []
    for name in accepted_outcomes:
        aggs += [
            F.count_if(outcome == F.lit(name)).alias(f"{name}__n"),
            sum_cents(cents, among=outcome == F.lit(name)).alias(f"{name}__c"),
        ]
    for name in REJECT_REASONS:
        aggs.append(F.count_if(outcome == F.lit(name)).alias(f"{name}__n"))
    totals = classified_routed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.col(f"{name}__n").alias("orders"),
            (
                F.when(F.col(f"{name}__n") == 0, 0).otherwise(F.col(f"{name}__c")) if name in accepted_outcomes else F.lit(None)
            ).cast("bigint").alias("total_cents"),
        )
        for name in accepted_outcomes + REJECT_REASONS
    ]
    return totals.select(F.inline(F.array(*rows)))


def merge_intervals(pieces: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Merge activity intervals closer than ``gap`` microseconds, per ``keys``.

    ``pieces`` holds ``first`` and ``last`` (microseconds), ``orders`` and
    ``cents``.  Sorted by ``first``, an interval starts a new group when it
    begins ``gap`` or more after the latest end seen so far in its key, so
    overlapping and late-arriving intervals fold into the right group.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    seen_last = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(seen_last.isNull() | (F.col("first") - seen_last >= gap), 1).otherwise(0)
    flagged = pieces.select(*keys, "first", "last", "orders", "cents", starts.alias("starts"))
    grouped = flagged.select("*", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("group"))
    return grouped.groupBy(*keys, "group").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("orders").alias("orders"),
        sum_cents(F.col("cents")).alias("cents"),
    ).drop("group")


def session_events(orders: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Each order with an IP as a zero-length interval in its time slice."""
    t = F.unix_micros("publish_time")
    return orders.where(F.col("customer_ip").isNotNull()).select(
        "customer_ip",
        F.floor(t / (bucket_seconds * 1_000_000)).alias("bucket"),
        t.alias("first"),
        t.alias("last"),
        F.lit(1).cast("bigint").alias("orders"),
        to_cents(F.col("cost_total")).alias("cents"),
    )


def slice_pieces(intervals: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions inside each (IP, time slice): the parallel first step."""
    return merge_intervals(intervals, ["customer_ip", "bucket"], gap_seconds * 1_000_000)


def stitch_sessions(pieces: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Join slice sessions across slice edges into whole sessions per IP."""
    gap = gap_seconds * 1_000_000
    sessions = merge_intervals(pieces.drop("bucket"), ["customer_ip"], gap)
    return sessions.select(
        "customer_ip",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros(F.col("last") + gap).alias("session_end"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("cents").cast("bigint").alias("total_cents"),
    )


def customer_sessions(orders: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Sessions of each customer IP: orders less than ``gap`` apart, by publish time.

    A hot IP is never sorted in one task.  Sessions are first built inside
    (IP, time slice) partitions in parallel, then the slice sessions are
    stitched across slice edges.  An IP has at most span / gap + slices
    slice sessions, so the stitching step is bounded by time, not by orders.
    The result does not depend on ``bucket_seconds``; smaller slices spread
    a hot IP over more tasks.
    """
    pieces = slice_pieces(session_events(orders, bucket_seconds), gap_seconds)
    return stitch_sessions(pieces, gap_seconds)


def order_id_conflicts(orders: DataFrame) -> DataFrame:
    """Order ids used by two or more accepted messages.

    Expects one row per message with order_id, ``digest`` (a hash of the
    payload bytes) and cost_total.  The payload fixes the total, so distinct
    totals are counted over distinct payloads: a first aggregation per
    (order id, digest) shrinks the data before the per-order one.
    """
    per_payload = orders.groupBy("order_id", "digest").agg(
        F.count(F.lit(1)).alias("messages"), F.first("cost_total").alias("cost_total")
    )
    per_order = per_payload.groupBy("order_id").agg(
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).alias("payloads"),
        F.count_distinct("cost_total").alias("totals"),
    )
    return per_order.where(F.col("messages") >= 2)


def unroutable_currency_codes(unrouted: DataFrame) -> DataFrame:
    """Currency texts of accepted orders that reach no payment table.

    One row per exact text (null included), with orders and total cents, so
    that the currency mapping can be extended deliberately (e.g. 'USA').
    """
    return unrouted.groupBy("order_currency").agg(
        F.count(F.lit(1)).alias("orders"), sum_cents(to_cents(F.col("cost_total"))).alias("total_cents")
    )


def payment_history_overlap(routed: DataFrame, stored: DataFrame) -> DataFrame:
    """Order ids this run routes to a table that already holds them.

    ``routed`` and ``stored`` both carry table_name, order_id and cost_total.
    Each side is aggregated per (table, order id) before the join, so the
    join moves one row per id and side, however often an id repeats.
    """
    def per_id(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(F.col("order_id").isNotNull()).groupBy("table_name", "order_id").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            sum_cents(to_cents(F.col("cost_total"))).alias(f"{prefix}_cents"),
        )

    return per_id(routed, "new").join(per_id(stored, "stored"), ["table_name", "order_id"], "inner").select(
        "table_name", "order_id", "stored_rows", "stored_cents", "new_rows", "new_cents"
    )


# Sketches of 2**14 buckets: a standard error of 0.8%.
SKETCH_SIZE = 14


def daily_customers(orders: DataFrame) -> DataFrame:
    """``day`` (UTC date of ``publish_time``) and a ``sketch`` of its different customer IPs, of at most 16 KB."""
    return orders.groupBy(utc_date(F.col("publish_time")).alias("day")).agg(F.hll_sketch_agg("customer_ip", F.lit(SKETCH_SIZE)).alias("sketch"))


def customers_in_ranges(daily: DataFrame) -> DataFrame:
    """Estimated different customers of every range of dates, from the sketches of :func:`daily_customers` alone.

    Ranges begin and end on any date from the first to the last of ``daily``.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    # A day counts in the ranges that begin on it or earlier.
    begun = days.join(F.broadcast(span), F.lit(True)).withColumn("first_day", F.explode(F.sequence("first", "day")))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far))
    return begun.select("first_day", F.col("day").alias("last_day"), F.coalesce(estimate, F.lit(0)).cast("double").alias("customers_estimate"))
