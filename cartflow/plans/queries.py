"""Named queries of the order job, each a function of (spark, base folder).

``base`` holds the input tables as ``{base}/{name}.parquet``.  Every query
reads whole tables; none samples or caps rows.  Queries that write (sinks,
appends, streams) put their outputs in a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import analytics, forecasts, history, orders, payments, prices, stock
from cartflow.operators.messages import dedupe_redeliveries, once_per_message, republished_payloads
from cartflow.plans.job import HISTORICAL_RULES, WRITTEN_RULES, JobRules, replay_rejects, run_backfill
from cartflow.plans.sinks import Destination, OrderSinks
from cartflow.schemas import (
    CURRENCY_TABLES_WITH_USA,
    DEFAULT_CURRENCY_TABLES,
    ENRICHED_COLUMNS,
    PAYMENT_TABLES,
    TABLE_CURRENCY,
    UNROUTED,
)
from cartflow.session import new_run_folder
from cartflow.sources.tables import (
    STOCK_COUNTS,
    read_messages,
    read_payment_history,
    read_stock_counts,
    table_path,
)
from cartflow.sources.streams import message_table_source
from cartflow.streaming import reports, sessions
from cartflow.streaming.order_stream import start_order_stream

# Each writing query fills a fresh folder with this one load.
LOAD = "all"

# --- shared inputs -------------------------------------------------------------
#
# Every query parses the raw deliveries, keeps only the columns it needs and
# then drops redeliveries with ``once_per_message``, so the one shuffle that
# deduplication costs carries narrow rows, never whole payloads.


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    """Decoded orders with publish_time and payload (before deduplication)."""
    return orders.decode(read_messages(spark, base)).where(F.col("decoded"))


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return orders.classify(read_messages(spark, base))


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    """Accepted, enriched orders with publish_time and payload (before deduplication)."""
    return orders.accepted(_classified(spark, base))


def _typed(spark: SparkSession, base: str) -> DataFrame:
    """Routed accepted orders in the typed table shape, with publish_time, one per message."""
    acc = _accepted(spark, base)
    routed = acc.select("*", payments.target_table(F.col("order_currency")).alias("table_name"))
    return once_per_message(
        routed.where(F.col("table_name").isNotNull()).select(
            "message_id", "publish_time", "table_name", *payments.typed_columns()
        )
    )


def _updates(spark: SparkSession, base: str) -> DataFrame:
    """Stock updates with publish_time, one per accepted message."""
    acc = _accepted(spark, base).select("message_id", "publish_time", "order_id", "order_items")
    return once_per_message(stock.stock_updates(acc))


def _staged(rows: DataFrame, run: str) -> DataFrame:
    """``rows`` written once under ``run`` and read back, so that several outputs parse no payload again."""
    rows.write.parquet(f"{run}/staged")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{run}/staged")


# --- messages ------------------------------------------------------------------


def redelivery_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct message_id."""
    return dedupe_redeliveries(read_messages(spark, base))


def republished_orders(spark: SparkSession, base: str) -> DataFrame:
    """Payloads published under two or more message ids."""
    return republished_payloads(read_messages(spark, base))


def decode_orders(spark: SparkSession, base: str) -> DataFrame:
    """Each message's payload as a typed order row, or decoded=false."""
    return once_per_message(orders.decode_orders(read_messages(spark, base)))


def extra_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Top-level payload keys outside the order schema, with message counts."""
    return orders.extra_keys(read_messages(spark, base))


def order_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time from customer_time and lag behind publish time."""
    return once_per_message(analytics.event_times(_decoded(spark, base)))


def order_items_flat(spark: SparkSession, base: str) -> DataFrame:
    """One row per cart entry of every decodable order."""
    return once_per_message(orders.order_items_flat(_decoded(spark, base)))


# --- enrichment ----------------------------------------------------------------


def split_customer_name(spark: SparkSession, base: str) -> DataFrame:
    """First and second space-separated token of each decoded customer name."""
    return once_per_message(orders.split_customer_name(_decoded(spark, base)))


def split_street_address(spark: SparkSession, base: str) -> DataFrame:
    """Job-rule split of addresses with three or more comma segments."""
    return once_per_message(orders.split_street_addresses(_decoded(spark, base)))


def split_military_address(spark: SparkSession, base: str) -> DataFrame:
    """Job-rule split of addresses with fewer than three comma segments."""
    return once_per_message(orders.split_military_addresses(_decoded(spark, base)))


def split_address_spec(spark: SparkSession, base: str) -> DataFrame:
    """Split of every decoded address by the written requirement."""
    return once_per_message(orders.split_spec_addresses(_decoded(spark, base)))


def address_mode_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Addresses whose job-rule and written-rule parts differ."""
    return once_per_message(orders.address_mode_disagreement(_decoded(spark, base)))


def order_cost_total(spark: SparkSession, base: str) -> DataFrame:
    """Exact total of each decoded order whose amounts are all present."""
    return once_per_message(orders.order_cost_totals(_decoded(spark, base)))


def enrich_orders(spark: SparkSession, base: str) -> DataFrame:
    """Accepted orders with split name, split address and total."""
    return once_per_message(_accepted(spark, base).select(*ENRICHED_COLUMNS))


def reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages set aside, with raw payload and first failing reason.

    Writes them to a rejects table and returns them.
    """
    rejected = once_per_message(orders.rejects(_classified(spark, base)))
    sinks = OrderSinks(new_run_folder(spark, "rejects"))
    sinks.create(spark)
    sinks.write_rejects(rejected, LOAD)
    return sinks.read_rejects(spark)


# --- payments ------------------------------------------------------------------


def payment_record(spark: SparkSession, base: str) -> DataFrame:
    """Payment record of each accepted order, parts as text."""
    return once_per_message(payments.payment_records(_accepted(spark, base)))


def filter_usd(spark: SparkSession, base: str) -> DataFrame:
    """Payment records of orders whose currency is exactly USD."""
    return once_per_message(payments.filter_currency(_accepted(spark, base), "USD"))


def filter_eur(spark: SparkSession, base: str) -> DataFrame:
    """Payment records of orders whose currency is exactly EUR."""
    return once_per_message(payments.filter_currency(_accepted(spark, base), "EUR"))


def filter_gbp(spark: SparkSession, base: str) -> DataFrame:
    """Payment records of orders whose currency is exactly GBP."""
    return once_per_message(payments.filter_currency(_accepted(spark, base), "GBP"))


def route_payments(spark: SparkSession, base: str) -> DataFrame:
    """Target payment table of each accepted order (null when unrouted)."""
    return once_per_message(payments.route_payments(_accepted(spark, base), DEFAULT_CURRENCY_TABLES))


def route_payments_with_usa(spark: SparkSession, base: str) -> DataFrame:
    """Routing with the dollar code USA also reaching the USD table."""
    return once_per_message(payments.route_payments(_accepted(spark, base), CURRENCY_TABLES_WITH_USA))


def unrouted_orders(spark: SparkSession, base: str) -> DataFrame:
    """Accepted orders that no payment table receives."""
    return once_per_message(payments.unrouted_orders(_accepted(spark, base)))


def payment_history_typed(spark: SparkSession, base: str) -> DataFrame:
    """Routed payment records in the declared table schema.

    Creates the three payment tables (empty ones included) with that schema,
    writes each its rows, and returns the records with their message ids.
    """
    run = new_run_folder(spark, "typed")
    typed = _staged(_typed(spark, base).drop("publish_time"), run)
    sinks = OrderSinks(f"{run}/tables")
    sinks.create(spark)
    for table in sinks.tables:
        sinks.write_table(table, typed.where(F.col("table_name") == F.lit(table)), LOAD)
    return typed


# --- stock ---------------------------------------------------------------------


def stock_update(spark: SparkSession, base: str) -> DataFrame:
    """Order id and item ids of each accepted order."""
    return _updates(spark, base).select("message_id", "order_id", "item_list")


def encode_stock_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each stock update as a JSON message body."""
    return stock.encode_stock_messages(_updates(spark, base))


def stock_update_per_item(spark: SparkSession, base: str) -> DataFrame:
    """One message per cart entry, with integer ids."""
    return stock.stock_updates_per_item(_updates(spark, base))


def stock_update_publish(spark: SparkSession, base: str) -> DataFrame:
    """Write one JSON message per accepted order to the stock-update folder.

    Returns the published messages with their message ids.
    """
    run = new_run_folder(spark, "stock-publish")
    messages = _staged(stock.encode_stock_messages(_updates(spark, base)), run)
    sinks = OrderSinks(f"{run}/out")
    sinks.create(spark)
    sinks.write_stock(messages, LOAD)
    return messages


def item_demand(spark: SparkSession, base: str) -> DataFrame:
    """Units and orders per listed item id, and whether the catalog knows it."""
    return stock.item_demand(_updates(spark, base), read_stock_counts(spark, base))


def unknown_item_ids(spark: SparkSession, base: str) -> DataFrame:
    """Listed item ids the catalog lacks."""
    return stock.unknown_item_ids(_updates(spark, base), read_stock_counts(spark, base))


def stock_count_apply(spark: SparkSession, base: str) -> DataFrame:
    """Units listed against each catalog item and its count after the month.

    Also writes the stock table with the new counts merged in by item_id.
    """
    counts = read_stock_counts(spark, base)
    applied = stock.stock_count_apply(_updates(spark, base), counts)
    folder = new_run_folder(spark, "stock-counts")
    applied.write.parquet(f"{folder}/applied")
    applied = spark.read.parquet(f"{folder}/applied")
    stock.updated_stock_table(applied, counts).write.parquet(f"{folder}/{STOCK_COUNTS}.parquet")
    return applied


def stock_shortfall(spark: SparkSession, base: str) -> DataFrame:
    """Catalog items whose count falls below zero after the updates."""
    return stock.stock_shortfall(stock.stock_count_apply(_updates(spark, base), read_stock_counts(spark, base)))


def stock_level_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily units and end-of-day count of every catalog item."""
    daily = _staged(stock.daily_units(_updates(spark, base)), new_run_folder(spark, "daily-units"))
    return stock.stock_level_daily(daily, read_stock_counts(spark, base))


def item_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Demand of each catalog item forecast for the last seven dates, next to what was ordered."""
    levels = stock_level_daily(spark, base).select("item_id", "day", "units")
    return forecasts.demand_forecast(_staged(levels, new_run_folder(spark, "daily-demand")))


def stock_backorders(spark: SparkSession, base: str) -> DataFrame:
    """Cart entries that the stock does not cover, first published first served."""
    entries = _staged(stock.cart_entries(_updates(spark, base)), new_run_folder(spark, "cart-entries"))
    return stock.backorders(entries, read_stock_counts(spark, base))


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """The ten items most often in the same cart as each item."""
    return stock.bought_together(_staged(stock.carts(_updates(spark, base)), new_run_folder(spark, "carts")))


def heavy_hitter_items(spark: SparkSession, base: str) -> DataFrame:
    """Item ids listed by more than 1% of accepted orders."""
    return stock.heavy_hitter_items(_updates(spark, base))


# --- reports -------------------------------------------------------------------


def revenue_by_state(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per payment table and state code."""
    return analytics.revenue_by_state(_typed(spark, base))


def daily_revenue_by_currency(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per UTC publish date and payment table."""
    return analytics.daily_revenue(_typed(spark, base))


def top_customers_by_spend(spark: SparkSession, base: str) -> DataFrame:
    """The ten customer IPs with the highest spend in each payment table."""
    return analytics.top_customers_by_spend(_typed(spark, base))


def approx_distinct_customers_by_currency(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct customer IPs per payment table."""
    return analytics.approx_distinct_customers(_typed(spark, base))


def approx_order_total_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of totals per payment table."""
    return analytics.approx_total_percentiles(_typed(spark, base))


def approx_event_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and estimated percentiles of the publish lag."""
    return analytics.approx_lag_percentiles(order_event_time(spark, base))


def _outcomes(spark: SparkSession, base: str) -> DataFrame:
    classified = _classified(spark, base)
    outcome = F.coalesce(F.col("reason"), payments.target_table(F.col("order_currency")), F.lit(UNROUTED))
    return once_per_message(classified.select("message_id", "publish_time", "reason", outcome.alias("outcome"), "cost_total"))


def reject_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Messages, accepted orders and rejects by reason per UTC hour."""
    return analytics.reject_rate_by_hour(_outcomes(spark, base))


def order_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages and total cents per outcome, all nine outcomes."""
    return analytics.outcome_counts(_outcomes(spark, base))


def customer_order_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each customer IP, separated by 30-minute pauses."""
    acc = _accepted(spark, base).select("message_id", "customer_ip", "publish_time", "cost_total")
    return analytics.customer_sessions(once_per_message(acc))


def customer_counts_any_range(spark: SparkSession, base: str) -> DataFrame:
    """Estimated different customers of every range of dates, from one small stored summary per date."""
    acc = once_per_message(_accepted(spark, base).select("message_id", "publish_time", "customer_ip"))
    return analytics.customers_in_ranges(_staged(analytics.daily_customers(acc), new_run_folder(spark, "daily-customers")))


def cart_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Cart entries priced differently from the item's last earlier sale in the same currency."""
    orders_with_time = _decoded(spark, base).select("message_id", "publish_time", "order_currency", F.posexplode("order_items").alias("position", "item"))
    entries = orders_with_time.select(
        "message_id", "publish_time", "position", F.col("item.id").alias("item_id"), "order_currency", F.col("item.price").alias("price")
    ).dropna(subset=["item_id", "order_currency", "price"])
    return prices.price_changes(_staged(once_per_message(entries), new_run_folder(spark, "cart-prices")))


def unroutable_currency_codes(spark: SparkSession, base: str) -> DataFrame:
    """Currency texts of accepted orders that no payment table receives."""
    return analytics.unroutable_currency_codes(unrouted_orders(spark, base))


def payment_history_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Order ids routed by this run that the stored payment tables already hold."""
    stored = history.union_tables(read_payment_history(spark, base))
    return analytics.payment_history_overlap(_typed(spark, base), stored)


def order_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Order ids shared by two or more accepted messages."""
    acc = _accepted(spark, base).select(
        "message_id", "order_id", F.sha2(F.col("payload"), 256).alias("digest"), "cost_total"
    )
    return analytics.order_id_conflicts(once_per_message(acc))


# --- stored payment history ----------------------------------------------------


def payment_history_union(spark: SparkSession, base: str) -> DataFrame:
    """The three stored payment tables as one, with a currency column."""
    return history.union_tables(read_payment_history(spark, base), label="currency", values=TABLE_CURRENCY)


def payment_history_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored payment rows per table, with their copy counts."""
    return history.dedupe_rows(history.union_tables(read_payment_history(spark, base)))


# --- whole job -----------------------------------------------------------------


def order_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the job over the whole message table as one batch load.

    Writes the three payment tables, stock updates and rejects, and returns
    the payment rows with ``table_name``.
    """
    run = new_run_folder(spark, "backfill")
    sinks = OrderSinks(f"{run}/out")
    run_backfill(spark, read_messages(spark, base), sinks, LOAD, f"{run}/staging")
    return sinks.read_tables(spark)


def payment_history_append(spark: SparkSession, base: str) -> DataFrame:
    """Append this run's payment rows to the existing payment-history tables.

    The stored tables stay where they are and are never rewritten; the run
    is written as its own load next to them, so running it again replaces
    only its own rows.  Returns each table's full content.
    """
    run = new_run_folder(spark, "append")
    sinks = OrderSinks(f"{run}/tables", earlier={t: table_path(base, t) for t in PAYMENT_TABLES})
    sinks.create(spark)
    typed = _staged(_typed(spark, base), run)
    for table in sinks.tables:
        sinks.write_table(table, typed.where(F.col("table_name") == F.lit(table)), LOAD)
    return sinks.read_tables(spark)


def payment_history_reload(spark: SparkSession, base: str) -> DataFrame:
    """Load the month, then correct that load under the written rules.

    The correction takes the place of all that the first run wrote, in every
    table, and leaves earlier rows as they are.  Returns each table's content.
    """
    run = new_run_folder(spark, "reload")
    earlier = {t: table_path(base, t) for t in PAYMENT_TABLES}
    run_backfill(spark, read_messages(spark, base), OrderSinks(f"{run}/tables", earlier=earlier), LOAD, f"{run}/staging")
    corrected = OrderSinks(f"{run}/tables", CURRENCY_TABLES_WITH_USA, earlier)
    run_backfill(spark, read_messages(spark, base), corrected, LOAD, f"{run}/staging", rules=WRITTEN_RULES)
    return corrected.read_tables(spark)


def payment_history_reload_changes(spark: SparkSession, base: str) -> DataFrame:
    """Load the month, replay its rejects and correct the load; return the payment rows that the correction added and removed."""
    run = new_run_folder(spark, "reload-changes")
    earlier = {t: table_path(base, t) for t in PAYMENT_TABLES}
    run_backfill(spark, read_messages(spark, base), OrderSinks(f"{run}/tables", earlier=earlier), LOAD, f"{run}/staging")
    corrected = OrderSinks(f"{run}/tables", CURRENCY_TABLES_WITH_USA, earlier)
    replay_rejects(spark, corrected, LOAD, f"{run}/staging", WRITTEN_RULES)
    # Stored rows are never replaced, so this still reads what was there before the correction.
    before = corrected.read_tables(spark)
    run_backfill(spark, read_messages(spark, base), corrected, LOAD, f"{run}/staging", rules=WRITTEN_RULES)
    return history.row_changes(before, corrected.read_tables(spark))


def reject_replay(spark: SparkSession, base: str) -> DataFrame:
    """Run the job, then judge what it set aside again under the written rules.

    Returns each such message with its first reason and what became of it.
    """
    run = new_run_folder(spark, "replay")
    run_backfill(spark, read_messages(spark, base), OrderSinks(f"{run}/out"), LOAD, f"{run}/staging")
    sinks = OrderSinks(f"{run}/out", CURRENCY_TABLES_WITH_USA)
    replayed = replay_rejects(spark, sinks, LOAD, f"{run}/staging", WRITTEN_RULES)
    outcome = F.coalesce("reason", "table_name", F.lit(UNROUTED))
    return replayed.select("message_id", "first_reason", outcome.alias("outcome"))


# --- streams -------------------------------------------------------------------


def _stream_job(spark: SparkSession, base: str, rules: JobRules = HISTORICAL_RULES, **sink_options) -> OrderSinks:
    run = new_run_folder(spark, "stream")
    sinks = OrderSinks(f"{run}/out", **sink_options)
    query = start_order_stream(
        spark,
        sinks=sinks,
        checkpoint=f"{run}/checkpoint",
        rules=rules,
        **message_table_source(spark, base),
    )
    query.awaitTermination()
    return sinks


def order_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream the message table through the job; return the payment rows written."""
    return _stream_job(spark, base).read_tables(spark)


def order_job_as_specified(spark: SparkSession, base: str) -> DataFrame:
    """Stream the job under the written rules; return the payment rows written.

    Suites stay in the street line, the code USA counts as dollars, and stock
    messages go out per cart entry with integer ids.
    """
    return _stream_job(spark, base, WRITTEN_RULES, currency_tables=CURRENCY_TABLES_WITH_USA).read_tables(spark)


def order_job_any_format(spark: SparkSession, base: str) -> DataFrame:
    """Stream the job into ORC payment tables of text columns and packed JSON stock messages; return the payment rows."""
    sinks = {"tables_to": Destination("orc", {"compression": "zlib"}), "stock_to": Destination("json", {"compression": "gzip"})}
    return _stream_job(spark, base, **sinks, typed=False).read_tables(spark)


def stream_payment_sinks(spark: SparkSession, base: str) -> DataFrame:
    """Stream the job; return the rows of the three payment tables."""
    return _stream_job(spark, base).read_tables(spark)


def stream_stock_sink(spark: SparkSession, base: str) -> DataFrame:
    """Stream the job; return the stock-update messages written."""
    return _stream_job(spark, base).read_stock(spark)


def _stream_report(spark: SparkSession, base: str, name: str, start) -> tuple[str, object]:
    run = new_run_folder(spark, name)
    target = f"{run}/out"
    query = start(spark, target=target, checkpoint=f"{run}/checkpoint", **message_table_source(spark, base))
    query.awaitTermination()
    return target, query


def stream_order_source(spark: SparkSession, base: str) -> DataFrame:
    """Copy the raw message stream; return what landed."""
    target, _ = _stream_report(spark, base, "source", reports.start_source_copy)
    return reports.read_archive(spark, target)


def order_landing_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive each distinct message once; return the archive."""
    target, _ = _stream_report(spark, base, "archive", reports.start_landing_archive)
    return reports.read_archive(spark, target)


def item_demand_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running units and orders per item id kept by a stream."""
    target, _ = _stream_report(spark, base, "item-demand", reports.start_item_demand)
    return reports.read_latest(spark, target).select("item_id", "units", "orders")


def hourly_revenue_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly publish-time revenue windows per payment table kept by a stream."""
    target, _ = _stream_report(spark, base, "hourly-revenue", reports.start_hourly_revenue)
    return reports.read_latest(spark, target)


def customer_order_sessions_stream(spark: SparkSession, base: str) -> DataFrame:
    """Customer sessions kept by a stream over the message table, read back whole."""
    run = new_run_folder(spark, "sessions")
    query = sessions.start_customer_sessions(
        spark,
        target=f"{run}/out",
        checkpoint=f"{run}/checkpoint",
        **message_table_source(spark, base),
    )
    query.awaitTermination()
    return sessions.read_sessions(spark, f"{run}/out")


def late_data_windowed_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Hourly event-time revenue per payment table, closed behind a watermark."""
    target, _ = _stream_report(spark, base, "late-revenue", reports.start_late_data_revenue)
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, table_name string, orders bigint, revenue_cents bigint"
    ).parquet(target)


