"""Changes to stored payment rows: order times added in mid-stream, and customers erased."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from cartflow.plans import interruptions, queries as q
from cartflow.plans.interruptions import SteppedStream
from cartflow.plans.sinks import ARCHIVE, OrderSinks
from cartflow.plans.upkeep import PERSONAL_COLUMNS, add_order_time, erase_customers
from cartflow.schemas import PAYMENT_TABLES
from cartflow.sources.tables import read_messages, read_payment_history, table_path
from tests import model
from tests.conftest import load_messages


def bag(df):
    return collections.Counter(map(str, df.collect()))


def test_order_times_added_in_mid_stream(spark, base):
    found = interruptions.payment_history_add_time(spark, base)
    assert bag(found.drop("order_time")) == bag(q.payment_history_append(spark, base))

    # Rows of the month, told apart by what they hold of their message.
    times = {r.message_id: r.event_time for r in q.order_event_time(spark, base).collect()}
    routed = q.payment_history_typed(spark, base).collect()
    month = collections.Counter((r.table_name, r.order_id, r.customer_ip, r.cost_total, times[r.message_id]) for r in routed)
    earlier = read_payment_history(spark, base)
    before = collections.Counter((t, r.order_id, r.customer_ip, r.cost_total, None) for t, df in earlier.items() for r in df.collect())
    assert collections.Counter((r.table_name, r.order_id, r.customer_ip, r.cost_total, r.order_time) for r in found.collect()) == month + before


def test_order_times_need_the_column_and_the_message(spark, small_base, tmp_path):
    with pytest.raises(ValueError):
        add_order_time(spark, OrderSinks(str(tmp_path), timed=True), read_messages(spark, small_base))


def test_erased_customers_stay_away(spark, base):
    stream = SteppedStream.of(spark, base, "erasure")
    sinks = OrderSinks(f"{stream.run}/out", earlier={t: table_path(base, t) for t in PAYMENT_TABLES}, archived=True)
    stream.go(sinks, ("ledger", stream.batches - 1))
    messages = load_messages(base)
    assert {r.message_id: bytes(r.payload) for r in sinks.read_archive(spark).collect()} == {m: p for m, (_, p) in messages.items()}

    listed = lambda ip: ip is not None and ip.endswith("3")
    stored, rejected = sinks.read_tables(spark), {r.message_id for r in sinks.read_rejects(spark).collect()}
    blank = [F.when(~F.coalesce(F.col("customer_ip").endswith("3"), F.lit(False)), F.col(c)).alias(c) for c in PERSONAL_COLUMNS]
    wanted = bag(stored.select("table_name", "order_id", *blank, "cost_total"))
    assert wanted != bag(stored)
    ips = {o["customer_ip"] for _, p in messages.values() if (o := model.decode(p))} | {r.customer_ip for r in stored.collect()}
    customers = spark.createDataFrame([(ip,) for ip in ips if listed(ip)] * 2 + [(None,)], "customer_ip string")
    kept = {m for m, (_, p) in messages.items() if not ((o := model.decode(p)) and listed(o["customer_ip"]))}

    before = sinks.ledger(spark).current()
    left = erase_customers(spark, sinks, customers)
    assert {*sinks.earlier.values(), *(f"{sinks.root}/{p.folder}" for p in before.parts if p.output == ARCHIVE)} <= set(left)

    def check():
        assert bag(sinks.read_tables(spark)) == wanted
        assert {r.message_id for r in sinks.read_archive(spark).collect()} == kept
        assert {r.message_id for r in sinks.read_rejects(spark).collect()} == rejected & kept

    check()
    # The stream repeats its last micro-batch, small files are merged, and the erasure is asked for again.
    stream.go(sinks)
    sinks.compact(spark)
    erase_customers(spark, sinks, customers)
    check()
    # No folder that counts is among those to delete.
    assert not {f"{sinks.root}/{p.folder}" for p in sinks.ledger(spark).current().parts} & set(left)
