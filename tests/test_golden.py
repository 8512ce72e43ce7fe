"""Hand-traced cases for every per-record rule, including odd inputs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cartflow.functions import address as addr
from cartflow.functions import names
from cartflow.functions.money import order_total
from cartflow.operators.analytics import outcome_counts, top_customers_by_spend
from cartflow.functions.text import strict_bigint
from cartflow.operators.orders import classify, decode_orders
from cartflow.operators.payments import target_table
from cartflow.plans.job import prepare
from cartflow.schemas import CURRENCY_TABLES_WITH_USA, MESSAGE_SCHEMA

# A made-up order: the customer, address and IP are invented for the test.
SAMPLE = {
    "order_id": "70218",
    "order_address": "914 Larkspur Terrace Suite 8, Port Amble, OR 97099",
    "order_currency": "EUR",
    "customer_ip": "198.51.100.23",
    "customer_name": "Tamsin Oyelaran",
    "customer_time": "02/Mar/2026:14:05:09",
    "cost_shipping": 11.25,
    "cost_tax": 7.4,
    "order_items": [
        {"price": 812.3, "id": "40817", "name": "Kettle"},
        {"price": 96.07, "id": "05533", "name": "Lamp"},
    ],
}


def messages(spark, payloads):
    rows = [(i, None, p if isinstance(p, bytes) else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def variant(**changes):
    order = dict(SAMPLE)
    for k, v in changes.items():
        if v is ...:
            order.pop(k)
        else:
            order[k] = v
    return json.dumps(order)


# Names made up for the test.
NAMES = [
    ("Tamsin Oyelaran", "Tamsin", "Oyelaran"),
    ("Ana Sofia Reyes", "Ana", "Sofia"),
    ("Zoë O'Neil-Park", "Zoë", "O'Neil-Park"),
    ("Ana  Reyes", "Ana", ""),
    (" Ana Reyes", "", "Ana"),
    ("Ana", "Ana", None),
    ("", "", None),
    ("Ana\tReyes Lo", "Ana\tReyes", "Lo"),
]


def test_name_split(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "n string")
    got = df.select(names.first_name(F.col("n")), names.last_name(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [(f, l) for _, f, l in NAMES]


# Addresses made up for the test:
# (address, job rules or None when rejected, written rules or None when rejected)
ADDRESSES = [
    ("12 Elm Road Suite 5, Dover, DE 19901", ["12", "Elm Road Suite 5", "Dover", "DE", "19901"], ["12", "Elm Road Suite 5", "Dover", "DE", "19901"]),
    ("221B Elm Road, Dover, DE 19901", ["", "221B Elm Road", "Dover", "DE", "19901"], ["", "221B Elm Road", "Dover", "DE", "19901"]),
    ("007 Elm Road, Port Amble, OR 97099", ["007", "Elm Road", "Port Amble", "OR", "97099"], ["007", "Elm Road", "Port Amble", "OR", "97099"]),
    ("USNS Rivera, FPO AE 09012", ["", "USNS Rivera", "FPO", "AE", "09012"], ["", "USNS Rivera", "FPO", "AE", "09012"]),
    ("Unit 4410 Box 0021, DPO AP 96201", ["", "Unit 4410 Box 0021", "DPO", "AP", "96201"], ["", "Unit 4410 Box 0021", "DPO", "AP", "96201"]),
    ("PSC 1234, Box 5678, APO AE 09012", ["", "PSC 1234", "Box 5678", "APO", "09012"], ["", "PSC 1234, Box 5678", "APO", "AE", "09012"]),
    ("12 Elm Road, Dover, DE 19901-1234", ["12", "Elm Road", "Dover", "DE 19901", "19901-1234"], ["12", "Elm Road", "Dover", "DE", "19901-1234"]),
    ("12 Elm Road, Apt 4, Dover, DE 19901", ["12", "Elm Road", "Apt 4", "Dov", "Dover"], ["12", "Elm Road, Apt 4", "Dover", "DE", "19901"]),
    ("12 Elm Road,Dover,DE 19901", ["12", "Elm Road", "Dover", "DE 1", "19901"], ["12", "Elm Road", "Dover", "DE", "19901"]),
    ("12 Elm Road, Dover, Delaware 19901", ["12", "Elm Road", "Dover", "Del", "19901"], None),
    ("12 Elm Road, Dover, DE 19901 ", ["12", "Elm Road", "Dover", "DE 19901", ""], ["12", "Elm Road", "Dover", "DE", "19901"]),
    (" 12 Elm Road, Dover, DE 19901", ["", "12 Elm Road", "Dover", "DE", "19901"], ["12", "Elm Road", "Dover", "DE", "19901"]),
    (", Dover, DE 19901", ["", "", "Dover", "", ""], ["", "", "Dover", "DE", "19901"]),
    ("12 Elm Road, New York NY 10001", ["", "12 Elm Road", "New", "York", "NY"], ["12", "Elm Road", "New York", "NY", "10001"]),
    ("12 Elm Road, Dover, DE 19901, USA", ["12", "Elm Road", "Dover", "DE", "19901"], None),
    ("", ["", "", "", "", ""], None),
    ("12 Elm Road", None, None),
    ("12 Elm Road, Dover", None, None),
    ("USNS Rivera,FPO AE 09012", None, ["", "USNS Rivera", "FPO", "AE", "09012"]),
    ("81 Kel Road, Apt 4, Port Ana, WI 53001", ["81", "Kel Road", "Apt 4", "P", "Ana"], ["81", "Kel Road, Apt 4", "Port Ana", "WI", "53001"]),
    ("4 Kel Way, Port Ana WI 53001", ["", "4 Kel Way", "Port", "Ana", "WI"], ["4", "Kel Way", "Port Ana", "WI", "53001"]),
    ("\t12 Elm Road, Dover, DE 19901\n", ["", "12 Elm Road", "Dover", "DE 1", "19901"], ["12", "Elm Road", "Dover", "DE", "19901"]),
]


@pytest.mark.parametrize("rule,pick", [("compat", 1), ("spec", 2)])
def test_address_split(spark, rule, pick):
    split = addr.split_compat if rule == "compat" else addr.split_spec
    df = spark.createDataFrame([(a,) for a, *_ in ADDRESSES], "a string")
    got = df.select(split(F.col("a")).alias("p")).collect()
    for row, case in zip(got, ADDRESSES):
        p = row.p
        parts = [p.order_building_number, p.order_street_name, p.order_city, p.order_state_code, p.order_zip_code]
        want = case[pick]
        assert (parts if p.ok else None) == want, case[0]


TOTALS = [
    (11.25, 7.4, [812.3, 96.07], 927.02),
    (5.00, 5.25, [], 10.25),
    (0.10, 0.20, [], 0.30),
    (5.00, 5.00, [50.00, 50.00], 110.00),
    (5.00, 5.00, [-20.00], -10.00),
    (5.00, 5.00, [50.00, None], None),
    (0.00, 0.00, [2.675], 2.68),
    (0.0, 0.0, [-2.675], -2.68),
    (0.1, 0.2, [0.3, 1.005], 1.61),
]


def test_order_total(spark):
    rows = [(s, t, [{"id": "1", "name": None, "price": p} for p in ps]) for s, t, ps, _ in TOTALS]
    df = spark.createDataFrame(rows, "s double, t double, items array<struct<id:string,name:string,price:double>>")
    got = [r[0] for r in df.select(order_total(F.col("s"), F.col("t"), F.col("items"))).collect()]
    assert got == [want for *_, want in TOTALS]


def test_huge_amounts_stop_no_report(spark):
    table = "usd_order_payment_history"
    rows = [(table, "a", 1.5, None), (table, "a", 1e300, None), (table, "b", 2.25, None)]
    outcomes = spark.createDataFrame(rows, "outcome string, customer_ip string, cost_total double, table_name string")
    got = {r.outcome: (r.orders, r.total_cents) for r in outcome_counts(outcomes).collect()}
    assert got[table] == (3, None) and got["unrouted"] == (0, 0) and got["bad_json"] == (0, None)
    spend = top_customers_by_spend(outcomes.withColumn("table_name", F.col("outcome"))).collect()
    assert {r.customer_ip: r.spend_cents for r in spend} == {"a": None, "b": 225}


def test_strict_bigint(spark):
    cases = [("06550", 6550), (" 42 ", 42), ("+7", 7), ("-3", -3), ("", None), ("19901-1234", None),
             ("12.5", None), ("1e3", None), ("99999999999999999999", None), (None, None), ("٣", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(strict_bigint(F.col("s"))).collect()] == [w for _, w in cases]


def test_routing_is_exact(spark):
    codes = ["USD", "EUR", "GBP", "USA", "usd", " USD", "Eur", "JPY", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(target_table(F.col("c"))).collect()]
    assert got == ["usd_order_payment_history", "eur_order_payment_history", "gbp_order_payment_history"] + [None] * 7
    with_usa = [r[0] for r in df.select(target_table(F.col("c"), CURRENCY_TABLES_WITH_USA)).collect()]
    assert with_usa[3] == "usd_order_payment_history" and with_usa[4] is None


# Payload faults are made up for the test, each a variation of the sample order.
PAYLOADS = [
    ("sample", json.dumps(SAMPLE), None),
    ("missing comma", json.dumps(SAMPLE).replace('", "order_currency"', '" "order_currency"'), "bad_json"),
    ("trailing comma", json.dumps(SAMPLE)[:-1] + ",}", "bad_json"),
    ("boolean as text", variant(customer_ip=True), "bad_json"),
    ("object as text", variant(order_currency={"code": "USD"}), "bad_json"),
    ("list as text", variant(customer_name=["Ana Reyes"]), "bad_json"),
    ("boolean as item id", variant(order_items=[{"id": False, "name": "Lamp", "price": 1.0}]), "bad_json"),
    ("text that reads like a boolean", variant(customer_ip="true"), None),
    ("single quotes", json.dumps(SAMPLE).replace('"', "'"), "bad_json"),
    ("empty", "", "bad_json"),
    ("blank", " \n\t ", "bad_json"),
    ("null", "null", "bad_json"),
    ("array", "[" + json.dumps(SAMPLE) + "]", "bad_json"),
    ("bad byte", json.dumps(SAMPLE).encode().replace(b"Tamsin", b"Tam\xffsin"), "bad_json"),
    ("tax as NaN text", variant(cost_tax="NaN"), "bad_json"),
    ("tax as bare NaN", variant(cost_tax=float("nan")), "bad_json"),
    ("tax as text", variant(cost_tax="7.4"), "bad_json"),
    ("truncated", json.dumps(SAMPLE)[:50], "bad_json"),
    ("extra key", variant(coupon_code="X1"), None),
    ("no time", variant(customer_time=...), None),
    ("no item name", variant(order_items=[{"id": "1", "price": 2.0}]), None),
    ("no items", variant(order_items=...), "bad_cost"),
    ("null price", variant(order_items=[{"id": "1", "price": None}]), "bad_cost"),
    ("no order id", variant(order_id=...), "missing_id"),
    ("null item id", variant(order_items=[{"id": None, "price": 1.0}]), "missing_id"),
    ("numeric ids", variant(order_id=70218, order_items=[{"id": 7, "price": 1.0}]), None),
    ("text after object", json.dumps(SAMPLE) + ' {"x": 1}', None),
    ("pretty printed", "\n  " + json.dumps(SAMPLE, indent=2) + "\n", None),
    ("one-word name", variant(customer_name="Ana"), "bad_name"),
    ("empty name", variant(customer_name=""), "bad_name"),
    ("no name", variant(customer_name=...), "bad_name"),
    ("tab in name", variant(customer_name="Ana\tLo"), "bad_name"),
    ("no address", variant(order_address=None), "bad_address"),
    ("street only", variant(order_address="12 Elm Road"), "bad_address"),
    ("two tokens", variant(order_address="12 Elm Road, Dover DE"), "bad_address"),
    ("empty address", variant(order_address=""), None),
    ("empty object", "{}", "bad_name"),
    ("empty cart", variant(order_items=[]), None),
]


def test_reject_reasons(spark):
    df = classify(messages(spark, [p for _, p, _ in PAYLOADS]))
    got = {r.message_id: r.reason for r in df.select("message_id", "reason").collect()}
    assert [got[i] for i in range(len(PAYLOADS))] == [want for _, _, want in PAYLOADS]


def test_decode_values(spark):
    df = decode_orders(messages(spark, [variant(order_id=42, customer_time=1774037605), "{'a': 1}"]))
    rows = {r.message_id: r for r in df.collect()}
    assert rows[0].decoded and rows[0].order_id == "42" and rows[0].customer_time == "1774037605"
    assert not rows[1].decoded and rows[1].order_id is None


def test_sample_order_end_to_end(spark):
    row = prepare(messages(spark, [json.dumps(SAMPLE)])).collect()[0]
    assert row.reason is None
    assert row.table_name == "eur_order_payment_history"
    assert [json.loads(v) for v in row["values"]] == [{"order_id": "70218", "item_list": ["40817", "05533"]}]
    assert (row.order_id, tuple(row.order_address), row.customer_first_name, row.customer_last_name) == (
        70218, (914, "Larkspur Terrace Suite 8", "Port Amble", "OR", 97099), "Tamsin", "Oyelaran")
    assert (row.customer_ip, row.cost_total) == ("198.51.100.23", 927.02)


def test_fail_mode_stops_on_first_reject(spark):
    good = prepare(messages(spark, [json.dumps(SAMPLE)]), on_error="fail").collect()
    assert len(good) == 1 and good[0].reason is None
    with pytest.raises(Exception, match="rejected: bad_name"):
        prepare(messages(spark, [json.dumps(SAMPLE), variant(customer_name="Ana")]), on_error="fail").collect()
