"""Queries over the stored tables, compared row by row with the Python model."""

from __future__ import annotations

import json

from cartflow.plans import queries as q
from tests import model

PARTS = ["order_building_number", "order_street_name", "order_city", "order_state_code", "order_zip_code"]


def accepted(exp):
    return {m: e["order"] for m, e in exp.items() if e["order"] is not None}


def test_redelivery_dedupe(spark, base, expected):
    exp = expected(base)
    rows = q.redelivery_dedupe(spark, base).collect()
    assert len(rows) == len(exp)
    assert {r.message_id: bytes(r.payload) for r in rows} == {m: e["payload"] for m, e in exp.items()}


def test_decode_orders(spark, base, expected):
    exp = expected(base)
    rows = {r.message_id: r for r in q.decode_orders(spark, base).collect()}
    assert set(rows) == set(exp)
    for m, e in exp.items():
        d, r = e["decoded"], rows[m]
        assert r.decoded == (d is not None), m
        if d is None:
            assert r.order_id is None and r.order_items is None
            continue
        for f in model.FIELDS[:-1]:
            assert getattr(r, f) == d[f] or (d[f] != d[f] and getattr(r, f) != getattr(r, f)), (m, f)
        items = None if r.order_items is None else [i.asDict() for i in r.order_items]
        assert items == d["order_items"], m


def test_reject_quarantine(spark, base, expected):
    exp = {m: (e["reason"], e["payload"]) for m, e in expected(base).items() if e["reason"]}
    got = {r.message_id: (r.reason, bytes(r.payload)) for r in q.reject_quarantine(spark, base).collect()}
    assert got == exp


def test_enrich_orders(spark, base, expected):
    exp = accepted(expected(base))
    got = {r.message_id: r.asDict(recursive=True) for r in q.enrich_orders(spark, base).collect()}
    assert set(got) == set(exp)
    for m, e in exp.items():
        g = got[m]
        for k in ["order_id", "order_currency", "customer_ip", "customer_time", "customer_first_name",
                  "customer_last_name", *PARTS, "cost_total", "cost_shipping", "cost_tax"]:
            assert g[k] == e[k], (m, k)
        assert g["order_items"] == e["order_items"], m


def test_payment_history_typed(spark, base, expected):
    exp = accepted(expected(base))
    got = {r.message_id: r for r in q.payment_history_typed(spark, base).collect()}
    want = {m: e for m, e in exp.items() if e["order_currency"] in model.TABLES}
    assert set(got) == set(want)
    for m, e in want.items():
        r = got[m]
        assert r.table_name == model.TABLES[e["order_currency"]]
        assert r.order_id == model.strict_int(e["order_id"])
        a = r.order_address
        assert a.order_building_number == model.strict_int(e["order_building_number"])
        assert a.order_zip_code == model.strict_int(e["order_zip_code"])
        assert (a.order_street_name, a.order_city, a.order_state_code) == (
            e["order_street_name"], e["order_city"], e["order_state_code"])
        assert r.cost_total == e["cost_total"]


def test_routing_and_unrouted(spark, base, expected):
    exp = accepted(expected(base))
    routes = {r.message_id: r.target_table for r in q.route_payments(spark, base).collect()}
    assert routes == {m: model.TABLES.get(e["order_currency"]) for m, e in exp.items()}
    unrouted = {r.message_id: (r.order_currency, r.cost_total) for r in q.unrouted_orders(spark, base).collect()}
    assert unrouted == {m: (e["order_currency"], e["cost_total"]) for m, e in exp.items()
                        if e["order_currency"] not in model.TABLES}
    usa = {r.message_id: r.target_table for r in q.route_payments_with_usa(spark, base).collect()}
    tables = dict(model.TABLES, USA=model.TABLES["USD"])
    assert usa == {m: tables.get(e["order_currency"]) for m, e in exp.items()}


def test_filters(spark, base, expected):
    exp = accepted(expected(base))
    for code, fn in [("USD", q.filter_usd), ("EUR", q.filter_eur), ("GBP", q.filter_gbp)]:
        rows = fn(spark, base).collect()
        assert {r.message_id for r in rows} == {m for m, e in exp.items() if e["order_currency"] == code}
        for r in rows:
            assert list(r.order_address) == [exp[r.message_id][p] for p in PARTS]


def test_stock_messages(spark, base, expected):
    exp = accepted(expected(base))
    updates = {r.message_id: (r.order_id, r.item_list) for r in q.stock_update(spark, base).collect()}
    assert updates == {m: (e["order_id"], [i["id"] for i in e["order_items"]]) for m, e in exp.items()}
    encoded = {r.message_id: json.loads(r.value) for r in q.encode_stock_messages(spark, base).collect()}
    assert encoded == {m: {"order_id": o, "item_list": l} for m, (o, l) in updates.items()}
    per_item = q.stock_update_per_item(spark, base).collect()
    want = {(m, i): (model.strict_int(o), model.strict_int(x)) for m, (o, l) in updates.items() for i, x in enumerate(l)}
    assert {(r.message_id, r.position): (r.order_id, r.item_id) for r in per_item} == want
    for r in per_item:
        assert json.loads(r.value) == {"order_id": r.order_id, "item_list": [r.item_id]}


def test_splits(spark, base, expected):
    exp = expected(base)
    decoded = {m: e["decoded"] for m, e in exp.items() if e["decoded"] is not None}
    names = {r.message_id: (r.customer_first_name, r.customer_last_name) for r in q.split_customer_name(spark, base).collect()}
    assert names == {m: model.name_split(d["customer_name"]) for m, d in decoded.items() if d["customer_name"] is not None}
    street = {r.message_id: [r[p] for p in PARTS] for r in q.split_street_address(spark, base).collect()}
    assert street == {m: model.street_split(d["order_address"]) for m, d in decoded.items()
                      if d["order_address"] is not None and len(d["order_address"].split(",")) >= 3}
    military = {r.message_id: ([r[p] for p in PARTS] if r.ok else None) for r in q.split_military_address(spark, base).collect()}
    assert military == {m: model.military_split(d["order_address"]) for m, d in decoded.items()
                        if d["order_address"] is not None and len(d["order_address"].split(",")) < 3}
    spec = {r.message_id: ([r[p] for p in PARTS] if r.ok else None) for r in q.split_address_spec(spark, base).collect()}
    assert spec == {m: model.spec_split(d["order_address"]) for m, d in decoded.items() if d["order_address"] is not None}


def test_address_mode_disagreement(spark, base, expected):
    exp = expected(base)
    want = {}
    for m, e in exp.items():
        d = e["decoded"]
        if d is None or d["order_address"] is None:
            continue
        c = model.compat_split(d["order_address"]) or [None] * 5
        s = model.spec_split(d["order_address"]) or [None] * 5
        if c != s:
            want[m] = c + s
    rows = q.address_mode_disagreement(spark, base).collect()
    assert {r.message_id: list(r)[2:] for r in rows} == want


def test_order_cost_total(spark, base, expected):
    exp = expected(base)
    want = {}
    for m, e in exp.items():
        d = e["decoded"]
        if d is None or d["cost_shipping"] is None or d["cost_tax"] is None or d["order_items"] is None:
            continue
        if any(i is None or i["price"] is None for i in d["order_items"]):
            continue
        want[m] = (len(d["order_items"]), model.total(d["cost_shipping"], d["cost_tax"], d["order_items"]))
    got = {r.message_id: (r.n_items, r.cost_total) for r in q.order_cost_total(spark, base).collect()}
    assert got == want


def test_order_items_flat(spark, base, expected):
    exp = expected(base)
    want = {}
    for m, e in exp.items():
        d = e["decoded"]
        for i, it in enumerate((d or {}).get("order_items") or []):
            it = it or {"id": None, "name": None, "price": None}
            want[(m, i)] = (d["order_id"], d["order_currency"], it["id"], it["name"], it["price"])
    rows = q.order_items_flat(spark, base).collect()
    assert {(r.message_id, r.position): (r.order_id, r.order_currency, r.item_id, r.item_name, r.price) for r in rows} == want


def test_extra_keys(spark, base, expected):
    exp = expected(base)
    counts: dict[str, int] = {}
    for e in exp.values():
        if e["decoded"] is None:
            continue
        obj, _ = json.JSONDecoder().raw_decode(e["payload"].decode("utf-8").lstrip())
        for k in set(obj) - set(model.FIELDS):
            counts[k] = counts.get(k, 0) + 1
    assert {r.key_name: r.messages for r in q.extra_key_inventory(spark, base).collect()} == counts
