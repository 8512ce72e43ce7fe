"""The job under its written rules and in other formats, replays, reloads, and the stock queue."""

from __future__ import annotations

import collections
import itertools
import json

from cartflow.plans import queries as q
from cartflow.plans.job import WRITTEN_RULES, replay_rejects, run_backfill
from cartflow.plans.sinks import OrderSinks
from cartflow.schemas import ADDRESS_PARTS, CURRENCY_TABLES_WITH_USA
from cartflow.sources.streams import MessageFormat
from cartflow.sources.tables import read_messages, read_payment_history
from cartflow.streaming.order_stream import start_order_stream
from tests import model
from tests.conftest import load_messages, load_stock_counts

TABLES_WITH_USA = model.TABLES | {"USA": model.TABLES["USD"]}


def bag(df):
    return collections.Counter(df.collect())


def payment_row(table, o, typed):
    convert = model.strict_int if typed else lambda text: text
    number, *middle, code = [o[p] for p in ADDRESS_PARTS]
    address = (convert(number), *middle, convert(code))
    return (table, convert(o["order_id"]), address, o["customer_first_name"], o["customer_last_name"], o["customer_ip"], o["cost_total"])


def payment_rows(orders, tables, typed=True):
    return collections.Counter(payment_row(tables[o["order_currency"]], o, typed) for o in orders if o["order_currency"] in tables)


def written(base):
    """What the written rules make of each message: reason and order."""
    return {m: model.enrich(m, payload, model.spec_split) for m, (_, payload) in load_messages(base).items()}


def test_written_rules(spark, base):
    orders = [o for _, o in written(base).values() if o]
    sinks = q._stream_job(spark, base, WRITTEN_RULES, currency_tables=CURRENCY_TABLES_WITH_USA)
    assert bag(sinks.read_tables(spark)) == payment_rows(orders, TABLES_WITH_USA)
    sent = collections.Counter(r.value for r in sinks.read_stock(spark).collect())
    assert sent == collections.Counter(
        json.dumps({"order_id": model.strict_int(o["order_id"]), "item_list": [model.strict_int(i["id"])]}, separators=(",", ":"))
        for o in orders
        for i in o["order_items"]
    )


def test_other_formats_change_no_row(spark, base, expected):
    orders = [e["order"] for e in expected(base).values() if e["order"]]
    assert bag(q.order_job_any_format(spark, base)) == payment_rows(orders, model.TABLES, typed=False)


def test_messages_in_another_format(spark, small_base, tmp_path):
    rows = read_messages(spark, small_base).selectExpr("message_id AS id", "publish_time AS at", "payload AS body")
    rows.write.orc(str(tmp_path / "landing"))
    sinks = OrderSinks(str(tmp_path / "out"))
    stored = MessageFormat("orc", message_id="id", publish_time="at", payload="body")
    start_order_stream(spark, str(tmp_path / "landing"), sinks, str(tmp_path / "ck"), message_format=stored).awaitTermination()
    assert bag(sinks.read_tables(spark)) == bag(q.order_backfill_job(spark, small_base))


def test_replayed_rejects(spark, base, expected, tmp_path):
    first = {m: e["reason"] for m, e in expected(base).items() if e["reason"]}
    again = {m: v for m, v in written(base).items() if m in first}
    want = {m: (first[m], r or TABLES_WITH_USA.get(o["order_currency"], "unrouted")) for m, (r, o) in again.items()}
    assert {r.message_id: (r.first_reason, r.outcome) for r in q.reject_replay(spark, base).collect()} == want


def test_replay_books_once(spark, small_base, tmp_path):
    # Made up for the test: the written rules take this address, which the historical ones reject.
    order = {
        "order_id": "7", "order_address": "12 Quay Road,Port Amble OR 97099", "order_currency": "USA", "customer_name": "Tamsin Oyelaran",
        "cost_shipping": 1.0, "cost_tax": 0.5, "order_items": [{"id": "1", "price": 2.0}, {"id": "2", "price": 3.0}],
    }
    rows = [(1, json.dumps(order).encode()), (2, b"no order")]
    messages = spark.createDataFrame(rows, "message_id long, payload binary").selectExpr("message_id", "timestamp'2026-03-01' AS publish_time", "payload")
    sinks = OrderSinks(str(tmp_path / "out"), CURRENCY_TABLES_WITH_USA)
    run_backfill(spark, messages, sinks, "march", str(tmp_path / "staging"))
    assert sinks.read_tables(spark).count() == 0 and sinks.read_rejects(spark).count() == 2
    for _ in range(2):
        replay_rejects(spark, sinks, "march", str(tmp_path / "staging"), WRITTEN_RULES).collect()
        assert [r.order_id for r in sinks.read_tables(spark).collect()] == [7]
        assert sinks.read_stock(spark).count() == 2
        assert [(r.message_id, r.reason) for r in sinks.read_rejects(spark).collect()] == [(2, "bad_json")]


def test_reload_replaces_only_its_own_load(spark, base):
    stored = collections.Counter()
    for table, rows in read_payment_history(spark, base).items():
        stored.update((table, *r) for r in rows.collect())
    month = payment_rows([o for _, o in written(base).values() if o], TABLES_WITH_USA)
    assert bag(q.payment_history_reload(spark, base)) == stored + month


def test_backorders(spark, base, expected):
    left = {item: max(n, 0) for item, n in load_stock_counts(base).items() if n is not None}
    queue, want = collections.Counter(), {}
    accepted = [(e["publish_time"], m, e["order"]) for m, e in expected(base).items() if e["order"]]
    for _, m, o in sorted(accepted, key=lambda row: row[:2]):
        for position, item in enumerate(i["id"] for i in o["order_items"]):
            if left.get(item, 0) > 0:
                left[item] -= 1
            elif item in left:
                queue[item] += 1
                want[m, position] = (o["order_id"], item, queue[item])
    got = q.stock_backorders(spark, base).collect()
    assert len(got) == len(want)
    assert {(r.message_id, r.position): (r.order_id, r.item_id, r.queue_no) for r in got} == want


def test_bought_together(spark, base, expected):
    listed = [{i["id"] for i in e["order"]["order_items"]} for e in expected(base).values() if e["order"]]
    orders = collections.Counter(itertools.chain.from_iterable(listed))
    together = collections.defaultdict(collections.Counter)
    for a, b in itertools.chain.from_iterable(itertools.permutations(ids, 2) for ids in listed):
        together[a][b] += 1
    want = {}
    for a, companions in together.items():
        best = sorted(companions.items(), key=lambda c: (-c[1], c[0].encode()))[:10]
        want |= {(a, rank): (b, n, n * len(listed) / (orders[a] * orders[b])) for rank, (b, n) in enumerate(best, 1)}
    got = {(r.item_id, r.rank): (r.companion_id, r.together, r.lift) for r in q.items_bought_together(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and model.is_close(got[k][2], want[k][2]) for k in want)
