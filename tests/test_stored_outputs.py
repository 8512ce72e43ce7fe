"""What the outputs hold after replays, corrections, merges of small files, stops, and with writers other than folders."""

from __future__ import annotations

import collections
import threading

import pytest

from cartflow.plans import interruptions, queries as q
from cartflow.plans.interruptions import SteppedStream
from cartflow.plans.job import WRITTEN_RULES, replay_rejects, run_backfill
from cartflow.plans.sinks import STOCK, Destination, OrderSinks
from cartflow.schemas import CURRENCY_TABLES_WITH_USA, PAYMENT_TABLES
from cartflow.sources.tables import read_messages, table_path
from tests import model
from tests.conftest import utc
from tests.folder_broker import FolderBroker
from tests.test_job_options import TABLES_WITH_USA, written


def bag(df):
    return collections.Counter(map(str, df.collect()))


def everything(spark, sinks):
    return bag(sinks.read_tables(spark)), bag(sinks.read_stock(spark)), bag(sinks.read_rejects(spark))


def files(spark, sinks):
    found = collections.Counter()
    for part in sinks.ledger(spark).current().parts:
        found[part.output] += part.files
    return found


def test_correction_replaces_replayed_rejects(spark, small_base, tmp_path):
    messages, staging = read_messages(spark, small_base), str(tmp_path / "staging")
    sinks, alone = (OrderSinks(str(tmp_path / name), CURRENCY_TABLES_WITH_USA) for name in ("out", "alone"))
    run_backfill(spark, messages, sinks, "march", staging)
    first = everything(spark, sinks)
    replay_rejects(spark, sinks, "march", staging, WRITTEN_RULES)
    assert everything(spark, sinks)[0].total() > first[0].total()
    run_backfill(spark, messages, sinks, "march", staging, rules=WRITTEN_RULES)
    run_backfill(spark, messages, alone, "march", staging, rules=WRITTEN_RULES)
    assert everything(spark, sinks) == everything(spark, alone)


def test_changes_by_a_correction(spark, base, expected):
    first = expected(base)
    again = written(base)
    found = q.payment_history_reload_changes(spark, base)
    assert found.where("change = 0").count() == 0
    # Orders accepted at first stay as the historical rules have them until the correction.
    before = sum(1 for m, e in first.items() if (e["order"] and e["order"]["order_currency"] in TABLES_WITH_USA and e["order"]["order_currency"] != "USA") or (not e["order"] and again[m][1] and again[m][1]["order_currency"] in TABLES_WITH_USA))
    after = sum(1 for _, o in again.values() if o and o["order_currency"] in TABLES_WITH_USA)
    assert found.agg({"change": "sum"}).first()[0] == after - before


def test_merged_files(spark, small_base, tmp_path):
    stream = SteppedStream.of(spark, small_base, "merge")
    sinks = OrderSinks(str(tmp_path / "out"), earlier={t: table_path(small_base, t) for t in PAYMENT_TABLES})
    stream.go(sinks, ("ledger", stream.batches - 1))
    before, many = everything(spark, sinks), files(spark, sinks)

    def stop(output, load):
        if output == "eur_order_payment_history":
            raise RuntimeError("stop made up for the test")

    with pytest.raises(RuntimeError):
        sinks.compact(spark, after_write=stop)
    assert everything(spark, sinks) == before
    for _ in range(2):
        sinks.compact(spark)
        assert everything(spark, sinks) == before
    assert all(files(spark, sinks)[output] < many[output] for output in PAYMENT_TABLES)
    stream.go(sinks)
    assert everything(spark, sinks) == before


def test_merged_tables_equal_appended_ones(spark, base):
    assert bag(interruptions.payment_history_compact(spark, base)) == bag(q.payment_history_append(spark, base))


def test_replay_within_a_stream(spark, base, expected):
    again = written(base)
    want = {}
    for m, e in expected(base).items():
        o, tables, messages = (e["order"], model.TABLES, 1) if e["order"] else (again[m][1], TABLES_WITH_USA, None)
        if o is None:
            want[m] = (again[m][0], 0, 0)
        else:
            table = tables.get(o["order_currency"])
            want[m] = (table or "unrouted", int(bool(table)), messages or len(o["order_items"]))
    found = interruptions.stream_reject_replay(spark, base).collect()
    assert {r.message_id: (r.outcome, r.payment_rows, r.stock_messages) for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("remember", ["1 day", "1 second"])
def test_stream_that_forgets(spark, base, expected, remember):
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in read_messages(spark, base).select("publish_time").collect():
        want[utc(r.publish_time).date()][1] += 1
    for e in expected(base).values():
        row = want[utc(e["publish_time"]).date()]
        row[0] += 1
        row[1] -= 1
        if e["order"]:
            row[2] += e["order"]["order_currency"] in model.TABLES
            row[3] += 1
    found = interruptions.order_stream_long_run(spark, base, remember).collect()
    assert {r.day: list(r)[1:] for r in found} == want


def test_writers_other_than_folders(spark, small_base, tmp_path):
    spark.dataSource.register(FolderBroker)
    plain = OrderSinks(str(tmp_path / "plain"), stock_to=Destination("json"))
    run_backfill(spark, read_messages(spark, small_base), plain, "march", str(tmp_path / "staging"))
    options = {"topic": f"{tmp_path}/topics/{{output}}", "batch": "{load}-{batch}", "columns": "message_id long, value string"}
    broker = OrderSinks(str(tmp_path / "out"), stock_to=Destination("folder_broker", options, in_folders=False))
    stream = SteppedStream.of(spark, small_base, "broker")
    # Stopped when messages are sent but the micro-batch doesn't count, and when it counts but the stream doesn't know.
    stream.go(broker, (STOCK, 1))
    stream.go(broker, ("ledger", 2))
    stream.go(broker)
    assert everything(spark, broker) == everything(spark, plain)
    run_backfill(spark, read_messages(spark, small_base), broker, "march", str(tmp_path / "staging"))
    with pytest.raises(ValueError, match="can't be replaced"):
        run_backfill(spark, read_messages(spark, small_base), broker, "march", str(tmp_path / "staging"))
