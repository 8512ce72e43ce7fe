"""Texts that differ only in spelling, demand forecasts and missing stock messages, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from cartflow.operators.forecasts import demand_forecast
from cartflow.operators.spellings import alike_texts
from cartflow.plans import queries as q
from cartflow.sources.streams import read_message_stream
from cartflow.streaming.gaps import read_stock_gaps, start_stock_gaps


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def alike(texts, edits):
    """All pairs, compared one by one."""
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    digits = lambda t: re.sub("[^0-9]", "", t)
    pairs = {}
    for a, b in itertools.combinations(sorted({t for t in texts if t is not None}, key=str.encode), 2):
        if digits(a) == digits(b) and (found := distance(fold(a), fold(b))) <= edits:
            pairs[a, b] = found
    return pairs


@pytest.mark.parametrize("crowd", [0, 20, 1000])
@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_alike_texts_equal_all_pairs(spark, edits, crowd):
    rng = random.Random(edits)
    texts = ["", "a", "É", "é", "😀b", "b😀", "12", "1 2", "2 1", None, None]
    for _ in range(40):
        text = "".join(rng.choices("abAB1 é😀", k=rng.randrange(14)))
        for _ in range(5):
            texts.append(text)
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "B", "é"]) + text[at + rng.randrange(2) :]
    rows = alike_texts(spark.createDataFrame([(t, 0) for t in texts], "name string, text int"), "name", edits, crowd).collect()
    found = {(r.text_a, r.text_b): r.edits for r in rows}
    assert len(found) == len(rows)
    assert found == alike(texts, edits)


def shuffled_rows(node) -> int:
    """Rows that an executed plan wrote to its shuffles; one that is read again counts once."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    if kind == "ReusedExchangeExec":
        return 0
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().size()))


def test_texts_with_digits_of_their_own_are_hardly_shuffled(spark):
    # Addresses made up for the test, each with a misspelt copy.
    texts = [(f"{n} {street}, Lake Oriville, OK {73000 + n}",) for n in range(300) for street in ("Garden Lane", "Gardn Lane")]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        found = alike_texts(spark.createDataFrame(texts, "address string"), "address")
        assert [r.edits for r in found.collect()] == [1] * 300
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert 0 < shuffled_rows(found._jdf.queryExecution().executedPlan()) <= 3 * len(texts)


def test_forecast_finds_the_rhythm_of_the_week(spark):
    start = dt.date(2026, 3, 2)
    days = [start + dt.timedelta(n) for n in range(35)]
    units = lambda item, day: item * (10 if day.weekday() < 5 else 3)
    rows = [(str(item), day, units(item, day)) for item in range(4) for day in days]
    daily = spark.createDataFrame(rows, "item_id string, day date, units long")
    found = demand_forecast(daily).collect()
    assert {(r.item_id, r.day) for r in found} == {(i, d) for i, d, _ in rows if d in days[-7:]}
    assert all(r.units_forecast == pytest.approx(r.units) for r in found)
    assert demand_forecast(daily.where(F.col("day") >= days[-7])).count() == 0
    assert demand_forecast(daily.limit(0)).count() == 0


def test_forecast_of_the_month(spark, base):
    levels = q.stock_level_daily(spark, base).select("item_id", "day", "units").toPandas()
    found = q.item_demand_forecast(spark, base).toPandas()
    first = levels.day.max() - dt.timedelta(6)
    past, ahead = levels[levels.day < first], levels[levels.day >= first]
    assert set(zip(found.item_id, found.day, found.units)) == set(zip(ahead.item_id, ahead.day, ahead.units))
    assert len(found) == len(ahead) and found.units_forecast.min() >= 0
    mean = found.item_id.map(past.groupby("item_id").units.mean())
    assert ((found.units_forecast - found.units) ** 2).sum() <= 1.05 * ((mean - found.units) ** 2).sum()

    # What is ordered on the last dates must not change their forecast.
    other = spark.createDataFrame(levels.assign(units=levels.units.where(levels.day < first, 99)), "item_id string, day date, units long")
    again = {(r.item_id, r.day): r.units_forecast for r in demand_forecast(other).collect()}
    assert again == pytest.approx({(r.item_id, r.day): r.units_forecast for r in found.itertuples()})


def test_missing_stock_messages_over_several_batches(spark, tmp_path):
    # Made up: orders a minute apart, delivered in any order and partly twice.
    body = {"order_address": "1 A St, Town, CA 90001", "order_currency": "EUR", "customer_name": "A B", "cost_shipping": 1, "cost_tax": 1, "order_items": []}
    start = dt.datetime(2026, 3, 1)
    orders = [(m, start + dt.timedelta(minutes=m), json.dumps(body | {"order_id": f"0{m}"}).encode()) for m in range(60)]
    waits = {m: wait for m in range(60) if (wait := [0, 3600, 3601, None, 9000][m % 5]) is not None}
    sent = [(m, start + dt.timedelta(minutes=m, seconds=wait)) for m, wait in waits.items()]
    random.Random(1).shuffle(orders)
    parts = {"orders": ("message_id long, publish_time timestamp, payload binary", orders), "topic": ("message_id long, arrived timestamp", sent)}
    folder = lambda name: str(tmp_path / name)

    for batch in range(3):
        for name, (schema, rows) in parts.items():
            # A later part repeats some rows of the one before.
            part = rows[max(0, batch * len(rows) // 3 - 5) : (batch + 1) * len(rows) // 3]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder(name))
        topic = spark.readStream.schema(parts["topic"][0]).parquet(folder("topic"))
        start_stock_gaps(read_message_stream(spark, folder("orders")), topic, folder("out"), folder("checkpoint")).awaitTermination()

    found = read_stock_gaps(spark, folder("out")).collect()
    missing = {(m, f"0{m}", start + dt.timedelta(minutes=m)) for m in range(60) if waits.get(m, 9999) > 3600}
    assert len(found) == len(missing) and {tuple(r) for r in found} == missing
    # An order that was published just now isn't overdue yet.
    assert read_stock_gaps(spark, folder("out"), "100000 days").count() == 0
