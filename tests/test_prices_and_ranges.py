"""Price changes between carts, and customers of any range of dates, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

from cartflow.operators.prices import price_changes
from cartflow.plans import queries as q


def changes(entries):
    """Of (message, time, position, item, currency, price) rows, those with another price than the last cart before."""
    last, found = {}, {}
    carts = collections.defaultdict(list)
    for m, t, *entry in entries:
        carts[t, m].append(entry)
    for (_, m), cart in sorted(carts.items()):
        for position, item, currency, price in cart:
            before = last.get((item, currency))
            if before and before[1] != price:
                found[m, position] = (item, currency, price, *before)
        for _, item, currency, price in sorted(cart, key=lambda e: e[0]):
            last[item, currency] = (m, price)
    return found


def rows_by_entry(df):
    rows = df.collect()
    found = {(r.message_id, r.position): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_price_changes(spark, base, expected):
    entries = [
        (m, e["publish_time"], position, i["id"], o["order_currency"], i["price"])
        for m, e in expected(base).items()
        if (o := e["decoded"])
        for position, i in enumerate(o["order_items"] or [])
        if i and None not in (i["id"], o["order_currency"], i["price"])
    ]
    found = rows_by_entry(q.cart_price_changes(spark, base))
    assert found and found == changes(entries)


def test_price_changes_within_an_hour_and_after_days(spark):
    # Made up: one item is in every cart, often twice, at prices that come back.
    start = dt.datetime(2026, 3, 1)
    entries = [(m, start + dt.timedelta(minutes=m // 3 * (1 if m % 500 else 99)), p, "7", "EUR", float((m * 7 + p) // 5 % 3)) for m in range(900) for p in range(1 + m % 2)]
    rows = spark.createDataFrame(entries, "message_id long, publish_time timestamp, position int, item_id string, order_currency string, price double")
    assert rows_by_entry(price_changes(rows)) == changes(entries)
    assert price_changes(rows.limit(0)).count() == 0


def test_customers_of_any_range(spark, base, expected):
    daily = collections.defaultdict(set)
    for e in expected(base).values():
        if e["order"]:
            daily[e["publish_time"].date()].add(e["order"]["customer_ip"])
    days = [min(daily) + dt.timedelta(n) for n in range((max(daily) - min(daily)).days + 1)]
    found = {(r.first_day, r.last_day): r.customers_estimate for r in q.customer_counts_any_range(spark, base).collect()}
    assert found.keys() == {(a, b) for a in days for b in days if a <= b}
    for (first, last), estimate in found.items():
        exact = len(set().union(*(daily[d] for d in days if first <= d <= last)) - {None})
        assert abs(estimate - exact) <= 0.05 * exact
