"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import collections

import pytest

from cartflow.plans import queries as q


def bag(df):
    return collections.Counter(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("name", ["enrich_orders", "reject_quarantine", "split_address_spec", "payment_history_typed"])
def test_same_with_ansi_off(spark, small_base, name):
    on = bag(getattr(q, name)(spark, small_base))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = bag(getattr(q, name)(spark, small_base))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert on == off


@pytest.mark.parametrize("name", ["daily_revenue_by_currency", "reject_rate_by_hour", "order_event_time", "stock_level_daily"])
def test_same_in_any_session_time_zone(spark, small_base, name):
    utc = bag(getattr(q, name)(spark, small_base))
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        other = bag(getattr(q, name)(spark, small_base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
