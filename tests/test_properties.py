"""Property checks: generated inputs, Spark results equal to the Python model."""

from __future__ import annotations

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartflow.functions import address as addr
from cartflow.functions import names
from cartflow.operators.orders import classify
from cartflow.schemas import MESSAGE_SCHEMA
from tests import model

# More examples on request: PROPERTY_EXAMPLES=50 python -m pytest tests/test_properties.py
SETTINGS = settings(max_examples=int(os.environ.get("PROPERTY_EXAMPLES", "4")), deadline=None, suppress_health_check=list(HealthCheck))

# Address-like text made up for the test from a small alphabet of tokens.
TOKENS = st.sampled_from(
    ["12", "007", "221B", "Elm", "Road", "Apt", "4", "DE", "WI", "19901", "06550", "19901-1234", "FPO", "AE",
     "New", "York", "", " ", "  ", "\t", "\n", ",", ", ", "½", "٣", "Zoë", "USA"]
)
ADDRESS = st.lists(TOKENS, max_size=12).map(lambda parts: "".join(
    p if p in {",", ", ", " ", "  ", "\t", "\n", ""} else p + " " for p in parts))
NAME = st.text(alphabet=st.sampled_from(["A", "n", "a", " ", "\t", "é", "'", "-", "李"]), max_size=12)


@SETTINGS
@given(st.lists(ADDRESS, min_size=50, max_size=150))
def test_address_rules_match_model(spark, addresses):
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    rows = df.select(addr.split_compat(F.col("a")).alias("c"), addr.split_spec(F.col("a")).alias("s")).collect()
    for a, r in zip(addresses, rows):
        parts = lambda p: [p.order_building_number, p.order_street_name, p.order_city, p.order_state_code, p.order_zip_code]
        assert (parts(r.c) if r.c.ok else None) == model.compat_split(a), repr(a)
        assert (parts(r.s) if r.s.ok else None) == model.spec_split(a), repr(a)


@SETTINGS
@given(st.lists(NAME, min_size=50, max_size=150))
def test_name_rule_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    rows = df.select(names.first_name(F.col("n")), names.last_name(F.col("n"))).collect()
    assert [tuple(r) for r in rows] == [model.name_split(v) for v in values]


FIELD = st.one_of(st.none(), st.text(max_size=6), st.integers(-10, 10), st.floats(-1e3, 1e3, allow_nan=False), st.booleans())
ITEM = st.fixed_dictionaries({}, optional={"id": FIELD, "name": FIELD, "price": FIELD})
ORDER = st.fixed_dictionaries(
    {},
    optional={
        "order_id": FIELD, "order_address": st.one_of(ADDRESS, FIELD), "order_currency": st.sampled_from(["USD", "EUR", "usd", None]),
        "customer_ip": FIELD, "customer_name": st.one_of(NAME, FIELD), "cost_shipping": FIELD, "cost_tax": FIELD,
        "order_items": st.one_of(st.none(), st.lists(st.one_of(ITEM, st.none()), max_size=3)),
    },
)
# Payloads made up for the test: JSON orders with arbitrary field types, and raw bytes.
PAYLOAD = st.one_of(ORDER.map(lambda o: json.dumps(o).encode()), st.binary(max_size=40))


@SETTINGS
@given(st.lists(PAYLOAD, min_size=30, max_size=80))
def test_any_payload_gets_one_outcome(spark, payloads):
    rows = [(i, None, p) for i, p in enumerate(payloads)]
    df = classify(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    got = {r.message_id: r.reason for r in df.select("message_id", "reason").collect()}
    assert set(got) == set(range(len(payloads)))
    for i, p in enumerate(payloads):
        assert got[i] == model.reason(model.decode(p)), p
