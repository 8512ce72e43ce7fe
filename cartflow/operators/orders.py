"""Decoding, validation and enrichment of order messages.

:func:`classify` is the heart of the job: it decodes each payload once, runs
the checks in order, and adds the split name, the split address and the
total.  Every other operator selects from its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import address as addr
from cartflow.functions import codec, names
from cartflow.functions.money import order_total
from cartflow.operators.messages import once_per_message
from cartflow.schemas import ADDRESS_PARTS, ENRICHED_COLUMNS, ORDER_COLUMNS

_PARSED = "_order"
_DECODED = "_decoded"


def _with_parsed(messages: DataFrame) -> DataFrame:
    # explode(array(x)) yields exactly one row per message but stops the
    # optimizer from copying the JSON parser into filters pushed below it, so
    # each payload is parsed once however many predicates follow.
    parsed = messages.select("*", F.explode(F.array(codec.parse_payload(F.col("payload")))).alias(_PARSED))
    return parsed.select("*", F.explode(F.array(codec.is_decoded(F.col(_PARSED), F.col("payload")))).alias(_DECODED))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``decoded`` and the order fields (all null when not decoded)."""
    parsed = _with_parsed(messages)
    fields = [F.when(F.col("decoded"), F.col(_PARSED).getField(c)).alias(c) for c in ORDER_COLUMNS]
    return parsed.withColumnRenamed(_DECODED, "decoded").select(
        *messages.columns, "decoded", *fields
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Typed order row per message, with ``decoded`` false when unreadable."""
    return decode(messages).select("message_id", "decoded", *ORDER_COLUMNS)


def _reject_reason(o: dict[str, Column]) -> Column:
    items = o["order_items"]
    bad_address = ~F.coalesce(o["address_ok"], F.lit(False))
    bad_cost = (
        o["cost_shipping"].isNull()
        | o["cost_tax"].isNull()
        | items.isNull()
        | F.exists(items, lambda i: i["price"].isNull())
    )
    missing_id = o["order_id"].isNull() | F.exists(items, lambda i: i["id"].isNull())
    return (
        F.when(~o["decoded"], F.lit("bad_json"))
        .when(~names.has_name_split(o["customer_name"]), F.lit("bad_name"))
        .when(bad_address, F.lit("bad_address"))
        .when(bad_cost, F.lit("bad_cost"))
        .when(missing_id, F.lit("missing_id"))
    )


def classify(messages: DataFrame, address_rules: str = "compat") -> DataFrame:
    """Decode, check and enrich every message.

    Adds ``reason`` (null when the order is accepted, else the first failing
    check), the customer first and last name, the five address parts and
    ``cost_total``.  The enrichment columns are only meaningful for accepted
    orders.  ``address_rules`` is "compat" or "spec" (see
    :mod:`cartflow.functions.address`); an address that the rules can't split is
    a ``bad_address``.
    """
    decoded = decode(messages)
    with_address = addr.with_parts(
        decoded,
        "order_address",
        *addr.RULES[address_rules],
        {"ok": "address_ok"} | {p: p for p in ADDRESS_PARTS},
    )
    o = {c: F.col(c) for c in with_address.columns}
    return with_address.select(
        *decoded.columns,
        _reject_reason(o).alias("reason"),
        names.first_name(o["customer_name"]).alias("customer_first_name"),
        names.last_name(o["customer_name"]).alias("customer_last_name"),
        *[o[p] for p in ADDRESS_PARTS],
        order_total(o["cost_shipping"], o["cost_tax"], o["order_items"]).alias("cost_total"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def enrich_orders(messages: DataFrame) -> DataFrame:
    """Accepted orders with the split name, split address and total."""
    return accepted(classify(messages)).select(*ENRICHED_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    """Messages the job cannot process, with raw bytes and the first reason."""
    return classified.where(F.col("reason").isNotNull()).select("message_id", "payload", "reason")


def split_customer_name(orders: DataFrame) -> DataFrame:
    """First and second token of each non-null customer name."""
    return orders.where(F.col("customer_name").isNotNull()).select(
        "message_id",
        "customer_name",
        names.first_name(F.col("customer_name")).alias("customer_first_name"),
        names.last_name(F.col("customer_name")).alias("customer_last_name"),
    )


def _split(orders: DataFrame, pieces, parts, with_ok: bool) -> DataFrame:
    names = ({"ok": "ok"} if with_ok else {}) | {p: p for p in ADDRESS_PARTS}
    base = orders.select("message_id", "order_address")
    return addr.with_parts(base, "order_address", pieces, parts, names)


def split_street_addresses(orders: DataFrame) -> DataFrame:
    """Street-rule split of addresses with three or more comma segments."""
    selected = orders.where(addr.comma_segments(F.col("order_address")) >= 3)
    return _split(selected, addr.street_pieces, addr.street_parts, with_ok=False)


def split_military_addresses(orders: DataFrame) -> DataFrame:
    """Military-rule split of non-null addresses with fewer than three segments."""
    a = F.col("order_address")
    selected = orders.where(a.isNotNull() & (addr.comma_segments(a) < 3))
    return _split(selected, addr.military_pieces, addr.military_parts, with_ok=True)


def split_spec_addresses(orders: DataFrame) -> DataFrame:
    """Split of every non-null address by the written requirement."""
    selected = orders.where(F.col("order_address").isNotNull())
    return _split(selected, addr.spec_pieces, addr.spec_parts, with_ok=True)


def address_mode_disagreement(orders: DataFrame) -> DataFrame:
    """Addresses whose job-rule parts differ from their written-rule parts.

    A split that fails counts as five nulls; null equals null.
    """
    labels = dict(zip(ADDRESS_PARTS, ["building", "street", "city", "state", "zip"]))
    base = orders.where(F.col("order_address").isNotNull()).select("message_id", "order_address")
    compat = addr.with_parts(
        base, "order_address", addr.compat_pieces, addr.compat_parts,
        {"ok": "compat_ok"} | {p: f"compat_{l}" for p, l in labels.items()},
    )
    both = addr.with_parts(
        compat, "order_address", addr.spec_pieces, addr.spec_parts,
        {"ok": "spec_ok"} | {p: f"spec_{l}" for p, l in labels.items()},
    )
    compat_cols = [F.when(F.col("compat_ok"), F.col(f"compat_{l}")).alias(f"compat_{l}") for l in labels.values()]
    spec_cols = [F.when(F.col("spec_ok"), F.col(f"spec_{l}")).alias(f"spec_{l}") for l in labels.values()]
    # As the element of a list, the parts are computed once, not again in the filter on them.
    staged = both.select("message_id", "order_address", F.explode(F.array(F.struct(*compat_cols, *spec_cols))).alias("parts"))
    parts = staged.select("message_id", "order_address", "parts.*")
    differs = [~F.col(f"compat_{l}").eqNullSafe(F.col(f"spec_{l}")) for l in labels.values()]
    cond = differs[0]
    for d in differs[1:]:
        cond = cond | d
    return parts.where(cond)


def order_cost_totals(orders: DataFrame) -> DataFrame:
    """Total of each order whose amounts are all present."""
    items = F.col("order_items")
    complete = (
        F.col("cost_shipping").isNotNull()
        & F.col("cost_tax").isNotNull()
        & items.isNotNull()
        & ~F.exists(items, lambda i: i["price"].isNull())
    )
    return orders.where(complete).select(
        "message_id",
        F.size(items).alias("n_items"),
        order_total(F.col("cost_shipping"), F.col("cost_tax"), items).alias("cost_total"),
    )


def order_items_flat(orders: DataFrame) -> DataFrame:
    """One row per cart entry, repeats included, 0-based position."""
    exploded = orders.select(
        "message_id", "order_id", "order_currency", F.posexplode("order_items").alias("position", "item")
    )
    return exploded.select(
        "message_id",
        F.col("position").cast("int").alias("position"),
        "order_id",
        "order_currency",
        F.col("item.id").alias("item_id"),
        F.col("item.name").alias("item_name"),
        F.col("item.price").alias("price"),
    )


def extra_keys(messages: DataFrame) -> DataFrame:
    """Top-level JSON keys beyond the order schema, and how many messages carry each.

    Considers only payloads that decode as one order object.  Keys are
    compared case-sensitively; keys inside items are not counted.  Each
    message counts once however often it was delivered.
    """
    known = F.array(*[F.lit(c) for c in ORDER_COLUMNS])
    parsed = _with_parsed(messages).where(_DECODED)
    keys = parsed.select(
        "message_id",
        F.explode(
            F.array_except(
                F.json_object_keys(F.try_validate_utf8(F.col("payload").cast("string"))),
                known,
            )
        ).alias("key_name"),
    )
    return once_per_message(keys).groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
