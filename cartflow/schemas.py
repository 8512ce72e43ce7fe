"""Schemas, table names and fixed vocabularies of the order job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw broker delivery: one row per message delivery.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Order fields of a message payload, in the order they are documented.
ORDER_FIELDS = [
    T.StructField("order_id", T.StringType()),
    T.StructField("order_address", T.StringType()),
    T.StructField("order_currency", T.StringType()),
    T.StructField("customer_ip", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_time", T.StringType()),
    T.StructField("cost_shipping", T.DoubleType()),
    T.StructField("cost_tax", T.DoubleType()),
    T.StructField("order_items", T.ArrayType(ITEM_SCHEMA)),
]
ORDER_SCHEMA = T.StructType(ORDER_FIELDS)
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]

# Name of the column where the JSON reader reports a payload it could not parse.
CORRUPT_COLUMN = "_unparsed_payload"
DECODE_SCHEMA = T.StructType(ORDER_FIELDS + [T.StructField(CORRUPT_COLUMN, T.StringType())])

# The text fields of an order, and a schema that keeps the JSON types of all texts.
TEXT_FIELDS = [f.name for f in ORDER_FIELDS if f.dataType == T.StringType()]
JSON_TYPES_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in TEXT_FIELDS]
    + [
        T.StructField(
            "order_items",
            T.ArrayType(T.StructType([T.StructField("id", T.VariantType()), T.StructField("name", T.VariantType())])),
        )
    ]
)

ADDRESS_PARTS = [
    "order_building_number",
    "order_street_name",
    "order_city",
    "order_state_code",
    "order_zip_code",
]

ENRICHED_COLUMNS = (
    ["message_id"]
    + ORDER_COLUMNS
    + ["customer_first_name", "customer_last_name"]
    + ADDRESS_PARTS
    + ["cost_total"]
)

# Payment-history table schema as the tables declare it: integer id, building
# number and ZIP; everything else text; the total as a double.
TYPED_ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("order_building_number", T.LongType()),
        T.StructField("order_street_name", T.StringType()),
        T.StructField("order_city", T.StringType()),
        T.StructField("order_state_code", T.StringType()),
        T.StructField("order_zip_code", T.LongType()),
    ]
)
PAYMENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_address", TYPED_ADDRESS_SCHEMA),
        T.StructField("customer_first_name", T.StringType()),
        T.StructField("customer_last_name", T.StringType()),
        T.StructField("customer_ip", T.StringType()),
        T.StructField("cost_total", T.DoubleType()),
    ]
)
# The same columns where order id, building number and ZIP stay text.
TEXT_PAYMENT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_address", T.StructType([T.StructField(p, T.StringType()) for p in ADDRESS_PARTS])),
        *PAYMENT_TABLE_SCHEMA.fields[2:],
    ]
)
PAYMENT_COLUMNS = [f.name for f in PAYMENT_TABLE_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

STOCK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("on_hand", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

USD_TABLE = "usd_order_payment_history"
EUR_TABLE = "eur_order_payment_history"
GBP_TABLE = "gbp_order_payment_history"
PAYMENT_TABLES = [USD_TABLE, EUR_TABLE, GBP_TABLE]

# Currency code -> payment table, exact and case-sensitive.  The code path
# routes on exactly these three codes.
DEFAULT_CURRENCY_TABLES = {"USD": USD_TABLE, "EUR": EUR_TABLE, "GBP": GBP_TABLE}
# The written requirements name the dollar code "USA"; this mapping adds it.
CURRENCY_TABLES_WITH_USA = {"USD": USD_TABLE, "USA": USD_TABLE, "EUR": EUR_TABLE, "GBP": GBP_TABLE}
# Currency label of each stored table.
TABLE_CURRENCY = {USD_TABLE: "USD", EUR_TABLE: "EUR", GBP_TABLE: "GBP"}

# Reject reasons, in the order the checks run; the first failing one wins.
REJECT_REASONS = ["bad_json", "bad_name", "bad_address", "bad_cost", "missing_id"]
UNROUTED = "unrouted"
