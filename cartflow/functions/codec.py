"""JSON payload decoding and encoding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schemas import CORRUPT_COLUMN, DECODE_SCHEMA, JSON_TYPES_SCHEMA, TEXT_FIELDS

# Strict JSON: single quotes are not JSON; a malformed record is reported in
# the corrupt-record column rather than failing the job.
DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_payload(payload: Column) -> Column:
    """Parse UTF-8 JSON bytes into the order struct.

    Returns null for bytes that are not valid UTF-8 and for empty or blank
    bodies.  Text that is not one JSON object, or that holds a field of the
    wrong JSON type, gives a struct whose corrupt-record field is set.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    return F.from_json(text, DECODE_SCHEMA, DECODE_OPTIONS)


def is_decoded(parsed: Column, payload: Column) -> Column:
    """True when the parsed struct holds one well-typed JSON object.

    The JSON reader gives any value of a text field as text.  Numbers may stand
    there, but no booleans, objects or lists, so the few payloads with a text
    that looks like one are read again for its JSON type.
    """
    typed = F.from_json(payload.cast("string"), JSON_TYPES_SCHEMA, DECODE_OPTIONS)
    suspect = _any_text(parsed, _looks_untyped)
    # As the element of a list, the second reading is made once for all fields.
    wrong = F.exists(F.array(typed), lambda order: _any_text(order, _is_untyped))
    well_formed = parsed.isNotNull() & parsed.getField(CORRUPT_COLUMN).isNull()
    return F.when(well_formed & suspect, ~wrong).otherwise(well_formed)


def _any_text(order: Column, test: Callable[[Column], Column]) -> Column:
    """True when ``test`` holds for a text field of the order or of its items."""
    in_items = F.exists(order["order_items"], lambda i: test(i["id"]) | test(i["name"]))
    return F.exists(F.array(*[order[f] for f in TEXT_FIELDS]), test) | F.coalesce(in_items, F.lit(False))


def _looks_untyped(text: Column) -> Column:
    return F.coalesce(text.isin("true", "false") | text.startswith("{") | text.startswith("["), F.lit(False))


def _is_untyped(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))


def to_json_text(*cols: Column) -> Column:
    """Serialise columns as one compact JSON object, keeping null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
