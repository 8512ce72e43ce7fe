"""Plain-Python model of the order rules, one message at a time.

Used by the tests as an independent, brute-force statement of what each
query returns, to compare the Spark results with row by row.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

FIELDS = [
    "order_id", "order_address", "order_currency", "customer_ip", "customer_name",
    "customer_time", "cost_shipping", "cost_tax", "order_items",
]
TEXT = {"order_id", "order_address", "order_currency", "customer_ip", "customer_name", "customer_time"}
TABLES = {"USD": "usd_order_payment_history", "EUR": "eur_order_payment_history", "GBP": "gbp_order_payment_history"}


class Bad(Exception):
    pass


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, (bool, dict, list)):
        raise Bad()
    return str(v)


def _number(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        raise Bad()
    return float(v)


def _no_number(text: str):
    """NaN and Infinity are not JSON."""
    raise ValueError(text)


def decode(payload: bytes):
    """Order dict, or None when the payload does not decode."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not text.strip():
        return None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_no_number).raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    try:
        out = {}
        for f in FIELDS:
            v = obj.get(f)
            if f in TEXT:
                out[f] = _text(v)
            elif f == "order_items":
                if v is None:
                    out[f] = None
                elif not isinstance(v, list):
                    raise Bad()
                else:
                    items = []
                    for it in v:
                        if it is None:
                            items.append(None)
                            continue
                        if not isinstance(it, dict):
                            raise Bad()
                        items.append({
                            "id": _text(it.get("id")),
                            "name": _text(it.get("name")),
                            "price": _number(it.get("price")),
                        })
                    out[f] = items
            else:
                out[f] = _number(v)
    except Bad:
        return None
    return out


WS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def name_split(name):
    parts = name.split(" ")
    return parts[0], (parts[1] if len(parts) > 1 else None)


def street_split(a):
    s = a.split(",")
    line, city, tail = s[0], s[1], s[2]
    b = st = state = z = None
    if line:
        tok = line.split(" ")[0]
        if tok and re.fullmatch(r"\d+", tok) and tok.isnumeric():
            b, st = tok, line[len(tok):]
        else:
            st = line
        z = tail.split(" ")[-1]
        state = tail[: len(z) - 1]
    return [(x.strip(WS) if x else "") for x in (b, st, city, state, z)]


def military_split(a):
    """Five parts, or None when the split fails."""
    if a == "":
        return ["", "", "", "", ""]
    parts = a.split(", ")
    if len(parts) < 2:
        return None
    toks = parts[1].split(" ")
    if len(toks) < 3:
        return None
    return ["", parts[0].strip(WS), toks[0].strip(WS), toks[1].strip(WS), toks[2].strip(WS)]


def compat_split(a):
    return street_split(a) if len(a.split(",")) >= 3 else military_split(a)


SPEC = re.compile(r"(?s)^(?:(.*?)\s+)?([A-Z]{2})\s+([0-9]{5}(?:-[0-9]{4})?)$")


def spec_split(a):
    segs = a.split(",")
    tail = segs[-1].strip(WS)
    m = SPEC.match(tail)
    if not m:
        return None
    if m.group(1):
        city, before = m.group(1).strip(WS), len(segs) - 1
    else:
        if len(segs) < 2:
            return None
        city, before = segs[-2].strip(WS), len(segs) - 2
    line = ",".join(segs[:before]).strip(WS)
    tok = line.split(" ")[0]
    if re.fullmatch(r"[0-9]+", tok):
        return [tok, line[len(tok):].strip(WS), city, m.group(2), m.group(3)]
    return ["", line, city, m.group(2), m.group(3)]


def total(ship, tax, items):
    d = Decimal(repr(ship)) + Decimal(repr(tax))
    for it in items:
        d += Decimal(repr(it["price"]))
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def reason(o, split=compat_split):
    if o is None:
        return "bad_json"
    n = o["customer_name"]
    if n is None or " " not in n:
        return "bad_name"
    a = o["order_address"]
    if a is None or split(a) is None:
        return "bad_address"
    items = o["order_items"]
    if o["cost_shipping"] is None or o["cost_tax"] is None or items is None or any(
        i is None or i["price"] is None for i in items
    ):
        return "bad_cost"
    if o["order_id"] is None or any(i["id"] is None for i in items):
        return "missing_id"
    return None


def strict_int(s):
    if s is None:
        return None
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def enrich(message_id, payload, split=compat_split):
    """(reason, enriched dict or None)."""
    o = decode(payload)
    r = reason(o, split)
    if r:
        return r, None
    first, last = name_split(o["customer_name"])
    parts = split(o["order_address"])
    e = dict(o)
    e.update(message_id=message_id, customer_first_name=first, customer_last_name=last)
    for k, v in zip(["order_building_number", "order_street_name", "order_city", "order_state_code", "order_zip_code"], parts):
        e[k] = v
    e["cost_total"] = total(o["cost_shipping"], o["cost_tax"], o["order_items"])
    return None, e


def cents(x):
    return int(round(x * 100))


def is_close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=0, abs_tol=1e-9))
