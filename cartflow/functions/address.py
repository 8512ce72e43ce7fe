"""Postal address split into building number, street, city, state and ZIP.

Two rule sets are offered:

* ``compat`` reproduces the job's historical rules exactly, including their
  known mistakes (a ZIP+4 leaves part of the ZIP in the state; an apartment
  in its own comma segment becomes the city).  The number of comma segments
  picks the branch: three or more use the street rules, fewer the military
  rules.
* ``spec`` follows the written requirement: the last segment must end in a
  two-letter state and a ZIP, an apartment or suite stays in the street line
  and the state is always a two-letter code.

Every function returns a struct with the five parts (as text) and ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions.text import strip

_NUMERIC_TOKEN = r"^\p{Nd}+\z"
_DIGITS_TOKEN = r"^[0-9]+\z"
# Trailing "ST 12345" or "ST 12345-6789", optionally preceded by city words.
_SPEC_TAIL = r"(?s)^(?:(.*?)\s+)?([A-Z]{2})\s+([0-9]{5}(?:-[0-9]{4})?)$"


def _blank_or(text: Column) -> Column:
    return F.coalesce(strip(text), F.lit(""))


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def _part(text: Column, delimiter: str, index: int | Column) -> Column:
    """The index-th (1-based; negative counts from the end) piece between literal delimiters."""
    idx = index if isinstance(index, Column) else F.lit(index)
    return F.split_part(text, F.lit(delimiter), idx)


def comma_segments(address: Column) -> Column:
    """Number of comma-separated segments, empty ones included."""
    return _count(address, ",") + 1


def military_ok(address: Column) -> Column:
    """False when the military rules cannot split a non-empty address."""
    second = _part(address, ", ", 2)
    return (address == F.lit("")) | ((F.instr(address, ", ") > 0) & (_count(second, " ") >= 2))


# Each rule set is written as two steps: ``*_pieces`` computes the costly
# intermediate values (segment splits, tokens, regular-expression matches)
# from the address, and ``*_parts`` assembles ok and the five parts from those
# pieces.  Composed directly they form one expression; ``with_parts`` instead
# materializes the pieces as columns first, so each is evaluated once per row.


def street_pieces(address: Column) -> dict[str, Column]:
    line = F.substring_index(address, ",", 1)
    first_token = F.substring_index(line, " ", 1)
    tail = _part(address, ",", 3)
    return {
        "line": line,
        "first_token": first_token,
        "numbered": first_token.rlike(_NUMERIC_TOKEN),
        "city": _part(address, ",", 2),
        "tail": tail,
        "zip": F.substring_index(tail, " ", -1),
    }


def street_parts(p: dict[str, Column]) -> dict[str, Column]:
    """Segments 1 to 3 are the street line, the city and 'state ZIP'.

    Later segments are ignored.  An empty street line leaves only the city.
    A numeric first token of the street line is the building number.  The
    ZIP is the last space-separated token of segment 3 and the state its
    first len(ZIP) - 1 characters (segment 3 minus its last character when
    the ZIP is empty).
    """
    has_line = p["line"] != F.lit("")
    numbered = p["numbered"]
    street = F.when(numbered, F.substring(p["line"], F.length(p["first_token"]) + 1, 1 << 30)).otherwise(p["line"])
    state_len = F.when(F.length(p["zip"]) == 0, F.length(p["tail"]) - 1).otherwise(F.length(p["zip"]) - 1)
    state = F.substring(p["tail"], 1, F.greatest(state_len, F.lit(0)))
    return {
        "ok": F.lit(True),
        "order_building_number": _blank_or(F.when(has_line & numbered, p["first_token"])),
        "order_street_name": _blank_or(F.when(has_line, street)),
        "order_city": _blank_or(p["city"]),
        "order_state_code": _blank_or(F.when(has_line, state)),
        "order_zip_code": _blank_or(F.when(has_line, p["zip"])),
    }


def military_pieces(address: Column) -> dict[str, Column]:
    second = _part(address, ", ", 2)
    return {
        "empty": address == F.lit(""),
        "military_ok": military_ok(address),
        "mil_street": F.substring_index(address, ", ", 1),
        "mil_city": _part(second, " ", 1),
        "mil_state": _part(second, " ", 2),
        "mil_zip": _part(second, " ", 3),
    }


def military_parts(p: dict[str, Column]) -> dict[str, Column]:
    """An empty address gives five ''.  Otherwise the text before the first
    ', ' is the street and the first three space-separated tokens after it are
    city, state and ZIP; with no ', ' or fewer than three tokens ``ok`` is
    false and the parts are null.  The building number is always ''.
    """
    ok = p["military_ok"]

    def part(value: Column) -> Column:
        return F.when(p["empty"], F.lit("")).when(ok, _blank_or(value))

    return {
        "ok": ok,
        "order_building_number": F.when(ok, F.lit("")),
        "order_street_name": part(p["mil_street"]),
        "order_city": part(p["mil_city"]),
        "order_state_code": part(p["mil_state"]),
        "order_zip_code": part(p["mil_zip"]),
    }


def compat_pieces(address: Column) -> dict[str, Column]:
    return {"segments": comma_segments(address), **street_pieces(address), **military_pieces(address)}


def compat_parts(p: dict[str, Column]) -> dict[str, Column]:
    """Street rules for three or more comma segments, military rules otherwise."""
    street, military = street_parts(p), military_parts(p)
    many = p["segments"] >= 3
    return {k: F.when(many, street[k]).otherwise(military[k]) for k in street}


def spec_pieces(address: Column) -> dict[str, Column]:
    tail = strip(F.substring_index(address, ",", -1))
    return {
        "segments": comma_segments(address),
        "matched": F.coalesce(tail.rlike(_SPEC_TAIL), F.lit(False)),
        "city_words": F.regexp_extract(tail, _SPEC_TAIL, 1),
        "state": F.regexp_extract(tail, _SPEC_TAIL, 2),
        "zip": F.regexp_extract(tail, _SPEC_TAIL, 3),
        "previous": strip(_part(address, ",", -2)),
        "address": address,
    }


def spec_parts(p: dict[str, Column]) -> dict[str, Column]:
    """The trimmed last comma segment must end in a two-letter upper-case state
    and a 5-digit or ZIP+4 code.  Words before the state are the city;
    otherwise the previous segment is.  All text before the city's segment,
    commas kept, is the street line, whose all-digit first token is the
    building number.
    """
    in_tail = p["city_words"] != F.lit("")
    # Number of segments before the city's segment.
    before = F.when(in_tail, p["segments"] - 1).otherwise(p["segments"] - 2)
    ok = p["matched"] & (before >= 0)
    city = F.when(in_tail, strip(p["city_words"])).otherwise(p["previous"])
    line = strip(F.call_function("substring_index", p["address"], F.lit(","), F.greatest(before, F.lit(0))))
    first_token = F.substring_index(line, " ", 1)
    numbered = first_token.rlike(_DIGITS_TOKEN)
    building = F.when(numbered, first_token).otherwise(F.lit(""))
    street = F.when(numbered, strip(F.substring(line, F.length(first_token) + 1, 1 << 30))).otherwise(line)
    return {
        "ok": ok,
        "order_building_number": F.when(ok, building),
        "order_street_name": F.when(ok, street),
        "order_city": F.when(ok, city),
        "order_state_code": F.when(ok, p["state"]),
        "order_zip_code": F.when(ok, p["zip"]),
    }


# Pieces and parts of each rule set, by its name.
RULES = {"compat": (compat_pieces, compat_parts), "spec": (spec_pieces, spec_parts)}


def as_struct(parts: dict[str, Column]) -> Column:
    return F.struct(*[v.alias(k) for k, v in parts.items()])


def split_street(address: Column) -> Column:
    """Street rules, for addresses with three or more comma segments."""
    return as_struct(street_parts(street_pieces(address)))


def split_military(address: Column) -> Column:
    """Military rules, for addresses with fewer than three comma segments."""
    return as_struct(military_parts(military_pieces(address)))


def split_compat(address: Column) -> Column:
    """The job's rules: street rules for 3+ comma segments, else military."""
    return as_struct(compat_parts(compat_pieces(address)))


def split_spec(address: Column) -> Column:
    """The written rules (see :func:`spec_parts`)."""
    return as_struct(spec_parts(spec_pieces(address)))


def with_parts(
    df: DataFrame,
    address: str,
    pieces,
    parts,
    names: dict[str, str],
) -> DataFrame:
    """Add address parts to ``df`` in two projections.

    ``names`` maps a part (``ok`` or an address part) to its output column.
    The pieces are materialized as temporary columns first; Spark does not
    inline them into the second projection because they are costly and used
    several times, so every split and match runs once per row.
    """
    p = pieces(F.col(address))
    temp = {k: f"__{address}_{k}" for k in p}
    staged = df.select("*", *[v.alias(temp[k]) for k, v in p.items()])
    built = parts({k: F.col(c) for k, c in temp.items()})
    return staged.select(*[F.col(c) for c in df.columns], *[built[k].alias(n) for k, n in names.items()])
