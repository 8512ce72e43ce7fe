"""Customer name split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_name(name: Column) -> Column:
    """Text before the first U+0020 space (the whole name if there is none)."""
    return F.get(F.split(name, " "), 0)


def last_name(name: Column) -> Column:
    """Text between the first and second U+0020 space, or to the end.

    Nothing is trimmed and empty tokens count: 'Ana  Lo' gives ''.  A name
    without a space gives null.
    """
    return F.get(F.split(name, " "), 1)


def has_name_split(name: Column) -> Column:
    """True when the name holds at least one U+0020 space."""
    return F.coalesce(F.instr(name, " ") > 0, F.lit(False))
