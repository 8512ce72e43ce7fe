"""Whitespace trimming and strict integer conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes by default (str.isspace): ASCII
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, ogham space
# mark, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace; null stays null."""
    return F.btrim(col, F.lit(WHITESPACE))


def strict_bigint(col: Column) -> Column:
    """Text to a 64-bit integer, or null.

    Accepts only an optional sign and ASCII decimal digits, ignoring
    surrounding whitespace; '12.5', '1e3', '' and '19901-1234' give null, as
    do values outside the 64-bit range.
    """
    trimmed = strip(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))
