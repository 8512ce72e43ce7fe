"""Order totals in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working precision of a total: 20 integer digits and 10 decimals.
_EXACT = "decimal(30,10)"


def order_total(shipping: Column, tax: Column, items: Column) -> Column:
    """Shipping + tax + every item price, rounded once to cents.

    Each double is read back as the shortest decimal that prints it (the
    decimal written in the payload), the sum is exact, and the single rounding
    is half away from zero.  Amounts beyond the working precision (or
    infinite) fall back to double arithmetic.  A null amount gives null.
    """
    start = (shipping.try_cast(_EXACT) + tax.try_cast(_EXACT)).try_cast(_EXACT)
    exact = F.aggregate(items, start, lambda acc, item: (acc + item["price"].try_cast(_EXACT)).try_cast(_EXACT))
    approx = F.aggregate(items, shipping + tax, lambda acc, item: acc + item["price"])
    return F.coalesce(F.round(exact, 2).cast("double"), F.round(approx, 2))


def to_cents(amount: Column) -> Column:
    """A two-decimal amount as a whole number of cents; null if it is too large for one."""
    return F.round(amount * 100).try_cast("bigint")


def sum_cents(cents: Column, among: Column | None = None) -> Column:
    """Sum of whole cents over a group, or over its rows where ``among`` holds.

    Null if one of them is null or the sum is too large: never a smaller sum.
    """
    missing = cents.isNull() if among is None else among & cents.isNull()
    return F.when(F.count_if(missing) == 0, F.try_sum(cents if among is None else F.when(among, cents)))
