"""Event-time parsing and UTC calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def parse_customer_time(text: Column) -> Column:
    """'dd/MMM/yyyy:HH:mm:ss' (e.g. 01/Mar/2026:09:50:31) read as UTC.

    Any other form (ISO text, epoch seconds) gives null.  The zone is appended
    explicitly so that the session time zone never shifts the result.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour that holds the instant, independent of the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of the instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from earlier to later, rounded down (may be negative)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000)
