"""Packed ordering keys for ``min_by`` / ``max_by``.

Several operators pick "the row that is last by (time, id)". Ordering
``max_by`` by a struct would do, but a struct forces Spark onto the sort-based
aggregate on both sides of the shuffle. Packing the tuple into one
``decimal(38,0)`` keeps the ordering exact and lets Spark use the hash
aggregate with map-side partial aggregation, which matters for the largest
tables (prints, payload elements).

Each part after the first must be a non-negative integer below
``10 ** width``; the first part may be any integer that leaves the total
inside 38 digits.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"
# Digits needed for a signed 64-bit integer shifted to be non-negative.
LONG_WIDTH = 20
# Digits needed for microseconds within one day.
DAY_MICROS_WIDTH = 11

_LONG_OFFSET = Decimal(2**63)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unsigned_long(col: Column | str) -> Column:
    """Shift a signed long into ``[0, 2**64)`` so it packs into ``LONG_WIDTH`` digits."""
    return _c(col).cast(KEY_TYPE) + F.lit(_LONG_OFFSET)


def descending_long(col: Column | str) -> Column:
    """A non-negative value that orders opposite to the signed long ``col``."""
    return F.lit(_LONG_OFFSET - 1) - _c(col).cast(KEY_TYPE)


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _c(ts))


def order_key(*parts: tuple[Column, int]) -> Column:
    """Pack ``(value, width)`` parts into one number that orders like the tuple.

    The width of the first part only counts toward the limit. Keys of up to
    18 digits are plain longs (cheapest to compute and compare); wider keys
    are ``decimal(38,0)``, which Spark computes with arbitrary-precision
    arithmetic but still aggregates in its hash aggregate.
    """
    total = sum(width for _, width in parts)
    if total > 38:
        raise ValueError(f"ordering key needs {total} digits; decimal holds 38")
    as_long = total <= 18
    key = None
    shift = total
    for value, width in parts:
        shift -= width
        term = value.cast("long") if as_long else value.cast(KEY_TYPE)
        if shift:
            term = term * (F.lit(10**shift) if as_long else F.lit(Decimal(10**shift)))
        key = term if key is None else key + term
    return key if as_long else key.cast(KEY_TYPE)
