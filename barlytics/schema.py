"""Canonical schemas and column names.

A *bar* is one open/high/low/close/volume record of one instrument for one
time bucket. Every keyed operator works on many instruments at once: the
series key is ``symbol`` and the order within a series is ``ts``.
"""

from pyspark.sql import types as T

SYMBOL = "symbol"
TS = "ts"
PRICE_FIELDS = ("open", "high", "low", "close", "volume")
CALENDAR_FIELDS = ("Datetime", "year", "month", "day")

# The canonical bar: series key, wall-clock bar start and the five fields.
# ``volume`` is a double because vendors write it both as 31974 and 31974.0.
BAR_SCHEMA = T.StructType(
    [
        T.StructField(SYMBOL, T.StringType()),
        T.StructField(TS, T.TimestampNTZType()),
        *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS],
    ]
)

# One element of a vendor response body (a JSON array of these objects).
PAYLOAD_ELEMENT_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("date", T.StringType()),
            *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS],
        ]
    )
)

# Landed vendor bars: one row per bar per fetch, as the fetch spelled it.
LANDED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS],
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Raw vendor responses: one row per request.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("resample_freq", T.StringType()),
        T.StructField("columns_requested", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Exchange trade prints.
PRINT_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

def with_fields(base: T.StructType, *extra: T.StructField) -> T.StructType:
    """``base`` followed by ``extra`` fields."""
    return T.StructType([*base.fields, *extra])


CALENDAR_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CALENDAR_FIELDS])
