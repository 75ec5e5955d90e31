"""The bar table's past: which values each bar had, and when they held.

A row holds from one moment (``valid_from``, included) to another (``valid_to``,
excluded; NULL while it still holds). ``bars_as_of`` gives the table as it was
known at any time, so a backtest sees no later correction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.schema import BAR_SCHEMA, PRICE_FIELDS, with_fields
from barlytics.sources.payloads import fetched_bars

HISTORY_SCHEMA = with_fields(BAR_SCHEMA, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()))


def bar_history(payloads: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """One row per span of time in which no value of a bar changes.

    A bar takes the values of its latest request, then largest payload id, then
    last position in its array. A response that repeats a bar starts no row,
    one that lacks it ends none. The versions of one bar are ordered, never
    those of a whole instrument.
    """
    bars = fetched_bars(payloads, resample_freq)
    values, versions = F.struct(*PRICE_FIELDS), Window.partitionBy("symbol", "ts").orderBy("requested_at", "payload_id")
    # Of responses with one request time, only the last is ever seen.
    seen = bars.withColumn("_next", F.lead("requested_at").over(versions)).where(F.col("_next").isNull() | (F.col("_next") > F.col("requested_at")))
    before = F.lag(values).over(versions)
    changes = seen.withColumn("_same", before.isNotNull() & before.eqNullSafe(values)).where("NOT _same")
    return changes.withColumn("valid_to", F.lead("requested_at").over(versions)).select(*BAR_SCHEMA.names, F.col("requested_at").alias("valid_from"), "valid_to")


def bars_as_of(history: DataFrame, moment: dt.datetime | str) -> DataFrame:
    """The bar table as it was known at ``moment``: one row per symbol and bar time."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*BAR_SCHEMA.names)
