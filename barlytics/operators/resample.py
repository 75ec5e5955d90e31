"""Resampling prints or finer bars into open/high/low/close/volume bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.keys import epoch_micros_ntz, order_key, unsigned_long
from barlytics.functions.time import date_midnight, time_bucket
from barlytics.sources.prints import distinct_prints_by_minute, usable_price

DAY = "day"


def bucket_start(ts: Column | str, width: int | str) -> Column:
    """Start of the bucket holding ``ts``: ``width`` minutes, or ``"day"``."""
    if width == DAY:
        return date_midnight(ts)
    return time_bucket(ts, int(width))


def print_order(ts: str = "ts", tick_id: str = "tick_id") -> Column:
    """Orders prints by trade time, then by print id."""
    return order_key((epoch_micros_ntz(ts), 17), (unsigned_long(tick_id), 20))


def resample_prints(prints: DataFrame, width: int | str = 120, keys=("symbol",)) -> DataFrame:
    """Build bars from trade prints.

    Each print counts once (replays are dropped) and prints without a
    positive price are ignored. Buckets are half-open, aligned to midnight
    and labelled by their start; empty buckets are omitted. ``open`` and
    ``close`` are the prices of the first and last print by ``(ts,
    tick_id)``, ``volume`` is the summed size as a double (a missing size
    counts 0) and ``ticks`` counts the prints used.

    Two shuffles: one by ``keys`` and minute to drop replays, then a hash
    aggregate on ``(keys, bucket)``. A minute's prints are together by then,
    so the second shuffle moves one row per minute at most.
    """
    cols = ["tick_id", *keys, "ts", "price", "size"]
    once = distinct_prints_by_minute(prints.where(usable_price()), cols, keys)
    return (
        once.select(*keys, bucket_start("ts", width).alias("ts"), "price", "size", print_order().alias("_order"))
        .groupBy(*keys, "ts")
        .agg(
            F.min_by("price", "_order").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "_order").alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )


def resample_bars(bars: DataFrame, width: int | str = DAY, keys=("symbol",)) -> DataFrame:
    """Aggregate finer bars into wider ones (for example 60 to 120 minutes, or to days).

    Expects one bar per ``(keys, ts)``. ``open``/``close`` come from the
    earliest/latest bar of the bucket (NULL when that value is NULL),
    ``high``/``low`` are the extremes of the non-NULL values, ``volume`` sums
    the non-NULL volumes (NULL when there are none) and ``bars`` counts the
    input bars. A hash aggregate ordered by the bar time.
    """
    return (
        bars.select(*keys, bucket_start("ts", width).alias("_bucket"), "ts", "open", "high", "low", "close", "volume")
        .groupBy(*keys, "_bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bars"),
        )
        .withColumnRenamed("_bucket", "ts")
        .select(*keys, "ts", "open", "high", "low", "close", "volume", "bars")
    )
