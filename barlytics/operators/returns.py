"""Endpoint closes and percentage returns per instrument.

All of these are single hash aggregates keyed by instrument (and year): the
endpoints are picked with ``min_by``/``max_by`` ordered by time instead of
sorting the series, and map-side partial aggregation means a busy
instrument is reduced inside every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.keys import (
    DAY_MICROS_WIDTH,
    LONG_WIDTH,
    descending_long,
    epoch_micros_ntz,
    order_key,
)
from barlytics.functions.numbers import percent_change
from barlytics.functions.time import MICROS_PER_DAY, calendar_strings, micros_of_day
from barlytics.operators.resample import print_order
from barlytics.sources.prints import usable_price

FIRST_DAY_CLOSE = "first_day_close"
FIRST_BAR = "first_bar"


def endpoint_closes(bars: DataFrame, keys=("symbol",), value: str = "close") -> DataFrame:
    """Earliest and latest bar time and their closes, per series.

    A NULL close at an endpoint stays NULL; it is never replaced by the
    nearest non-NULL close.
    """
    return bars.where(F.col("ts").isNotNull()).groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.min_by(value, "ts").alias(f"first_{value}"),
        F.max("ts").alias("last_ts"),
        F.max_by(value, "ts").alias(f"last_{value}"),
    )


def total_return(bars: DataFrame, keys=("symbol",), out: str = "total_return_percentage") -> DataFrame:
    """Whole-history percentage return, first close to last close.

    NULL when either close is NULL or the first is 0. With no ``keys`` the
    result is one row over the whole input.
    """
    ends = endpoint_closes(bars, keys)
    return ends.select(*keys, percent_change("last_close", "first_close").alias(out))


def _day_then_latest_key(ts: Column | str) -> Column:
    """Orders bars by calendar date ascending, then by time of day descending.

    ``min_by`` on this key finds the *last* bar of the *first* day.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(c.cast("date"))
    late_first = F.lit(MICROS_PER_DAY - 1) - micros_of_day(c)
    return order_key((day, 7), (late_first, DAY_MICROS_WIDTH))


def yearly_return(
    bars: DataFrame,
    keys=("symbol",),
    anchor: str = FIRST_DAY_CLOSE,
    out: str = "ytd",
) -> DataFrame:
    """Percentage return per series and calendar year.

    ``latest`` is the close of the year's last bar. With
    ``anchor="first_day_close"`` the base is the close of the *latest* bar on
    the year's first day with bars (the year is based on its first trading
    day's final close, not on the prior year's close); with
    ``anchor="first_bar"`` it is the close of the year's first bar, which is
    consistent with ``total_return``. Partial years count; a year with one
    bar gives 0 unless its close is NULL. Output is unordered.
    """
    if anchor == FIRST_DAY_CLOSE:
        base_key = _day_then_latest_key("ts")
    elif anchor == FIRST_BAR:
        base_key = F.col("ts")
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    timed = bars.where(F.col("ts").isNotNull())
    per_year = timed.select(
        *keys,
        calendar_strings("ts")["year"].alias("year"),
        "close",
        "ts",
        base_key.alias("_base_key"),
    ).groupBy(*keys, "year").agg(
        F.min_by("close", "_base_key").alias("_base"),
        F.max_by("close", "ts").alias("_latest"),
    )
    return per_year.select(*keys, "year", percent_change("_latest", "_base").alias(out))


def last_print_of_first_bucket_key(width_micros: int) -> Column:
    """Orders prints by bucket ascending, then by ``(ts, tick_id)`` descending.

    ``min_by`` on this key finds the last print of the earliest bucket, which
    is that bucket's close.
    """
    micros = epoch_micros_ntz("ts")
    offset = F.pmod(micros, F.lit(width_micros))
    bucket = ((micros - offset) / F.lit(width_micros)).cast("long")
    late_first = F.lit(width_micros - 1) - offset
    width_digits = len(str(width_micros - 1))
    return order_key((bucket, 38 - width_digits - LONG_WIDTH), (late_first, width_digits), (descending_long("tick_id"), LONG_WIDTH))


def yearly_return_from_prints(prints: DataFrame, keys=("symbol",), out: str = "ytd") -> DataFrame:
    """Calendar-year returns of the bars built from prints, in one aggregate.

    Equal to ``yearly_return(resample_prints(prints, width))`` for any
    bucket width that divides a day: the close of the last bar of a day is
    the day's last print, and the close of the year's last bar is the
    year's last print (by ``(ts, tick_id)``). Replays are exact copies and
    cannot change a first or last price, so no de-duplication shuffle is
    needed: one hash aggregate on ``(keys, year)`` with partial aggregation.
    """
    usable = prints.where(usable_price())
    per_year = usable.select(
        *keys,
        calendar_strings("ts")["year"].alias("year"),
        "price",
        last_print_of_first_bucket_key(MICROS_PER_DAY).alias("_base_key"),
        print_order().alias("_last_key"),
    ).groupBy(*keys, "year").agg(
        F.min_by("price", "_base_key").alias("_base"),
        F.max_by("price", "_last_key").alias("_latest"),
    )
    return per_year.select(*keys, "year", percent_change("_latest", "_base").alias(out))


def total_return_from_prints(
    prints: DataFrame,
    width_minutes: int = 120,
    keys=("symbol",),
    out: str = "total_return_percentage",
) -> DataFrame:
    """Whole-period return of the ``width_minutes`` bars built from prints, in one aggregate.

    The first bar's close is the last print of the earliest bucket and the
    last bar's close is the last print overall, so this equals
    ``total_return(resample_prints(prints, width_minutes))`` without
    materializing bars or de-duplicating replays.
    """
    usable = prints.where(usable_price())
    ends = usable.select(
        *keys,
        "price",
        last_print_of_first_bucket_key(int(width_minutes) * 60_000_000).alias("_first_key"),
        print_order().alias("_last_key"),
    ).groupBy(*keys).agg(
        F.min_by("price", "_first_key").alias("_first"),
        F.max_by("price", "_last_key").alias("_last"),
    )
    return ends.select(*keys, percent_change("_last", "_first").alias(out))


def deepest_falls(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series the lowest percentage change of close from the highest close so far.

    ``peak_ts`` and ``trough_ts`` are the earliest bars with that peak and that
    fall; a series that never fell has 0. Closes that are null or not positive
    are left out. The calendar bounds the bars of one series, so each is one
    plain window.
    """
    so_far = Window.partitionBy(*keys).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct("close", (-epoch_micros_ntz("ts")).alias("early"), "ts")).over(so_far)
    falls = bars.where("close > 0").select(*keys, "ts", "close", peak.alias("peak")).withColumn("fall", percent_change("close", "peak.close"))
    lowest = F.min(F.struct("fall", "ts", F.col("peak.ts").alias("peak_ts")))
    return falls.groupBy(*keys).agg(lowest.alias("low")).select(
        *keys,
        F.col("low.fall").alias("max_drawdown_percentage"),
        F.col("low.peak_ts").alias("peak_ts"),
        F.col("low.ts").alias("trough_ts"),
    )
