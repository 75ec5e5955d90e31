"""Prints whose price stands far off the prints around them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.sources.prints import distinct_prints_by_minute, usable_price

# Prints before and after a print that count as its neighbours.
REACH = 10
# Makes the median deviation comparable to a standard deviation.
TO_SIGMA = 0.6745
# Prints of one symbol that are judged together.
STRETCH = 50_000


def median_of_rows(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Median of each row's ``count`` smallest values; the rest is padding."""
    ordered, rows = np.sort(values, axis=1), np.arange(len(values))
    return (ordered[rows, (count - 1) // 2] + ordered[rows, count // 2]) / 2


def judge(prices: np.ndarray, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Median of each price's neighbourhood, and the median distance from it there."""
    n, at = len(prices), np.arange(len(prices))
    padded = np.concatenate([np.full(reach, np.inf), prices, np.full(reach, np.inf)])
    around = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1)
    count = np.minimum(at + reach + 1, n) - np.maximum(at - reach, 0)
    median = median_of_rows(around, count)
    return median, median_of_rows(np.abs(around - median[:, None]), count)


def number_prints(prints: DataFrame) -> DataFrame:
    """Number each symbol's prints from 0 in order of ``ts, tick_id``, as ``place``.

    Only the prints of one symbol and day are sorted together; each day starts
    where the days before it end.
    """
    order = Window.partitionBy("symbol", "day").orderBy("ts", "tick_id")
    days = prints.groupBy("symbol", "day").count()
    before = F.sum("count").over(Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    starts = days.select("symbol", "day", F.coalesce(before, F.lit(0)).alias("start"))
    return prints.withColumn("inside", F.row_number().over(order) - 1).join(starts, ["symbol", "day"]).withColumn("place", F.col("start") + F.col("inside")).drop("start", "inside")


def outlier_prints(prints: DataFrame, reach: int = REACH, deviations: float = 3.5, least_share: float = 0.01) -> DataFrame:
    """Prints whose price is over ``deviations`` from the median of their neighbourhood.

    A neighbourhood is a print with the ``reach`` prints of its symbol before and
    after it by ``ts, tick_id``; the distance must also exceed ``least_share`` of
    the median. Prints count once, and only with a positive price. Columns:
    ``tick_id, symbol, ts, price, median_price, deviation``.

    A symbol's prints are judged in stretches of bounded length that overlap by
    ``reach``, so a much-traded symbol is spread over many tasks.
    """
    once = distinct_prints_by_minute(prints.where(usable_price()), ["tick_id", "symbol", "ts", "price"])
    placed = number_prints(once.withColumn("day", F.col("ts").cast("date")))
    near = F.array_distinct(F.array(*[F.floor((F.col("place") + k) / STRETCH) for k in (0, -reach, reach)]))
    stretches = placed.select("tick_id", "symbol", "ts", "price", "place", F.explode(near).alias("stretch")).where("stretch >= 0")

    def judged(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        price, place, own = (table[name].to_numpy() for name in ("price", "place", "stretch"))
        median, deviation = judge(price, reach)
        distance = np.abs(price - median)
        off = (TO_SIGMA * distance > deviations * deviation) & (distance > least_share * median) & (place // STRETCH == own)
        found = table.select(["tick_id", "symbol", "ts", "price"]).append_column("median_price", pa.array(median)).append_column("deviation", pa.array(deviation))
        return found.filter(pa.array(off))

    return stretches.groupBy("symbol", "stretch").applyInArrow(judged, "tick_id long, symbol string, ts timestamp_ntz, price double, median_price double, deviation double")
