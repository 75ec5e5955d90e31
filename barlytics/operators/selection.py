"""Choosing instruments, dates and fields; ordering and previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def filter_symbols(bars: DataFrame, symbols: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Keep rows whose ``symbol`` appears in ``symbols`` (exact match).

    A left-semi join: rows are never duplicated, and the symbol list (a
    reference table bounded by the instrument universe) is broadcast by the
    planner when it is small.
    """
    wanted = symbols.select(F.col(symbol_col).alias("symbol")).where(F.col("symbol").isNotNull())
    return bars.join(wanted, "symbol", "left_semi")


def filter_start_date(bars: DataFrame, start: str | dt.date = "2016-12-31") -> DataFrame:
    """Keep bars from ``start`` on, inclusive; bars without a time are dropped."""
    return bars.where(F.col("ts") >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz"))


def sort_chronological(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """All rows ordered by series key, then time (a range-partitioned global sort)."""
    return bars.orderBy(*keys, "ts")


def preview_rows(bars: DataFrame, n: int = 20, keys=("symbol",)) -> DataFrame:
    """The first ``n`` rows by series key and time.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows and only those reach the final merge, so no full sort or
    shuffle of the input happens.
    """
    return bars.orderBy(*keys, "ts").limit(int(n))
