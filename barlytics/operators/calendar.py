"""Calendar columns of a bar time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.functions.time import calendar_strings


def add_calendar_columns(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Append ``Datetime`` (``yyyy-MM-dd``), ``year``, ``month`` and ``day`` strings.

    They are derived from the written clock time, so a bar at
    ``2021-12-31T23:00:00Z`` stays in 2021 whatever the session time zone.
    One projection, no shuffle.
    """
    return df.withColumns(calendar_strings(ts))


def add_trading_date(df: DataFrame, ts: str = "ts", out: str = "trading_date") -> DataFrame:
    """Append the calendar date of ``ts`` (NULL when ``ts`` is NULL)."""
    return df.withColumn(out, df[ts].cast("date"))
