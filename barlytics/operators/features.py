"""Per-bar derived values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.functions.numbers import safe_ratio


def high_volume_ratio(bars: DataFrame, out: str = "hv_ratio") -> DataFrame:
    """Append ``high / volume``: price paid per share traded at the high.

    NULL when either value is NULL or the volume is 0. This is a plain ratio,
    not a volatility measure.
    """
    return bars.withColumn(out, safe_ratio("high", "volume"))
