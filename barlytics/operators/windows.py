"""Ordered per-series windows: running mean, open-to-open return, trailing mean.

The calendar bounds the bars of one instrument, so by default each series is
one plain window. For a single very long series, ``bucket`` splits it by month
or year: the windows then run inside ``(keys, bucket)`` and join a small
per-bucket summary that carries what the earlier buckets contribute, the
prefix sum and count for the means and the previous bucket's last open for the
return.

Means are computed from exact decimal sums when ``scale`` is given (prices
rounded to that many places, then summed exactly); the result is then the
same for any bucketing and any summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH = "month"
YEAR = "year"


def _bucket(ts: str, bucket: str) -> Column:
    if bucket not in (MONTH, YEAR):
        raise ValueError(f"bucket must be 'month', 'year' or None, not {bucket!r}")
    return F.trunc(F.col(ts).cast("date"), bucket)


def _exact(value: str, scale: int | None) -> Column:
    if scale is None:
        return F.col(value)
    return F.col(value).try_cast(f"decimal({18 + int(scale)},{int(scale)})")


def _with_carry(rows: DataFrame, summary: DataFrame, keys) -> DataFrame:
    """Join bucketed rows to their bucket's carry without moving the rows again."""
    on = [*keys, "_bucket"]
    return rows.join(summary.repartition(*on), on, "left")


def _prefix_sums(
    bars: DataFrame, keys, value: str, scale: int | None, bucket: str | None, lag_of: str | None = None
) -> DataFrame:
    """Rows plus ``_k`` (1-based position), ``_sum`` and ``_n`` (sum and count of
    the non-NULL values at or before this time, peers included) and, with
    ``lag_of``, ``_prev`` (that column's value on the previous bar).

    The input is read twice (the rows and the per-bucket summary); callers
    pass a materialized DataFrame when it is expensive to compute.
    """
    v = bars.withColumn("_v", _exact(value, scale))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy("ts")
        upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        extra = [F.lag(lag_of).over(w).alias("_prev")] if lag_of else []
        return v.select(
            "*",
            F.row_number().over(w).alias("_k"),
            F.coalesce(F.sum("_v").over(upto), F.lit(0)).alias("_sum"),
            F.count("_v").over(upto).alias("_n"),
            *extra,
        )
    v = v.withColumn("_bucket", _bucket("ts", bucket))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy("ts")
    upto = w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = v.select(
        "*",
        F.row_number().over(w_in).alias("_rn"),
        F.sum("_v").over(upto).alias("_bsum"),
        F.count("_v").over(upto).alias("_bn"),
        *([F.lag(lag_of).over(w_in).alias("_prev_in")] if lag_of else []),
    )
    per_bucket = [F.count(F.lit(1)).alias("_size"), F.sum("_v").alias("_s"), F.count("_v").alias("_c")]
    if lag_of:
        per_bucket.append(F.max_by(lag_of, "ts").alias("_last"))
    series = Window.partitionBy(*keys).orderBy("_bucket")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        v.groupBy(*keys, "_bucket")
        .agg(*per_bucket)
        .select(
            *keys,
            "_bucket",
            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_k0"),
            F.sum("_s").over(before).alias("_s0"),
            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c0"),
            *([F.lag("_last").over(series).alias("_carry")] if lag_of else []),
        )
    )
    zero = F.lit(0)
    prev = (
        [F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in")).alias("_prev")] if lag_of else []
    )
    return _with_carry(rows, summary, keys).select(
        *[c for c in bars.columns],
        "_v",
        (F.col("_k0") + F.col("_rn")).alias("_k"),
        (F.coalesce(F.col("_s0"), zero) + F.coalesce(F.col("_bsum"), zero)).alias("_sum"),
        (F.col("_c0") + F.col("_bn")).alias("_n"),
        *prev,
    )


def running_mean(
    bars: DataFrame,
    keys=("symbol",),
    value: str = "close",
    out: str = "moving_average",
    scale: int | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Append the cumulative mean of ``value`` from the series' first bar.

    The mean at a bar covers the non-NULL values of every bar of the same
    series with ``ts`` at or before it (bars sharing a time share a value);
    NULL when there are none. It is cumulative, not a trailing window, and
    no series affects another.
    """
    p = _prefix_sums(bars, keys, value, scale, bucket)
    mean = F.try_divide(F.col("_sum").cast("double"), F.col("_n"))
    return p.select(*bars.columns, F.when(F.col("_n") > 0, mean).alias(out))


def trailing_mean(
    bars: DataFrame,
    n: int = 20,
    keys=("symbol",),
    value: str = "close",
    out: str = "trailing_mean",
    used: str = "bars_used",
    scale: int | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Append the mean of ``value`` over each series' last ``n`` bars, current included.

    Bars are positions in time order (``(keys, ts)`` is expected to be
    unique); fewer than ``n`` bars exist at the start. ``used`` counts the
    non-NULL values in the frame and the mean is NULL when there are none.

    With ``bucket``, the frame sum is the difference of two prefix sums,
    ``S(k) - S(k - n)``, looked up by position. Only exact decimal sums can be
    subtracted without loss, so ``scale`` is then required.
    """
    n = int(n)
    if bucket is not None and scale is None:
        raise ValueError("a bucketed trailing mean needs a scale")
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy("ts").rowsBetween(-(n - 1), 0)
        v = _exact(value, scale)
        total = F.sum(v).over(w)
        count = F.count(v).over(w)
        return bars.select(
            *bars.columns,
            F.when(count > 0, F.try_divide(total.cast("double"), count)).alias(out),
            count.cast("int").alias(used),
        )
    p = _prefix_sums(bars, keys, value, scale, bucket)
    earlier = p.select(*keys, (F.col("_k") + F.lit(n)).alias("_k"), F.col("_sum").alias("_sum0"), F.col("_n").alias("_n0"))
    joined = p.join(earlier, [*keys, "_k"], "left")
    frame_sum = F.col("_sum") - F.coalesce(F.col("_sum0"), F.lit(0))
    frame_n = F.col("_n") - F.coalesce(F.col("_n0"), F.lit(0))
    return joined.select(
        *bars.columns,
        F.when(frame_n > 0, F.try_divide(frame_sum.cast("double"), frame_n)).alias(out),
        frame_n.cast("int").alias(used),
    )


def open_return(
    bars: DataFrame,
    keys=("symbol",),
    value: str = "open",
    out: str = "open_return",
    bucket: str | None = None,
) -> DataFrame:
    """Append the fractional change of ``value`` from the series' previous bar.

    ``(open - prev) / prev`` where ``prev`` is the value of the bar just
    before in time order, whatever it is: NULL for the first bar, when
    either value is NULL, or when ``prev`` is 0. A fraction, not a percent;
    the storage order of the rows does not matter.
    """
    p = _prefix_sums(bars, keys, value, None, bucket, lag_of=value)
    v, prev = F.col(value), F.col("_prev")
    return p.select(*bars.columns, F.try_divide(v - prev, prev).alias(out))


def running_mean_and_open_return(
    bars: DataFrame,
    keys=("symbol",),
    mean_of: str = "close",
    mean_out: str = "moving_average",
    change_of: str = "open",
    change_out: str = "open_return",
    scale: int | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """``running_mean`` and ``open_return`` in one pass over the series."""
    p = _prefix_sums(bars, keys, mean_of, scale, bucket, lag_of=change_of)
    mean = F.try_divide(F.col("_sum").cast("double"), F.col("_n"))
    v, prev = F.col(change_of), F.col("_prev")
    return p.select(
        *bars.columns,
        F.when(F.col("_n") > 0, mean).alias(mean_out),
        F.try_divide(v - prev, prev).alias(change_out),
    )
