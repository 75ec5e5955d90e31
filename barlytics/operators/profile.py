"""Column and per-instrument profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.schema import PRICE_FIELDS

DESCRIBE_STATS = ("count", "mean", "stddev", "min", "max")


def describe_profile(df: DataFrame, fields=PRICE_FIELDS) -> DataFrame:
    """Spark's ``describe`` summary: five rows of text statistics per column.

    ``summary`` is ``count``, ``mean``, ``stddev`` (sample), ``min``,
    ``max``; each column holds that statistic of its non-NULL values as
    text. One global aggregate with map-side partial aggregation.
    """
    return df.describe(*fields)


def typed_profile(df: DataFrame, fields=PRICE_FIELDS) -> DataFrame:
    """One row per field: ``field, n, mean, stddev, min, max`` as numbers.

    ``n`` counts non-NULL values; the statistics are over them and NULL
    without values (``stddev``, the sample deviation, needs two). Computed
    in a single pass, then turned into rows with ``inline``.
    """
    stats = df.agg(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.count(f).alias("n"),
                F.avg(f).alias("mean"),
                F.stddev_samp(f).alias("stddev"),
                F.min(f).cast("double").alias("min"),
                F.max(f).cast("double").alias("max"),
            ).alias(f)
            for f in fields
        ]
    )
    return stats.select(F.inline(F.array(*[F.col(f) for f in fields])))


def symbol_profile(bars: DataFrame, keys=("symbol",)) -> DataFrame:
    """Per series: bar count, time range, close statistics and zero-volume bars."""
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("close").alias("n_close"),
        F.avg("close").alias("mean_close"),
        F.stddev_samp("close").alias("stddev_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
    )


def close_quantiles(
    bars: DataFrame,
    probabilities=(0.25, 0.5, 0.75),
    names=("q25", "q50", "q75"),
    keys=("symbol",),
    value: str = "close",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of ``value`` per series.

    Each result is one of the series' values whose rank is within
    ``n / accuracy`` of ``ceil(q * n)``. The sketches merge map-side, so a
    long series never has to be sorted in one task.
    """
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    agg = bars.groupBy(*keys).agg(F.count(value).alias("n"), qs.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
