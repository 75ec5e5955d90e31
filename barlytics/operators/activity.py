"""Market activity from daily summaries that merge into longer periods.

A day's summary has its number of prints and two sketches: which symbols traded,
and how large the prints were. Sketches of days merge into those of months and
years, so no period reads the prints again, and a symbol that trades on many
days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.sources.prints import distinct_prints_by_minute

# 2^14 registers: a standard error of 0.8% for the number of symbols.
SYMBOL_REGISTERS = 14
# Size of the sketch of print sizes: ranks are off by less than 0.5%.
SIZE_ITEMS = 800


def daily_activity(prints: DataFrame) -> DataFrame:
    """One mergeable summary per day: ``day, ticks, symbols`` and ``sizes`` (sketches). Replays count once."""
    once = distinct_prints_by_minute(prints, ["tick_id", "symbol", "ts", "size"])
    return once.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.hll_sketch_agg("symbol", SYMBOL_REGISTERS).alias("symbols"),
        F.kll_sketch_agg_bigint("size", SIZE_ITEMS).alias("sizes"),
    )


def activity_by_period(days: DataFrame, periods: tuple[str, ...] = ("month", "year")) -> DataFrame:
    """Prints, distinct symbols (estimated) and median print size of each calendar period, from daily summaries alone."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in periods]))
    merged = (
        days.select(starts.alias("p"), "ticks", "symbols", "sizes")
        .groupBy("p.period", "p.period_start")
        .agg(F.sum("ticks").alias("ticks"), F.hll_union_agg("symbols").alias("symbols"), F.kll_merge_agg_bigint("sizes").alias("sizes"))
    )
    median = F.when(F.kll_sketch_get_n_bigint("sizes") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(0.5)))
    return merged.select("period", "period_start", "ticks", F.hll_sketch_estimate("symbols").alias("symbols"), median.alias("median_size"))
