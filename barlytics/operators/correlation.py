"""Which instruments move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.numbers import relative_change
from barlytics.operators.resample import print_order
from barlytics.sources.prints import usable_price
from barlytics.workspace import materialize

PAIR_COLUMNS = ["symbol_a", "symbol_b", "months", "correlation"]
# A series is copied once for each block, so blocks are as large as a task can hold with ease.
SYMBOLS_PER_BLOCK = 3000
# Few symbols are spread over tasks as well.
LEAST_BLOCKS = 8


def monthly_returns(prints: DataFrame) -> DataFrame:
    """``symbol, month, change``: each month's last price relative to that of the calendar month just before.

    Replays cannot change a last price, so prints are not de-duplicated, and a
    month's prints are reduced before anything is shuffled.
    """
    closes = prints.where(usable_price()).groupBy("symbol", F.trunc("ts", "month").alias("month")).agg(F.max_by("price", print_order()).alias("close"))
    order = Window.partitionBy("symbol").orderBy("month")
    before = closes.select("symbol", "month", "close", F.lag("close").over(order).alias("last"), F.lag("month").over(order).alias("last_month"))
    return before.where(F.add_months("last_month", 1) == F.col("month")).select("symbol", "month", relative_change("close", "last").alias("change"))


def _correlated_pairs(series: pa.Table, same_block: bool, least_months: int) -> Iterator[pa.RecordBatch]:
    """Correlate each series of the table's first block with all of its other block, or with those after it in the same one."""
    series = series.sort_by([("block", "ascending"), ("symbol", "ascending")]).combine_chunks()
    size, months, changes = len(series), series["months"].combine_chunks(), series["changes"].combine_chunks()
    row = np.repeat(np.arange(size), months.value_lengths().to_numpy())
    found, month = np.unique(months.flatten().to_numpy(), return_inverse=True)
    known, change = np.zeros((len(found), size), bool), np.zeros((len(found), size))
    known[month, row], change[month, row] = True, changes.flatten().to_numpy()
    in_order = pc.sort_indices(series["symbol"])
    symbols, place = series["symbol"].combine_chunks().take(in_order), np.argsort(in_order.to_numpy())
    first_block = np.count_nonzero(series["block"].to_numpy() == series["block"][0].as_py())
    for k in range(first_block):
        others, own = k + 1 if same_block else first_block, known[:, k]
        both = known[own, others:]
        count = both.sum(axis=0)
        apart, varied = [], np.ones(size - others, bool)
        for x in (change[own, k, None], change[own, others:]):
            varied &= np.where(both, x, np.inf).min(axis=0) != np.where(both, x, -np.inf).max(axis=0)
            apart.append(np.where(both, x - np.where(both, x, 0).sum(axis=0) / np.maximum(count, 1), 0))
        a, b = apart
        with np.errstate(divide="ignore", invalid="ignore"):
            r = (a * b).sum(axis=0) / np.sqrt((a * a).sum(axis=0)) / np.sqrt((b * b).sum(axis=0))
        kept = count >= least_months
        pair = [symbols.take(pa.array(end(place[k], place[others:])[kept])) for end in (np.minimum, np.maximum)]
        yield pa.RecordBatch.from_arrays([*pair, pa.array(count[kept], pa.int64()), pa.array(r[kept], mask=~varied[kept])], PAIR_COLUMNS)


def return_correlations(prints: DataFrame, least_months: int = 12) -> DataFrame:
    """Correlation of the monthly returns of every two symbols with ``least_months`` in common.

    One row per pair, ``symbol_a`` before ``symbol_b``. ``correlation`` is NULL if
    either symbol's returns are all equal in those months.

    The pairs grow with the square of the number of symbols, so none of them is
    shuffled or stored on the way. What moves are the series, one row per symbol:
    they are dealt into blocks, and every two blocks meet in a task, which gives
    out one symbol's pairs at a time.
    """
    returns = monthly_returns(prints).where(F.col("symbol").isNotNull())
    month = F.year("month") * 12 + F.month("month")
    series = returns.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(month.alias("month"), "change"))).alias("returns"))
    series = materialize(series.where(F.size("returns") >= least_months).select("symbol", F.col("returns.month").alias("months"), F.col("returns.change").alias("changes")))
    blocks = max(LEAST_BLOCKS, -(-series.count() // SYMBOLS_PER_BLOCK))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")).withColumn("other", other)
    meeting = dealt.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other")

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        yield from _correlated_pairs(table, table["low"][0] == table["high"][0], least_months)

    pairs = meeting.repartition(blocks * (blocks + 1) // 2, "low", "high").groupBy("low", "high").applyInArrow(correlate, "symbol_a string, symbol_b string, months bigint, correlation double")
    # Rounding may carry a perfect correlation past 1.
    return pairs.withColumn("correlation", F.when(F.col("correlation").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation"))))
