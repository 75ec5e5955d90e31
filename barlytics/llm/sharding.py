"""Assigning rows to shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone. There is no
table of shards to keep, and adding a shard takes rows only into the new one:
on average 1 row in n + 1 moves when a shard is added to n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups that a shard's rows are numbered in; enough for tens of billions of rows.
NUMBERING_GROUPS = 4096
# The number of jumps is about ln(shards), 22 for 2**31 shards; more than 128 do not occur.
MOST_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of ``key`` from 0 to ``shards`` - 1; null keys share one shard.

    From shard b the next jump goes to (b + 1) / u, rounded down, with u drawn
    evenly from (0, 1] by hashing the key and the jump's number. The last
    shard reached below ``shards`` is the row's.
    """
    if not 1 <= shards <= 2**31:
        raise ValueError("shards must lie between 1 and 2**31")

    def keep(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        to = F.floor((state["shard"] + 1) / draw)
        done = state["done"] | (to >= shards)
        return F.struct(F.when(done, state["shard"]).otherwise(to).alias("shard"), done.alias("done"))

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(False).alias("done"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, keep, lambda state: state["shard"].cast("int"))


def number_rows(rows: DataFrame, shard: str, spread: list[str], out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are numbered inside groups, by a hash of the ``spread`` columns, and
    each group starts where the groups before it end, so no task sorts a whole
    shard. Equal rows get different numbers.
    """
    group = F.pmod(F.xxhash64(*spread), F.lit(NUMBERING_GROUPS)).cast("int")
    grouped = rows.withColumn("_group", group)
    sizes = grouped.groupBy(shard, "_group").count()
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(shard).alias("_shard"), F.col("_group").alias("_of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(*spread)) - 1
    return (
        grouped.withColumn("_row", inside)
        # At most shards * NUMBERING_GROUPS rows, whatever the number of documents.
        .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
        .withColumn(out, F.col("_start") + F.col("_row"))
        .drop("_group", "_row", "_shard", "_of", "_start")
    )


def write_shards(docs: DataFrame, path: str, key: str, shards: int) -> None:
    """Write ``docs`` as Parquet, one folder per shard, replacing what an earlier run wrote to ``path``."""
    docs.withColumn("shard", jump_hash(F.col(key), shards)).write.mode("overwrite").partitionBy("shard").parquet(path)
