"""Streaming jobs over the live trade-print feed.

Prints land as Parquet files; each job reads them with the streaming file
source and keeps its progress in a checkpoint, so a stopped job resumes
without losing or repeating a print.

Replays can arrive any time after the original, so de-duplication keeps the
set of seen ``tick_id`` values as unbounded streaming state; for feeds of
this size the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) keeps that state on local
disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlytics.functions.keys import epoch_micros_ntz
from barlytics.functions.time import calendar_strings
from barlytics.operators.resample import bucket_start, print_order, resample_prints
from barlytics.operators.returns import last_print_of_first_bucket_key
from barlytics.functions.numbers import percent_change
from barlytics.functions.time import MICROS_PER_DAY
from barlytics.schema import PRINT_SCHEMA
from barlytics.sources.prints import usable_price
from barlytics.sources.storage import overwrite_parquet
from barlytics.sources.tables import FILES_PER_BATCH, stream_table

AVAILABLE_NOW = {"availableNow": True}


def _as_instant(ts: Column | str) -> Column:
    """A wall-clock time as a ``timestamp`` with the same digits in UTC.

    Watermarks need ``timestamp``; this conversion involves no time zone, so
    windows stay aligned to the wall-clock midnight in any session.
    """
    return F.timestamp_micros(epoch_micros_ntz(ts))


def _as_wall_clock(instant: Column) -> Column:
    """Inverse of ``_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _prints(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, source, PRINT_SCHEMA, max_files_per_trigger)

# Files that one micro-batch writes for one trade date, at most.
FILES_PER_DATE = 8


def dedupe_print_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    partition_by_trade_date: bool = False,
) -> StreamingQuery:
    """Emit each print once, however late its replay arrives, to Parquet at ``out``.

    With ``partition_by_trade_date`` the rows gain ``trade_date`` (the date of
    ``ts``) and the dataset is partitioned by it. The file sink commits files
    through its own log, so a restarted query never writes a print twice.
    """
    once = _prints(spark, source, max_files_per_trigger).dropDuplicates(["tick_id"])
    if not partition_by_trade_date:
        writer = once.writeStream.queryName("dedupe_prints")
    else:
        # Nearly all prints of a live micro-batch share one date, so a date is
        # spread over a few tasks, each of which writes one file of it.
        part = F.pmod(F.xxhash64("tick_id"), F.lit(FILES_PER_DATE))
        dated = once.withColumn("trade_date", F.col("ts").cast("date")).repartition("trade_date", part)
        writer = dated.writeStream.queryName("land_prints").partitionBy("trade_date")
    return (
        writer.option("checkpointLocation", checkpoint)
        .format("parquet")
        .outputMode("append")
        .trigger(**trigger)
        .start(out)
    )


def bar_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    width_minutes: int = 120,
    lateness_minutes: int = 10,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Build ``width_minutes`` bars from the live feed and divert prints that come too late.

    A print counts for its bar only if it was received at most
    ``lateness_minutes`` after the bar's end; later prints go to
    ``out/late`` instead, with their bar's start as ``bar_ts``. Bars are
    emitted once, in append mode, and land in ``out/bars``. The watermark stays
    a bar's width plus the allowed lateness behind the newest trade time: a
    print that counts can be that much older than one that came before it.
    Replays are dropped within the watermark (copies share their trade time).
    Returns the bar query and the late-print query.
    """
    prints = _prints(spark, source, max_files_per_trigger).where(usable_price())
    open_minutes = int(width_minutes) + int(lateness_minutes)
    flagged = prints.withColumn("bar_ts", bucket_start("ts", width_minutes)).withColumn(
        "_counted", F.col("received_at") <= F.timestamp_add("MICROSECOND", F.lit(open_minutes * 60_000_000), F.col("bar_ts"))
    )

    late = flagged.where(~F.col("_counted")).drop("_counted").dropDuplicates(["tick_id"])
    late_query = (
        late.writeStream.queryName("late_prints")
        .option("checkpointLocation", f"{checkpoint}/late")
        .format("parquet")
        .outputMode("append")
        .trigger(**trigger)
        .start(f"{out}/late")
    )

    counted = (
        flagged.where(F.col("_counted"))
        .withColumn("_event", _as_instant("ts"))
        .withWatermark("_event", f"{60 * open_minutes + 1} seconds")
        .dropDuplicates(["tick_id", "_event"])
    )
    bars = (
        counted.groupBy("symbol", F.window("_event", f"{int(width_minutes)} minutes").alias("_w"))
        .agg(
            F.min_by("price", print_order()).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", print_order()).alias("close"),
            F.sum(F.coalesce(F.col("size"), F.lit(0))).cast("double").alias("volume"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select("symbol", _as_wall_clock(F.col("_w.start")).alias("ts"), "open", "high", "low", "close", "volume", "ticks")
    )
    bar_query = (
        bars.writeStream.queryName("print_bars")
        .option("checkpointLocation", f"{checkpoint}/bars")
        .format("parquet")
        .outputMode("append")
        .trigger(**trigger)
        .start(f"{out}/bars")
    )
    return bar_query, late_query


def close_open_bars(
    spark: SparkSession,
    prints: DataFrame,
    bar_query: StreamingQuery,
    out: str,
    width_minutes: int = 120,
    lateness_minutes: int = 10,
) -> DataFrame:
    """Close the bars still open when a bounded feed has been fully read.

    A live feed never ends, so its newest bars wait for the watermark. When
    the input is finite (a backfill or replay), the bars whose end the
    watermark has not passed are computed from the same prints with the
    same counting rule and written to ``out/closed``. Only prints at or after
    the first open bucket are read (the bound reaches the Parquet scan).
    """
    progress = bar_query.lastProgress or {}
    watermark = (progress.get("eventTime") or {}).get("watermark")
    bound = F.lit(watermark or "1970-01-01T00:00:00.000Z").cast("timestamp")
    first_open = F.timestamp_add("MICROSECOND", F.lit(-int(width_minutes) * 60_000_000), _as_wall_clock(bound))
    start = F.window("ts", f"{width_minutes} minutes").start
    limit = F.timestamp_add("MICROSECOND", F.lit((int(width_minutes) + int(lateness_minutes)) * 60_000_000), start)
    tail = prints.where(F.col("ts") >= first_open).where(F.col("received_at") <= limit)
    bars = resample_prints(tail, width_minutes)
    open_bars = bars.where(F.timestamp_add("MICROSECOND", F.lit(int(width_minutes) * 60_000_000), F.col("ts")) > _as_wall_clock(bound))
    overwrite_parquet(open_bars, f"{out}/closed")
    return open_bars


def yearly_return_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep calendar-year returns per instrument current as prints arrive.

    The yearly return of the bars built from prints depends only on the last
    print of each year's first trading day and the year's last print, so the
    stream keeps one small aggregate per instrument and year (no print is
    dropped for lateness, and replays cannot change a first or last price).
    Every micro-batch rewrites the complete result at ``out``.
    """
    prints = _prints(spark, source, max_files_per_trigger).where(usable_price())
    per_year = prints.select(
        "symbol",
        calendar_strings("ts")["year"].alias("year"),
        "price",
        last_print_of_first_bucket_key(MICROS_PER_DAY).alias("_base_key"),
        print_order().alias("_last_key"),
    ).groupBy("symbol", "year").agg(
        F.min_by("price", "_base_key").alias("_base"),
        F.max_by("price", "_last_key").alias("_latest"),
    )
    result = per_year.select("symbol", "year", percent_change("_latest", "_base").alias("ytd"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(batch, out)

    return (
        result.writeStream.queryName("yearly_return")
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .foreachBatch(publish)
        .trigger(**trigger)
        .start()
    )
