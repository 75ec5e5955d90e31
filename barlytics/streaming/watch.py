"""Watching the live feeds: silences of a venue, and vendor bars that disagree with the prints.

Each job reduces what a micro-batch brings to a small summary that can be
merged with others, and stores it under the batch's id. A batch that is repeated
after a stop replaces its own summary, so nothing is lost or counted twice. The
reports are read from the summaries and don't depend on how the stream was cut
into batches, or in which order its files came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barlytics.functions.keys import KEY_TYPE
from barlytics.functions.time import time_bucket
from barlytics.operators.resample import print_order
from barlytics.schema import LANDED_BAR_SCHEMA, PRICE_FIELDS, PRINT_SCHEMA
from barlytics.sources.bars import canonical_bars
from barlytics.sources.prints import usable_price
from barlytics.sources.storage import write_batch
from barlytics.sources.tables import FILES_PER_BATCH, stream_table
from barlytics.streaming.payloads import AVAILABLE_NOW, read_batches, start_batches

OPENS, CLOSES = "09:30:00", "16:00:00"
RECEIPT_SCHEMA = T.StructType([T.StructField("venue", T.StringType()), *(T.StructField(name, T.TimestampNTZType()) for name in ("minute", "first", "last"))])
CHECKED_BAR_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampNTZType()), *(T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS), T.StructField("fetched_at", T.TimestampType())])
PRINT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("prints", T.LongType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("last", T.DecimalType(38, 0)),
    ]
)


def receipt_stream(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Note for each venue and minute of trading hours when its first and last print were received.

    A minute of a busy venue is one row, and a replay repeats a time that is
    there already. ``read_outages`` reports from ``out``.
    """
    clock = F.date_format("received_at", "HH:mm:ss")
    prints = stream_table(spark, source, PRINT_SCHEMA, max_files_per_trigger)
    heard = prints.where(F.col("venue").isNotNull() & (clock >= OPENS) & (clock < CLOSES)).select("venue", "received_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        minutes = batch.groupBy("venue", time_bucket("received_at", 1).alias("minute"))
        write_batch(minutes.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")), f"{out}/receipts", batch_id)

    return start_batches(heard, handle, checkpoint, trigger, "receipts")


def read_outages(spark: SparkSession, out: str, least_minutes: int = 60) -> DataFrame:
    """Every silence of ``least_minutes`` or more between two prints of a venue on one day: ``venue, silent_from, silent_until``."""
    minutes = read_batches(spark, f"{out}/receipts", RECEIPT_SCHEMA).groupBy("venue", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    day = Window.partitionBy("venue", F.col("minute").cast("date")).orderBy("minute")
    silences = minutes.select("venue", F.lag("last").over(day).alias("silent_from"), F.col("first").alias("silent_until"))
    return silences.where(F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.col("silent_until")) >= least_minutes * 60_000_000)


def bar_check_streams(
    spark: SparkSession,
    bars: str,
    prints: str,
    instruments: DataFrame,
    out: str,
    checkpoint: str,
    width_minutes: int = 120,
    lateness_minutes: int = 10,
    bar_days: int = 30,
    trigger: dict = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Collect vendor bars and what the prints say about them, each from its own landing folder.

    Bars count if fetched at most ``bar_days`` after their start, prints if
    received at most ``lateness_minutes`` after their bar's end. Print times,
    local to the instrument's ``session_tz``, become UTC. Every ``tick_id`` seen
    stays in the state, as a replay may come at any time. ``read_checked_bars``
    reports from ``out``. Returns the query over bars and that over prints.
    """

    def store_bars(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{out}/bars", batch_id)

    landed = canonical_bars(stream_table(spark, bars, LANDED_BAR_SCHEMA, max_files_per_trigger))
    fetched_at = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("fetched_at").cast("timestamp_ntz"))
    in_time = landed.where(fetched_at <= F.timestamp_add("DAY", F.lit(bar_days), F.col("ts")))
    bar_query = start_batches(in_time, store_bars, f"{checkpoint}/bars", trigger, "checked_bars")

    def store_prints(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.select("symbol", F.col("bar_ts").alias("ts"), "price", print_order().alias("order"))
        summary = keyed.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("prints"), F.max_by("price", "order").alias("close"), F.max("order").cast(KEY_TYPE).alias("last"))
        write_batch(summary, f"{out}/prints", batch_id)

    once = stream_table(spark, prints, PRINT_SCHEMA, max_files_per_trigger).where(usable_price()).select("tick_id", "symbol", "ts", "received_at", "price").dropDuplicates(["tick_id"])
    zoned = once.join(instruments.select("symbol", "session_tz"), "symbol")
    utc = {name: F.convert_timezone(F.col("session_tz"), F.lit("UTC"), F.col(name)) for name in ("ts", "received_at")}
    timed = zoned.withColumns(utc).withColumn("bar_ts", time_bucket("ts", width_minutes))
    counted = timed.where(F.col("received_at") <= F.timestamp_add("MINUTE", F.lit(width_minutes + lateness_minutes), F.col("bar_ts")))
    return bar_query, start_batches(counted, store_prints, f"{checkpoint}/prints", trigger, "bar_prints")


def read_checked_bars(spark: SparkSession, out: str) -> DataFrame:
    """Each counted bar once, next to the number of prints in its time and the price of the last one.

    Columns: ``symbol, ts, fetched_at, vendor_close, print_close, prints``.
    """
    bars = read_batches(spark, f"{out}/bars", CHECKED_BAR_SCHEMA).distinct()
    parts = read_batches(spark, f"{out}/prints", PRINT_SUMMARY_SCHEMA)
    prints = parts.groupBy("symbol", "ts").agg(F.sum("prints").alias("prints"), F.max_by("close", "last").alias("print_close"))
    return bars.join(prints, ["symbol", "ts"], "left").select("symbol", "ts", "fetched_at", F.col("close").alias("vendor_close"), "print_close", F.coalesce("prints", F.lit(0)).alias("prints"))
