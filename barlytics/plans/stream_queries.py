"""Streaming queries run to completion over the tables as they stand.

Each function streams one table of ``tables_dir`` through a streaming job
with an ``availableNow`` trigger (everything present is processed in
bounded micro-batches, then the query stops), under a fresh run folder in the
session's checkpoint folder, and returns the job's output as read back. Run
against a landing folder with a processing-time trigger, the same jobs run
continuously and resume from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.plans.payload_queries import MERGED_COLUMNS
from barlytics.plans.print_queries import DISTINCT_PRINTS_SQL
from barlytics.plans.publish import merge_landed_bars, read_merged_bars
from barlytics.workspace import run_folder
from barlytics.schema import PRINT_SCHEMA
from barlytics.sources.tables import read_table
from barlytics.streaming import payloads as payload_streams
from barlytics.streaming import prints as print_streams
from barlytics.streaming import watch

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("bar_index", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("resample_freq", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(f, T.DoubleType()) for f in ("open", "high", "low", "close", "volume")],
    ]
)
STREAM_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[T.StructField(f, T.DoubleType()) for f in ("open", "high", "low", "close", "volume")],
        T.StructField("ticks", T.LongType()),
    ]
)
LATE_PRINT_SCHEMA = T.StructType([*PRINT_SCHEMA.fields, T.StructField("bar_ts", T.TimestampNTZType())])
LANDED_PRINT_SCHEMA = T.StructType([*PRINT_SCHEMA.fields, T.StructField("trade_date", T.DateType())])


def _source(tables_dir: str, name: str) -> str:
    # The streaming file source lists folders; a one-name glob addresses a
    # table stored as a single file.
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses decoded by the streaming job, as its bar sink holds them."""
    run = run_folder(spark, "stream_decode_payloads")
    _run(payload_streams.decode_payload_stream(spark, _source(tables_dir, "price_payloads"), run, f"{run}/checkpoint"))
    return payload_streams.read_batches(spark, f"{run}/bars", DECODED_SCHEMA)


def stream_upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed bar table after the streaming merge of every response."""
    run = run_folder(spark, "stream_upsert_bars")
    q = payload_streams.merge_payload_stream(
        spark, _source(tables_dir, "price_payloads"), f"{run}/bars", run, f"{run}/checkpoint"
    )
    _run(q)
    merge_landed_bars(spark, f"{run}/bars")
    return read_merged_bars(spark, f"{run}/bars").select(*MERGED_COLUMNS)


def resume_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged bar table after an incremental ingest in bounded steps."""
    run = run_folder(spark, "resume_payload_ingest")
    q = payload_streams.merge_payload_stream(
        spark, _source(tables_dir, "price_payloads"), f"{run}/bars", run, f"{run}/checkpoint", max_files_per_trigger=1
    )
    _run(q)
    merge_landed_bars(spark, f"{run}/bars")
    return read_merged_bars(spark, f"{run}/bars").select(*MERGED_COLUMNS)


def stream_dedupe_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each print once, as the streaming de-duplication emitted it."""
    run = run_folder(spark, "stream_dedupe_ticks")
    _run(print_streams.dedupe_print_stream(spark, _source(tables_dir, "ticks"), f"{run}/prints", f"{run}/checkpoint"))
    return spark.read.schema(PRINT_SCHEMA).parquet(f"{run}/prints")


def stream_ticks_to_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-partitioned print dataset landed by the streaming job, read back."""
    run = run_folder(spark, "stream_ticks_to_dataset")
    _run(
        print_streams.dedupe_print_stream(
            spark, _source(tables_dir, "ticks"), f"{run}/prints", f"{run}/checkpoint", partition_by_trade_date=True
        )
    )
    return spark.read.schema(LANDED_PRINT_SCHEMA).parquet(f"{run}/prints").select(*LANDED_PRINT_SCHEMA.names)


def stream_resample_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars emitted by the streaming resampler, plus the bars closed at the end of input."""
    run = run_folder(spark, "stream_resample_ticks")
    bar_query, late_query = print_streams.bar_stream(spark, _source(tables_dir, "ticks"), run, f"{run}/checkpoint")
    _run(bar_query, late_query)
    print_streams.close_open_bars(spark, read_table(spark, tables_dir, "ticks"), bar_query, run)
    emitted = spark.read.schema(STREAM_BAR_SCHEMA).parquet(f"{run}/bars")
    closed = spark.read.schema(STREAM_BAR_SCHEMA).parquet(f"{run}/closed")
    return emitted.unionByName(closed.join(emitted, ["symbol", "ts"], "left_anti"))


def stream_late_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints that came too late for their bar, as the run that builds the bars set them aside."""
    run = run_folder(spark, "stream_late_prints")
    _run(*print_streams.bar_stream(spark, _source(tables_dir, "ticks"), run, f"{run}/checkpoint"))
    return spark.read.schema(LATE_PRINT_SCHEMA).parquet(f"{run}/late")


def stream_yearly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly returns as the streaming job last published them."""
    run = run_folder(spark, "stream_yearly_return")
    _run(print_streams.yearly_return_stream(spark, _source(tables_dir, "ticks"), f"{run}/yearly", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/yearly")


def stream_feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long silences of each venue during trading hours, as the watching job found them."""
    run = run_folder(spark, "stream_feed_outages")
    _run(watch.receipt_stream(spark, _source(tables_dir, "ticks"), run, f"{run}/checkpoint"))
    return watch.read_outages(spark, run)


def stream_check_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars next to the prints of their time, both read as they landed."""
    run = run_folder(spark, "stream_check_bars")
    _run(*watch.bar_check_streams(spark, _source(tables_dir, "bars"), _source(tables_dir, "ticks"), read_table(spark, tables_dir, "instruments"), run, f"{run}/checkpoint"))
    return watch.read_checked_bars(spark, run)


# Reference SQL (DuckDB) for the streaming outputs that have no batch twin.

STREAM_RESAMPLE_TICKS_SQL = """SELECT symbol, time_bucket(INTERVAL 120 MINUTE, ts) AS ts, first(price ORDER BY ts, tick_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
       CAST(sum(coalesce(size, 0)) AS DOUBLE) AS volume, count(*) AS ticks
FROM (SELECT DISTINCT tick_id, symbol, ts, price, size FROM ticks
      WHERE price > 0 AND received_at <= time_bucket(INTERVAL 120 MINUTE, ts) + INTERVAL 130 MINUTE)
GROUP BY symbol, time_bucket(INTERVAL 120 MINUTE, ts)"""
STREAM_LATE_PRINTS_SQL = f"""SELECT *, time_bucket(INTERVAL 120 MINUTE, ts) AS bar_ts FROM ({DISTINCT_PRINTS_SQL})
WHERE price > 0 AND received_at > time_bucket(INTERVAL 120 MINUTE, ts) + INTERVAL 130 MINUTE"""
STREAM_TICKS_TO_DATASET_SQL = f"SELECT *, CAST(ts AS DATE) AS trade_date FROM ({DISTINCT_PRINTS_SQL})"
STREAM_FEED_OUTAGES_SQL = """WITH heard AS (
  SELECT DISTINCT venue, received_at FROM ticks
  WHERE venue IS NOT NULL AND CAST(received_at AS TIME) >= TIME '09:30:00' AND CAST(received_at AS TIME) < TIME '16:00:00')
SELECT venue, silent_from, silent_until FROM (
  SELECT venue, received_at AS silent_until,
         lag(received_at) OVER (PARTITION BY venue, CAST(received_at AS DATE) ORDER BY received_at) AS silent_from FROM heard)
WHERE silent_until - silent_from >= INTERVAL 60 MINUTE"""
STREAM_CHECK_BARS_SQL = """WITH b AS (
  SELECT DISTINCT upper(trim(symbol)) AS symbol, try_strptime(regexp_extract(date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 1) || ' ' ||
         regexp_extract(date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 2), '%Y-%m-%d %H:%M:%S') AS ts, open, high, low, close, volume, fetched_at FROM bars),
p AS (
  SELECT DISTINCT tick_id, t.symbol, price, (t.ts AT TIME ZONE i.session_tz) AT TIME ZONE 'UTC' AS traded,
         (t.received_at AT TIME ZONE i.session_tz) AT TIME ZONE 'UTC' AS received FROM ticks t JOIN instruments i ON i.symbol = t.symbol WHERE price > 0),
s AS (SELECT symbol, time_bucket(INTERVAL 120 MINUTE, traded) AS ts, count(*) AS prints, arg_max(price, (traded, tick_id)) AS close FROM p
      WHERE received <= time_bucket(INTERVAL 120 MINUTE, traded) + INTERVAL 130 MINUTE GROUP BY ALL)
SELECT b.symbol, b.ts, fetched_at, b.close AS vendor_close, s.close AS print_close, coalesce(prints, 0) AS prints
FROM b LEFT JOIN s ON s.symbol = b.symbol AND s.ts = b.ts
WHERE b.ts IS NOT NULL AND fetched_at AT TIME ZONE 'UTC' <= b.ts + INTERVAL 30 DAY"""
