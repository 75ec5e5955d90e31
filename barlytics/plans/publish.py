"""Publishing jobs: decode, validate, profile, write, read back.

Each job turns raw inputs into a published Parquet dataset and reports what
it did. They follow one shape:

1. check every input once and set rejected ones aside;
2. materialize the decoded rows once (a checkpoint in the shared checkpoint
   folder), so the profile, the emptiness check and the write do not
   re-decode the inputs;
3. refuse to replace a dataset when nothing decoded;
4. profile the rows before enrichment;
5. write (a new release, or a merge that rewrites only changed partitions),
   then read the dataset back with its declared schema and take a 20-row
   preview.

Running a job twice on the same input leaves the same dataset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlytics.functions.keys import order_key, unsigned_long
from barlytics.operators.calendar import add_calendar_columns
from barlytics.operators.profile import typed_profile
from barlytics.operators.quality import split_prints
from barlytics.operators.resample import resample_prints
from barlytics.operators.returns import total_return, yearly_return
from barlytics.schema import BAR_SCHEMA, CALENDAR_SCHEMA, PRICE_FIELDS, with_fields
from barlytics.sources.bars import canonical_bars, current_bars, normalize_landed_bars
from barlytics.sources.history import HISTORY_SCHEMA, bar_history
from barlytics.sources.payloads import check_payloads, decode_elements, decode_latest_checked, fetched_bars, latest_versions, merge_fetches, rejected_payloads
from barlytics.sources.price_feed import Response, fetch_responses, land_responses
from barlytics.sources.releases import new_release, publish_release
from barlytics.sources.storage import merge_into_partitioned, overwrite_parquet, read_parquet, try_read_parquet
from barlytics.workspace import materialize

PARTITIONS = ("year", "month")

PUBLISHED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in PRICE_FIELDS],
        *CALENDAR_SCHEMA.fields,
    ]
)
YEARLY_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("year", T.StringType()), T.StructField("YTD", T.DoubleType())]
)
TOTAL_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("total_return_percentage", T.DoubleType())]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
# Bars merged from all fetches, keyed by (symbol, ts), partitioned by year and month.
MERGED_BAR_SCHEMA = T.StructType(
    [
        *BAR_SCHEMA.fields,
        T.StructField("payload_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        *CALENDAR_SCHEMA.fields,
    ]
)
# Bars of single responses that wait to be merged, and the files of them that were.
FETCHED_BAR_SCHEMA = with_fields(
    BAR_SCHEMA, T.StructField("payload_id", T.LongType()), T.StructField("requested_at", T.TimestampType())
)
MERGED_FILE_SCHEMA = T.StructType([T.StructField("file", T.StringType())])
CALENDAR_BAR_SCHEMA = with_fields(BAR_SCHEMA, *CALENDAR_SCHEMA.fields)
LANDED_CALENDAR_SCHEMA = with_fields(
    BAR_SCHEMA, T.StructField("fetched_at", T.TimestampType()), *CALENDAR_SCHEMA.fields
)
PRINT_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)


class NoBarsDecoded(RuntimeError):
    """Raised instead of replacing a published dataset with nothing."""


@dataclass
class Published:
    """What a publishing job wrote."""

    dataset: DataFrame
    path: str
    preview: DataFrame
    profile: DataFrame | None = None
    rejects: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def merge_order() -> Column:
    """Orders versions of a bar by request time, then payload id."""
    return order_key((F.unix_micros(F.col("requested_at")), 17), (unsigned_long("payload_id"), 20))


def _write_rejects(payloads: DataFrame, path: str) -> DataFrame:
    overwrite_parquet(rejected_payloads(payloads), path)
    return payloads.sparkSession.read.schema(REJECT_SCHEMA).parquet(path)


def _require_bars(bars: DataFrame, what: str) -> None:
    if bars.isEmpty():
        raise NoBarsDecoded(f"no bar decoded; {what} left unchanged")


def _publish(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, partition_by=()) -> tuple[DataFrame, DataFrame]:
    overwrite_parquet(df.select(*[f.name for f in schema.fields]), path, partition_by)
    back = read_parquet(spark, path, schema)
    overwrite_parquet(back.orderBy(*schema.names[:2]).limit(20), f"{path}_preview")
    return back, read_parquet(spark, f"{path}_preview", schema)


def _publish_fetch(spark: SparkSession, payloads: DataFrame, out: str, derive: dict[str, tuple[Callable[[DataFrame], DataFrame], T.StructType]]) -> Published:
    """Publish datasets derived from each symbol's latest 120-minute fetch, as one release.

    Every body is checked once. Only the chosen responses are decoded, once for
    all datasets. ``derive`` has the function from bars to rows and the schema
    of each dataset by name. A release also has ``rejects/``, ``profile/`` and
    the first 20 rows of each dataset in ``<name>_preview/``. If no bar decodes,
    or the job stops, the release before it stays the current one.
    """
    release = new_release(out)
    checked = check_payloads(payloads, f"{release}/requests")
    elements = decode_latest_checked(payloads, checked).where(F.col("ts").isNotNull())
    bars = materialize(elements.select("symbol", "ts", "date", *PRICE_FIELDS))
    _require_bars(bars, f"{out} is")
    overwrite_parquet(checked.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.names), f"{release}/rejects")
    profile = typed_profile(bars)
    overwrite_parquet(profile, f"{release}/profile")
    made = {name: _publish(spark, rows(bars), f"{release}/{name}", schema) for name, (rows, schema) in derive.items()}
    publish_release(spark, out, release)
    dataset, preview = next(iter(made.values()))
    rejects = read_parquet(spark, f"{release}/rejects", REJECT_SCHEMA)
    return Published(dataset, release, preview, profile, rejects, {name: rows for name, (rows, _) in made.items()})


BARS = {"bars": (add_calendar_columns, PUBLISHED_BAR_SCHEMA)}
YEARLY = {"yearly": (lambda bars: yearly_return(bars, out="YTD"), YEARLY_SCHEMA)}
TOTAL = {"total_return": (total_return, TOTAL_SCHEMA)}


def publish_bars(spark: SparkSession, payloads: DataFrame, out: str) -> Published:
    """Publish each symbol's latest 120-minute fetch as ``bars``, with calendar columns.

    Repeated elements of a response stay.
    """
    return _publish_fetch(spark, payloads, out, BARS)


def publish_yearly_return(spark: SparkSession, payloads: DataFrame, out: str) -> Published:
    """Publish calendar-year returns (column ``YTD``) of each symbol's latest fetch as ``yearly``."""
    return _publish_fetch(spark, payloads, out, YEARLY)


def publish_total_return(spark: SparkSession, payloads: DataFrame, out: str) -> Published:
    """Publish the whole-history return of each symbol's latest fetch as ``total_return``."""
    return _publish_fetch(spark, payloads, out, TOTAL)


def publish_all_from_one_fetch(spark: SparkSession, payloads: DataFrame, out: str) -> Published:
    """Publish bars, yearly and total returns as one release.

    The three datasets describe the same fetch even while new payloads land, and
    readers see all of them change at once.

    ``dataset`` is a per-symbol summary: ``symbol, bar_count,
    total_return_percentage``.
    """
    published = _publish_fetch(spark, payloads, out, BARS | YEARLY | TOTAL)
    counts = published.extra["bars"].groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_count"))
    published.dataset = counts.join(published.extra["total_return"], "symbol", "left").select("symbol", "bar_count", "total_return_percentage")
    return published


def publish_bar_history(spark: SparkSession, payloads: DataFrame, out: str) -> Published:
    """Publish every bar with its past values and when they held, as ``history``; see ``bar_history``."""
    release = new_release(out)
    rejects = _write_rejects(payloads, f"{release}/rejects")
    dataset, preview = _publish(spark, bar_history(payloads), f"{release}/history", HISTORY_SCHEMA)
    _require_bars(dataset, f"{out} is")
    publish_release(spark, out, release)
    return Published(dataset, release, preview, rejects=rejects)


def refresh_bars(spark: SparkSession, landed: DataFrame, requests: DataFrame, transport: Callable[..., Response], out: str, max_attempts: int = 3) -> Published:
    """Request missing bars from the vendor and publish them together with the stored ones.

    ``landed`` holds the stored bars of earlier fetches, ``requests`` one row per
    instrument and date range as ``plan_requests`` makes them. A release has the
    raw ``responses``, the ``rejects`` among them, a ``profile`` of the new bars
    and all ``bars``. Elements from before the requested day are ignored; of
    several with one time the last one counts. New bars have the time of their
    request as ``fetched_at``.
    """
    release = new_release(out)
    responses = land_responses(fetch_responses(requests, transport, max_attempts), f"{release}/responses")
    elements = decode_elements(responses, "start_date").where(F.col("ts") >= F.col("start_date").cast("timestamp_ntz"))
    last = F.max(F.struct("requested_at", "payload_id", "bar_index", *PRICE_FIELDS)).alias("last")
    new = materialize(
        elements.groupBy("symbol", "ts").agg(last).select("symbol", "ts", *[f"last.{f}" for f in PRICE_FIELDS], F.col("last.requested_at").alias("fetched_at"))
    )
    _require_bars(new.unionByName(canonical_bars(landed).where(F.col("ts").isNotNull())), f"{out} is")
    rejects = _write_rejects(responses, f"{release}/rejects")
    profile = typed_profile(new)
    overwrite_parquet(profile, f"{release}/profile")
    bars = current_bars(landed).unionByName(new)
    dataset, preview = _publish(spark, add_calendar_columns(bars), f"{release}/bars", LANDED_CALENDAR_SCHEMA)
    publish_release(spark, out, release)
    return Published(dataset, release, preview, profile, rejects, {"responses": responses})


def merged_updates(payloads: DataFrame) -> DataFrame:
    """Bars merged from every good 120-minute fetch, with calendar columns."""
    return add_calendar_columns(merge_fetches(payloads, "120min"))


def merge_payloads_into(spark: SparkSession, payloads: DataFrame, table: str) -> list[tuple]:
    """Merge every good 120-minute fetch into the stored bar table at ``table``.

    The table is keyed by ``(symbol, ts)`` and partitioned by year and month;
    later requests override earlier ones and only the partitions holding a
    changed bar are rewritten. Returns the rewritten partitions (none when
    the payloads were merged before).
    """
    return _merge_updates(spark, merged_updates(payloads), table)


def _merge_updates(spark: SparkSession, updates: DataFrame, table: str) -> list[tuple]:
    return merge_into_partitioned(spark, updates, table, MERGED_BAR_SCHEMA, ("symbol", "ts"), merge_order(), PARTITIONS)


def land_bars(payloads: DataFrame, table: str) -> None:
    """Put the bars of 120-minute fetches, all known to be good, next to the bar table at ``table``, to be merged later.

    ``read_merged_bars`` sees them at once. Landing a response twice changes nothing.
    """
    fetched_bars(payloads, "120min", checked=True).select(*FETCHED_BAR_SCHEMA.names).write.mode("append").parquet(f"{table}_landed")


def _waiting_bars(spark: SparkSession, table: str) -> DataFrame | None:
    """Landed bars that are not merged yet, with the ``file`` that holds them; None if no bars ever landed."""
    landed = try_read_parquet(spark, f"{table}_landed", FETCHED_BAR_SCHEMA)
    if landed is None:
        return None
    waiting, merged = landed.withColumn("file", F.col("_metadata.file_name")), try_read_parquet(spark, f"{table}_merged", MERGED_FILE_SCHEMA)
    return waiting if merged is None else waiting.join(F.broadcast(merged), "file", "left_anti")


def merge_landed_bars(spark: SparkSession, table: str) -> None:
    """Merge all landed bars that still wait into the stored bar table at ``table``.

    Their files are noted after the merge. If the job stops in between, they are
    merged once more, which changes nothing.
    """
    waiting = _waiting_bars(spark, table)
    if waiting is not None:
        _merge_updates(spark, add_calendar_columns(latest_versions(waiting.drop("file"))), table)
        waiting.select("file").distinct().coalesce(1).write.mode("append").parquet(f"{table}_merged")


def read_merged_bars(spark: SparkSession, table: str) -> DataFrame:
    """The bar table with its declared schema, landed bars that wait to be merged included."""
    waiting = _waiting_bars(spark, table)
    if waiting is None or waiting.isEmpty():
        return read_parquet(spark, table, MERGED_BAR_SCHEMA)
    versions, stored = waiting.select(*FETCHED_BAR_SCHEMA.names), try_read_parquet(spark, table, MERGED_BAR_SCHEMA)
    if stored is not None:
        versions = versions.unionByName(stored.select(*FETCHED_BAR_SCHEMA.names))
    return add_calendar_columns(latest_versions(versions)).select(*MERGED_BAR_SCHEMA.names)


def write_landed_partitioned(spark: SparkSession, landed: DataFrame, path: str) -> Published:
    """Round-trip landed bars with calendar columns through a year/month-partitioned dataset.

    Every row with a parseable date is kept, repeats included; the dataset
    is replaced on each run and read back with its declared schema, so
    ``month`` and ``day`` keep their leading zeros.
    """
    rows = add_calendar_columns(
        normalize_landed_bars(landed).where(F.col("ts").isNotNull()).drop("date")
    )
    dataset, preview = _publish(spark, rows, path, LANDED_CALENDAR_SCHEMA, PARTITIONS)
    return Published(dataset, path, preview)


def publish_bars_from_prints(spark: SparkSession, prints: DataFrame, instruments: DataFrame, out: str, width: int = 120) -> Published:
    """Build bars from prints and publish them partitioned by year and month.

    Prints that fail validation are written to ``quarantine/`` for review;
    bars follow the resampling rule (each print once, positive prices only).
    """
    _, failed = split_prints(prints, instruments)
    overwrite_parquet(failed, f"{out}/quarantine")
    bars = add_calendar_columns(resample_prints(prints, width))
    dataset, preview = _publish(spark, bars, f"{out}/bars", CALENDAR_BAR_SCHEMA, PARTITIONS)
    return Published(dataset, f"{out}/bars", preview, rejects=spark.read.schema(PRINT_REJECT_SCHEMA).parquet(f"{out}/quarantine"))
