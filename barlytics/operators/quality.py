"""Validation, quarantine and feed-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.symbols import normalize_symbol
from barlytics.functions.time import parse_written_time
from barlytics.operators.resample import resample_prints
from barlytics.schema import PRICE_FIELDS
from barlytics.sources.bars import normalize_landed_bars
from barlytics.sources.payloads import is_good_payload
from barlytics.sources.prints import distinct_prints, distinct_prints_by_minute

BAD_DATE = "bad_date"
MISSING_CLOSE = "missing_close"
HIGH_BELOW_LOW = "high_below_low"
UNKNOWN_SYMBOL = "unknown_symbol"
BAD_PRICE = "bad_price"
BAD_SIZE = "bad_size"


def split_landed_bars(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate landed bars: ``(passed, failed)``.

    Every row is checked, repeats included. ``failed`` has one row per
    failing row (``symbol, date, fetched_at, reason``) with the first rule
    that applies: ``bad_date`` (the date does not parse), ``missing_close``,
    ``high_below_low``. ``passed`` is the other rows, unchanged.
    """
    reason = (
        F.when(parse_written_time("date").isNull(), F.lit(BAD_DATE))
        .when(F.col("close").isNull(), F.lit(MISSING_CLOSE))
        .when(F.col("high") < F.col("low"), F.lit(HIGH_BELOW_LOW))
    )
    flagged = landed.select(*landed.columns, normalize_symbol("symbol").alias("_symbol"), reason.alias("_reason"))
    passed = flagged.where(F.col("_reason").isNull()).select(*landed.columns)
    failed = flagged.where(F.col("_reason").isNotNull()).select(
        F.col("_symbol").alias("symbol"), "date", "fetched_at", F.col("_reason").alias("reason")
    )
    return passed, failed


def split_prints(prints: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate prints, each counted once: ``(passed, failed)``.

    ``failed`` has ``tick_id, symbol, ts, reason`` with the first rule that
    applies: ``unknown_symbol`` (no instrument has exactly this symbol),
    ``bad_price`` (NULL or not positive), ``bad_size`` (NULL or not
    positive). The instrument list is reference data bounded by the
    universe of listed symbols; the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    known = instruments.select(F.col("symbol").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = prints.join(known, prints["symbol"] == known["_known"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit(UNKNOWN_SYMBOL))
        .when(F.col("price").isNull() | (F.col("price") <= 0), F.lit(BAD_PRICE))
        .when(F.col("size").isNull() | (F.col("size") <= 0), F.lit(BAD_SIZE))
    )
    flagged = joined.withColumn("_reason", reason)
    # Only what each side keeps is de-duplicated: the bad prints are few.
    passed = distinct_prints(flagged.where(F.col("_reason").isNull()))
    failed = flagged.where(F.col("_reason").isNotNull()).select("tick_id", "symbol", "ts", F.col("_reason").alias("reason")).distinct()
    return passed, failed


def fetch_health(payloads: DataFrame) -> DataFrame:
    """Request outcomes per symbol, to plan retries and spot failing feeds.

    ``requests``, ``good`` (status 200 and a complete JSON array),
    ``rejected``, ``retries`` (attempt above 1), and the latest request time
    overall and among good responses.
    """
    good = is_good_payload()
    per = payloads.select(
        normalize_symbol("symbol").alias("symbol"),
        good.alias("_good"),
        "attempt",
        "requested_at",
    )
    agg = per.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("_good").alias("good"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(F.when(F.col("_good"), F.col("requested_at"))).alias("last_good_requested_at"),
    )
    return agg.select(
        "symbol",
        "requests",
        "good",
        (F.col("requests") - F.col("good")).alias("rejected"),
        "retries",
        "last_requested_at",
        "last_good_requested_at",
    )


def bar_revisions(landed: DataFrame) -> DataFrame:
    """Every time a later fetch changed a bar's values.

    Versions of a bar (one ``(symbol, ts)``) are ordered by ``fetched_at``,
    ties by the values ascending with NULLs first. A version is reported when
    any of open, high, low, close or volume differs from the version just
    before (NULL equals NULL). Exact repeats sort next to each other and
    compare equal, so they never count as revisions and need no separate
    de-duplication pass.
    """
    bars = normalize_landed_bars(landed).where(F.col("ts").isNotNull())
    w = Window.partitionBy("symbol", "ts").orderBy(
        F.col("fetched_at").asc_nulls_first(), *[F.col(f).asc_nulls_first() for f in PRICE_FIELDS]
    )
    prev = {f: F.lag(f).over(w) for f in ["fetched_at", *PRICE_FIELDS]}
    lagged = bars.select(
        "symbol",
        "ts",
        "fetched_at",
        *PRICE_FIELDS,
        F.row_number().over(w).alias("_rn"),
        *[prev[f].alias(f"_prev_{f}") for f in prev],
    )
    changed = None
    for f in PRICE_FIELDS:
        diff = ~F.col(f).eqNullSafe(F.col(f"_prev_{f}"))
        changed = diff if changed is None else changed | diff
    return lagged.where((F.col("_rn") > 1) & changed).select(
        "symbol",
        "ts",
        F.col("_prev_fetched_at").alias("prev_fetched_at"),
        "fetched_at",
        F.col("_prev_close").alias("prev_close"),
        "close",
        F.col("_prev_volume").alias("prev_volume"),
        "volume",
    )


def lateness_report(prints: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Feed lateness per symbol and trade date, to size a stream's allowed lateness.

    ``ticks`` counts prints (once each), ``late_ticks`` those received more
    than ``late_after_minutes`` after the trade, ``max_delay_seconds`` the
    largest delay with fractions.
    """
    once = distinct_prints_by_minute(prints, ["tick_id", "symbol", "ts", "received_at"])
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (
        once.select("symbol", F.col("ts").cast("date").alias("trade_date"), delay.alias("_delay"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.count_if(F.col("_delay") > F.lit(int(late_after_minutes) * 60_000_000)).alias("late_ticks"),
            (F.max("_delay") / F.lit(1e6)).alias("max_delay_seconds"),
        )
    )


def daily_breadth(prints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Prints and approximate distinct instruments traded per calendar day.

    ``ticks`` is exact (each print once); ``symbols`` is a HyperLogLog++
    estimate with relative standard deviation ``rsd``. The sketches merge
    map-side, so a busy day never gathers its symbols in one task.
    """
    once = distinct_prints(prints, ["symbol", "ts"])
    return (
        once.select(F.col("ts").cast("date").alias("trade_date"), "symbol")
        .groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("ticks"), F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def revision_rate(bars: DataFrame) -> DataFrame:
    """Per symbol and month (``yyyy-MM``): bars, how many a later fetch revised, and the share.

    Finds vendors that restate history. ``bars`` are canonical bars of all
    fetches. Each fetch counts with one version of a bar, the greatest by its
    values; a bar is revised if fetches differ.
    """
    version = F.struct(*PRICE_FIELDS)
    per_fetch = bars.where(F.col("ts").isNotNull()).groupBy("symbol", "ts", "fetched_at").agg(F.max(version).alias("_version"))
    per_bar = per_fetch.groupBy("symbol", "ts").agg((F.min("_version") < F.max("_version")).alias("_revised"))
    month = F.substring(F.col("ts").cast("date").cast("string"), 1, 7)
    counts = per_bar.groupBy("symbol", month.alias("month")).agg(F.count(F.lit(1)).alias("bars"), F.count_if("_revised").alias("revised_bars"))
    return counts.withColumn("revised_share", F.try_divide(F.col("revised_bars"), F.col("bars")))


def reconcile_with_prints(bars: DataFrame, prints: DataFrame, instruments: DataFrame, width: int = 120) -> DataFrame:
    """Vendor bars next to bars built from prints, to find wrong or missing vendor data.

    ``bars`` are current vendor bars in UTC. A print's time is local to its
    instrument's ``session_tz``: a clock time that occurs twice is the earlier
    instant, one that is skipped moves forward. Prints of unknown instruments
    are ignored. One row per symbol and time with a bar on either side;
    ``close_diff`` is the vendor's close relative to that of the prints.
    """
    zones = instruments.select("symbol", "session_tz")
    in_utc = prints.join(zones, "symbol").withColumn("ts", F.convert_timezone(F.col("session_tz"), F.lit("UTC"), F.col("ts")))
    built = resample_prints(in_utc, width).select("symbol", "ts", F.col("close").alias("print_close"), F.col("volume").alias("print_volume"), F.col("ticks").alias("prints"))
    vendor = bars.select("symbol", "ts", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume"))
    both = vendor.join(built, ["symbol", "ts"], "full").withColumn("prints", F.coalesce("prints", F.lit(0)))
    both = both.select("symbol", "ts", "vendor_close", "vendor_volume", "print_close", "print_volume", "prints")
    return both.withColumn("close_diff", F.try_divide(F.col("vendor_close") - F.col("print_close"), F.col("print_close")))
