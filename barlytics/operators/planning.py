"""Planning the next vendor requests and finding what the last ones lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.sources.bars import canonical_bars
from barlytics.sources.payloads import decode_elements, latest_payload_ids
from barlytics.workspace import materialize

DEFAULT_START = "2016-12-31"


def incremental_fetch_plan(instruments: DataFrame, landed: DataFrame, default_start: str | dt.date = DEFAULT_START) -> DataFrame:
    """For each listed instrument, the first date not yet stored.

    One row per instrument that is not delisted: ``symbol``, ``last_bar_ts``
    (latest stored bar time, NULL when none) and ``next_start_date`` (the day
    after it, or ``default_start``). The stored bars are reduced to one row
    per symbol by a hash aggregate before the join, so the join is between
    two tables the size of the universe.
    """
    start = default_start.isoformat() if isinstance(default_start, dt.date) else str(default_start)
    latest = (
        canonical_bars(landed, keep_fetched_at=False)
        .where(F.col("ts").isNotNull())
        .groupBy("symbol")
        .agg(F.max("ts").alias("last_bar_ts"))
    )
    listed = instruments.where(F.col("delisted_on").isNull()).select("symbol")
    joined = listed.join(latest, "symbol", "left")
    return joined.select(
        "symbol",
        "last_bar_ts",
        F.coalesce(F.date_add(F.col("last_bar_ts").cast("date"), 1), F.lit(start).cast("date")).alias("next_start_date"),
    )


def coverage_gaps(payloads: DataFrame, resample_freq: str = "120min") -> DataFrame:
    """Trading days that a symbol's latest fetch lacks although its stored history spans them.

    Publishing replaces a symbol's bars by its latest fetch, so these days would
    be lost. A trading day is one on which any symbol has a bar. One row per
    symbol and missing day from its first to its last stored bar; ``stored_bars``
    counts the bars that earlier fetches have for it.
    """
    latest = latest_payload_ids(payloads, resample_freq).select("symbol", F.col("payload_id").alias("latest"))
    elements = decode_elements(payloads.where(F.col("resample_freq") == resample_freq)).where("ts IS NOT NULL")
    bars = elements.join(latest, "symbol").groupBy("symbol", "ts").agg(F.bool_or(F.col("payload_id") == F.col("latest")).alias("fetched"))
    days = materialize(bars.groupBy("symbol", F.col("ts").cast("date").alias("trade_date")).agg(F.count("*").alias("stored_bars"), F.bool_or("fetched").alias("fetched")))
    spanned = days.groupBy("symbol").agg(F.explode(F.sequence(F.min("trade_date"), F.max("trade_date"))).alias("trade_date"))
    expected = spanned.join(days.select("trade_date").distinct(), "trade_date", "left_semi")
    missing = expected.join(days, ["symbol", "trade_date"], "left").where("NOT coalesce(fetched, false)")
    return missing.select("symbol", "trade_date", F.coalesce("stored_bars", F.lit(0)).alias("stored_bars"))
