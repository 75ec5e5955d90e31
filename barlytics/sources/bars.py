"""Landed vendor bars: one row per bar per fetch, as the fetch spelled it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.symbols import normalize_symbol
from barlytics.functions.time import parse_written_time
from barlytics.schema import PRICE_FIELDS


def normalize_landed_bars(landed: DataFrame) -> DataFrame:
    """Canonical spelling of landed bars.

    ``symbol`` is upper-cased and trimmed and ``ts`` is the clock time written
    in ``date`` (NULL when it does not parse). The raw ``date`` and
    ``fetched_at`` are kept; nothing is dropped.
    """
    return landed.select(
        normalize_symbol("symbol").alias("symbol"),
        "date",
        parse_written_time("date").alias("ts"),
        *PRICE_FIELDS,
        "fetched_at",
    )


def canonical_bars(landed: DataFrame, keep_fetched_at: bool = True) -> DataFrame:
    """Landed bars projected to the canonical bar schema (plus ``fetched_at``)."""
    cols = ["symbol", "ts", *PRICE_FIELDS] + (["fetched_at"] if keep_fetched_at else [])
    return normalize_landed_bars(landed).select(*cols)


def current_bars(landed: DataFrame) -> DataFrame:
    """The latest version of every bar: one row per ``(symbol, ts)``.

    Bars arrive in many fetches, usually equal, sometimes revised. The kept
    row is the one with the latest ``fetched_at``; ties go to the greatest
    ``(open, high, low, close, volume)`` with NULLs lowest, so the choice does
    not depend on row order. Rows whose date does not parse are dropped.

    The whole row is the ordering key, so the choice is ``max`` of one struct
    per key: Spark combines versions map-side before the shuffle on
    ``(symbol, ts)``, a key too fine for one instrument to skew.
    """
    bars = canonical_bars(landed).where(F.col("ts").isNotNull())
    best = bars.groupBy("symbol", "ts").agg(
        F.max(F.struct("fetched_at", *PRICE_FIELDS)).alias("v")
    )
    return best.select("symbol", "ts", *[F.col(f"v.{f}").alias(f) for f in PRICE_FIELDS], F.col("v.fetched_at").alias("fetched_at"))
