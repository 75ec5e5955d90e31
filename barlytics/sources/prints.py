"""Exchange trade prints.

The collector receives prints roughly in arrival order; about 1.5% are
replays, exact copies of an earlier row with the same ``tick_id``. Every job
that counts prints or sums sizes must count each print once; jobs that only
pick extremes (first, last, highest price) get the same answer with or
without the copies and skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.functions.time import time_bucket

PRINT_COLUMNS = ("tick_id", "symbol", "ts", "price", "size", "venue", "conditions", "received_at")


def distinct_prints(prints: DataFrame, columns: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """One row per ``tick_id``.

    Replays are exact copies, so de-duplicating whole rows is the same as
    de-duplicating by ``tick_id``. Whole-row ``distinct`` plans as a hash
    aggregate (a ``first()`` of an array column would force a sort), hashes
    on a key with no hot values, and drops copies map-side when they share a
    partition. ``columns`` narrows the rows first when a job needs fewer.
    """
    cols = list(columns) if columns is not None else list(PRINT_COLUMNS)
    if "tick_id" not in cols:
        cols = ["tick_id", *cols]
    return prints.select(*cols).distinct()


def distinct_prints_by_minute(prints: DataFrame, columns: tuple[str, ...] | list[str], keys=("symbol",)) -> DataFrame:
    """One row per ``tick_id``, for jobs that go on to aggregate by ``keys`` and time.

    Copies share their time, so they meet when rows move by ``keys`` and
    minute. A minute's prints are then together, and the aggregate that follows
    combines them before it shuffles. No minute is long enough to be a hot key.
    """
    moved = prints.select(*columns, time_bucket("ts", 1).alias("_minute")).repartition(*keys, "_minute")
    return moved.distinct().drop("_minute")


def usable_price():
    """Prints a bar may use: a present, positive price."""
    return F.col("price").isNotNull() & (F.col("price") > 0)
