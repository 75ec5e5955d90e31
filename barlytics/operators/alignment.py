"""Lining up series: a bar for every session time, and the last bar before each print."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.schema import PRICE_FIELDS
from barlytics.sources.prints import distinct_prints_by_minute
from barlytics.workspace import materialize


def fill_session_bars(bars: DataFrame) -> DataFrame:
    """Give each symbol a bar at every session time from its first bar to its last.

    ``bars`` has one row per ``symbol, ts``. Session times are all times at which
    any symbol has a bar. Missing bars have volume 0, the last known close as all
    their prices (NULL if there is none yet), and ``filled`` true. The rows with
    ``filled`` false are the bars as they came.

    Session times are numbered, so a gap shows as a jump from one bar to the
    symbol's next, and only the missing rows are made. The calendar bounds the
    numbering and the length of a series, whatever the number of symbols.
    """
    bars = materialize(bars.select("symbol", "ts", *PRICE_FIELDS))
    sessions = bars.select("ts").distinct().withColumn("place", F.row_number().over(Window.orderBy("ts")))
    series = Window.partitionBy("symbol").orderBy("ts")
    known = F.last("close", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0))
    placed = bars.join(sessions, "ts").select("symbol", "place", known.alias("known"), F.lead("place").over(series).alias("following"))
    gaps = placed.where(F.col("following") > F.col("place") + 1)
    missing = gaps.select("symbol", "known", F.explode(F.sequence(F.col("place") + 1, F.col("following") - 1)).alias("place")).join(sessions, "place")
    prices = [(F.lit(0.0) if f == "volume" else F.col("known")).alias(f) for f in PRICE_FIELDS]
    return bars.withColumn("filled", F.lit(False)).unionByName(missing.select("symbol", "ts", *prices, F.lit(True).alias("filled")))


def finished_bars_by_day(bars: DataFrame, width_minutes: int) -> DataFrame:
    """For each symbol and day, the bars that ended that day and the last one before it.

    Columns: ``symbol, day, bars``, an array of ``(ended, bar_ts, close)`` in
    order of time. There is a row for every day from a symbol's first bar to its
    last, so that one lookup by symbol and day finds a bar of any age.
    """
    ended = F.timestamp_add("MINUTE", F.lit(width_minutes), F.col("ts"))
    finished = bars.select("symbol", F.struct(ended.alias("ended"), F.col("ts").alias("bar_ts"), "close").alias("bar"))
    days = finished.groupBy("symbol", F.col("bar.ended").cast("date").alias("first")).agg(F.array_sort(F.collect_list("bar")).alias("own"))
    order = Window.partitionBy("symbol").orderBy("first")
    until = F.coalesce(F.date_sub(F.lead("first").over(order), 1), F.col("first"))
    spans = days.select("symbol", "first", "own", F.lag(F.element_at("own", -1)).over(order).alias("before"), until.alias("until"))
    each = spans.select("symbol", "first", "own", "before", F.explode(F.sequence("first", "until")).alias("day"))
    last = F.array(F.element_at("own", -1))
    return each.select("symbol", "day", F.when(F.col("day") > F.col("first"), last).otherwise(F.array_compact(F.concat(F.array("before"), "own"))).alias("bars"))


def prints_with_last_bar(prints: DataFrame, bars: DataFrame, instruments: DataFrame, width_minutes: int = 120) -> DataFrame:
    """Each print with the last bar of its symbol that had ended by then, however old.

    Prints count once, and only those of listed symbols. Their time, local to the
    instrument's ``session_tz``, becomes UTC, as that of ``bars`` is (one row per
    symbol and time): a repeated clock time is the earlier instant, a skipped one
    moves forward. ``price_move`` is the change of price since the bar's close.

    Prints are joined by symbol and day, never ordered, so a much-traded symbol is
    spread over as many tasks as it has days.
    """
    finished = finished_bars_by_day(bars, width_minutes)
    # Prints after a symbol's last bar look that one up.
    last_days = finished.groupBy("symbol").agg(F.max("day").alias("last_day"))
    listed = instruments.select("symbol", "session_tz").join(last_days, "symbol", "left")
    once = distinct_prints_by_minute(prints, ["tick_id", "symbol", "ts", "price"])
    in_utc = F.convert_timezone(F.col("session_tz"), F.lit("UTC"), F.col("ts"))
    timed = once.join(listed, "symbol").select("tick_id", "symbol", in_utc.alias("print_ts"), "price", "last_day")
    found = timed.withColumn("day", F.least(F.col("print_ts").cast("date"), "last_day")).join(finished, ["symbol", "day"], "left")
    last = F.try_element_at(F.filter("bars", lambda b: b["ended"] <= F.col("print_ts")), F.lit(-1))
    out = found.select("tick_id", "symbol", "print_ts", "price", last.alias("bar"))
    move = F.try_divide(F.col("price") - F.col("bar.close"), F.col("bar.close"))
    return out.select("tick_id", "symbol", "print_ts", "price", F.col("bar.bar_ts").alias("bar_ts"), F.col("bar.close").alias("bar_close"), move.alias("price_move"))
