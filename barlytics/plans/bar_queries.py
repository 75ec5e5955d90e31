"""Queries over landed vendor bars (the ``bars`` table) and instruments.

Each function takes a session and the directory holding the tables and
returns a lazy DataFrame; jobs that must write (quarantine, partitioned
round trips) do so under the session's checkpoint folder and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.alignment import fill_session_bars as fill_sessions, prints_with_last_bar as last_bar_before
from barlytics.operators.calendar import add_calendar_columns, add_trading_date
from barlytics.operators.features import high_volume_ratio
from barlytics.operators.planning import incremental_fetch_plan as plan_fetches
from barlytics.operators.profile import close_quantiles, describe_profile, symbol_profile as profile_symbols, typed_profile
from barlytics.operators.quality import bar_revisions as revisions, reconcile_with_prints, revision_rate as revised_share, split_landed_bars
from barlytics.operators.resample import DAY, resample_bars
from barlytics.operators.returns import FIRST_BAR, endpoint_closes as endpoints, total_return as total, yearly_return as yearly
from barlytics.operators.selection import filter_start_date as from_start, filter_symbols, preview_rows as preview, sort_chronological as chronological
from barlytics.operators.windows import open_return as open_change, running_mean as cumulative_mean, trailing_mean as trailing
from barlytics.operators.returns import deepest_falls
from barlytics.plans.publish import write_landed_partitioned
from barlytics.workspace import run_folder
from barlytics.sources.bars import canonical_bars, current_bars as latest_versions
from barlytics.sources.storage import overwrite_parquet
from barlytics.sources.tables import read_table
from barlytics.functions.time import parse_written_time


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bars")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_versions(_landed(spark, tables_dir))


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every landed bar, one row per symbol and bar time."""
    return _current(spark, tables_dir)


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars no price job can use, with the first failed rule, as written to quarantine; the others go to ``passed``."""
    passed, failed = split_landed_bars(_landed(spark, tables_dir))
    folder = run_folder(spark, "quarantine_bad_bars")
    overwrite_parquet(passed, f"{folder}/passed")
    overwrite_parquet(failed, f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def fill_session_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A bar for every symbol and session time; gaps carry the last close."""
    return fill_sessions(_current(spark, tables_dir))


def prints_with_last_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each print next to the last vendor bar that had ended before it."""
    return last_bar_before(read_table(spark, tables_dir, "ticks"), _current(spark, tables_dir), read_table(spark, tables_dir, "instruments"))


def filter_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars (normalized) of every instrument whose asset class is ``etf``."""
    etfs = read_table(spark, tables_dir, "instruments").where(F.col("asset_class") == "etf")
    return filter_symbols(canonical_bars(_landed(spark, tables_dir)), etfs)


def filter_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars (normalized) from 2016-12-31 on, as the vendor request asks."""
    landed = _landed(spark, tables_dir).where(F.col("date") >= F.lit("2016-12-31"))
    return from_start(canonical_bars(landed), "2016-12-31")


def select_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars projected to the canonical bar schema."""
    return canonical_bars(_landed(spark, tables_dir), keep_fetched_at=False)


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars as they are, plus Datetime, year, month and day strings."""
    landed = _landed(spark, tables_dir)
    with_ts = landed.withColumn("_ts", parse_written_time("date"))
    return add_calendar_columns(with_ts, "_ts").drop("_ts")


def trading_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars as they are, plus the calendar date of each bar."""
    landed = _landed(spark, tables_dir)
    return add_trading_date(landed.withColumn("_ts", parse_written_time("date")), "_ts").drop("_ts")


def high_volume_ratio_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars as they are, plus ``hv_ratio = high / volume``."""
    return high_volume_ratio(_landed(spark, tables_dir))


def sort_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars of all symbols, by symbol and then time."""
    return chronological(_current(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 current bars by symbol and time."""
    return preview(_current(spark, tables_dir), 20)


def bars_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current 120-minute bars resampled to one bar per symbol and date."""
    return resample_bars(_current(spark, tables_dir), DAY)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The describe summary of the landed price fields, as text."""
    return describe_profile(_landed(spark, tables_dir))


def profile_columns_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row of statistics per landed price field."""
    return typed_profile(_landed(spark, tables_dir))


def endpoint_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's first and last bar time and close."""
    return endpoints(_current(spark, tables_dir))


def total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-history percentage return per symbol."""
    return total(_current(spark, tables_dir))


def yearly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year return per symbol, based on the first trading day's final close."""
    return yearly(_current(spark, tables_dir))


def yearly_return_first_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year return per symbol, based on the year's first bar."""
    return yearly(_current(spark, tables_dir), anchor=FIRST_BAR)


def running_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar's cumulative mean close since the symbol's first bar."""
    return cumulative_mean(_current(spark, tables_dir).select("symbol", "ts", "close"))


def open_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar's fractional change of open from the previous bar."""
    return open_change(_current(spark, tables_dir).select("symbol", "ts", "open"))


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current bar's mean close over the symbol's last 20 bars."""
    return trailing(_current(spark, tables_dir).select("symbol", "ts", "close"), 20)


def symbol_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bar count, time range, close statistics and zero-volume bars."""
    return profile_symbols(_current(spark, tables_dir))


def approx_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of close per symbol."""
    return close_quantiles(_current(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change a later fetch made to a bar."""
    return revisions(_landed(spark, tables_dir))


def revision_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and month, the share of current bars that a later fetch revised."""
    return revised_share(canonical_bars(_landed(spark, tables_dir)))


def drawdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's deepest percentage fall of close from an earlier peak, and when both were."""
    return deepest_falls(_current(spark, tables_dir))


def incremental_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed instrument, the first date not yet stored."""
    return plan_fetches(read_table(spark, tables_dir, "instruments"), _landed(spark, tables_dir))


def reconcile_bars_with_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close and volume of every current vendor bar next to those of its exchange prints."""
    return reconcile_with_prints(_current(spark, tables_dir), read_table(spark, tables_dir, "ticks"), read_table(spark, tables_dir, "instruments"))


def write_bars_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars with calendar columns, round-tripped through a year/month-partitioned dataset."""
    path = f"{run_folder(spark, 'write_bars_partitioned')}/bars"
    return write_landed_partitioned(spark, _landed(spark, tables_dir), path).dataset



# Reference SQL (DuckDB) stating what each query returns, over the tables
# registered as views under their own names. Tests compare the queries with
# these.

WRITTEN_TIME_SQL = (
    "try_strptime(regexp_extract(date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 1) || ' ' || "
    "regexp_extract(date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 2), '%Y-%m-%d %H:%M:%S')"
)
NORMALIZED_BARS_SQL = f"""SELECT upper(trim(symbol)) AS symbol, date, {WRITTEN_TIME_SQL} AS ts,
       open, high, low, close, volume, fetched_at FROM bars"""
CURRENT_BARS_SQL = f"""WITH nb AS ({NORMALIZED_BARS_SQL})
SELECT symbol, ts, open, high, low, close, volume, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, open DESC NULLS LAST,
         high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM nb WHERE ts IS NOT NULL) WHERE rn = 1"""
_CUR = f"WITH cur AS ({CURRENT_BARS_SQL})"
_NB = f"WITH nb AS ({NORMALIZED_BARS_SQL})"
_RAW_TS = f"WITH r AS (SELECT *, {WRITTEN_TIME_SQL} AS _ts FROM bars)"

QUARANTINE_BAD_BARS_SQL = f"""{_NB}
SELECT symbol, date, fetched_at, reason FROM (
  SELECT symbol, date, fetched_at, CASE WHEN ts IS NULL THEN 'bad_date' WHEN close IS NULL THEN 'missing_close'
         WHEN high < low THEN 'high_below_low' END AS reason FROM nb) WHERE reason IS NOT NULL"""
FILTER_SYMBOL_SQL = f"""{_NB}
SELECT symbol, ts, open, high, low, close, volume, fetched_at FROM nb
WHERE symbol IN (SELECT symbol FROM instruments WHERE asset_class = 'etf')"""
FILTER_START_DATE_SQL = f"""{_NB}
SELECT symbol, ts, open, high, low, close, volume, fetched_at FROM nb WHERE ts >= TIMESTAMP '2016-12-31 00:00:00'"""
SELECT_FIELDS_SQL = f"""{_NB}
SELECT symbol, ts, open, high, low, close, volume FROM nb"""
CALENDAR_COLUMNS_SQL = f"""{_RAW_TS}
SELECT symbol, date, open, high, low, close, volume, fetched_at, strftime(_ts, '%Y-%m-%d') AS "Datetime",
       strftime(_ts, '%Y') AS year, strftime(_ts, '%m') AS month, strftime(_ts, '%d') AS day FROM r"""
TRADING_DATE_SQL = f"""{_RAW_TS}
SELECT symbol, date, open, high, low, close, volume, fetched_at, CAST(_ts AS DATE) AS trading_date FROM r"""
HIGH_VOLUME_RATIO_SQL = """SELECT symbol, date, open, high, low, close, volume, fetched_at,
       high / nullif(volume, 0) AS hv_ratio FROM bars"""
SORT_CHRONOLOGICAL_SQL = f"{_CUR} SELECT * FROM cur ORDER BY symbol, ts"
PREVIEW_ROWS_SQL = f"{_CUR} SELECT * FROM cur ORDER BY symbol, ts LIMIT 20"
BARS_TO_DAILY_SQL = f"""{_CUR}
SELECT symbol, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS ts, arg_min_null(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM cur GROUP BY symbol, CAST(ts AS DATE)"""
PROFILE_COLUMNS_TYPED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS stddev, "
    f"min({f}) AS min, max({f}) AS max FROM bars"
    for f in ("open", "high", "low", "close", "volume")
)
ENDPOINT_CLOSES_SQL = f"""{_CUR}
SELECT symbol, min(ts) AS first_ts, arg_min_null(close, ts) AS first_close, max(ts) AS last_ts,
       arg_max_null(close, ts) AS last_close FROM cur GROUP BY symbol"""
TOTAL_RETURN_SQL = f"""{_CUR}
SELECT symbol, (arg_max_null(close, ts) - arg_min_null(close, ts)) / nullif(arg_min_null(close, ts), 0) * 100
       AS total_return_percentage FROM cur GROUP BY symbol"""
_YEARLY_FROM = """SELECT symbol, year, (max(CASE WHEN rl = 1 THEN close END) - max(CASE WHEN rb = 1 THEN close END))
       / nullif(max(CASE WHEN rb = 1 THEN close END), 0) * 100 AS ytd
FROM (SELECT symbol, strftime(ts, '%Y') AS year, close,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY {base_order}) AS rb,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY ts DESC) AS rl
      FROM {source})
GROUP BY symbol, year"""
YEARLY_RETURN_SQL = f"{_CUR}\n" + _YEARLY_FROM.format(base_order="CAST(ts AS DATE), ts DESC", source="cur")
YEARLY_RETURN_FIRST_BAR_SQL = f"{_CUR}\n" + _YEARLY_FROM.format(base_order="ts", source="cur")
RUNNING_MEAN_SQL = f"""{_CUR}
SELECT symbol, ts, close,
       avg(close) OVER w AS moving_average
FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
OPEN_RETURN_SQL = f"""{_CUR}
SELECT symbol, ts, open, (open - lag(open) OVER w) / nullif(lag(open) OVER w, 0) AS open_return
FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""
TRAILING_MEAN_SQL = f"""{_CUR}
SELECT symbol, ts, close,
       avg(close) OVER w AS trailing_mean,
       CAST(count(close) OVER w AS INTEGER) AS bars_used
FROM cur WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
SYMBOL_PROFILE_SQL = f"""{_CUR}
SELECT symbol, count(*) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts, count(close) AS n_close,
       avg(close) AS mean_close, stddev_samp(close) AS stddev_close, min(close) AS min_close, max(close) AS max_close,
       count(*) FILTER (WHERE volume = 0) AS zero_volume FROM cur GROUP BY symbol"""
BAR_REVISIONS_SQL = f"""{_NB}
SELECT symbol, ts, prev_fetched_at, fetched_at, prev_close, close, prev_volume, volume FROM (
  SELECT *, lag(fetched_at) OVER w AS prev_fetched_at, lag(open) OVER w AS prev_open, lag(high) OVER w AS prev_high,
         lag(low) OVER w AS prev_low, lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT symbol, ts, open, high, low, close, volume, fetched_at FROM nb WHERE ts IS NOT NULL)
  WINDOW w AS (PARTITION BY symbol, ts ORDER BY fetched_at ASC NULLS FIRST, open ASC NULLS FIRST,
               high ASC NULLS FIRST, low ASC NULLS FIRST, close ASC NULLS FIRST, volume ASC NULLS FIRST))
WHERE rn > 1 AND (open IS DISTINCT FROM prev_open OR high IS DISTINCT FROM prev_high OR low IS DISTINCT FROM prev_low
      OR close IS DISTINCT FROM prev_close OR volume IS DISTINCT FROM prev_volume)"""
INCREMENTAL_FETCH_PLAN_SQL = f"""{_NB}
SELECT i.symbol, m.last_bar_ts,
       coalesce(CAST(m.last_bar_ts AS DATE) + 1, DATE '2016-12-31') AS next_start_date
FROM instruments i LEFT JOIN (SELECT symbol, max(ts) AS last_bar_ts FROM nb GROUP BY symbol) m ON i.symbol = m.symbol
WHERE i.delisted_on IS NULL"""
WRITE_BARS_PARTITIONED_SQL = f"""{_NB}
SELECT symbol, ts, open, high, low, close, volume, fetched_at, strftime(ts, '%Y-%m-%d') AS "Datetime",
       strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day
FROM nb WHERE ts IS NOT NULL"""
REVISION_RATE_SQL = f"""{_NB}, versions AS (
  SELECT symbol, ts, coalesce(open, -1) AS o, coalesce(high, -1) AS h, coalesce(low, -1) AS l, coalesce(close, -1) AS c,
         coalesce(volume, -1) AS v, row_number() OVER (PARTITION BY symbol, ts, fetched_at ORDER BY o DESC, h DESC, l DESC, c DESC, v DESC) AS rn
  FROM nb WHERE ts IS NOT NULL),
bar AS (SELECT symbol, ts, count(DISTINCT (o, h, l, c, v)) > 1 AS revised FROM versions WHERE rn = 1 GROUP BY symbol, ts)
SELECT symbol, strftime(ts, '%Y-%m') AS month, count(*) AS bars, count(*) FILTER (revised) AS revised_bars,
       count(*) FILTER (revised) / count(*) AS revised_share
FROM bar GROUP BY symbol, strftime(ts, '%Y-%m')"""
DRAWDOWN_REPORT_SQL = f"""WITH cur AS (SELECT symbol, ts, close FROM ({CURRENT_BARS_SQL}) WHERE close > 0),
peaks AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY ts) AS peak FROM cur),
troughs AS (SELECT *, (close - peak) / peak * 100 AS fall FROM peaks),
lowest AS (SELECT symbol, min(fall) AS fall, arg_min(peak, (fall, ts)) AS peak, arg_min(ts, (fall, ts)) AS trough_ts FROM troughs GROUP BY symbol)
SELECT l.symbol, l.fall AS max_drawdown_percentage, min(c.ts) AS peak_ts, l.trough_ts
FROM lowest l JOIN cur c ON c.symbol = l.symbol AND c.close = l.peak AND c.ts <= l.trough_ts
GROUP BY l.symbol, l.fall, l.trough_ts"""
RECONCILE_BARS_WITH_PRINTS_SQL = f"""WITH cur AS ({CURRENT_BARS_SQL}),
once AS (SELECT DISTINCT t.tick_id, t.symbol, timezone('UTC', timezone(i.session_tz, t.ts)) AS ts, t.price, t.size
         FROM ticks t JOIN instruments i USING (symbol) WHERE t.price > 0),
built AS (SELECT symbol, time_bucket(INTERVAL 120 MINUTE, ts) AS ts, last(price ORDER BY ts, tick_id) AS print_close,
                 CAST(sum(coalesce(size, 0)) AS DOUBLE) AS print_volume, count(*) AS prints
          FROM once GROUP BY symbol, time_bucket(INTERVAL 120 MINUTE, ts))
SELECT symbol, ts, close AS vendor_close, volume AS vendor_volume, print_close, print_volume, coalesce(prints, 0) AS prints,
       (close - print_close) / print_close AS close_diff
FROM cur FULL JOIN built USING (symbol, ts)"""
_CURRENT = f"""SELECT symbol, ts, open, high, low, close, volume FROM ({CURRENT_BARS_SQL})"""
FILL_SESSION_BARS_SQL = f"""WITH cur AS ({_CURRENT}),
spans AS (SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM cur GROUP BY symbol),
grid AS (SELECT symbol, t.ts FROM spans JOIN (SELECT DISTINCT ts FROM cur) t ON t.ts BETWEEN first_ts AND last_ts),
filled AS (
  SELECT g.symbol, g.ts, c.open, c.high, c.low, c.close, c.volume, c.symbol IS NULL AS filled,
         last_value(c.close IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.ts) AS known
  FROM grid g LEFT JOIN cur c ON c.symbol = g.symbol AND c.ts = g.ts)
SELECT symbol, ts, CASE WHEN filled THEN known ELSE open END AS open, CASE WHEN filled THEN known ELSE high END AS high,
       CASE WHEN filled THEN known ELSE low END AS low, CASE WHEN filled THEN known ELSE close END AS close,
       CASE WHEN filled THEN 0 ELSE volume END AS volume, filled FROM filled"""
PRINTS_WITH_LAST_BAR_SQL = f"""WITH cur AS (SELECT symbol, ts AS bar_ts, ts + INTERVAL 120 MINUTE AS ended, close FROM ({_CURRENT})),
prints AS (
  SELECT DISTINCT tick_id, t.symbol, (t.ts AT TIME ZONE i.session_tz) AT TIME ZONE 'UTC' AS print_ts, price
  FROM ticks t JOIN instruments i ON i.symbol = t.symbol)
SELECT tick_id, p.symbol, print_ts, price, bar_ts, close AS bar_close, (price - close) / nullif(close, 0) AS price_move
FROM prints p ASOF LEFT JOIN cur c ON c.symbol = p.symbol AND p.print_ts >= c.ended"""
