"""Queries over exchange trade prints (the ``ticks`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators.activity import activity_by_period as merge_activity, daily_activity
from barlytics.operators.calendar import add_calendar_columns
from barlytics.operators.correlation import return_correlations as correlations
from barlytics.operators.features import high_volume_ratio
from barlytics.operators.outliers import outlier_prints
from barlytics.operators.quality import daily_breadth, lateness_report, split_prints
from barlytics.operators.resample import DAY, resample_prints
from barlytics.operators.returns import total_return_from_prints, yearly_return_from_prints
from barlytics.operators.windows import open_return, running_mean_and_open_return
from barlytics.plans import publish
from barlytics.workspace import run_folder
from barlytics.sources.prints import distinct_prints
from barlytics.sources.storage import overwrite_parquet
from barlytics.sources.tables import read_table


def _prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticks")


def dedupe_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each print once; nothing else is filtered."""
    return distinct_prints(_prints(spark, tables_dir))


def quarantine_bad_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints bar jobs must not use, with the first failed rule, as written to quarantine."""
    _, failed = split_prints(_prints(spark, tables_dir), read_table(spark, tables_dir, "instruments"))
    path = f"{run_folder(spark, 'quarantine_bad_ticks')}/quarantine"
    overwrite_parquet(failed, path)
    return spark.read.parquet(path)


def quarantine_outlier_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints far off the prints around them, as written to quarantine; all other prints go to ``passed``."""
    folder, prints = run_folder(spark, "quarantine_outlier_prints"), _prints(spark, tables_dir)
    overwrite_parquet(outlier_prints(prints), f"{folder}/quarantine")
    found = spark.read.parquet(f"{folder}/quarantine")
    overwrite_parquet(prints.join(found.select("tick_id"), "tick_id", "left_anti").select(prints.columns), f"{folder}/passed")
    return found


def activity_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints, distinct symbols and median print size of each month and year, from stored daily summaries."""
    path = f"{run_folder(spark, 'activity_by_period')}/days"
    overwrite_parquet(daily_activity(_prints(spark, tables_dir)), path)
    return merge_activity(spark.read.parquet(path))


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of monthly returns for every two symbols."""
    return correlations(_prints(spark, tables_dir))


def resample_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120-minute bars built from prints."""
    return resample_prints(_prints(spark, tables_dir), 120)


def resample_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars built from prints."""
    return resample_prints(_prints(spark, tables_dir), DAY)


def daily_open_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the daily open built from prints."""
    return open_return(resample_prints(_prints(spark, tables_dir), DAY).select("symbol", "ts", "open"))


def ticks_yearly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each instrument returned in each calendar year, from raw prints through 120-minute bars."""
    return yearly_return_from_prints(_prints(spark, tables_dir))


def ticks_total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period return per instrument, from raw prints through 120-minute bars."""
    return total_return_from_prints(_prints(spark, tables_dir), 120)


def bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120-minute bars from prints with calendar strings, cumulative mean, open return and high/volume ratio."""
    bars = resample_prints(_prints(spark, tables_dir), 120).drop("ticks")
    return high_volume_ratio(running_mean_and_open_return(add_calendar_columns(bars)))


def late_tick_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print lateness per symbol and trade date."""
    return lateness_report(_prints(spark, tables_dir), 10)


def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints and approximate distinct instruments per trade date."""
    return daily_breadth(_prints(spark, tables_dir))


def publish_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """120-minute bars from prints, published partitioned by year and month and read back."""
    out = run_folder(spark, "publish_bars_from_ticks")
    result = publish.publish_bars_from_prints(
        spark, _prints(spark, tables_dir), read_table(spark, tables_dir, "instruments"), out
    )
    return result.dataset


# Reference SQL (DuckDB) stating what each query returns, over the tables
# registered as views under their own names. Tests compare the queries with
# these.

DISTINCT_PRINTS_SQL = "SELECT DISTINCT * FROM ticks"
_BARS = """WITH b AS (
  SELECT symbol, time_bucket(INTERVAL {width}, ts) AS ts, first(price ORDER BY ts, tick_id) AS open,
         max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
         CAST(sum(coalesce(size, 0)) AS DOUBLE) AS volume, count(*) AS ticks
  FROM (SELECT DISTINCT tick_id, symbol, ts, price, size FROM ticks WHERE price > 0)
  GROUP BY symbol, time_bucket(INTERVAL {width}, ts))"""
_BARS_120 = _BARS.format(width="120 MINUTE")
_BARS_DAY = _BARS.format(width="1 DAY")

DEDUPE_TICKS_SQL = DISTINCT_PRINTS_SQL
QUARANTINE_BAD_TICKS_SQL = """SELECT tick_id, symbol, ts, reason FROM (
  SELECT tick_id, symbol, ts,
         CASE WHEN symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL) THEN 'unknown_symbol'
              WHEN price IS NULL OR price <= 0 THEN 'bad_price'
              WHEN size IS NULL OR size <= 0 THEN 'bad_size' END AS reason
  FROM (SELECT DISTINCT * FROM ticks)) WHERE reason IS NOT NULL"""
RESAMPLE_OHLCV_SQL = f"{_BARS_120} SELECT * FROM b"
RESAMPLE_DAILY_SQL = f"{_BARS_DAY} SELECT * FROM b"
DAILY_OPEN_RETURN_SQL = f"""{_BARS_DAY}
SELECT symbol, ts, open, (open - lag(open) OVER w) / nullif(lag(open) OVER w, 0) AS open_return
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)"""
TICKS_YEARLY_RETURN_SQL = f"""{_BARS_120}
SELECT symbol, year, (max(CASE WHEN rl = 1 THEN close END) - max(CASE WHEN rb = 1 THEN close END))
       / nullif(max(CASE WHEN rb = 1 THEN close END), 0) * 100 AS ytd
FROM (SELECT symbol, strftime(ts, '%Y') AS year, close,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY CAST(ts AS DATE), ts DESC) AS rb,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY ts DESC) AS rl FROM b)
GROUP BY symbol, year"""
TICKS_TOTAL_RETURN_SQL = f"""{_BARS_120}
SELECT symbol, (arg_max_null(close, ts) - arg_min_null(close, ts)) / nullif(arg_min_null(close, ts), 0) * 100
       AS total_return_percentage FROM b GROUP BY symbol"""
BAR_FEATURES_SQL = f"""{_BARS_120}
SELECT symbol, ts, open, high, low, close, volume, strftime(ts, '%Y-%m-%d') AS "Datetime", strftime(ts, '%Y') AS year,
       strftime(ts, '%m') AS month, strftime(ts, '%d') AS day,
       avg(close) OVER wc AS moving_average,
       (open - lag(open) OVER w) / nullif(lag(open) OVER w, 0) AS open_return,
       high / nullif(volume, 0) AS hv_ratio
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts),
     wc AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
LATE_TICK_REPORT_SQL = """SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS ticks,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 10 MINUTE) AS late_ticks,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM (SELECT DISTINCT tick_id, symbol, ts, received_at FROM ticks) GROUP BY symbol, CAST(ts AS DATE)"""
PUBLISH_BARS_FROM_TICKS_SQL = f"""{_BARS_120}
SELECT symbol, ts, open, high, low, close, volume, strftime(ts, '%Y-%m-%d') AS "Datetime", strftime(ts, '%Y') AS year,
       strftime(ts, '%m') AS month, strftime(ts, '%d') AS day FROM b"""
QUARANTINE_OUTLIER_PRINTS_SQL = """WITH p AS (SELECT DISTINCT tick_id, symbol, ts, price FROM ticks WHERE price > 0),
n AS (SELECT *, list(price) OVER (PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS near FROM p),
m AS (SELECT *, list_median(near) AS median_price FROM n),
d AS (SELECT *, list_median(list_transform(near, lambda x: abs(x - median_price))) AS deviation FROM m)
SELECT tick_id, symbol, ts, price, median_price, deviation FROM d
WHERE 0.6745 * abs(price - median_price) > 3.5 * deviation AND abs(price - median_price) > 0.01 * median_price"""
RETURN_CORRELATIONS_SQL = """WITH closes AS (
  SELECT symbol, CAST(date_trunc('month', ts) AS DATE) AS month, arg_max(price, (ts, tick_id)) AS close
  FROM ticks WHERE price > 0 GROUP BY ALL),
r AS (SELECT a.symbol, a.month, (a.close - b.close) / b.close AS change
      FROM closes a JOIN closes b ON a.symbol = b.symbol AND a.month = b.month + INTERVAL 1 MONTH)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS months,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.month = b.month AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 12"""
ACTIVITY_BY_PERIOD_SQL = """SELECT period, CAST(date_trunc(period, ts) AS DATE) AS period_start, count(*) AS ticks,
       count(DISTINCT symbol) AS symbols, quantile_disc(size, 0.5) AS median_size
FROM (SELECT DISTINCT tick_id, symbol, ts, size FROM ticks), (VALUES ('month'), ('year')) p(period) GROUP BY ALL"""
