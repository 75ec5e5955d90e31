"""Queries over raw vendor responses (the ``price_payloads`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.operators.planning import coverage_gaps
from barlytics.operators.profile import typed_profile
from barlytics.operators.quality import fetch_health as health
from barlytics.operators.resample import resample_bars
from barlytics.operators.returns import yearly_return
from barlytics.plans import publish
from barlytics.workspace import run_folder
from barlytics.schema import BAR_SCHEMA
from barlytics.sources.payloads import decode_elements, decode_latest_fetch, infer_element_schema, merge_fetches, rejected_payloads
from barlytics.sources.records import add_records, long_form, read_records
from barlytics.sources.storage import overwrite_parquet
from barlytics.sources.tables import read_table

MERGED_COLUMNS = [*BAR_SCHEMA.names, "payload_id", "requested_at"]


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_payloads")


def payload_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days that each symbol's latest fetch lacks within its stored history."""
    return coverage_gaps(_payloads(spark, tables_dir))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every good response as a bar row with its position."""
    return decode_elements(_payloads(spark, tables_dir))


def reject_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that cannot be decoded into bars, with the reason, as written to the rejects."""
    path = f"{run_folder(spark, 'reject_bad_payloads')}/rejects"
    overwrite_parquet(rejected_payloads(_payloads(spark, tables_dir)), path)
    return spark.read.parquet(path)


def fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request outcomes per symbol."""
    return health(_payloads(spark, tables_dir))


def infer_payload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields seen in response elements, their widest type and fill count."""
    return infer_element_schema(_payloads(spark, tables_dir))


def profile_payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed profile of the price fields about to be published (each symbol's latest fetch)."""
    return typed_profile(decode_latest_fetch(_payloads(spark, tables_dir), "120min"))


def resample_fine_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute fetches merged per bar, then resampled to 120-minute bars."""
    merged = merge_fetches(_payloads(spark, tables_dir), "60min")
    return resample_bars(merged, 120)


def merged_yearly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-year returns over the merged history of all 120-minute fetches."""
    return yearly_return(merge_fetches(_payloads(spark, tables_dir), "120min"))


def upsert_bars_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 120-minute fetches merged into the stored bar table, as read back."""
    table = f"{run_folder(spark, 'upsert_bars_from_payloads')}/bars"
    publish.merge_payloads_into(spark, _payloads(spark, tables_dir), table)
    return publish.read_merged_bars(spark, table).select(*MERGED_COLUMNS)


def publish_merged_bars_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year/month-partitioned merged bar dataset, kept current by partition rewrites."""
    table = f"{run_folder(spark, 'publish_merged_bars_partitioned')}/bars"
    publish.merge_payloads_into(spark, _payloads(spark, tables_dir), table)
    return publish.read_merged_bars(spark, table)


def publish_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with its past values and when they held, as published and read back."""
    return publish.publish_bar_history(spark, _payloads(spark, tables_dir), run_folder(spark, "publish_bar_history")).dataset


def load_inferred_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all good responses, loaded with the columns that they bring, one row per value."""
    folder, payloads = run_folder(spark, "load_inferred_records"), _payloads(spark, tables_dir)
    overwrite_parquet(rejected_payloads(payloads), f"{folder}/rejects")
    add_records(payloads, folder)
    return long_form(*read_records(spark, folder))


def publish_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published bar dataset of each symbol's latest fetch, as read back."""
    return publish.publish_bars(spark, _payloads(spark, tables_dir), run_folder(spark, "publish_bars")).dataset


def publish_yearly_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published yearly-return dataset, as read back."""
    return publish.publish_yearly_return(spark, _payloads(spark, tables_dir), run_folder(spark, "publish_yearly_return")).dataset


def publish_total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published total-return dataset, as read back."""
    return publish.publish_total_return(spark, _payloads(spark, tables_dir), run_folder(spark, "publish_total_return")).dataset


def publish_all_from_one_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol bar count and total return of the three datasets published from one read."""
    return publish.publish_all_from_one_fetch(spark, _payloads(spark, tables_dir), run_folder(spark, "publish_all_from_one_fetch")).dataset


# Reference SQL (DuckDB) stating what each query returns, over the tables
# registered as views under their own names. Tests compare the queries with
# these.

_TIME = (
    "try_strptime(regexp_extract(e.date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 1) || ' ' || "
    "regexp_extract(e.date, '^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}:\\d{2})', 2), '%Y-%m-%d %H:%M:%S')"
)
_GOOD = "http_status = 200 AND body IS NOT NULL AND json_valid(body) AND ltrim(body) LIKE '[%'"
_ELEMENT = '[{"date":"VARCHAR","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volume":"DOUBLE"}]'
GOOD_PAYLOAD_SQL = _GOOD
PAYLOAD_ELEMENTS_SQL = f"""SELECT payload_id, CAST(bar_index AS INTEGER) AS bar_index, symbol, requested_at, resample_freq,
       e.date AS date, {_TIME.replace("{", "{{").replace("}", "}}")} AS ts, e.open AS open, e.high AS high, e.low AS low, e.close AS close, e.volume AS volume
FROM (SELECT payload_id, upper(trim(symbol)) AS symbol, requested_at, resample_freq,
             unnest(from_json(body, '{_ELEMENT.replace("{", "{{").replace("}", "}}")}')) AS e,
             generate_subscripts(from_json(body, '{_ELEMENT.replace("{", "{{").replace("}", "}}")}'), 1) - 1 AS bar_index
      FROM {{payloads}})"""
DECODED_ELEMENTS_SQL = PAYLOAD_ELEMENTS_SQL.format(payloads=f"price_payloads WHERE {_GOOD}")
_DEC = f"WITH dec AS ({DECODED_ELEMENTS_SQL})"
_MERGED = """SELECT symbol, ts, open, high, low, close, volume, payload_id, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY requested_at DESC, payload_id DESC, bar_index DESC) AS rn
  FROM dec WHERE resample_freq = '{freq}' AND ts IS NOT NULL) WHERE rn = 1"""
_LATEST = f"""SELECT * FROM dec WHERE payload_id IN (
  SELECT arg_max(payload_id, (requested_at, payload_id)) FROM price_payloads
  WHERE {_GOOD} AND resample_freq = '120min' GROUP BY upper(trim(symbol)))"""
_CAL = """strftime(ts, '%Y-%m-%d') AS "Datetime", strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month,
       strftime(ts, '%d') AS day"""

DECODE_PAYLOADS_SQL = DECODED_ELEMENTS_SQL
REJECT_BAD_PAYLOADS_SQL = """SELECT payload_id, upper(trim(symbol)) AS symbol, http_status,
       CASE WHEN body IS NULL THEN 'no_response' WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
            ELSE 'malformed' END AS reason
FROM price_payloads
WHERE NOT coalesce(http_status = 200 AND body IS NOT NULL AND json_valid(body) AND ltrim(body) LIKE '[%', false)"""
FETCH_HEALTH_SQL = f"""SELECT symbol, count(*) AS requests, count(*) FILTER (WHERE good) AS good,
       count(*) - count(*) FILTER (WHERE good) AS rejected, count(*) FILTER (WHERE attempt > 1) AS retries,
       max(requested_at) AS last_requested_at, max(requested_at) FILTER (WHERE good) AS last_good_requested_at
FROM (SELECT upper(trim(symbol)) AS symbol, attempt, requested_at, coalesce({_GOOD}, false) AS good FROM price_payloads)
GROUP BY symbol"""
INFER_PAYLOAD_SCHEMA_SQL = f"""SELECT key AS field,
       CASE WHEN bool_or(type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR bool_and(type = 'NULL')
            THEN 'string' WHEN bool_or(type = 'DOUBLE') THEN 'double' ELSE 'bigint' END AS data_type,
       count(*) FILTER (WHERE type <> 'NULL') AS non_null
FROM (SELECT unnest(CAST(body AS JSON[])) AS el FROM price_payloads WHERE {_GOOD}) t, json_each(t.el)
GROUP BY key"""
PROFILE_PAYLOAD_BARS_SQL = f"{_DEC}, lat AS ({_LATEST})\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, count({f}) AS n, avg({f}) AS mean, stddev_samp({f}) AS stddev, "
    f"min({f}) AS min, max({f}) AS max FROM lat"
    for f in ("open", "high", "low", "close", "volume")
)
RESAMPLE_FINE_BARS_SQL = f"""{_DEC}, m AS ({_MERGED.format(freq='60min')})
SELECT symbol, time_bucket(INTERVAL 120 MINUTE, ts) AS ts, arg_min_null(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM m GROUP BY symbol, time_bucket(INTERVAL 120 MINUTE, ts)"""
UPSERT_BARS_FROM_PAYLOADS_SQL = f"{_DEC}\n{_MERGED.format(freq='120min')}"
MERGED_YEARLY_RETURN_SQL = f"""{_DEC}, m AS ({_MERGED.format(freq='120min')})
SELECT symbol, year, (max(CASE WHEN rl = 1 THEN close END) - max(CASE WHEN rb = 1 THEN close END))
       / nullif(max(CASE WHEN rb = 1 THEN close END), 0) * 100 AS ytd
FROM (SELECT symbol, strftime(ts, '%Y') AS year, close,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY CAST(ts AS DATE), ts DESC) AS rb,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY ts DESC) AS rl FROM m)
GROUP BY symbol, year"""
PUBLISH_MERGED_BARS_PARTITIONED_SQL = f"""{_DEC}, m AS ({_MERGED.format(freq='120min')})
SELECT *, {_CAL} FROM m"""
PUBLISH_BARS_SQL = f"""{_DEC}, lat AS ({_LATEST})
SELECT symbol, ts, date, open, high, low, close, volume, {_CAL} FROM lat WHERE ts IS NOT NULL"""
PUBLISH_YEARLY_RETURN_SQL = f"""{_DEC}, lat AS ({_LATEST}), b AS (SELECT * FROM lat WHERE ts IS NOT NULL)
SELECT symbol, year, (max(CASE WHEN rl = 1 THEN close END) - max(CASE WHEN rb = 1 THEN close END))
       / nullif(max(CASE WHEN rb = 1 THEN close END), 0) * 100 AS "YTD"
FROM (SELECT symbol, strftime(ts, '%Y') AS year, close,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY CAST(ts AS DATE), ts DESC, bar_index DESC) AS rb,
             row_number() OVER (PARTITION BY symbol, strftime(ts, '%Y') ORDER BY ts DESC, bar_index DESC) AS rl FROM b)
GROUP BY symbol, year"""
PUBLISH_TOTAL_RETURN_SQL = f"""{_DEC}, lat AS ({_LATEST}), b AS (SELECT * FROM lat WHERE ts IS NOT NULL)
SELECT symbol, (arg_max_null(close, (ts, bar_index)) - arg_min_null(close, (ts, -bar_index)))
       / nullif(arg_min_null(close, (ts, -bar_index)), 0) * 100 AS total_return_percentage
FROM b GROUP BY symbol"""
PUBLISH_ALL_FROM_ONE_FETCH_SQL = f"""{_DEC}, lat AS ({_LATEST}), b AS (SELECT * FROM lat WHERE ts IS NOT NULL)
SELECT symbol, count(*) AS bar_count,
       (arg_max_null(close, (ts, bar_index)) - arg_min_null(close, (ts, -bar_index)))
       / nullif(arg_min_null(close, (ts, -bar_index)), 0) * 100 AS total_return_percentage
FROM b GROUP BY symbol"""
PAYLOAD_COVERAGE_GAPS_SQL = f"""{_DEC}, bars AS (SELECT DISTINCT symbol, ts FROM dec WHERE resample_freq = '120min' AND ts IS NOT NULL),
days AS (SELECT symbol, CAST(ts AS DATE) AS trade_date, count(*) AS stored_bars FROM bars GROUP BY symbol, CAST(ts AS DATE)),
spans AS (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM days GROUP BY symbol),
fetched AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS trade_date FROM ({_LATEST}) WHERE ts IS NOT NULL)
SELECT s.symbol, t.trade_date, coalesce(d.stored_bars, 0) AS stored_bars
FROM spans s JOIN (SELECT DISTINCT trade_date FROM days) t ON t.trade_date BETWEEN s.first_day AND s.last_day
LEFT JOIN days d ON d.symbol = s.symbol AND d.trade_date = t.trade_date
WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.symbol = s.symbol AND f.trade_date = t.trade_date)"""
PUBLISH_BAR_HISTORY_SQL = f"""{_DEC}, seen AS (
  SELECT *, row(open, high, low, close, volume) AS v FROM dec WHERE resample_freq = '120min' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts, requested_at ORDER BY payload_id DESC, bar_index DESC) = 1),
changes AS (
  SELECT * FROM seen WINDOW w AS (PARTITION BY symbol, ts ORDER BY requested_at)
  QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT symbol, ts, open, high, low, close, volume, requested_at AS valid_from,
       lead(requested_at) OVER (PARTITION BY symbol, ts ORDER BY requested_at) AS valid_to FROM changes"""
LOAD_INFERRED_RECORDS_SQL = f"""WITH cells AS (
  SELECT payload_id, CAST(bar_index - 1 AS INTEGER) AS bar_index, j.key AS field, j.type AS type, j.value AS raw, j.atom AS atom
  FROM (SELECT payload_id, unnest(CAST(body AS JSON[])) AS el, generate_subscripts(CAST(body AS JSON[]), 1) AS bar_index
        FROM price_payloads WHERE {_GOOD}) t, json_each(t.el) j),
texts AS (SELECT field FROM cells GROUP BY field
  HAVING bool_or(type NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) OR bool_and(type = 'NULL'))
SELECT payload_id, bar_index, field, CASE WHEN field IN (FROM texts) THEN json_extract_string(raw, '$') END AS text,
       CASE WHEN field NOT IN (FROM texts) THEN CAST(raw AS DOUBLE) END AS number
FROM cells WHERE type <> 'NULL'"""
