"""Every query with reference SQL agrees with DuckDB on the small and the odd tables."""

import os

import pytest
from compare import differences, duckdb_result, rows

from barlytics.plans import bar_queries as bq
from barlytics.plans import payload_queries as pq
from barlytics.plans import print_queries as tq
from barlytics.plans import stream_queries as sq

CASES = {
    "current_bars": (bq.current_bars, bq.CURRENT_BARS_SQL),
    "quarantine_bad_bars": (bq.quarantine_bad_bars, bq.QUARANTINE_BAD_BARS_SQL),
    "filter_symbol": (bq.filter_symbol, bq.FILTER_SYMBOL_SQL),
    "filter_start_date": (bq.filter_start_date, bq.FILTER_START_DATE_SQL),
    "select_fields": (bq.select_fields, bq.SELECT_FIELDS_SQL),
    "calendar_columns": (bq.calendar_columns, bq.CALENDAR_COLUMNS_SQL),
    "trading_date": (bq.trading_date, bq.TRADING_DATE_SQL),
    "high_volume_ratio": (bq.high_volume_ratio_query, bq.HIGH_VOLUME_RATIO_SQL),
    "sort_chronological": (bq.sort_chronological, bq.SORT_CHRONOLOGICAL_SQL),
    "preview_rows": (bq.preview_rows, bq.PREVIEW_ROWS_SQL),
    "bars_to_daily": (bq.bars_to_daily, bq.BARS_TO_DAILY_SQL),
    "profile_columns_typed": (bq.profile_columns_typed, bq.PROFILE_COLUMNS_TYPED_SQL),
    "endpoint_closes": (bq.endpoint_closes, bq.ENDPOINT_CLOSES_SQL),
    "total_return": (bq.total_return, bq.TOTAL_RETURN_SQL),
    "yearly_return": (bq.yearly_return, bq.YEARLY_RETURN_SQL),
    "yearly_return_first_bar": (bq.yearly_return_first_bar, bq.YEARLY_RETURN_FIRST_BAR_SQL),
    "running_mean": (bq.running_mean, bq.RUNNING_MEAN_SQL),
    "open_return": (bq.open_return, bq.OPEN_RETURN_SQL),
    "trailing_mean": (bq.trailing_mean, bq.TRAILING_MEAN_SQL),
    "symbol_profile": (bq.symbol_profile, bq.SYMBOL_PROFILE_SQL),
    "bar_revisions": (bq.bar_revisions, bq.BAR_REVISIONS_SQL),
    "incremental_fetch_plan": (bq.incremental_fetch_plan, bq.INCREMENTAL_FETCH_PLAN_SQL),
    "revision_rate": (bq.revision_rate, bq.REVISION_RATE_SQL),
    "drawdown_report": (bq.drawdown_report, bq.DRAWDOWN_REPORT_SQL),
    "stream_late_prints": (sq.stream_late_prints, sq.STREAM_LATE_PRINTS_SQL),
    "write_bars_partitioned": (bq.write_bars_partitioned, bq.WRITE_BARS_PARTITIONED_SQL),
    "reconcile_bars_with_prints": (bq.reconcile_bars_with_prints, bq.RECONCILE_BARS_WITH_PRINTS_SQL),
    "payload_coverage_gaps": (pq.payload_coverage_gaps, pq.PAYLOAD_COVERAGE_GAPS_SQL),
    "decode_payloads": (pq.decode_payloads, pq.DECODE_PAYLOADS_SQL),
    "reject_bad_payloads": (pq.reject_bad_payloads, pq.REJECT_BAD_PAYLOADS_SQL),
    "fetch_health": (pq.fetch_health, pq.FETCH_HEALTH_SQL),
    "infer_payload_schema": (pq.infer_payload_schema, pq.INFER_PAYLOAD_SCHEMA_SQL),
    "profile_payload_bars": (pq.profile_payload_bars, pq.PROFILE_PAYLOAD_BARS_SQL),
    "resample_fine_bars": (pq.resample_fine_bars, pq.RESAMPLE_FINE_BARS_SQL),
    "merged_yearly_return": (pq.merged_yearly_return, pq.MERGED_YEARLY_RETURN_SQL),
    "upsert_bars_from_payloads": (pq.upsert_bars_from_payloads, pq.UPSERT_BARS_FROM_PAYLOADS_SQL),
    "publish_merged_bars_partitioned": (pq.publish_merged_bars_partitioned, pq.PUBLISH_MERGED_BARS_PARTITIONED_SQL),
    "publish_bars": (pq.publish_bars, pq.PUBLISH_BARS_SQL),
    "publish_yearly_return": (pq.publish_yearly_return, pq.PUBLISH_YEARLY_RETURN_SQL),
    "publish_total_return": (pq.publish_total_return, pq.PUBLISH_TOTAL_RETURN_SQL),
    "publish_all_from_one_fetch": (pq.publish_all_from_one_fetch, pq.PUBLISH_ALL_FROM_ONE_FETCH_SQL),
    "resume_payload_ingest": (sq.resume_payload_ingest, pq.UPSERT_BARS_FROM_PAYLOADS_SQL),
    "load_inferred_records": (pq.load_inferred_records, pq.LOAD_INFERRED_RECORDS_SQL),
    "publish_bar_history": (pq.publish_bar_history, pq.PUBLISH_BAR_HISTORY_SQL),
    "fill_session_bars": (bq.fill_session_bars, bq.FILL_SESSION_BARS_SQL),
    "prints_with_last_bar": (bq.prints_with_last_bar, bq.PRINTS_WITH_LAST_BAR_SQL),
    "return_correlations": (tq.return_correlations, tq.RETURN_CORRELATIONS_SQL),
    "quarantine_outlier_prints": (tq.quarantine_outlier_prints, tq.QUARANTINE_OUTLIER_PRINTS_SQL),
    "stream_feed_outages": (sq.stream_feed_outages, sq.STREAM_FEED_OUTAGES_SQL),
    "stream_check_bars": (sq.stream_check_bars, sq.STREAM_CHECK_BARS_SQL),
    "dedupe_ticks": (tq.dedupe_ticks, tq.DEDUPE_TICKS_SQL),
    "quarantine_bad_ticks": (tq.quarantine_bad_ticks, tq.QUARANTINE_BAD_TICKS_SQL),
    "resample_ohlcv": (tq.resample_ohlcv, tq.RESAMPLE_OHLCV_SQL),
    "resample_daily": (tq.resample_daily, tq.RESAMPLE_DAILY_SQL),
    "daily_open_return": (tq.daily_open_return, tq.DAILY_OPEN_RETURN_SQL),
    "ticks_yearly_return": (tq.ticks_yearly_return, tq.TICKS_YEARLY_RETURN_SQL),
    "ticks_total_return": (tq.ticks_total_return, tq.TICKS_TOTAL_RETURN_SQL),
    "bar_features": (tq.bar_features, tq.BAR_FEATURES_SQL),
    "late_tick_report": (tq.late_tick_report, tq.LATE_TICK_REPORT_SQL),
    "publish_bars_from_ticks": (tq.publish_bars_from_ticks, tq.PUBLISH_BARS_FROM_TICKS_SQL),
    "stream_decode_payloads": (sq.stream_decode_payloads, pq.DECODE_PAYLOADS_SQL),
    "stream_upsert_bars": (sq.stream_upsert_bars, pq.UPSERT_BARS_FROM_PAYLOADS_SQL),
    "stream_dedupe_ticks": (sq.stream_dedupe_ticks, tq.DEDUPE_TICKS_SQL),
    "stream_resample_ticks": (sq.stream_resample_ticks, sq.STREAM_RESAMPLE_TICKS_SQL),
    "stream_yearly_return": (sq.stream_yearly_return, tq.TICKS_YEARLY_RETURN_SQL),
    "stream_ticks_to_dataset": (sq.stream_ticks_to_dataset, sq.STREAM_TICKS_TO_DATASET_SQL),
}
ORDERED = {"sort_chronological", "preview_rows"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, tables, name):
    query, sql = CASES[name]
    tables_dir = os.path.join(data_root, tables)
    got = query(spark, tables_dir)
    ref = duckdb_result(tables_dir, sql)
    assert got.columns == list(ref.columns)
    diffs = differences(rows(got.toPandas()), rows(ref), ordered=name in ORDERED)
    assert not diffs, diffs
