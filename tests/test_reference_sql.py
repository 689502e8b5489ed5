"""Every query that has reference SQL matches DuckDB on the small and odd tables."""

import pytest

import support
from ticklab import queries as q
from ticklab.operators import backtest, cleaning, correlation, dedup, episodes, incidents, market, quality, summaries, views
from ticklab.operators import quotes
from ticklab.plans import report, state_log_job, trend_job
from ticklab.sources import tables, warehouse
from ticklab.streaming import outages
from ticklab.streaming import ticks as stream_ticks
from ticklab.operators import trends

CASES = {
    "invalid_ticks": quality.INVALID_TICKS_SQL,
    "duplicate_ticks": quality.DUPLICATE_TICKS_SQL,
    "duplicate_count": quality.DUPLICATE_COUNT_SQL,
    "stale_assets": quality.STALE_ASSETS_SQL,
    "asset_freshness": quality.ASSET_FRESHNESS_SQL,
    "invalid_price_count": quality.INVALID_PRICE_COUNT_SQL,
    "invalid_label_count": quality.INVALID_LABEL_COUNT_SQL,
    "null_and_range_check": quality.NULL_AND_RANGE_CHECK_SQL,
    "duplicate_check": quality.DUPLICATE_CHECK_SQL,
    "freshness_check": quality.FRESHNESS_CHECK_SQL,
    "trend_metrics_not_empty": quality.TREND_METRICS_NOT_EMPTY_SQL,
    "trend_label_values_valid": quality.TREND_LABEL_VALUES_VALID_SQL,
    "integrity_gate": quality.INTEGRITY_GATE_SQL,
    "required_columns": quality.REQUIRED_COLUMNS_SQL,
    "row_count": quality.ROW_COUNT_SQL,
    "trend_duplicate_keys": quality.TREND_DUPLICATE_KEYS_SQL,
    "invalid_trend_rows": quality.INVALID_TREND_ROWS_SQL,
    "asset_filter": views.ASSET_FILTER_SQL,
    "distinct_assets": views.DISTINCT_ASSETS_SQL,
    "latest_trend_row": views.LATEST_TREND_ROW_SQL,
    "latest_check_run": views.LATEST_CHECK_RUN_SQL,
    "price_series": views.PRICE_SERIES_SQL,
    "trend_series": views.TREND_SERIES_SQL,
    "check_history": views.CHECK_HISTORY_SQL,
    "tick_dedup": dedup.TICK_DEDUP_SQL,
    "trend_dedup": dedup.TREND_DEDUP_SQL,
    "daily_price_summary": summaries.DAILY_PRICE_SUMMARY_SQL,
    "daily_trend_summary": summaries.DAILY_TREND_SUMMARY_SQL,
    "check_status_daily": summaries.CHECK_STATUS_DAILY_SQL,
    "trend_forecast_job": trends.TREND_METRICS_SQL,
    "trend_append": trends.TREND_APPEND_SQL,
    "check_suite": quality.CHECK_SUITE_SQL,
    "check_log_append": quality.CHECK_LOG_APPEND_SQL,
    "trend_backfill_by_day": trends.TREND_BACKFILL_BY_DAY_SQL,
    "trend_upsert": trend_job.TREND_UPSERT_SQL,
    "stream_invalid_ticks": quality.INVALID_TICKS_SQL,
    "stream_duplicate_ticks": quality.DUPLICATE_TICKS_SQL,
    "latest_price_state": stream_ticks.LATEST_PRICE_STATE_SQL,
    "latest_trend_state": trends.LATEST_TREND_STATE_SQL,
    "trend_refresh": trends.TREND_METRICS_SQL,
    "table_scan": tables.TABLE_SCAN_SQL,
    "warehouse_create": warehouse.WAREHOUSE_CREATE_SQL,
    "tick_append": warehouse.TICK_APPEND_SQL,
    "price_pivot_deduplicated": views.PRICE_PIVOT_DEDUPLICATED_SQL,
    "moving_average_pivot_deduplicated": views.MOVING_AVERAGE_PIVOT_DEDUPLICATED_SQL,
    "rejected_payloads": quotes.REJECTED_PAYLOADS_SQL,
    "tick_cleaning_job": cleaning.TICK_CLEANING_SQL,
    "trend_signal_backtest": backtest.SIGNAL_BACKTEST_SQL,
    "check_incidents": incidents.CHECK_INCIDENTS_SQL,
    "asset_correlation": correlation.ASSET_CORRELATION_SQL,
    "trend_state_compaction": state_log_job.STATE_COMPACTION_SQL,
    "trend_episodes": episodes.TREND_EPISODES_SQL,
    "market_index": market.MARKET_INDEX_SQL,
    "report_archive": report.REPORT_ARCHIVE_SQL,
    "feed_outages": outages.FEED_OUTAGES_SQL,
}

# Results whose order is part of the answer.
ORDERED = {"distinct_assets", "check_history"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    got = getattr(q, name)(spark, folder)
    support.assert_same(got, support.duck_frame(folder, CASES[name]), ordered=name in ORDERED)


def test_ordered_views_are_sorted(spark, odd):
    rows = q.price_series(spark, odd).collect()
    keys = [(r.observed_at is not None, r.observed_at, r.asset is not None, r.asset or "") for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2], k[3]))
    latest = [r.asset for r in q.latest_trend(spark, odd).collect()]
    assert latest == sorted(latest, key=lambda a: a.encode("utf-8"))
