"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from barflow.plans import bars, curated, daily, history, landing, raw
from tests.conftest import assert_same_rows, duck

PAIRS = {
    "csv_discover": (landing.csv_discover_job, landing.CSV_DISCOVER_SQL),
    "curated_project": (curated.curated_project_job, curated.CURATED_PROJECT_SQL),
    "price_to_decimal": (curated.price_to_decimal_job, curated.PRICE_TO_DECIMAL_SQL),
    "raw_append": (raw.raw_append_job, raw.RAW_APPEND_SQL),
    "ensure_tables": (daily.ensure_tables_job, daily.ENSURE_TABLES_SQL),
    "curated_snapshot_diff": (curated.curated_snapshot_diff_job, curated.CURATED_SNAPSHOT_DIFF_SQL),
    "reattach_latest_snapshot": (curated.reattach_latest_snapshot_job,
                                 curated.REATTACH_LATEST_SNAPSHOT_SQL),
    "run_history_report": (curated.run_history_report_job, curated.RUN_HISTORY_REPORT_SQL),
    "raw_bar_quality_report": (raw.raw_bar_quality_report_job, raw.RAW_BAR_QUALITY_REPORT_SQL),
    "bar_quarantine": (raw.bar_quarantine_job, raw.BAR_QUARANTINE_SQL),
    "raw_dedup_rebuild": (raw.raw_dedup_rebuild_job, raw.RAW_DEDUP_REBUILD_SQL),
    "bar_merge_latest": (raw.bar_merge_latest_job, raw.CURRENT_BARS_SQL),
    "conflicting_bar_report": (raw.conflicting_bar_report_job, raw.CONFLICTING_BAR_REPORT_SQL),
    "late_arrival_report": (raw.late_arrival_report_job, raw.LATE_ARRIVAL_REPORT_SQL),
    "symbol_normalization_report": (raw.symbol_normalization_report_job,
                                    raw.SYMBOL_NORMALIZATION_REPORT_SQL),
    "heavy_hitter_symbols": (raw.heavy_hitter_symbols_job, raw.HEAVY_HITTER_SYMBOLS_SQL),
    "raw_partitioned_export": (raw.raw_partitioned_export_job, raw.RAW_PARTITIONED_EXPORT_SQL),
    "daily_ohlcv": (bars.daily_ohlcv_job, bars.DAILY_OHLCV_SQL),
    "monthly_summary": (bars.monthly_summary_job, bars.MONTHLY_SUMMARY_SQL),
    "daily_vwap": (bars.daily_vwap_job, bars.DAILY_VWAP_SQL),
    "volume_profile_by_hour": (bars.volume_profile_by_hour_job, bars.VOLUME_PROFILE_BY_HOUR_SQL),
    "hourly_log_returns": (bars.hourly_log_returns_job, bars.HOURLY_LOG_RETURNS_SQL),
    "rolling_volatility_24h": (bars.rolling_volatility_24h_job, bars.ROLLING_VOLATILITY_24H_SQL),
    "moving_averages": (bars.moving_averages_job, bars.MOVING_AVERAGES_SQL),
    "latest_price": (bars.latest_price_job, bars.LATEST_PRICE_SQL),
    "cross_source_spread": (bars.cross_source_spread_job, bars.CROSS_SOURCE_SPREAD_SQL),
    "top_movers_daily": (bars.top_movers_daily_job, bars.TOP_MOVERS_DAILY_SQL),
    "max_drawdown": (bars.max_drawdown_job, bars.MAX_DRAWDOWN_SQL),
    "bollinger_bands": (bars.bollinger_bands_job, bars.BOLLINGER_BANDS_SQL),
    "hourly_gap_report": (bars.hourly_gap_report_job, bars.HOURLY_GAP_REPORT_SQL),
    "coverage_calendar": (bars.coverage_calendar_job, bars.COVERAGE_CALENDAR_SQL),
    "gap_filled_hourly_grid": (bars.gap_filled_hourly_grid_job, bars.GAP_FILLED_HOURLY_GRID_SQL),
    "price_outlier_flags": (bars.price_outlier_flags_job, bars.PRICE_OUTLIER_FLAGS_SQL),
    "bar_version_history": (history.bar_version_history_job, history.BAR_VERSION_HISTORY_SQL),
    "recover_missing_symbols": (history.recover_missing_symbols_job, history.RECOVER_MISSING_SYMBOLS_SQL),
    "point_in_time_features": (history.point_in_time_features_job, history.POINT_IN_TIME_FEATURES_SQL),
    "market_index": (history.market_index_job, history.MARKET_INDEX_SQL),
    "return_correlation": (bars.return_correlation_job, bars.RETURN_CORRELATION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, tables, name, scale):
    if scale not in tables:
        pytest.skip(f"no {scale} tables")
    job, sql = PAIRS[name]
    folder = tables[scale]
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())


@pytest.mark.parametrize("name", ["price_to_decimal", "curated_snapshot_diff"])
def test_decimal_jobs_match_on_absurd_prices(spark, tables, name):
    # The largest tables hold closes near 1e17, where doubles are integers.
    job, sql = PAIRS[name]
    folder = tables["sf0.1"]
    assert_same_rows(job(spark, folder).collect(), duck(folder).sql(sql).fetchall())
