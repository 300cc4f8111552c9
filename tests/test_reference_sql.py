"""Every job with reference SQL matches DuckDB running that SQL over the sf0.01 tables."""

import pytest
from oracle import compare

from macropanel import jobs
from macropanel.plans import analyses_sql as S
from macropanel.plans import comparison_sql as CS
from macropanel.plans import pipeline_sql as PLS
from macropanel.plans import star_sql as STS
from macropanel.sources import payloads_sql as PS
from macropanel.sources import readings_sql as RS
from macropanel.streaming import payloads as SP
from macropanel.streaming import readings as SR
from macropanel.streaming import silence as SI

CASES = [
    (SI.overdue_series_alerts_job, RS.OVERDUE_SERIES_SQL),
    (jobs.transform_panel, S.TRANSFORM_PANEL_SQL),
    (jobs.load_fact, S.TRANSFORM_PANEL_SQL),
    (jobs.macro_summary_report, S.MACRO_SUMMARY_REPORT_SQL),
    (jobs.decade_averages, S.DECADE_AVERAGES_SQL),
    (jobs.high_inflation, S.HIGH_INFLATION_SQL),
    (jobs.recent_changes, S.RECENT_CHANGES_SQL),
    (jobs.debt_breakdown, S.DEBT_BREAKDOWN_SQL),
    (jobs.fx_regime, S.FX_REGIME_SQL),
    (jobs.best_worst, S.BEST_WORST_SQL),
    (jobs.credit_depth, S.CREDIT_DEPTH_SQL),
    (jobs.pooled_best_worst, S.POOLED_BEST_WORST_SQL),
    (jobs.inflation_episodes, S.INFLATION_EPISODES_SQL),
    (jobs.yearly_inflation_ranking, S.YEARLY_INFLATION_RANKING_SQL),
    (jobs.growth_trend_slope, S.GROWTH_TREND_SLOPE_SQL),
    (jobs.debt_alert_tier, S.DEBT_ALERT_TIER_SQL),
    (jobs.band_transition_counts, S.BAND_TRANSITION_COUNTS_SQL),
    (jobs.pct_change, S.PCT_CHANGE_SQL),
    (jobs.real_gdp_proxy, S.REAL_GDP_PROXY_SQL),
    (jobs.macro_summary, S.MACRO_SUMMARY_SQL),
    (jobs.yearly_changes, S.YEARLY_CHANGES_SQL),
    (jobs.recent_changes_feed, S.RECENT_CHANGES_FEED_SQL),
    (jobs.economies_current, S.ECONOMIES_CURRENT_SQL),
    (jobs.entity_scorecard, S.ENTITY_SCORECARD_SQL),
    (jobs.regional_decade_averages, S.REGIONAL_DECADE_AVERAGES_SQL),
    (jobs.check_unique_key, S.CHECK_UNIQUE_KEY_SQL),
    (jobs.check_year_range, S.CHECK_YEAR_RANGE_SQL),
    (jobs.check_inflation_floor, S.CHECK_INFLATION_FLOOR_SQL),
    (jobs.check_growth_range, S.CHECK_GROWTH_RANGE_SQL),
    (jobs.check_fx_positive, S.CHECK_FX_POSITIVE_SQL),
    (jobs.check_not_all_null, S.CHECK_NOT_ALL_NULL_SQL),
    (jobs.quality_report, S.QUALITY_REPORT_SQL),
    (jobs.gated_load, S.GATED_LOAD_SQL),
    (jobs.warehouse_scan, S.WAREHOUSE_SCAN_SQL),
    (jobs.quarantine_load, S.QUARANTINE_LOAD_SQL),
    (jobs.gap_fill, S.GAP_FILL_SQL),
    (jobs.forward_fill, S.FORWARD_FILL_SQL),
    (jobs.round_measures, S.ROUND_MEASURES_SQL),
    (jobs.lineage_stamp, S.LINEAGE_STAMP_SQL),
    (jobs.missing_profile, S.MISSING_PROFILE_SQL),
    (jobs.lookup_fallback, S.LOOKUP_FALLBACK_SQL),
    (jobs.series_export, S.SERIES_EXPORT_SQL),
    (jobs.records_export, S.RECORDS_EXPORT_SQL),
    (jobs.readings_dedup, RS.READINGS_DEDUP_SQL),
    (jobs.readings_quarantine, RS.READINGS_QUARANTINE_SQL),
    (jobs.latest_readings, RS.LATEST_READINGS_SQL),
    (SR.readings_stream_latest_job, RS.LATEST_READINGS_SQL),
    (jobs.revision_summary, RS.REVISION_SUMMARY_SQL),
    (jobs.panel_as_of, RS.PANEL_AS_OF_SQL),
    (jobs.late_arrivals, RS.LATE_ARRIVALS_SQL),
    (jobs.source_reconciliation, RS.SOURCE_RECONCILIATION_SQL),
    (SR.arrival_daily_counts_job, RS.ARRIVAL_DAILY_COUNTS_SQL),
    (jobs.request_manifest, PS.REQUEST_MANIFEST_SQL),
    (jobs.source_status, PS.SOURCE_STATUS_SQL),
    (jobs.decode_payloads, PS.DECODE_PAYLOADS_SQL),
    (SP.payload_stream_ingest_job, PS.DECODE_PAYLOADS_SQL),
    (jobs.align_indicators, PS.ALIGN_INDICATORS_SQL),
    (jobs.seed_fallback, PS.SEED_FALLBACK_SQL),
    (jobs.indicator_coverage, PS.INDICATOR_COVERAGE_SQL),
    (jobs.value_history_load, RS.VALUE_HISTORY_SQL),
    (jobs.classification_revisions, RS.CLASSIFICATION_REVISIONS_SQL),
    (jobs.refetch_manifest, PS.REFETCH_MANIFEST_SQL),
    (jobs.fetch_failure_summary, PS.FETCH_FAILURE_SUMMARY_SQL),
    (jobs.readings_fact_refresh, PLS.READINGS_FACT_REFRESH_SQL),
    (jobs.full_refresh_run, PLS.FULL_REFRESH_RUN_SQL),
    (jobs.stage_counts, PLS.STAGE_COUNTS_SQL),
    (jobs.observation_upsert, PLS.OBSERVATION_UPSERT_SQL),
    (jobs.inflation_fx_correlation, S.INFLATION_FX_CORRELATION_SQL),
    (jobs.panel_vintage_diff, RS.PANEL_VINTAGE_DIFF_SQL),
    (jobs.regional_quality_report, S.REGIONAL_QUALITY_REPORT_SQL),
    (jobs.inflation_forecast, S.INFLATION_FORECAST_SQL),
    (jobs.debt_distress_outlook, S.DEBT_DISTRESS_OUTLOOK_SQL),
    (jobs.inflation_forecast_backtest, S.INFLATION_FORECAST_BACKTEST_SQL),
    (jobs.vulnerability_index, CS.VULNERABILITY_INDEX_SQL),
    (jobs.observation_star_load, STS.OBSERVATION_STAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    json_columns = (2,) if job is jobs.records_export else ()
    assert compare(job(spark, sf001), sf001, sql, json_columns=json_columns) == []


@pytest.mark.parametrize("job,sql", [
    (jobs.transform_panel, S.TRANSFORM_PANEL_SQL),
    (jobs.quality_report, S.QUALITY_REPORT_SQL),
    (jobs.source_status, PS.SOURCE_STATUS_SQL),
    (jobs.latest_readings, RS.LATEST_READINGS_SQL),
    (jobs.align_indicators, PS.ALIGN_INDICATORS_SQL),
], ids=["transform", "quality", "status", "latest", "align"])
def test_job_matches_reference_sql_on_dirty_copy(spark, data_root, job, sql):
    folder = data_root.rstrip("/") + "/odd"
    assert compare(job(spark, folder), folder, sql) == []
