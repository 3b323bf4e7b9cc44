"""Each read-only job against its DuckDB statement, on the regular and the dirty tables."""

from __future__ import annotations

import pytest

from adcwatch.plans import diagnosis, raw, registry, retention, stored, tables, upkeep, windows
from tests.conftest import assert_matches_sql

CASES = [
    (registry.device_enriched_metrics, registry.DEVICE_ENRICHED_METRICS_SQL),
    (registry.unregistered_devices, registry.UNREGISTERED_DEVICES_SQL),
    (registry.registry_conflicts, registry.REGISTRY_CONFLICTS_SQL),
    (registry.settings_mismatch, registry.SETTINGS_MISMATCH_SQL),
    (registry.site_quality_rollup, registry.SITE_QUALITY_ROLLUP_SQL),
    (registry.stale_devices, registry.STALE_DEVICES_SQL),
    (registry.sample_rate_mismatch, registry.SAMPLE_RATE_MISMATCH_SQL),
    (registry.retired_device_activity, registry.RETIRED_DEVICE_ACTIVITY_SQL),
    (registry.channel_count_mismatch, registry.CHANNEL_COUNT_MISMATCH_SQL),
    (windows.device_health_ranking, windows.DEVICE_HEALTH_RANKING_SQL),
    (windows.label_transitions, windows.LABEL_TRANSITIONS_SQL),
    (windows.alert_state_changes, windows.ALERT_STATE_CHANGES_SQL),
    (windows.anomaly_episodes, windows.ANOMALY_EPISODES_SQL),
    (windows.daily_quality_summary, windows.DAILY_QUALITY_SUMMARY_SQL),
    (windows.snr_histogram, windows.SNR_HISTOGRAM_SQL),
    (windows.top_noisy_windows, windows.TOP_NOISY_WINDOWS_SQL),
    (windows.rolling_snr_baseline, windows.ROLLING_SNR_BASELINE_SQL),
    (windows.mode_label_agreement, windows.MODE_LABEL_AGREEMENT_SQL),
    (raw.raw_samples_scan, raw.RAW_SAMPLES_SCAN_SQL),
    (raw.raw_sample_dedup, raw.RAW_SAMPLE_DEDUP_SQL),
    (raw.invalid_sample_quarantine, raw.INVALID_SAMPLE_QUARANTINE_SQL),
    (raw.adc_quantize, raw.ADC_QUANTIZE_SQL),
    (raw.adc_code_audit, raw.ADC_CODE_AUDIT_SQL),
    (raw.series_inventory, raw.SERIES_INVENTORY_SQL),
    (raw.batch_sample_rate, raw.BATCH_SAMPLE_RATE_SQL),
    (raw.duplicate_sample_report, raw.DUPLICATE_SAMPLE_REPORT_SQL),
    (raw.late_arrival_report, raw.LATE_ARRIVAL_REPORT_SQL),
    (raw.heavy_hitter_series, raw.HEAVY_HITTER_SERIES_SQL),
    (raw.dc_offset_drift, raw.DC_OFFSET_DRIFT_SQL),
    (raw.channel_correlation, raw.CHANNEL_CORRELATION_SQL),
    (raw.sliding_rms_10s, raw.SLIDING_RMS_10S_SQL),
    (raw.capture_gaps, raw.CAPTURE_GAPS_SQL),
    (raw.capture_session_metrics, raw.CAPTURE_SESSION_METRICS_SQL),
    (raw.clipping_episodes, raw.CLIPPING_EPISODES_SQL),
    (stored.snr_series, stored.SNR_SERIES_SQL),
    (stored.rms_by_channel, stored.RMS_BY_CHANNEL_SQL),
    (stored.noise_by_channel, stored.NOISE_BY_CHANNEL_SQL),
    (stored.anomaly_feed, stored.ANOMALY_FEED_SQL),
    (stored.low_snr_alert, stored.LOW_SNR_ALERT_SQL),
    (stored.anomaly_daily_counts, stored.ANOMALY_DAILY_COUNTS_SQL),
    (stored.stored_metrics_validation, stored.STORED_METRICS_VALIDATION_SQL),
    (stored.anomaly_log_validation, stored.ANOMALY_LOG_VALIDATION_SQL),
    (stored.anomalies_from_stored_metrics, stored.ANOMALIES_FROM_STORED_METRICS_SQL),
    (stored.metrics_reconcile, stored.METRICS_RECONCILE_SQL),
    (tables.raw_samples_append, tables.RAW_SAMPLES_APPEND_SQL),
    (tables.metrics_ordered, tables.METRICS_ORDERED_SQL),
    (tables.sorted_table_write, tables.SORTED_TABLE_WRITE_SQL),
    (tables.run_summary, tables.RUN_SUMMARY_SQL),
    (tables.table_row_count, tables.TABLE_ROW_COUNT_SQL),
    (tables.non_empty_guard, tables.NON_EMPTY_GUARD_SQL),
    (tables.anomaly_windows, tables.ANOMALY_WINDOWS_SQL),
    (diagnosis.snr_level_shift, diagnosis.SNR_LEVEL_SHIFT_SQL),
    (diagnosis.label_threshold_tuning, diagnosis.LABEL_THRESHOLD_TUNING_SQL),
    (diagnosis.reregistration_impact, diagnosis.REREGISTRATION_IMPACT_SQL),
    (diagnosis.converter_calibration, diagnosis.CONVERTER_CALIBRATION_SQL),
    (diagnosis.fault_concentration, diagnosis.FAULT_CONCENTRATION_SQL),
    (diagnosis.device_report, diagnosis.DEVICE_REPORT_SQL),
    (retention.raw_retention, retention.RAW_RETENTION_SQL),
    (upkeep.stored_metrics_repair, upkeep.STORED_METRICS_REPAIR_SQL),
    (upkeep.metrics_rollups, upkeep.METRICS_ROLLUPS_SQL),
    (upkeep.metrics_versions, upkeep.METRICS_VERSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder, request):
    d = request.getfixturevalue(folder)
    # Session-level quantities (doubles summed in another order) agree to far better than 1e-7.
    assert_matches_sql(job(spark, d), d, sql, rel=1e-7)
