"""Jobs over the stored result tables: dashboard panels, the alert, validations, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcwatch.config import DEFAULT_DETECTED_AT, DEFAULT_THRESHOLDS
from adcwatch.operators import checks, monitoring
from adcwatch.operators.anomalies import anomaly_records
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, anomalies_sql, signal_window_metrics
from adcwatch.sources.readers import read_anomalies, read_window_metrics, table_path


def stored_metrics(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return read_window_metrics(spark, table_path(tables_dir, "window_metrics"), start, end)


def stored_anomalies(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return read_anomalies(spark, table_path(tables_dir, "anomaly_events"), start, end)


def snr_series(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Panel: SNR over time per device and channel."""
    return monitoring.metric_series(stored_metrics(spark, tables_dir, start, end), "snr_db")


def rms_by_channel(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Panel: RMS voltage over time per device and channel."""
    return monitoring.metric_series(stored_metrics(spark, tables_dir, start, end), "rms_voltage")


def noise_by_channel(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Panel: noise level over time per device and channel."""
    return monitoring.metric_series(stored_metrics(spark, tables_dir, start, end), "noise_level")


def anomaly_feed(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Panel: anomaly records, newest first."""
    return monitoring.anomaly_feed(stored_anomalies(spark, tables_dir, start, end))


def low_snr_alert(spark: SparkSession, tables_dir: str, min_snr_db: float = DEFAULT_THRESHOLDS.min_snr_db, start=None, end=None) -> DataFrame:
    """Alert rule: stored windows with SNR below the threshold, whatever their label."""
    return monitoring.low_snr_alert(stored_metrics(spark, tables_dir, start, end), min_snr_db)


def anomaly_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored anomaly records per day and type, with distinct series."""
    return monitoring.anomaly_daily_counts(stored_anomalies(spark, tables_dir))


def stored_metrics_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored metric rows that break the metric rules."""
    return checks.stored_metrics_problems(stored_metrics(spark, tables_dir))


def anomaly_log_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored anomaly records that contradict their type."""
    return checks.anomaly_log_problems(stored_anomalies(spark, tables_dir))


def anomalies_from_stored_metrics(spark: SparkSession, tables_dir: str, detected_at=DEFAULT_DETECTED_AT) -> DataFrame:
    """Anomaly records rebuilt from the stored metrics table."""
    return anomaly_records(stored_metrics(spark, tables_dir), detected_at)


def metrics_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window key of the stored and recomputed metrics, classified."""
    return checks.metrics_reconcile(signal_window_metrics(spark, tables_dir), stored_metrics(spark, tables_dir))


SNR_SERIES_SQL = "SELECT window_start, device_id, channel_id, snr_db FROM window_metrics"
RMS_BY_CHANNEL_SQL = "SELECT window_start, device_id, channel_id, rms_voltage FROM window_metrics"
NOISE_BY_CHANNEL_SQL = "SELECT window_start, device_id, channel_id, noise_level FROM window_metrics"
ANOMALY_FEED_SQL = "SELECT * FROM anomaly_events"
LOW_SNR_ALERT_SQL = "SELECT window_start, device_id, channel_id, snr_db, quality_label FROM window_metrics WHERE snr_db < 15 AND NOT isnan(snr_db)"

ANOMALY_DAILY_COUNTS_SQL = """
SELECT CAST(detected_at AS DATE) AS day, anomaly_type, count(*) AS records,
       count(DISTINCT CASE WHEN device_id IS NOT NULL AND channel_id IS NOT NULL THEN (device_id, channel_id) END) AS distinct_series
FROM anomaly_events GROUP BY 1, 2"""

STORED_METRICS_VALIDATION_SQL = """
SELECT window_start, device_id, channel_id, quality_label, problem FROM (
  SELECT *, CASE
    WHEN window_start IS NULL OR device_id IS NULL OR channel_id IS NULL OR samples_count IS NULL OR mean_voltage IS NULL
      OR rms_voltage IS NULL OR min_voltage IS NULL OR max_voltage IS NULL OR peak_to_peak IS NULL OR noise_level IS NULL
      OR snr_db IS NULL OR clipping_count IS NULL OR quality_label IS NULL THEN 'null_value'
    WHEN samples_count < 1 OR clipping_count < 0 OR clipping_count > samples_count THEN 'bad_count'
    WHEN min_voltage > max_voltage OR abs(peak_to_peak - (max_voltage - min_voltage)) > 1e-9 * greatest(1e0, abs(peak_to_peak)) THEN 'bad_range'
    WHEN quality_label <> CASE WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 15e0 THEN 'noisy'
                               WHEN peak_to_peak < 0.1e0 THEN 'signal_loss' ELSE 'normal' END THEN 'wrong_label'
  END AS problem FROM window_metrics)
WHERE problem IS NOT NULL"""

ANOMALY_LOG_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN detected_at IS NULL OR device_id IS NULL OR channel_id IS NULL OR anomaly_type IS NULL OR metric_name IS NULL
      OR metric_value IS NULL OR description IS NULL THEN 'null_value'
    WHEN anomaly_type NOT IN ('clipping', 'noisy', 'signal_loss') THEN 'unknown_type'
    WHEN metric_name <> CASE anomaly_type WHEN 'clipping' THEN 'clipping_count' WHEN 'noisy' THEN 'snr_db' ELSE 'peak_to_peak' END THEN 'wrong_metric'
    WHEN description <> CASE anomaly_type WHEN 'clipping' THEN 'ADC clipping was detected in the signal window'
                                          WHEN 'noisy' THEN 'Signal-to-noise ratio is below the threshold'
                                          ELSE 'Signal amplitude is too low, possible signal loss' END THEN 'wrong_description'
    WHEN (anomaly_type = 'clipping' AND metric_value < 1) OR (anomaly_type = 'noisy' AND metric_value >= 15)
      OR (anomaly_type = 'signal_loss' AND metric_value >= 0.1e0) THEN 'value_out_of_rule'
  END AS problem FROM anomaly_events)
WHERE problem IS NOT NULL"""

ANOMALIES_FROM_STORED_METRICS_SQL = anomalies_sql("SELECT * FROM window_metrics")

METRICS_RECONCILE_SQL = f"""
WITH c AS ({SIGNAL_WINDOW_METRICS_SQL}),
j AS (SELECT coalesce(s.window_start, c.window_start) AS window_start, coalesce(s.device_id, c.device_id) AS device_id,
             coalesce(s.channel_id, c.channel_id) AS channel_id, s.window_start IS NOT NULL AS has_s, c.window_start IS NOT NULL AS has_c,
             coalesce(s.samples_count = c.samples_count AND s.clipping_count = c.clipping_count AND s.quality_label = c.quality_label
               AND abs(s.mean_voltage - c.mean_voltage) <= 1e-9 * greatest(abs(s.mean_voltage), abs(c.mean_voltage))
               AND abs(s.rms_voltage - c.rms_voltage) <= 1e-9 * greatest(abs(s.rms_voltage), abs(c.rms_voltage))
               AND abs(s.min_voltage - c.min_voltage) <= 1e-9 * greatest(abs(s.min_voltage), abs(c.min_voltage))
               AND abs(s.max_voltage - c.max_voltage) <= 1e-9 * greatest(abs(s.max_voltage), abs(c.max_voltage))
               AND abs(s.peak_to_peak - c.peak_to_peak) <= 1e-9 * greatest(abs(s.peak_to_peak), abs(c.peak_to_peak))
               AND abs(s.noise_level - c.noise_level) <= 1e-9 * greatest(abs(s.noise_level), abs(c.noise_level))
               AND abs(s.snr_db - c.snr_db) <= 1e-9 * greatest(abs(s.snr_db), abs(c.snr_db)), false) AS eq
      FROM window_metrics s FULL OUTER JOIN c ON s.window_start = c.window_start AND s.device_id = c.device_id AND s.channel_id = c.channel_id)
SELECT window_start, device_id, channel_id, CAST(count_if(has_s) AS BIGINT) AS stored_rows,
       CASE WHEN count_if(has_s) = 0 THEN 'missing_in_store' WHEN NOT bool_or(has_c) THEN 'not_recomputed'
            WHEN bool_and(eq) THEN 'same' ELSE 'changed' END AS status
FROM j GROUP BY 1, 2, 3"""
