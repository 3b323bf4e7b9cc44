"""Window-metrics jobs over the raw sample table: the flagship and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch.config import DEFAULT_DETECTED_AT, DEFAULT_THRESHOLDS
from adcwatch.functions.rules import clipping_flag
from adcwatch.operators.anomalies import anomaly_records
from adcwatch.operators.dedup import distinct_rows
from adcwatch.operators.metrics import valid_samples, window_metrics, window_start
from adcwatch.operators.selection import latest_samples
from adcwatch.sources.readers import read_raw_samples, table_path


def raw_table(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """The raw sample table ``<tables_dir>/adc_samples.parquet`` under its declared schema."""
    return read_raw_samples(spark, table_path(tables_dir, "adc_samples"), start, end)


def signal_window_metrics(spark: SparkSession, tables_dir: str, duration: str = "1 second") -> DataFrame:
    """Per 1-second window, device and channel: signal statistics, SNR, clipping and label."""
    return window_metrics(raw_table(spark, tables_dir), duration)


def window_metrics_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship metrics over 60-second windows, for long-range trend panels."""
    return window_metrics(raw_table(spark, tables_dir), "60 seconds")


def signal_window_metrics_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship metrics counting each distinct raw row once, so redelivered uploads do not
    inflate windows.

    Valid samples are placed once by (window, device, channel).  The window is a function of
    the event time, so deduplicating on all columns plus the window keeps the same rows, and
    that placement serves both the deduplication and the window aggregation: one exchange."""
    keyed = valid_samples(raw_table(spark, tables_dir)).withColumn("_w", window_start("event_time"))
    placed = keyed.repartition("_w", "device_id", "channel_id")
    return window_metrics(distinct_rows(placed), assume_valid=True, window_col="_w")


def latest_samples_metrics(spark: SparkSession, tables_dir: str, n: int = 6000) -> DataFrame:
    """Metrics over only the newest ``n`` valid samples across all series."""
    return window_metrics(latest_samples(valid_samples(raw_table(spark, tables_dir)), n), assume_valid=True)


def resolution_aware_clipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipping recounted against each sample's own top code (2^bits - 1, 4095 when the
    resolution is unknown), and the window relabelled."""
    top = F.coalesce(F.pow(F.lit(2.0), F.col("adc_resolution")) - 1.0, F.lit(float(DEFAULT_THRESHOLDS.max_code)))
    m = window_metrics(raw_table(spark, tables_dir), clipped=clipping_flag(max_code=top))
    return m.select("window_start", "device_id", "channel_id", "samples_count", "clipping_count", "snr_db", "peak_to_peak", "quality_label")


def signal_anomalies(spark: SparkSession, tables_dir: str, detected_at=DEFAULT_DETECTED_AT) -> DataFrame:
    """One anomaly record per non-normal flagship window."""
    return anomaly_records(signal_window_metrics(spark, tables_dir), detected_at)


VALID_SAMPLES_SQL = """
SELECT * FROM adc_samples
WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL
  AND adc_value IS NOT NULL AND voltage IS NOT NULL AND NOT isnan(voltage)
"""


def window_metrics_sql(bucket: str = "date_trunc('second', event_time)", source: str = f"({VALID_SAMPLES_SQL})",
                       clipped: str = "adc_value <= 0 OR adc_value >= 4095") -> str:
    """DuckDB statement of the window metrics over ``source`` (valid samples)."""
    return f"""
WITH a AS (
  SELECT {bucket} AS window_start, device_id, channel_id,
         count(*) AS samples_count, avg(voltage) AS mean_voltage, sqrt(avg(voltage * voltage)) AS rms_voltage,
         min(voltage) AS min_voltage, max(voltage) AS max_voltage, stddev_samp(voltage) AS sd,
         CAST(count_if({clipped}) AS BIGINT) AS clipping_count
  FROM {source} s GROUP BY 1, 2, 3),
b AS (SELECT *, max_voltage - min_voltage AS peak_to_peak,
             CASE WHEN max_voltage > min_voltage THEN coalesce(sd, 0e0) ELSE 0e0 END AS noise_level FROM a),
c AS (SELECT *, CASE WHEN noise_level > 0 THEN 20e0 * log10(rms_voltage / noise_level) ELSE 0e0 END AS snr_db FROM b)
SELECT window_start, device_id, channel_id, samples_count, mean_voltage, rms_voltage, min_voltage, max_voltage,
       peak_to_peak, noise_level, snr_db, clipping_count,
       CASE WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 15e0 THEN 'noisy'
            WHEN peak_to_peak < 0.1e0 THEN 'signal_loss' ELSE 'normal' END AS quality_label
FROM c"""


SIGNAL_WINDOW_METRICS_SQL = window_metrics_sql()

WINDOW_METRICS_MINUTE_SQL = window_metrics_sql(bucket="date_trunc('minute', event_time)")

SIGNAL_WINDOW_METRICS_DEDUP_SQL = window_metrics_sql(source=f"(SELECT DISTINCT * FROM ({VALID_SAMPLES_SQL}))")

RESOLUTION_AWARE_CLIPPING_SQL = f"""
SELECT window_start, device_id, channel_id, samples_count, clipping_count, snr_db, peak_to_peak, quality_label
FROM ({window_metrics_sql(clipped="adc_value <= 0 OR adc_value >= coalesce(CAST(pow(2, adc_resolution) AS INTEGER) - 1, 4095)")})"""

LATEST_SAMPLES_METRICS_SQL = window_metrics_sql(
    source=f"(SELECT * FROM ({VALID_SAMPLES_SQL}) ORDER BY event_time DESC, device_id, channel_id, sample_index, batch_id LIMIT 6000)"
)


def anomalies_sql(metrics_sql: str, detected_at: str = "2026-03-10 00:00:00") -> str:
    """DuckDB statement of the anomaly records over a metrics statement."""
    return f"""
SELECT TIMESTAMP '{detected_at}' AS detected_at, device_id, channel_id, quality_label AS anomaly_type,
       CASE quality_label WHEN 'clipping' THEN 'clipping_count' WHEN 'noisy' THEN 'snr_db' ELSE 'peak_to_peak' END AS metric_name,
       CASE quality_label WHEN 'clipping' THEN CAST(clipping_count AS DOUBLE) WHEN 'noisy' THEN snr_db ELSE peak_to_peak END AS metric_value,
       CASE quality_label WHEN 'clipping' THEN 'ADC clipping was detected in the signal window'
            WHEN 'noisy' THEN 'Signal-to-noise ratio is below the threshold'
            ELSE 'Signal amplitude is too low, possible signal loss' END AS description
FROM ({metrics_sql}) m WHERE quality_label IN ('clipping', 'noisy', 'signal_loss')"""


SIGNAL_ANOMALIES_SQL = anomalies_sql(SIGNAL_WINDOW_METRICS_SQL)
