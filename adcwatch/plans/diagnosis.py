"""Jobs that look for the causes and the beginnings of poor signal quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch.operators import fleet, levels, waveform
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, VALID_SAMPLES_SQL, raw_table, signal_window_metrics
from adcwatch.plans.registry import CURRENT_REGISTRATION_SQL
from adcwatch.plans.windows import window_modes
from adcwatch.sources.readers import read_anomalies, read_devices, table_path


def sine_fit_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True noise per window: what remains after fitting the 50 Hz signal."""
    return waveform.sine_fit(raw_table(spark, tables_dir))


def frequency_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose signal has left the nominal 50 Hz, which no label shows."""
    return waveform.frequency_changes(raw_table(spark, tables_dir))


def snr_level_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moment at which each series' SNR level changed most: when a channel went bad or recovered."""
    return levels.level_shift(signal_window_metrics(spark, tables_dir))


def label_threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of fault detection for 310 pairs of SNR and amplitude thresholds."""
    return levels.tune_thresholds(window_modes(spark, tables_dir).where(F.col("signal_mode").isNotNull()))


def reregistration_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal quality before and after each device was registered anew, to catch bad firmware or modules."""
    return levels.registration_impact(raw_table(spark, tables_dir), read_devices(spark, table_path(tables_dir, "adc_devices")))


def fault_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models, sites, firmware releases and settings whose devices are faulty more often than the rest."""
    return fleet.fault_concentration(signal_window_metrics(spark, tables_dir), read_devices(spark, table_path(tables_dir, "adc_devices")))


def converter_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gain and offset error of each channel's converter, to tell which ones need calibration."""
    return fleet.converter_calibration(raw_table(spark, tables_dir))


def device_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintenance report for the whole fleet."""
    devices, anomalies = read_devices(spark, table_path(tables_dir, "adc_devices")), read_anomalies(spark, table_path(tables_dir, "anomaly_events"))
    return fleet.device_report(raw_table(spark, tables_dir), devices, anomalies)


SNR_LEVEL_SHIFT_SQL = f"""
WITH w AS (SELECT device_id, channel_id, window_start, snr_db FROM ({SIGNAL_WINDOW_METRICS_SQL})),
pairs AS (
  SELECT s.device_id, s.channel_id, s.window_start AS shifted_at, count_if(w.window_start < s.window_start) AS k, count(*) AS n,
         avg(w.snr_db) FILTER (w.window_start < s.window_start) AS m1, avg(w.snr_db) FILTER (w.window_start >= s.window_start) AS m2,
         coalesce(var_pop(w.snr_db) FILTER (w.window_start < s.window_start), 0) AS v1, var_pop(w.snr_db) FILTER (w.window_start >= s.window_start) AS v2,
         var_pop(w.snr_db) AS v, max(w.snr_db) - min(w.snr_db) AS spread
  FROM w s JOIN w USING (device_id, channel_id) GROUP BY 1, 2, 3),
splits AS (SELECT *, 1 - (v1 * k + v2 * (n - k)) / (v * n) AS explained FROM pairs WHERE k > 0 AND spread > 1e-6)
SELECT device_id, channel_id, shifted_at, CAST(k AS BIGINT) AS windows_before, CAST(n - k AS BIGINT) AS windows_after,
       m1 AS mean_snr_before, m2 AS mean_snr_after, explained
FROM splits s WHERE explained >= (SELECT max(explained) FROM splits t WHERE t.device_id = s.device_id AND t.channel_id = s.channel_id) - 1e-6
QUALIFY row_number() OVER (PARTITION BY device_id, channel_id ORDER BY shifted_at) = 1"""

LABEL_THRESHOLD_TUNING_SQL = f"""
WITH modes AS (
  SELECT date_trunc('second', event_time) AS window_start, device_id, channel_id, min(signal_mode) AS mode
  FROM ({VALID_SAMPLES_SQL}) GROUP BY 1, 2, 3
  HAVING count_if(signal_mode IS NULL) = 0 AND min(signal_mode) = max(signal_mode)),
w AS (SELECT m.*, mode <> 'normal' AS faulty FROM ({SIGNAL_WINDOW_METRICS_SQL}) m JOIN modes USING (window_start, device_id, channel_id)),
grid AS (SELECT CAST(s AS INTEGER) AS min_snr_db, CAST(p * 50 AS INTEGER) AS min_peak_to_peak_mv FROM range(31) a(s), range(1, 11) b(p)),
judged AS (
  SELECT min_snr_db, min_peak_to_peak_mv, faulty, clipping_count > 0 OR snr_db < min_snr_db OR peak_to_peak < CAST(min_peak_to_peak_mv AS DOUBLE) / 1000 AS alarmed
  FROM grid LEFT JOIN w ON true),
counted AS (
  SELECT min_snr_db, min_peak_to_peak_mv, CAST(count_if(faulty AND alarmed) AS BIGINT) AS true_alarms,
         CAST(count_if(NOT faulty AND alarmed) AS BIGINT) AS false_alarms, CAST(count_if(faulty AND NOT alarmed) AS BIGINT) AS missed
  FROM judged GROUP BY 1, 2)
SELECT *, true_alarms / nullif(true_alarms + false_alarms, 0) AS precision, true_alarms / nullif(true_alarms + missed, 0) AS recall FROM counted"""

REREGISTRATION_IMPACT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER o AS number, lag(firmware) OVER o AS old_firmware, lag(adc_resolution) OVER o AS old_resolution,
         lag(installed_at) OVER o AS since, lead(installed_at) OVER o AS until
  FROM (SELECT DISTINCT device_id, installed_at, firmware, adc_resolution FROM adc_devices) WINDOW o AS (PARTITION BY device_id ORDER BY installed_at)),
w AS (SELECT * FROM ({SIGNAL_WINDOW_METRICS_SQL}))
SELECT r.device_id, r.installed_at, old_firmware, r.firmware AS new_firmware, old_resolution, r.adc_resolution AS new_resolution,
       CAST(count_if(w.window_start < r.installed_at) AS BIGINT) AS windows_before, CAST(count_if(w.window_start >= r.installed_at) AS BIGINT) AS windows_after,
       avg(CAST(quality_label <> 'normal' AS INTEGER)) FILTER (w.window_start < r.installed_at) AS anomaly_share_before,
       avg(CAST(quality_label <> 'normal' AS INTEGER)) FILTER (w.window_start >= r.installed_at) AS anomaly_share_after,
       avg(snr_db) FILTER (w.window_start < r.installed_at) AS mean_snr_before, avg(snr_db) FILTER (w.window_start >= r.installed_at) AS mean_snr_after
FROM r LEFT JOIN w ON w.device_id = r.device_id AND w.window_start >= r.since AND (w.window_start < r.until OR r.until IS NULL)
WHERE number > 1 GROUP BY ALL"""

CONVERTER_CALIBRATION_SQL = f"""
WITH p AS (SELECT device_id, channel_id, voltage AS x, adc_value * reference_voltage / (2 ** adc_resolution - 1) AS y FROM ({VALID_SAMPLES_SQL})
           WHERE reference_voltage > 0 AND adc_value > 0 AND adc_value < 2 ** adc_resolution - 1),
f AS (SELECT device_id, channel_id, count(*) AS samples, CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS gain,
             CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS offset_voltage FROM p GROUP BY 1, 2),
r AS (SELECT device_id, channel_id, sqrt(avg((y - offset_voltage - gain * x) ** 2)) AS r FROM p JOIN f USING (device_id, channel_id) GROUP BY 1, 2)
SELECT device_id, channel_id, samples, gain, offset_voltage, CASE WHEN r < 1e-5 THEN 0 ELSE r END AS residual_rms FROM f JOIN r USING (device_id, channel_id)"""

FAULT_CONCENTRATION_SQL = f"""
WITH s AS (SELECT device_id, count_if(quality_label <> 'normal') / count(*) AS share FROM ({SIGNAL_WINDOW_METRICS_SQL}) GROUP BY 1),
d AS (SELECT s.*, r.model, r.site, r.firmware, r.adc_resolution, r.sample_rate_hz FROM s JOIN ({CURRENT_REGISTRATION_SQL}) r USING (device_id)),
a AS (SELECT device_id, share, 1 AS i, 'model' AS name, model AS value FROM d UNION ALL SELECT device_id, share, 2, 'site', site FROM d
      UNION ALL SELECT device_id, share, 3, 'firmware', firmware FROM d UNION ALL SELECT device_id, share, 4, 'adc_resolution', adc_resolution::VARCHAR FROM d
      UNION ALL SELECT device_id, share, 5, 'sample_rate_hz', sample_rate_hz::VARCHAR FROM d),
g AS (SELECT device_id, share, name AS attribute_1, value AS value_1, NULL AS attribute_2, NULL AS value_2 FROM a
      UNION ALL SELECT x.device_id, x.share, x.name, x.value, y.name, y.value FROM a x JOIN a y ON x.device_id = y.device_id AND x.i < y.i),
t AS (SELECT count(*) AS n, sum(share) AS total, CASE WHEN max(share) > min(share) THEN stddev_samp(share) END AS s FROM d),
c AS (SELECT attribute_1, value_1, attribute_2, value_2, count(*) AS devices, avg(share) AS mean_share, sum(share) AS own FROM g GROUP BY ALL)
SELECT attribute_1, value_1, attribute_2, value_2, devices, mean_share, CASE WHEN n > devices THEN (total - own) / (n - devices) END AS rest_share,
       CASE WHEN n > devices THEN (mean_share - (total - own) / (n - devices)) / (s * sqrt(1 / devices + 1 / (n - devices))) END AS strength
FROM c, t"""

DEVICE_REPORT_SQL = f"""
WITH ids AS (SELECT device_id FROM adc_samples UNION SELECT device_id FROM adc_devices UNION SELECT device_id FROM anomaly_events),
s AS (SELECT device_id, count(*) AS samples, max(event_time) AS last_event_time FROM adc_samples GROUP BY 1),
v AS (SELECT device_id, count(*) AS valid FROM ({VALID_SAMPLES_SQL}) GROUP BY 1),
c AS (SELECT device_id, channel_id, count(*) AS w, count_if(quality_label <> 'normal') AS a FROM ({SIGNAL_WINDOW_METRICS_SQL}) GROUP BY 1, 2),
m AS (SELECT device_id, CAST(sum(w) AS BIGINT) AS windows, CAST(sum(a) AS BIGINT) AS anomaly_windows, first(channel_id ORDER BY a / w DESC, w DESC, channel_id) AS worst FROM c GROUP BY 1),
e AS (SELECT device_id, count(*) AS logged FROM anomaly_events GROUP BY 1)
SELECT device_id, r.installed_at IS NOT NULL AS registered, r.model, r.site, r.retired_at, coalesce(samples, 0) AS samples,
       coalesce(samples, 0) - coalesce(valid, 0) AS invalid_samples, last_event_time, coalesce(windows, 0) AS windows, coalesce(anomaly_windows, 0) AS anomaly_windows,
       CASE WHEN anomaly_windows > 0 THEN worst END AS worst_channel, coalesce(logged, 0) AS logged_anomalies
FROM ids LEFT JOIN s USING (device_id) LEFT JOIN v USING (device_id) LEFT JOIN m USING (device_id) LEFT JOIN e USING (device_id)
LEFT JOIN ({CURRENT_REGISTRATION_SQL}) r USING (device_id) WHERE device_id IS NOT NULL"""
