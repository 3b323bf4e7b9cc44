"""Jobs joining samples or windows with the device registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adcwatch.operators import registry as reg
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, raw_table, signal_window_metrics
from adcwatch.sources.readers import read_devices, table_path


def devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_devices(spark, table_path(tables_dir, "adc_devices"))


def device_enriched_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship windows with model, site and firmware of the device's current registration."""
    return reg.enrich_with_registry(signal_window_metrics(spark, tables_dir), devices(spark, tables_dir))


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending samples without a registry entry."""
    return reg.unregistered_devices(raw_table(spark, tables_dir), devices(spark, tables_dir))


def registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices registered more than once, with their distinct acquisition settings."""
    return reg.registry_conflicts(devices(spark, tables_dir))


def settings_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose samples disagree with the current registration's converter settings."""
    return reg.settings_mismatch(raw_table(spark, tables_dir), devices(spark, tables_dir))


def site_quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window quality by site and model, with site subtotals and a grand total."""
    return reg.site_quality_rollup(signal_window_metrics(spark, tables_dir), devices(spark, tables_dir))


def stale_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered devices silent for over 24 hours before the newest sample, or never seen."""
    return reg.stale_devices(raw_table(spark, tables_dir), devices(spark, tables_dir))


def snr_percentiles_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of window SNR per hardware model."""
    return reg.snr_percentiles_by_model(signal_window_metrics(spark, tables_dir), devices(spark, tables_dir))


CURRENT_REGISTRATION_SQL = """
SELECT * FROM adc_devices WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY installed_at DESC) = 1"""

DEVICE_ENRICHED_METRICS_SQL = f"""
SELECT m.*, r.model, r.site, r.firmware, r.device_id IS NOT NULL AS registered
FROM ({SIGNAL_WINDOW_METRICS_SQL}) m LEFT JOIN ({CURRENT_REGISTRATION_SQL}) r USING (device_id)"""

UNREGISTERED_DEVICES_SQL = """
SELECT device_id, count(*) AS rows, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM adc_samples s WHERE device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM adc_devices d WHERE d.device_id = s.device_id)
GROUP BY device_id"""

REGISTRY_CONFLICTS_SQL = """
SELECT device_id, count(*) AS registrations,
       count(DISTINCT (adc_resolution, reference_voltage, sample_rate_hz, channel_count)) AS distinct_settings,
       min(installed_at) AS first_installed_at, max(installed_at) AS last_installed_at
FROM adc_devices GROUP BY device_id HAVING count(*) >= 2"""

SETTINGS_MISMATCH_SQL = f"""
SELECT s.device_id, count(*) AS rows,
       CAST(count_if(s.adc_resolution IS DISTINCT FROM r.adc_resolution
                     OR s.reference_voltage IS DISTINCT FROM r.reference_voltage) AS BIGINT) AS mismatched_rows,
       r.adc_resolution AS registered_resolution, r.reference_voltage AS registered_reference_voltage
FROM adc_samples s JOIN ({CURRENT_REGISTRATION_SQL}) r USING (device_id)
GROUP BY s.device_id, r.adc_resolution, r.reference_voltage
HAVING count_if(s.adc_resolution IS DISTINCT FROM r.adc_resolution
                OR s.reference_voltage IS DISTINCT FROM r.reference_voltage) > 0"""

SITE_QUALITY_ROLLUP_SQL = f"""
WITH e AS (SELECT m.quality_label, r.site, r.model
           FROM ({SIGNAL_WINDOW_METRICS_SQL}) m LEFT JOIN ({CURRENT_REGISTRATION_SQL}) r USING (device_id))
SELECT site, model, CAST(CASE grouping(site, model) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS windows, CAST(count_if(quality_label <> 'normal') AS BIGINT) AS anomaly_windows,
       count_if(quality_label <> 'normal') / count(*) AS anomaly_share
FROM e GROUP BY ROLLUP (site, model)"""

STALE_DEVICES_SQL = """
WITH d AS (SELECT DISTINCT device_id FROM adc_devices WHERE device_id IS NOT NULL),
l AS (SELECT device_id, max(event_time) AS last_event_time FROM adc_samples GROUP BY device_id),
ref AS (SELECT max(event_time) AS t FROM adc_samples)
SELECT d.device_id, l.last_event_time,
       (epoch_us(ref.t) - epoch_us(l.last_event_time)) / 3600e6 AS silent_hours
FROM d LEFT JOIN l USING (device_id), ref
WHERE l.last_event_time IS NULL OR (epoch_us(ref.t) - epoch_us(l.last_event_time)) / 3600e6 > 24"""


def sample_rate_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload batches whose measured sample rate is more than 5% off the registered rate."""
    from adcwatch.plans.raw import batch_sample_rate

    return reg.sample_rate_mismatch(batch_sample_rate(spark, tables_dir), devices(spark, tables_dir), 0.05)


def retired_device_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retired devices that still sent samples after their decommissioning time."""
    return reg.retired_device_activity(raw_table(spark, tables_dir), devices(spark, tables_dir))


def channel_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices reporting more channel ids than their registration declares."""
    return reg.channel_count_mismatch(raw_table(spark, tables_dir), devices(spark, tables_dir))


SAMPLE_RATE_MISMATCH_SQL = f"""
WITH v AS (SELECT * FROM adc_samples WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL
             AND adc_value IS NOT NULL AND voltage IS NOT NULL AND NOT isnan(voltage) AND batch_id IS NOT NULL),
b AS (SELECT batch_id, device_id, channel_id, count(*) AS samples, count(DISTINCT event_time) AS d,
             (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS span
      FROM v GROUP BY 1, 2, 3 HAVING count(DISTINCT event_time) >= 2),
r AS (SELECT b.batch_id, b.device_id, b.channel_id, b.samples, (b.d - 1) / b.span AS effective_rate_hz,
             g.sample_rate_hz AS registered_rate_hz
      FROM b JOIN ({CURRENT_REGISTRATION_SQL}) g USING (device_id) WHERE g.sample_rate_hz > 0)
SELECT *, (effective_rate_hz - registered_rate_hz) / registered_rate_hz AS relative_deviation FROM r
WHERE abs((effective_rate_hz - registered_rate_hz) / registered_rate_hz) > 0.05e0"""

RETIRED_DEVICE_ACTIVITY_SQL = f"""
SELECT s.device_id, g.retired_at, count(*) AS rows_after_retirement, min(s.event_time) AS first_event_after,
       max(s.event_time) AS last_event_after
FROM adc_samples s JOIN ({CURRENT_REGISTRATION_SQL}) g USING (device_id)
WHERE g.retired_at IS NOT NULL AND s.event_time > g.retired_at GROUP BY 1, 2"""

CHANNEL_COUNT_MISMATCH_SQL = f"""
WITH o AS (SELECT device_id, count(DISTINCT channel_id) AS observed_channels, list_sort(list(DISTINCT channel_id)) AS channel_ids
           FROM adc_samples WHERE device_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY device_id)
SELECT o.device_id, g.channel_count AS registered_channels, o.observed_channels, o.channel_ids
FROM o JOIN ({CURRENT_REGISTRATION_SQL}) g USING (device_id) WHERE o.observed_channels > g.channel_count"""
