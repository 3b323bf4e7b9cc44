"""Jobs over the raw sample table: scans, audits, sketches, sequences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adcwatch.operators import inventory, signals, sketches
from adcwatch.operators.dedup import distinct_rows
from adcwatch.operators.metrics import valid_samples
from adcwatch.plans.metrics import VALID_SAMPLES_SQL, raw_table

SCAN_START = dt.datetime(2026, 3, 3)
SCAN_END = dt.datetime(2026, 3, 4)


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_samples(raw_table(spark, tables_dir))


def raw_samples_scan(spark: SparkSession, tables_dir: str, start=SCAN_START, end=SCAN_END) -> DataFrame:
    """Raw samples with ``start <= event_time < end``, read under the declared schema."""
    return raw_table(spark, tables_dir, start, end)


def raw_sample_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw row (redelivered uploads collapsed)."""
    return distinct_rows(raw_table(spark, tables_dir))


def invalid_sample_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cannot enter the metrics, each with the first failed rule."""
    return inventory.quarantine(raw_table(spark, tables_dir))


def adc_quantize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sample's code recomputed from its voltage with its own converter settings."""
    return inventory.with_expected_code(raw_table(spark, tables_dir)).select(
        "event_time", "device_id", "channel_id", "sample_index", "batch_id", "voltage", "adc_value", "expected_code"
    )


def adc_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: stored codes that disagree with the recomputed code."""
    return inventory.adc_code_audit(raw_table(spark, tables_dir))


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of every series: volume, validity, batches, time range and active windows."""
    return inventory.series_inventory(raw_table(spark, tables_dir))


def batch_sample_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective sample rate per upload batch and channel."""
    return inventory.batch_sample_rate(valid(spark, tables_dir))


def duplicate_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload batches that contain repeated rows."""
    return inventory.duplicate_sample_report(raw_table(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: samples ingested over an hour after capture, and the worst delay."""
    return inventory.late_arrival_report(raw_table(spark, tables_dir))


def voltage_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th voltage percentiles per series and hour."""
    return sketches.voltage_quantiles(valid(spark, tables_dir))


def distinct_series_per_hour_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of active series per hour."""
    return sketches.distinct_series_per_hour(valid(spark, tables_dir))


def heavy_hitter_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series carrying at least 1% of all valid samples."""
    return sketches.heavy_hitter_series(valid(spark, tables_dir), 0.01)


def dc_offset_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares drift of each series' hourly mean voltage."""
    return signals.dc_offset_drift(valid(spark, tables_dir))


def channel_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation between each pair of a device's channels over shared instants."""
    return signals.channel_correlation(valid(spark, tables_dir))


def sliding_rms_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and RMS voltage over 10-second windows sliding every second."""
    return signals.sliding_level(valid(spark, tables_dir), 10, 1)


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps over one second between consecutive sample instants of a series."""
    return signals.capture_gaps(valid(spark, tables_dir), 1.0)


def capture_session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal metrics and label per capture session (no gap over one second)."""
    return signals.capture_sessions(valid(spark, tables_dir), 1.0)


def clipping_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipping episodes (runs of consecutive clipped samples) starting in each window."""
    return signals.clipping_episodes(valid(spark, tables_dir))


V = f"({VALID_SAMPLES_SQL})"

RAW_SAMPLES_SCAN_SQL = """
SELECT * FROM adc_samples WHERE event_time >= TIMESTAMP '2026-03-03 00:00:00' AND event_time < TIMESTAMP '2026-03-04 00:00:00'"""

RAW_SAMPLE_DEDUP_SQL = "SELECT DISTINCT * FROM adc_samples"

INVALID_SAMPLE_QUARANTINE_SQL = """
SELECT *, CASE WHEN event_time IS NULL THEN 'missing_event_time' WHEN device_id IS NULL THEN 'missing_device_id'
               WHEN channel_id IS NULL THEN 'missing_channel_id' WHEN adc_value IS NULL THEN 'missing_adc_value'
               WHEN voltage IS NULL THEN 'missing_voltage' ELSE 'nan_voltage' END AS reason
FROM adc_samples
WHERE event_time IS NULL OR device_id IS NULL OR channel_id IS NULL OR adc_value IS NULL OR voltage IS NULL OR isnan(voltage)"""

EXPECTED_CODE_SQL = """
CASE WHEN voltage IS NULL OR reference_voltage IS NULL OR adc_resolution IS NULL OR reference_voltage <= 0 THEN NULL
     WHEN isnan(voltage) THEN CAST(pow(2, adc_resolution) - 1 AS INTEGER)
     ELSE CAST(round_even(greatest(0e0, least(reference_voltage, voltage)) / reference_voltage * (pow(2, adc_resolution) - 1), 0) AS INTEGER)
END"""

ADC_QUANTIZE_SQL = f"""
SELECT event_time, device_id, channel_id, sample_index, batch_id, voltage, adc_value, {EXPECTED_CODE_SQL} AS expected_code
FROM adc_samples"""

ADC_CODE_AUDIT_SQL = f"""
WITH q AS (SELECT device_id, channel_id, adc_value, {EXPECTED_CODE_SQL} AS e FROM adc_samples)
SELECT device_id, channel_id, count(*) AS rows,
       CAST(count_if(adc_value IS NOT NULL AND e IS NOT NULL) AS BIGINT) AS checked_rows,
       CAST(count_if(adc_value IS NOT NULL AND e IS NOT NULL AND adc_value <> e) AS BIGINT) AS mismatched_rows,
       CAST(coalesce(max(CASE WHEN adc_value IS NOT NULL AND e IS NOT NULL THEN abs(CAST(adc_value AS BIGINT) - e) END), 0) AS BIGINT) AS max_abs_error
FROM q GROUP BY device_id, channel_id"""

VALID_PREDICATE_SQL = ("event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL AND adc_value IS NOT NULL "
                       "AND voltage IS NOT NULL AND NOT isnan(voltage)")

SERIES_INVENTORY_SQL = f"""
SELECT device_id, channel_id, count(*) AS rows,
       CAST(count_if({VALID_PREDICATE_SQL}) AS BIGINT) AS valid_rows,
       count(DISTINCT batch_id) AS batches, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT CASE WHEN {VALID_PREDICATE_SQL} THEN date_trunc('second', event_time) END) AS windows
FROM adc_samples WHERE device_id IS NOT NULL AND channel_id IS NOT NULL GROUP BY device_id, channel_id"""

BATCH_SAMPLE_RATE_SQL = f"""
SELECT batch_id, device_id, channel_id, count(*) AS samples, count(DISTINCT event_time) AS distinct_times,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       CASE WHEN count(DISTINCT event_time) >= 2
            THEN (count(DISTINCT event_time) - 1) / ((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6) END AS effective_rate_hz
FROM {V} v WHERE batch_id IS NOT NULL GROUP BY batch_id, device_id, channel_id"""

DUPLICATE_SAMPLE_REPORT_SQL = """
WITH c AS (SELECT batch_id, count(*) AS copies FROM adc_samples GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM c GROUP BY batch_id HAVING sum(copies) > count(*)""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "event_time, device_id, channel_id, sample_index, adc_resolution, reference_voltage, adc_value, voltage, signal_mode, batch_id, ingested_at",
)

LATE_ARRIVAL_REPORT_SQL = """
SELECT device_id, CAST(event_time AS DATE) AS day, count(*) AS rows,
       CAST(count_if((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 > 3600) AS BIGINT) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6) AS max_lateness_seconds
FROM adc_samples WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1, 2"""

HEAVY_HITTER_SERIES_SQL = f"""
WITH c AS (SELECT device_id, channel_id, count(*) AS estimated_rows FROM {V} v GROUP BY 1, 2)
SELECT * FROM c WHERE estimated_rows >= 0.01e0 * (SELECT sum(estimated_rows) FROM c)"""

DC_OFFSET_DRIFT_SQL = f"""
WITH h AS (SELECT device_id, channel_id, epoch_us(date_trunc('hour', event_time)) / 3600e6 AS x, avg(voltage) AS y
           FROM {V} v GROUP BY 1, 2, 3)
SELECT device_id, channel_id, count(*) AS hours, arg_min(y, x) AS first_hour_mean, arg_max(y, x) AS last_hour_mean,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope_volts_per_hour
FROM h GROUP BY 1, 2"""

CHANNEL_CORRELATION_SQL = f"""
WITH p AS (SELECT device_id, channel_id, event_time, avg(voltage) AS v FROM {V} v GROUP BY 1, 2, 3)
SELECT a.device_id, a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM p a JOIN p b ON a.device_id = b.device_id AND a.event_time = b.event_time AND a.channel_id < b.channel_id
GROUP BY 1, 2, 3"""

SLIDING_RMS_10S_SQL = f"""
WITH s AS (SELECT device_id, channel_id, voltage, date_trunc('second', event_time) - INTERVAL (k) SECOND AS window_start
           FROM {V} v, range(10) t(k))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, device_id, channel_id, count(*) AS samples_count,
       avg(voltage) AS mean_voltage, sqrt(avg(voltage * voltage)) AS rms_voltage
FROM s GROUP BY 1, 2, 3, 4"""

CAPTURE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT device_id, channel_id, event_time FROM {V} v),
l AS (SELECT device_id, channel_id, lag(event_time) OVER (PARTITION BY device_id, channel_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT device_id, channel_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1000000"""

def capture_sessions_sql(source: str = V) -> str:
    """DuckDB statement of the capture-session metrics over ``source`` (valid samples)."""
    return f"""
WITH t AS (SELECT DISTINCT device_id, channel_id, event_time FROM {source} v),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1000000
                     THEN 1 ELSE 0 END AS new FROM t WINDOW w AS (PARTITION BY device_id, channel_id ORDER BY event_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY device_id, channel_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g),
a AS (SELECT v.device_id, v.channel_id, s.session, min(v.event_time) AS session_start, max(v.event_time) AS session_end,
             count(*) AS samples_count, avg(voltage) AS mean_voltage, sqrt(avg(voltage * voltage)) AS rms_voltage,
             min(voltage) AS min_voltage, max(voltage) AS max_voltage, stddev_samp(voltage) AS sd,
             CAST(count_if(adc_value <= 0 OR adc_value >= 4095) AS BIGINT) AS clipping_count
      FROM {source} v JOIN s USING (device_id, channel_id, event_time) GROUP BY 1, 2, 3),
b AS (SELECT *, max_voltage - min_voltage AS peak_to_peak,
             CASE WHEN max_voltage > min_voltage THEN coalesce(sd, 0e0) ELSE 0e0 END AS noise_level FROM a),
c AS (SELECT *, CASE WHEN noise_level > 0 THEN 20e0 * log10(rms_voltage / noise_level) ELSE 0e0 END AS snr_db FROM b)
SELECT device_id, channel_id, session_start, session_end, samples_count, mean_voltage, rms_voltage, min_voltage, max_voltage,
       peak_to_peak, noise_level, snr_db, clipping_count,
       CASE WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 15e0 THEN 'noisy'
            WHEN peak_to_peak < 0.1e0 THEN 'signal_loss' ELSE 'normal' END AS quality_label
FROM c"""


CAPTURE_SESSION_METRICS_SQL = capture_sessions_sql()

CLIPPING_EPISODES_SQL = f"""
WITH o AS (SELECT device_id, channel_id, event_time, (adc_value <= 0 OR adc_value >= 4095) AS c,
                  row_number() OVER (PARTITION BY device_id, channel_id ORDER BY event_time, sample_index, batch_id) AS i
           FROM {V} v),
r AS (SELECT *, c AND NOT coalesce(lag(c) OVER (PARTITION BY device_id, channel_id ORDER BY i), false) AS st FROM o),
e AS (SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY device_id, channel_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS ep FROM r),
eps AS (SELECT device_id, channel_id, ep, arg_min(date_trunc('second', event_time), i) AS w, count(*) AS len
        FROM e WHERE c GROUP BY 1, 2, 3),
per AS (SELECT w AS window_start, device_id, channel_id, count(*) AS episodes_started, max(len) AS longest_episode FROM eps GROUP BY 1, 2, 3),
win AS (SELECT date_trunc('second', event_time) AS window_start, device_id, channel_id, count_if(c) AS clipped_samples
        FROM o GROUP BY 1, 2, 3 HAVING count_if(c) > 0)
SELECT win.window_start, win.device_id, win.channel_id, CAST(clipped_samples AS BIGINT) AS clipped_samples,
       CAST(coalesce(episodes_started, 0) AS BIGINT) AS episodes_started, CAST(coalesce(longest_episode, 0) AS BIGINT) AS longest_episode
FROM win LEFT JOIN per USING (window_start, device_id, channel_id)"""
