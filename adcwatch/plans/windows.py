"""Jobs over the flagship windows: rankings, sequences, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch.operators import series
from adcwatch.operators.baselines import robust_baseline
from adcwatch.operators.metrics import window_metrics
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, VALID_SAMPLES_SQL, raw_table, signal_window_metrics


def device_health_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 devices with the highest share of non-normal windows."""
    return series.device_health_ranking(signal_window_metrics(spark, tables_dir), 20)


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive non-normal windows per series."""
    return series.anomaly_episodes(signal_window_metrics(spark, tables_dir))


def label_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose label changed from the series' previous window."""
    return series.label_transitions(signal_window_metrics(spark, tables_dir))


def alert_state_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firing and resolved events of the low-SNR condition per series."""
    return series.alert_state_changes(signal_window_metrics(spark, tables_dir))


def daily_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and series: windows by label, samples and mean SNR."""
    return series.daily_quality_summary(signal_window_metrics(spark, tables_dir))


def snr_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window SNR distribution in 5 dB buckets."""
    return series.snr_histogram(signal_window_metrics(spark, tables_dir))


def top_noisy_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's three windows with the highest noise level."""
    return series.top_windows_per_device(signal_window_metrics(spark, tables_dir), 3, "noise_level")


def rolling_snr_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's SNR against the series' trailing five-minute baseline."""
    return series.rolling_snr_baseline(signal_window_metrics(spark, tables_dir), 300)


def robust_series_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, the SNR baseline left after iterated three-sigma clipping."""
    return robust_baseline(signal_window_metrics(spark, tables_dir), "snr_db", 3.0)


def window_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship windows with the simulator mode shared by all their valid samples (null when the
    samples hold a null or more than one mode), computed in the same aggregation."""
    m = window_metrics(
        raw_table(spark, tables_dir),
        extra={
            "_lo": F.min("signal_mode"),
            "_hi": F.max("signal_mode"),
            "_nulls": F.count_if(F.col("signal_mode").isNull()),
        },
        extra_columns=("signal_mode",),
    )
    mode = F.when((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
    return m.withColumn("signal_mode", mode).drop("_lo", "_hi", "_nulls")


def mode_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows per (simulator mode, rule label) pair."""
    return (
        window_modes(spark, tables_dir)
        .where(F.col("signal_mode").isNotNull())
        .groupBy("signal_mode", "quality_label")
        .agg(F.count(F.lit(1)).alias("windows"))
    )


M = f"({SIGNAL_WINDOW_METRICS_SQL})"

DEVICE_HEALTH_RANKING_SQL = f"""
WITH d AS (SELECT device_id, count(*) AS windows, CAST(count_if(quality_label <> 'normal') AS BIGINT) AS anomaly_windows
           FROM {M} m GROUP BY device_id)
SELECT CAST(row_number() OVER (ORDER BY anomaly_windows / windows DESC, windows DESC, device_id) AS INTEGER) AS rank,
       device_id, windows, anomaly_windows, anomaly_windows / windows AS anomaly_share
FROM d ORDER BY rank LIMIT 20"""

LABEL_TRANSITIONS_SQL = f"""
WITH t AS (SELECT device_id, channel_id, window_start,
                  lag(window_start) OVER w AS previous_window_start, lag(quality_label) OVER w AS previous_label, quality_label
           FROM {M} m WINDOW w AS (PARTITION BY device_id, channel_id ORDER BY window_start))
SELECT * FROM t WHERE previous_window_start IS NOT NULL AND previous_label <> quality_label"""

ALERT_STATE_CHANGES_SQL = f"""
WITH t AS (SELECT device_id, channel_id, window_start, snr_db, snr_db < 15 AS low,
                  lag(snr_db < 15) OVER (PARTITION BY device_id, channel_id ORDER BY window_start) AS prev_low
           FROM {M} m)
SELECT device_id, channel_id, window_start,
       CASE WHEN low THEN 'firing' ELSE 'resolved' END AS state, snr_db
FROM t WHERE (low AND NOT coalesce(prev_low, false)) OR (NOT low AND coalesce(prev_low, false))"""

ANOMALY_EPISODES_SQL = f"""
WITH b AS (SELECT device_id, channel_id, window_start, quality_label,
                  lag(window_start) OVER (PARTITION BY device_id, channel_id ORDER BY window_start) AS prev
           FROM {M} m WHERE quality_label <> 'normal'),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev + INTERVAL 1 SECOND <> window_start THEN 1 ELSE 0 END)
                OVER (PARTITION BY device_id, channel_id ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS ep FROM b)
SELECT device_id, channel_id, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 SECOND AS episode_end,
       count(*) AS windows, CAST(count_if(quality_label = 'clipping') AS BIGINT) AS clipping_windows,
       CAST(count_if(quality_label = 'noisy') AS BIGINT) AS noisy_windows,
       CAST(count_if(quality_label = 'signal_loss') AS BIGINT) AS signal_loss_windows
FROM s GROUP BY device_id, channel_id, ep"""

DAILY_QUALITY_SUMMARY_SQL = f"""
SELECT CAST(window_start AS DATE) AS day, device_id, channel_id, count(*) AS windows,
       CAST(count_if(quality_label = 'normal') AS BIGINT) AS normal_windows,
       CAST(count_if(quality_label = 'noisy') AS BIGINT) AS noisy_windows,
       CAST(count_if(quality_label = 'clipping') AS BIGINT) AS clipping_windows,
       CAST(count_if(quality_label = 'signal_loss') AS BIGINT) AS signal_loss_windows,
       CAST(sum(samples_count) AS BIGINT) AS samples, avg(snr_db) AS mean_snr_db
FROM {M} m GROUP BY 1, 2, 3"""

SNR_HISTOGRAM_SQL = f"""
SELECT CAST(floor(snr_db / 5) * 5 AS DOUBLE) AS bucket_low_db, count(*) AS windows,
       CAST(floor(snr_db / 5) * 5 AS DOUBLE) < 15 AS below_threshold
FROM {M} m GROUP BY 1"""

TOP_NOISY_WINDOWS_SQL = f"""
SELECT device_id, CAST(rank AS INTEGER) AS rank, window_start, channel_id, noise_level, quality_label FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY noise_level DESC, window_start, channel_id) AS rank FROM {M} m)
WHERE rank <= 3"""

ROLLING_SNR_BASELINE_SQL = f"""
SELECT window_start, device_id, channel_id, snr_db, prior_windows, prior_mean_snr, prior_std_snr,
       CASE WHEN prior_std_snr IS NOT NULL AND prior_std_snr <> 0 THEN (snr_db - prior_mean_snr) / prior_std_snr END AS z_score
FROM (SELECT m.*,
        count(snr_db) OVER w AS prior_windows, avg(snr_db) OVER w AS prior_mean_snr, stddev_samp(snr_db) OVER w AS prior_std_snr
      FROM {M} m
      WINDOW w AS (PARTITION BY device_id, channel_id ORDER BY window_start
                   RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))"""

MODE_LABEL_AGREEMENT_SQL = f"""
WITH modes AS (
  SELECT date_trunc('second', event_time) AS window_start, device_id, channel_id,
         min(signal_mode) AS lo, max(signal_mode) AS hi, count_if(signal_mode IS NULL) AS nulls
  FROM ({VALID_SAMPLES_SQL}) v GROUP BY 1, 2, 3)
SELECT lo AS signal_mode, m.quality_label, count(*) AS windows
FROM {M} m JOIN modes USING (window_start, device_id, channel_id)
WHERE nulls = 0 AND lo = hi GROUP BY 1, 2"""
