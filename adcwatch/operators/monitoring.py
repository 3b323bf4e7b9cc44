"""Dashboard panels and the alert rule over the stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.config import DEFAULT_THRESHOLDS

WINDOW_ORDER = ("window_start", "device_id", "channel_id")


def metric_series(metrics: DataFrame, metric: str) -> DataFrame:
    """One metric over time for every device and channel, in window order (repeats kept)."""
    return metrics.select(*WINDOW_ORDER, metric).orderBy(*WINDOW_ORDER)


def anomaly_feed(anomalies: DataFrame) -> DataFrame:
    """Anomaly records, newest first."""
    return anomalies.orderBy(F.desc("detected_at"), "device_id", "channel_id")


def low_snr_alert(metrics: DataFrame, min_snr_db: float = DEFAULT_THRESHOLDS.min_snr_db) -> DataFrame:
    """Windows whose SNR is strictly below ``min_snr_db``, whatever their label; null and NaN
    never fire (Spark orders NaN above every number)."""
    return metrics.where(F.col("snr_db") < min_snr_db).select(*WINDOW_ORDER, "snr_db", "quality_label")


def anomaly_daily_counts(anomalies: DataFrame) -> DataFrame:
    """Records per day and type, with the distinct series they touch."""
    series = F.when(F.col("device_id").isNotNull() & F.col("channel_id").isNotNull(), F.struct("device_id", "channel_id"))
    return anomalies.groupBy(F.to_date("detected_at").alias("day"), "anomaly_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct(series).alias("distinct_series")
    )
