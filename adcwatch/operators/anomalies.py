"""Anomaly records: one per non-normal window, naming the metric that decided its label."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcwatch.config import (
    ANOMALY_DESCRIPTION,
    ANOMALY_METRIC,
    CLIPPING,
    DEFAULT_DETECTED_AT,
    NOISY,
    NORMAL,
    SIGNAL_LOSS,
)


def detected_at_literal(detected_at=None) -> Column:
    """The run's time stamp as a ``timestamp_ntz`` literal (wall-clock second when omitted)."""
    if detected_at is None:
        detected_at = _dt.datetime.now().replace(microsecond=0)
    if isinstance(detected_at, str):
        detected_at = _dt.datetime.fromisoformat(detected_at)
    return F.lit(detected_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _by_type(label: Column, values: dict) -> Column:
    expr = None
    for t in (CLIPPING, NOISY, SIGNAL_LOSS):
        expr = F.when(label == t, values[t]) if expr is None else expr.when(label == t, values[t])
    return expr


def anomaly_filter(metrics: DataFrame) -> DataFrame:
    """Windows whose label is not ``normal``."""
    return metrics.where(F.col("quality_label") != NORMAL)


def anomaly_records(metrics: DataFrame, detected_at=DEFAULT_DETECTED_AT, keep_window: bool = False) -> DataFrame:
    """One record per window labelled clipping, noisy or signal_loss.

    ``metric_value`` is the deciding column as a double.  Records carry no window unless
    ``keep_window`` is set, so identical records are legitimate and all kept.
    """
    label = F.col("quality_label")
    kept = metrics.where(label.isin(CLIPPING, NOISY, SIGNAL_LOSS))
    metric_name = _by_type(label, {t: F.lit(m) for t, m in ANOMALY_METRIC.items()})
    metric_value = _by_type(label, {t: F.col(m).cast("double") for t, m in ANOMALY_METRIC.items()})
    description = _by_type(label, {t: F.lit(d) for t, d in ANOMALY_DESCRIPTION.items()})
    cols = [
        detected_at_literal(detected_at).alias("detected_at"),
        "device_id",
        "channel_id",
        label.alias("anomaly_type"),
        metric_name.alias("metric_name"),
        metric_value.alias("metric_value"),
        description.alias("description"),
    ]
    if keep_window:
        cols.append("window_start")
    return kept.select(*cols)
