"""Window metrics: the flagship aggregation.

One ``groupBy().agg()`` per job: Spark plans it as a partial aggregate before the shuffle and a
final one after, so only one row per (window, series) and input partition crosses the network.
The group key includes the window, so even a device that holds a third of all rows spreads over
as many groups as it has seconds of data; no single task ever holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcwatch.config import DEFAULT_THRESHOLDS, Thresholds
from adcwatch.functions.rules import clipping_flag, is_valid_sample, noise_level, quality_label, snr_db
from adcwatch.schemas import METRIC_COLUMNS


def valid_samples(raw: DataFrame) -> DataFrame:
    """Rows that may enter the metrics (see ``is_valid_sample``).  Repeated rows stay."""
    return raw.where(is_valid_sample())


def window_start(ts: Column | str, duration: str = "1 second") -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``; keeps the input's
    timestamp type (``timestamp_ntz`` stays ``timestamp_ntz``)."""
    return F.window(ts, duration).start


def measure_aggregates(voltage: str = "voltage", clipped: Column | None = None) -> list[Column]:
    """The seven window measures as aggregate expressions."""
    v = F.col(voltage)
    if clipped is None:
        clipped = clipping_flag()
    return [
        F.count(F.lit(1)).alias("samples_count"),
        F.avg(v).alias("mean_voltage"),
        F.sqrt(F.avg(v * v)).alias("rms_voltage"),
        F.min(v).alias("min_voltage"),
        F.max(v).alias("max_voltage"),
        F.stddev_samp(v).alias("_stddev"),
        F.count_if(clipped).alias("clipping_count"),
    ]


def finish_metrics(
    agg: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keys=("window_start", "device_id", "channel_id"),
    extra_names: tuple[str, ...] = (),
) -> DataFrame:
    """Derive range, noise, SNR and the label from the aggregates, and order the columns
    (``extra_names`` are kept after them)."""
    noise = noise_level(F.col("_stddev"), F.col("min_voltage"), F.col("max_voltage"))
    out = (
        agg.withColumn("peak_to_peak", F.col("max_voltage") - F.col("min_voltage"))
        .withColumn("noise_level", noise)
        .withColumn("snr_db", snr_db(F.col("rms_voltage"), F.col("noise_level")))
        .withColumn(
            "quality_label", quality_label(F.col("clipping_count"), F.col("snr_db"), F.col("peak_to_peak"), thresholds)
        )
    )
    measures = [c for c in METRIC_COLUMNS if c not in ("window_start", "device_id", "channel_id")]
    return out.select(*keys, *measures, *extra_names)


def window_metrics(
    raw: DataFrame,
    duration: str = "1 second",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clipped: Column | None = None,
    assume_valid: bool = False,
    extra: dict[str, Column] | None = None,
    extra_columns: tuple[str, ...] = (),
    window_col: str | None = None,
) -> DataFrame:
    """Per tumbling window, device and channel: count, mean, RMS, extremes, range, noise, SNR,
    clipping count and quality label.  Ids compare exactly.  An empty window gives no row.

    ``clipped`` overrides the clipping rule (for example per-sample rails); by default a code at
    or below 0 or at or above ``thresholds.max_code`` is clipped.  ``extra`` adds named aggregates
    computed in the same pass over ``extra_columns`` of the samples; they follow the metrics.
    ``window_col`` names a column that already holds each sample's window start (for input
    that was placed by window beforehand); otherwise it is derived from ``event_time``.
    """
    samples = raw if assume_valid else valid_samples(raw)
    if clipped is None:
        clipped = clipping_flag(max_code=thresholds.max_code)
    agg = (
        samples.select(
            (F.col(window_col) if window_col else window_start("event_time", duration)).alias("window_start"),
            "device_id",
            "channel_id",
            "voltage",
            clipped.alias("_clipped"),
            *extra_columns,
        )
        .groupBy("window_start", "device_id", "channel_id")
        .agg(*measure_aggregates(clipped=F.col("_clipped")), *[c.alias(n) for n, c in (extra or {}).items()])
    )
    return finish_metrics(agg, thresholds, extra_names=tuple((extra or {}).keys()))


def metrics_ordered(metrics: DataFrame) -> DataFrame:
    """Metrics sorted by window, device and channel (a range-partitioned global sort)."""
    return metrics.orderBy("window_start", "device_id", "channel_id")

