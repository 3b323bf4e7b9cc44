"""Per-series operators over window rows (one row per series and window).

Ordering work goes through ``adcwatch.operators.ordered`` or day partitions, so no task holds a
whole series' history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.config import CLIPPING, DEFAULT_THRESHOLDS, NOISY, NORMAL, SIGNAL_LOSS
from adcwatch.functions.time import EPOCH_NTZ, micros_between, plus_seconds
from adcwatch.operators import ordered

SERIES = ("device_id", "channel_id")


def label_transitions(windows: DataFrame) -> DataFrame:
    """Windows whose label differs from the series' previous window (however far back)."""
    prev = ordered.shift(
        windows.select(*SERIES, "window_start", "quality_label"), SERIES, "window_start", ["window_start", "quality_label"]
    )
    return prev.where(
        F.col("prev_window_start").isNotNull() & (F.col("prev_quality_label") != F.col("quality_label"))
    ).select(
        *SERIES, "window_start", F.col("prev_window_start").alias("previous_window_start"),
        F.col("prev_quality_label").alias("previous_label"), "quality_label",
    )


def alert_state_changes(windows: DataFrame, min_snr_db: float = DEFAULT_THRESHOLDS.min_snr_db) -> DataFrame:
    """'firing' at a low-SNR window after a window that is not low (or none), 'resolved' at a
    window that is not low after a low one."""
    flagged = windows.select(*SERIES, "window_start", "snr_db", (F.col("snr_db") < min_snr_db).alias("low"))
    prev = ordered.shift(flagged, SERIES, "window_start", ["low"])
    was_low = F.coalesce(F.col("prev_low"), F.lit(False))
    state = F.when(F.col("low") & ~was_low, F.lit("firing")).when(~F.col("low") & was_low, F.lit("resolved"))
    return prev.select(*SERIES, "window_start", state.alias("state"), "snr_db").where(F.col("state").isNotNull())


def anomaly_episodes(windows: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Maximal runs of non-normal windows on consecutive window starts, per series, with their
    length and label mix.  A missing window or a normal one ends a run.

    Numbering the non-normal windows of a series in time order, a run is the set of windows
    whose (window index - running number) is constant, so each run is one group of a plain
    aggregation; the running number comes from ``ordered.running_sum``.
    """
    bad = windows.where(F.col("quality_label") != NORMAL).select(*SERIES, "window_start", "quality_label")
    numbered = ordered.running_sum(bad, SERIES, "window_start", F.lit(1), "_n")
    index = F.floor(micros_between(F.expr(EPOCH_NTZ), F.col("window_start")) / F.lit(window_seconds * 1_000_000))
    keyed = numbered.withColumn("_run", index - F.col("_n"))
    return keyed.groupBy(*SERIES, "_run").agg(
        F.min("window_start").alias("episode_start"),
        plus_seconds(F.max("window_start"), window_seconds).alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("quality_label") == CLIPPING).alias("clipping_windows"),
        F.count_if(F.col("quality_label") == NOISY).alias("noisy_windows"),
        F.count_if(F.col("quality_label") == SIGNAL_LOSS).alias("signal_loss_windows"),
    ).drop("_run")


def rolling_snr_baseline(windows: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Each window's SNR scored against the same series' windows starting in the preceding
    ``lookback_seconds`` (the window itself excluded).

    Windows are partitioned by series and day; the last ``lookback_seconds`` of each day are
    copied into the next day's partition as context rows, so every frame is complete while no
    partition holds more than one day (plus the look-back) of a series.
    """
    if lookback_seconds > 86400:
        raise ValueError("look-back longer than a day")
    look = lookback_seconds * 1_000_000
    t = windows.withColumn("_t", micros_between(F.expr(EPOCH_NTZ), F.col("window_start"))).withColumn(
        "_day", F.to_date("window_start")
    )
    next_midnight = micros_between(F.expr(EPOCH_NTZ), F.date_add("_day", 1).cast("timestamp_ntz"))
    # Each window is emitted once for its own day and, when it lies in the last look-back span
    # of the day, once more as context for the next day - from a single pass over the windows.
    copies = F.when(F.col("_t") >= next_midnight - F.lit(look), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    both = (
        t.withColumn("_copy", F.explode(copies))
        .withColumn("_bucket", F.date_add("_day", F.col("_copy")))
        .withColumn("_own", F.col("_copy") == 0)
    )
    # The half-open [t - lookback, t) is the closed frame [t - lookback, t - 1 microsecond].
    frame = Window.partitionBy(*SERIES, "_bucket").orderBy("_t").rangeBetween(-look, -1)
    scored = both.select(
        "window_start",
        *SERIES,
        "snr_db",
        "_own",
        F.count("snr_db").over(frame).alias("prior_windows"),
        F.avg("snr_db").over(frame).alias("prior_mean_snr"),
        F.stddev_samp("snr_db").over(frame).alias("prior_std_snr"),
    ).where("_own").drop("_own")
    z = F.when(F.col("prior_std_snr").isNotNull() & (F.col("prior_std_snr") != 0), (F.col("snr_db") - F.col("prior_mean_snr")) / F.col("prior_std_snr"))
    return scored.withColumn("z_score", z)


def top_windows_per_device(windows: DataFrame, k: int = 3, by: str = "noise_level") -> DataFrame:
    """Each device's ``k`` windows with the highest ``by`` (ties: earlier window, then channel).
    Spark applies the rank limit per partition before the shuffle (window group limit), so a busy
    device ships at most ``k`` rows per input partition."""
    w = Window.partitionBy("device_id").orderBy(F.desc(by), "window_start", "channel_id")
    ranked = windows.select("device_id", "window_start", "channel_id", by, "quality_label", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "device_id", F.col("rank").cast("int").alias("rank"), "window_start", "channel_id", by, "quality_label"
    )


def device_health_ranking(windows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` devices with the highest share of non-normal windows (then more windows, then id)."""
    per_device = windows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("quality_label") != NORMAL).alias("anomaly_windows")
    ).withColumn("anomaly_share", F.col("anomaly_windows") / F.col("windows"))
    order = [F.desc("anomaly_share"), F.desc("windows"), F.asc("device_id")]
    top = per_device.orderBy(*order).limit(k)
    # The ranking window runs over the k rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "device_id", "windows", "anomaly_windows", "anomaly_share",
    )


def daily_quality_summary(windows: DataFrame) -> DataFrame:
    """Per day and series: windows by label, samples and mean SNR."""
    lab = F.col("quality_label")
    return windows.groupBy(F.to_date("window_start").alias("day"), *SERIES).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(lab == NORMAL).alias("normal_windows"),
        F.count_if(lab == NOISY).alias("noisy_windows"),
        F.count_if(lab == CLIPPING).alias("clipping_windows"),
        F.count_if(lab == SIGNAL_LOSS).alias("signal_loss_windows"),
        F.sum("samples_count").alias("samples"),
        F.avg("snr_db").alias("mean_snr_db"),
    )


def snr_histogram(windows: DataFrame, bucket_db: float = 5.0, min_snr_db: float = DEFAULT_THRESHOLDS.min_snr_db) -> DataFrame:
    """Window counts per SNR bucket of ``bucket_db``."""
    low = (F.floor(F.col("snr_db") / bucket_db) * bucket_db).cast("double")
    return (
        windows.groupBy(low.alias("bucket_low_db"))
        .agg(F.count(F.lit(1)).alias("windows"))
        .withColumn("below_threshold", F.col("bucket_low_db") < min_snr_db)
    )
