"""Operators that need the order of samples within a series.

A series can hold a third of all samples, so none of these partitions samples by series alone.
Samples are first reduced to one row per (series, second) - an aggregation whose group key
includes the second and therefore spreads evenly - and those per-second rows are then ordered
through ``adcwatch.operators.ordered``, which works in (series, day) partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.config import DEFAULT_THRESHOLDS, Thresholds
from adcwatch.functions.rules import clipping_flag, noise_level, quality_label, snr_db
from adcwatch.functions.time import epoch_seconds, plus_seconds, seconds_between
from adcwatch.operators import ordered
from adcwatch.operators.metrics import window_start
from adcwatch.session import ensure_checkpoint_dir

SERIES = ("device_id", "channel_id")


def _per_second(valid: DataFrame, *aggs) -> DataFrame:
    return valid.groupBy(*SERIES, window_start("event_time").alias("sec")).agg(
        F.min("event_time").alias("lo"), F.max("event_time").alias("hi"), *aggs
    )


def capture_gaps(valid: DataFrame, max_gap_seconds: float = 1.0) -> DataFrame:
    """Gaps longer than ``max_gap_seconds`` between consecutive distinct sample times of a series.

    With a one-second limit a gap can only open between the last instant of one occupied second
    and the first instant of the next occupied second, so the per-second extremes suffice.
    """
    if max_gap_seconds < 1.0:
        raise ValueError("gaps shorter than one second need per-sample ordering")
    prev = ordered.shift(_per_second(valid), SERIES, "sec", ["hi"]).select(
        *SERIES, F.col("prev_hi").alias("gap_start"), F.col("lo").alias("gap_end")
    )
    gaps = prev.where(F.col("gap_start").isNotNull()).withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return gaps.where(F.col("gap_seconds") > max_gap_seconds)


def capture_sessions(valid: DataFrame, gap_seconds: float = 1.0, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Metrics and label per capture session: a run of a series' samples with no gap over
    ``gap_seconds`` between consecutive instants.

    Per-second partial statistics (count, sum, sum of squares, extremes, clipped count and the
    within-second mean and squared deviation) are merged per session with the parallel-variance
    rule, the between-second term taken about the session mean, so the sample standard deviation
    keeps the accuracy of a one-pass computation.
    """
    if gap_seconds < 1.0:
        raise ValueError("sessions split by gaps shorter than one second need per-sample ordering")
    v = F.col("voltage")
    secs = _per_second(
        valid,
        F.count(F.lit(1)).alias("n"),
        F.sum(v).alias("s"),
        F.sum(v * v).alias("ss"),
        F.avg(v).alias("m"),
        F.coalesce(F.var_samp(v) * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("m2"),
        F.min(v).alias("vmin"),
        F.max(v).alias("vmax"),
        F.count_if(clipping_flag(max_code=thresholds.max_code)).alias("clip"),
    )
    prev_hi = F.col("prev_hi")
    new = (prev_hi.isNull() | (seconds_between(prev_hi, F.col("lo")) > gap_seconds)).cast("int")
    flagged = ordered.shift(secs, SERIES, "sec", ["hi"]).withColumn("_new", new)
    numbered = ordered.running_sum(flagged, SERIES, "sec", "_new", "session")
    # Session means by aggregation, joined back (adaptive execution splits a very long session).
    means = numbered.groupBy(*SERIES, "session").agg((F.sum("s") / F.sum("n")).alias("_mean"))
    centred = numbered.join(means, [*SERIES, "session"]).withColumn(
        "_dev", F.col("m2") + F.col("n") * (F.col("m") - F.col("_mean")) * (F.col("m") - F.col("_mean"))
    )
    agg = centred.groupBy(*SERIES, "session").agg(
        F.min("lo").alias("session_start"),
        F.max("hi").alias("session_end"),
        F.sum("n").alias("samples_count"),
        (F.sum("s") / F.sum("n")).alias("mean_voltage"),
        F.sqrt(F.sum("ss") / F.sum("n")).alias("rms_voltage"),
        F.min("vmin").alias("min_voltage"),
        F.max("vmax").alias("max_voltage"),
        F.sum("_dev").alias("_m2"),
        F.sum("clip").alias("clipping_count"),
    )
    sd = F.when(F.col("samples_count") > 1, F.sqrt(F.greatest(F.lit(0.0), F.col("_m2") / (F.col("samples_count") - 1))))
    out = (
        agg.withColumn("peak_to_peak", F.col("max_voltage") - F.col("min_voltage"))
        .withColumn("noise_level", noise_level(sd, F.col("min_voltage"), F.col("max_voltage")))
        .withColumn("snr_db", snr_db(F.col("rms_voltage"), F.col("noise_level")))
        .withColumn("quality_label", quality_label(F.col("clipping_count"), F.col("snr_db"), F.col("peak_to_peak"), thresholds))
    )
    return out.select(
        *SERIES, "session_start", "session_end", "samples_count", "mean_voltage", "rms_voltage", "min_voltage",
        "max_voltage", "peak_to_peak", "noise_level", "snr_db", "clipping_count", "quality_label",
    )


def clipping_episodes(valid: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per 1-second window with clipped samples: clipped samples, clipping episodes (maximal runs
    of consecutive clipped samples in series order) starting in the window, and the longest of
    them.  A run may cross any number of windows.

    Runs are first found inside each (series, second) - samples ordered by time, index and
    batch - and then stitched across seconds on per-second rows: a second's leading run
    continues an episode when the previous occupied second ends clipped, and a trailing run is
    extended by the leading runs of the following seconds up to the first one that is not
    clipped throughout.
    """
    samples = valid.select(
        *SERIES, window_start("event_time").alias("sec"), "event_time", "sample_index", "batch_id",
        clipping_flag(max_code=thresholds.max_code).alias("clipped"),
    )
    in_sec = Window.partitionBy(*SERIES, "sec").orderBy("event_time", "sample_index", "batch_id")
    whole_sec = Window.partitionBy(*SERIES, "sec")
    prev = F.lag("clipped").over(in_sec)
    positioned = (
        samples.withColumn("o", F.row_number().over(in_sec))
        .withColumn("n", F.count(F.lit(1)).over(whole_sec))
        .withColumn("_start", (F.col("clipped") & ~F.coalesce(prev, F.lit(False))).cast("int"))
        .withColumn("run", F.when(F.col("clipped"), F.sum("_start").over(in_sec.rowsBetween(Window.unboundedPreceding, 0))))
    )
    # One row per clipped run, plus one row per second for its unclipped samples (run null), so
    # every occupied second is present.  The group key extends the window's partitioning, so no
    # exchange is added; the result is checkpointed because both the per-second summary and the
    # final scoring read it.
    ensure_checkpoint_dir(valid.sparkSession)
    pieces = positioned.groupBy(*SERIES, "sec", "run").agg(
        F.count(F.lit(1)).alias("len"), F.min("o").alias("first_o"), F.max("o").alias("last_o"), F.first("n").alias("n")
    ).checkpoint()
    is_run = F.col("run").isNotNull()
    leading, trailing = is_run & (F.col("first_o") == 1), is_run & (F.col("last_o") == F.col("n"))
    runs = pieces.where(is_run).withColumn("leading", leading).withColumn("trailing", trailing)
    secs = pieces.groupBy(*SERIES, "sec").agg(
        F.coalesce(F.max(F.when(leading, F.col("len"))), F.lit(0)).alias("leading_len"),
        F.coalesce(F.bool_or(trailing), F.lit(False)).alias("last_clipped"),
        F.coalesce(F.bool_or(leading & trailing), F.lit(False)).alias("all_clipped"),
    )
    # A block is a run of seconds clipped throughout plus the first second after it that is
    # not; a trailing run extends through the leading runs of the rest of its block.  With C the
    # running total of leading-run lengths and B the running count of block breaks (both
    # inclusive), the following second belongs to block B(s), and the continuation a trailing
    # run of second s picks up is (C at the end of block B(s)) - C(s).
    brk = (~F.col("all_clipped")).cast("int")
    scanned = ordered.scan(secs, SERIES, "sec", lags=["last_clipped"], sums={"_b": brk, "_c": F.col("leading_len")})
    blocks = scanned.withColumn("blk", F.col("_b") - brk)
    block_end = blocks.groupBy(*SERIES, "blk").agg(F.max("_c").alias("_c_end"))
    following = block_end.select(*SERIES, F.col("blk").alias("_b"), "_c_end")
    stitched = blocks.join(following, [*SERIES, "_b"], "left").select(
        *SERIES, "sec",
        F.coalesce(F.col("prev_last_clipped"), F.lit(False)).alias("prev_last_clipped"),
        F.coalesce(F.col("_c_end") - F.col("_c"), F.lit(0)).alias("next_cont"),
    )
    continues = F.col("leading") & F.col("prev_last_clipped")
    scored = runs.join(stitched, [*SERIES, "sec"]).select(
        *SERIES, "sec", "len",
        (~continues).alias("starts_here"),
        (F.col("len") + F.when(F.col("trailing"), F.col("next_cont")).otherwise(0)).alias("length"),
    )
    return scored.groupBy(F.col("sec").alias("window_start"), *SERIES).agg(
        F.sum("len").cast("long").alias("clipped_samples"),
        F.count_if("starts_here").alias("episodes_started"),
        F.coalesce(F.max(F.when(F.col("starts_here"), F.col("length"))), F.lit(0)).cast("long").alias("longest_episode"),
    )


def dc_offset_drift(valid: DataFrame) -> DataFrame:
    """Least-squares slope (volts per hour) of each series' hourly mean voltage against time."""
    hourly = valid.groupBy(*SERIES, F.window("event_time", "1 hour").start.alias("h")).agg(F.avg("voltage").alias("y"))
    x = epoch_seconds("h") / 3600.0
    pts = hourly.select(*SERIES, x.alias("x"), "y")
    return pts.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min_by("y", "x").alias("first_hour_mean"),
        F.max_by("y", "x").alias("last_hour_mean"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope("y", "x")).alias("slope_volts_per_hour"),
    )


def channel_correlation(valid: DataFrame) -> DataFrame:
    """Pearson correlation between each pair of a device's channels over the instants both
    sampled (mean voltage per instant).

    Samples are hash-partitioned once by (device, instant): that placement already satisfies the
    per-instant aggregation and both sides of the self-join, so only one exchange moves sample
    rows.  The key spreads a busy device over its instants, and each instant pairs at most the
    device's few channels."""
    placed = valid.select("device_id", "channel_id", "event_time", "voltage").repartition("device_id", "event_time")
    per = placed.groupBy("device_id", "channel_id", "event_time").agg(F.avg("voltage").alias("v"))
    a = per.select("device_id", "event_time", F.col("channel_id").alias("channel_a"), F.col("v").alias("va"))
    b = per.select("device_id", "event_time", F.col("channel_id").alias("channel_b"), F.col("v").alias("vb"))
    pairs = a.join(b, ["device_id", "event_time"]).where(F.col("channel_a") < F.col("channel_b"))
    agg = pairs.groupBy("device_id", "channel_a", "channel_b").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("va", "vb").alias("_cov"),
        F.var_pop("va").alias("_var_a"),
        F.var_pop("vb").alias("_var_b"),
        (F.min("va") < F.max("va")).alias("_varies_a"),
        (F.min("vb") < F.max("vb")).alias("_varies_b"),
    )
    # Pearson's r from the co-moments; the division runs only where both sides vary, because
    # Spark's own corr aggregate divides by zero under ANSI mode for a constant side.
    varies = (F.col("pairs") >= 2) & F.col("_varies_a") & F.col("_varies_b") & (F.col("_var_a") > 0) & (F.col("_var_b") > 0)
    r = F.when(varies, F.col("_cov") / F.sqrt(F.col("_var_a") * F.col("_var_b")))
    return agg.select("device_id", "channel_a", "channel_b", "pairs", r.alias("correlation"))


def sliding_level(valid: DataFrame, length_seconds: int = 10, step_seconds: int = 1) -> DataFrame:
    """Mean and RMS voltage over ``length_seconds`` windows sliding every ``step_seconds``.

    Samples are reduced to per-step sums first; each per-step row then feeds the
    ``length / step`` windows that contain it, so the fan-out applies to reduced rows rather than
    to every sample.
    """
    if length_seconds % step_seconds:
        raise ValueError("window length must be a multiple of the step")
    v = F.col("voltage")
    steps = valid.groupBy(*SERIES, F.window("event_time", f"{step_seconds} seconds").start.alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("ss")
    )
    k = length_seconds // step_seconds
    fanned = steps.select(
        *SERIES, "n", "s", "ss",
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_k"),
        "t",
    ).withColumn("window_start", F.timestamp_add("SECOND", -F.col("_k") * step_seconds, F.col("t")))
    agg = fanned.groupBy("window_start", *SERIES).agg(F.sum("n").alias("samples_count"), F.sum("s").alias("_s"), F.sum("ss").alias("_ss"))
    return agg.select(
        "window_start",
        plus_seconds(F.col("window_start"), length_seconds).alias("window_end"),
        *SERIES,
        "samples_count",
        (F.col("_s") / F.col("samples_count")).alias("mean_voltage"),
        F.sqrt(F.col("_ss") / F.col("samples_count")).alias("rms_voltage"),
    )
