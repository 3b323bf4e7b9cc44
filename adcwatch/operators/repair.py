"""One trustworthy row per window from a stored metrics table, and periods made of such rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.config import NORMAL
from adcwatch.functions.rules import noise_level, quality_label, snr_db
from adcwatch.functions.time import hour_start
from adcwatch.schemas import METRIC_COLUMNS, WINDOW_KEY


def choose_rows(stored: DataFrame) -> DataFrame:
    """Distinct stored rows with ``stays``: true for one row of each window, the one with the lowest SNR, so that no
    fault is hidden.  Ties go to the lowest value in the first column that differs; NaN is above every number.

    Repeats vanish before rows are brought together by window."""
    rank = F.struct("snr_db", *[c for c in METRIC_COLUMNS if c not in WINDOW_KEY])
    best = F.row_number().over(Window.partitionBy(*WINDOW_KEY).orderBy(rank))
    return stored.distinct().withColumn("stays", best == 1)


def present_label() -> Column:
    """The label that the present rule gives to a stored row."""
    return quality_label(F.col("clipping_count"), F.col("snr_db"), F.col("peak_to_peak"))


def roll_up(windows: DataFrame) -> DataFrame:
    """Per clock hour and per calendar date and series: the measures that all of its samples together would give.

    Counts, means and squares add up, so one pass serves both periods, and hours combine to days exactly
    as windows do.  The noise of a period combines each window's own spread with the spread of the means."""
    n, mean = F.col("samples_count"), F.col("mean_voltage")
    starts = {"hour": hour_start("window_start"), "day": F.to_date("window_start").cast("timestamp_ntz")}
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), start.alias("period_start")) for p, start in starts.items()]))
    keyed = windows.where("samples_count >= 1").withColumn("p", periods).select("*", "p.*")
    sums = keyed.groupBy("period", "period_start", "device_id", "channel_id").agg(
        F.count("*").alias("windows"), F.count_if(F.col("quality_label") != NORMAL).alias("anomaly_windows"), F.sum(n).alias("samples_count"),
        (F.sum(n * mean) / F.sum(n)).alias("mean_voltage"), F.sqrt(F.sum(n * F.col("rms_voltage") ** 2) / F.sum(n)).alias("rms_voltage"),
        F.min("min_voltage").alias("min_voltage"), F.max("max_voltage").alias("max_voltage"), F.sum("clipping_count").alias("clipping_count"),
        F.sum((n - 1) * F.col("noise_level") ** 2 + n * mean**2).alias("squares"),
    )
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("squares") - n * mean**2) / F.nullif(n - 1, F.lit(0)))
    out = sums.withColumn("noise_level", noise_level(spread, F.col("min_voltage"), F.col("max_voltage")))
    return out.select(
        "period", "period_start", "device_id", "channel_id", "windows", "anomaly_windows", "samples_count", "mean_voltage", "rms_voltage",
        "min_voltage", "max_voltage", "noise_level", snr_db(F.col("rms_voltage"), F.col("noise_level")).alias("snr_db"), "clipping_count",
    )
