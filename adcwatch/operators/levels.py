"""Changes in the level of window quality: the moment it shifted, its dependence on thresholds, and its
difference between two registrations of a device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.config import NORMAL
from adcwatch.operators.joins import broadcast_if_small
from adcwatch.operators.metrics import valid_samples, window_metrics
from adcwatch.operators.ordered import scan
from adcwatch.schemas import SERIES_KEY

#: Differences of SNR, and of explained shares, that count as none.
EQUAL = 1e-6


def level_shift(windows: DataFrame, value: str = "snr_db") -> DataFrame:
    """Per series, the one moment that divides its windows best into an earlier and a later level of
    ``value``: the split with the least squared differences from the two means, the earliest of equal ones.

    Running sums over days (``operators.ordered``) give every split's two means at once."""
    stats = windows.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count("*")).alias("total"), (F.max(value) - F.min(value)).alias("range")
    )
    stats = stats.where(F.col("range") > EQUAL).drop("range")
    centred = windows.select(*SERIES_KEY, "window_start", value).join(broadcast_if_small(stats), list(SERIES_KEY))
    centred = centred.withColumn("x", F.col(value) - F.col("mean"))
    splits = (
        scan(centred, SERIES_KEY, "window_start", sums={"upto": F.lit(1), "sum": "x"})
        .selectExpr("*", "upto - 1 AS k", "sum - x AS before")
        .where("k > 0")  # the split lies before this window
        .selectExpr(
            *SERIES_KEY, "window_start AS shifted_at", "k AS windows_before", "n - k AS windows_after",
            "mean + before / k AS mean_snr_before", "mean - before / (n - k) AS mean_snr_after",
            "before * before * n / (k * (n - k)) / total AS explained",
        )
        .checkpoint()
    )
    best = splits.groupBy(*SERIES_KEY).agg(F.max("explained").alias("most"))
    near = splits.join(broadcast_if_small(best), list(SERIES_KEY)).where(F.col("explained") >= F.col("most") - EQUAL).drop("most")
    rest = [c for c in splits.columns if c not in SERIES_KEY]
    return near.groupBy(*SERIES_KEY).agg(F.min(F.struct(*rest)).alias("first")).select(*SERIES_KEY, "first.*")


def tune_thresholds(windows: DataFrame, snr_db=range(31), peak_to_peak_mv=range(50, 501, 50)) -> DataFrame:
    """How many faulty and healthy windows every pair of label thresholds would report.

    ``windows`` are metrics with ``signal_mode``, the true state.  Whether a window is reported depends only on how
    many thresholds of either kind it undercuts, so one pass counts windows by these two numbers and the
    pairs are judged on the few counts."""
    grid = F.expr(f"flatten(transform({_numbers(snr_db)}, s -> transform({_numbers(peak_to_peak_mv)}, p -> named_struct('s', s, 'p', p))))")
    passed_snr = F.expr(f"size(filter({_numbers(snr_db)}, s -> snr_db >= s))")
    passed_range = F.expr(f"size(filter({_numbers(peak_to_peak_mv)}, p -> peak_to_peak >= p / 1000D))")
    counts = windows.groupBy(
        (F.col("signal_mode") != NORMAL).alias("faulty"), (F.col("clipping_count") > 0).alias("clipped"), passed_snr.alias("i"), passed_range.alias("j")
    ).agg(F.count("*").alias("n"))
    none = windows.sparkSession.sql("SELECT false AS faulty, false AS clipped, 0 AS i, 0 AS j, 0L AS n")  # so that all pairs appear
    pairs = counts.union(none).withColumn("t", F.explode(grid)).select("*", "t.*")
    places = f"array_position({_numbers(snr_db)}, s) > i OR array_position({_numbers(peak_to_peak_mv)}, p) > j"
    alarmed = F.col("clipped") | F.expr(places)
    n = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    judged = pairs.groupBy(F.col("s").alias("min_snr_db"), F.col("p").alias("min_peak_to_peak_mv")).agg(
        n(F.col("faulty") & alarmed).alias("true_alarms"), n(~F.col("faulty") & alarmed).alias("false_alarms"), n(F.col("faulty") & ~alarmed).alias("missed")
    )
    return judged.selectExpr(
        "*", "try_divide(true_alarms, true_alarms + false_alarms) AS precision", "try_divide(true_alarms, true_alarms + missed) AS recall"
    )


def _numbers(values) -> str:
    """Ascending whole numbers as an SQL array."""
    return f"array({', '.join(map(str, sorted(values)))})"


def registration_impact(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per registration that replaced an earlier one of its device: window quality under both.

    Registrations without a time of installation don't count.  Only samples of devices that registered again
    reach the aggregation; each window finds its registration by counting the earlier ones."""
    order = Window.partitionBy("device_id").orderBy("installed_at")
    known = devices.where("device_id IS NOT NULL AND installed_at IS NOT NULL").dropDuplicates(["device_id", "installed_at"])
    known = known.select("device_id", "installed_at", "firmware", "adc_resolution", F.row_number().over(order).alias("number"))
    again = known.groupBy("device_id").agg(F.collect_list("installed_at").alias("since"), F.count("*").alias("registrations")).where("registrations > 1")
    again = broadcast_if_small(again.drop("registrations"))

    windows = window_metrics(valid_samples(raw).join(again.select("device_id"), "device_id", "left_semi"), assume_valid=True)
    placed = windows.join(again, "device_id").withColumn("number", F.expr("size(filter(since, t -> t <= window_start))"))
    quality = placed.groupBy("device_id", "number").agg(
        F.count("*").alias("windows"), (F.count_if(F.col("quality_label") != NORMAL) / F.count("*")).alias("share"), F.avg("snr_db").alias("snr")
    )
    judged = known.join(quality, ["device_id", "number"], "left")
    previous = lambda c: F.lag(c).over(order)
    pairs = judged.select(
        "device_id", "installed_at",
        previous("firmware").alias("old_firmware"), F.col("firmware").alias("new_firmware"),
        previous("adc_resolution").alias("old_resolution"), F.col("adc_resolution").alias("new_resolution"),
        F.coalesce(previous("windows"), F.lit(0)).alias("windows_before"), F.coalesce("windows", F.lit(0)).alias("windows_after"),
        previous("share").alias("anomaly_share_before"), F.col("share").alias("anomaly_share_after"),
        previous("snr").alias("mean_snr_before"), F.col("snr").alias("mean_snr_after"), "number",
    )
    return pairs.where("number > 1").drop("number")
