"""The fleet as a whole: each device's state, what faulty devices have in common, and converter errors."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.config import NORMAL
from adcwatch.functions.rules import clipping_flag, is_valid_sample
from adcwatch.functions.time import EPOCH_NTZ
from adcwatch.operators.joins import broadcast_if_small
from adcwatch.operators.metrics import valid_samples, window_metrics
from adcwatch.operators.registry import current_registration
from adcwatch.schemas import SERIES_KEY

ATTRIBUTES = ("model", "site", "firmware", "adc_resolution", "sample_rate_hz")


def device_report(raw: DataFrame, devices: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per device id that any table holds: registration, data received, signal quality, worst channel and
    logged anomalies.  Rows without a device id are left out.

    One pass over the samples makes windows that also count their invalid rows.  Every table is reduced to
    a row per device before they meet, so a busy device costs no more than others."""
    rows = raw.withColumns({
        "voltage": F.when(is_valid_sample(), F.col("voltage")), "seen": F.col("event_time"), "event_time": F.coalesce("event_time", F.expr(EPOCH_NTZ)),
    })
    counts = {"valid": F.count("voltage"), "seen": F.max("seen")}
    windows = window_metrics(rows, clipped=clipping_flag() & F.col("voltage").isNotNull(), assume_valid=True, extra=counts, extra_columns=("seen",))
    whole = F.col("valid") > 0
    channels = windows.groupBy(*SERIES_KEY).agg(
        F.count_if(whole).alias("w"), F.count_if(whole & (F.col("quality_label") != NORMAL)).alias("a"),
        F.sum("samples_count").alias("samples"), F.sum("valid").alias("valid"), F.max("seen").alias("seen"),
    )
    order = F.when(F.col("w") > 0, F.struct(-F.try_divide("a", "w"), -F.col("w"), "channel_id"))
    parts = [
        channels.groupBy("device_id").agg(
            F.sum("samples").alias("samples"), (F.sum("samples") - F.sum("valid")).alias("invalid_samples"), F.max("seen").alias("last_event_time"),
            F.sum("w").alias("windows"), F.sum("a").alias("anomaly_windows"), F.min_by("channel_id", order).alias("worst"),
        ),
        current_registration(devices, ("model", "site", "retired_at")).withColumn("registered", F.lit(True)),
        anomalies.groupBy("device_id").agg(F.count("*").alias("logged_anomalies")),
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    number = lambda c: F.coalesce(F.max(c), F.lit(0)).alias(c)
    value = lambda c: F.max(c).alias(c)
    return together.where("device_id IS NOT NULL").groupBy("device_id").agg(
        F.coalesce(F.max("registered"), F.lit(False)).alias("registered"), value("model"), value("site"), value("retired_at"), number("samples"), number("invalid_samples"),
        value("last_event_time"), number("windows"), number("anomaly_windows"), F.when(F.max("anomaly_windows") > 0, F.max("worst")).alias("worst_channel"), number("logged_anomalies"),
    )


def fault_concentration(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """For every attribute value, and every pair of them that a device has: how much more often its devices are faulty
    than all others.  ``strength`` is that difference in standard errors.  Each device counts once, by its
    share of faulty windows and its current registration."""
    shares = windows.groupBy("device_id").agg((F.count_if(F.col("quality_label") != NORMAL) / F.count("*")).alias("share"))
    known = shares.join(broadcast_if_small(current_registration(devices, ATTRIBUTES)), "device_id")
    total = known.agg(F.count("*").alias("n"), F.sum("share").alias("sum"), F.when(F.max("share") > F.min("share"), F.stddev_samp("share")).alias("spread"))
    named = lambda i, c=None: [F.lit(c).cast("string").alias(f"attribute_{i}"), (F.col(c).cast("string") if c else F.lit(None).cast("string")).alias(f"value_{i}")]
    groups = [F.struct(*named(1, a), *named(2)) for a in ATTRIBUTES] + [F.struct(*named(1, a), *named(2, b)) for a, b in itertools.combinations(ATTRIBUTES, 2)]
    key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    found = known.select("share", F.inline(F.array(*groups))).groupBy(*key).agg(F.count("*").alias("devices"), F.avg("share").alias("mean_share"), F.sum("share").alias("own"))
    found = found.crossJoin(F.broadcast(total)).withColumn("others", F.col("n") - F.col("devices"))  # one row
    found = found.withColumn("rest_share", F.when(F.col("others") > 0, (F.col("sum") - F.col("own")) / F.col("others")))
    error = F.col("spread") * F.sqrt(1 / F.col("devices") + F.try_divide(F.lit(1), F.col("others")))
    return found.select(*key, "devices", "mean_share", "rest_share", ((F.col("mean_share") - F.col("rest_share")) / error).alias("strength"))


def converter_calibration(raw: DataFrame) -> DataFrame:
    """Per series: gain and offset of its converter by a least-squares line from voltages to what the codes stand for.

    Codes at either rail say nothing about the level and are left out.  Residuals below 0.00001 V are rounding errors."""
    top = F.pow(F.lit(2.0), F.col("adc_resolution")) - 1
    usable = valid_samples(raw).where((F.col("reference_voltage") > 0) & (F.col("adc_value") > 0) & (F.col("adc_value") < top))
    points = usable.select(*SERIES_KEY, F.col("voltage").alias("x"), (F.col("adc_value") * F.col("reference_voltage") / top).alias("y"))
    sums = points.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("samples"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.covar_pop("x", "y").alias("xy"), F.var_pop("y").alias("yy"),
        F.when(F.max("x") > F.min("x"), F.var_pop("x")).alias("xx"),
    )
    return sums.withColumn("gain", F.col("xy") / F.col("xx")).selectExpr(
        *SERIES_KEY, "samples", "gain", "my - gain * mx AS offset_voltage", "sqrt(greatest(0D, IF(xx IS NULL, NULL, yy - gain * xy))) AS r"
    ).selectExpr(*SERIES_KEY, "samples", "gain", "offset_voltage", "CASE WHEN gain IS NULL THEN NULL WHEN r < 1e-5 THEN 0D ELSE r END AS residual_rms")
