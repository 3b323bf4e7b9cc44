"""Device-registry operators: the current registration and its joins with samples and windows.

The registry is tiny next to the samples, and every join here is shaped so the big side is
aggregated first (per device or per device and setting) and the join runs on the small result,
or the registry is broadcast after a size check.  Either way no sample is shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.config import NORMAL
from adcwatch.functions.time import seconds_between
from adcwatch.operators.joins import broadcast_if_small
from adcwatch.session import ensure_checkpoint_dir


def current_registration(devices: DataFrame, columns=("model", "site", "firmware", "adc_resolution", "reference_voltage")) -> DataFrame:
    """One row per device: its registration with the latest ``installed_at``.  Rows equal in
    device and installation time are copies, so ties need no further rule.  Planned as a
    partial ``max_by`` aggregate, not a sort."""
    latest = F.max_by(F.struct(*columns), "installed_at").alias("r")
    return devices.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(latest).select("device_id", "r.*")


def enrich_with_registry(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """Windows with model, site and firmware of the device's current registration; windows of an
    unregistered device keep null attributes and ``registered`` false."""
    reg = current_registration(devices, ("model", "site", "firmware")).withColumn("registered", F.lit(True))
    out = windows.join(broadcast_if_small(reg), "device_id", "left")
    cols = [c for c in windows.columns] + ["model", "site", "firmware"]
    return out.select(*cols, F.coalesce(F.col("registered"), F.lit(False)).alias("registered"))


def unregistered_devices(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices that send samples but have no registry row (exact id comparison)."""
    per_device = (
        raw.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
    )
    known = devices.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    return per_device.join(broadcast_if_small(known), "device_id", "left_anti")


def registry_conflicts(devices: DataFrame) -> DataFrame:
    """Devices registered more than once, with the number of distinct acquisition settings
    claimed (a null setting equals a null)."""
    settings = F.struct("adc_resolution", "reference_voltage", "sample_rate_hz", "channel_count")
    return (
        devices.groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct(settings).alias("distinct_settings"),
            F.min("installed_at").alias("first_installed_at"),
            F.max("installed_at").alias("last_installed_at"),
        )
        .where(F.col("registrations") >= 2)
    )


def settings_mismatch(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered devices whose samples report another resolution or reference voltage than the
    current registration (null against a value differs).  Samples are first reduced to one row
    per device and setting pair, so the join sees a few rows per device."""
    per_setting = raw.groupBy("device_id", "adc_resolution", "reference_voltage").agg(F.count(F.lit(1)).alias("n"))
    reg = current_registration(devices, ("adc_resolution", "reference_voltage")).select(
        "device_id",
        F.col("adc_resolution").alias("registered_resolution"),
        F.col("reference_voltage").alias("registered_reference_voltage"),
    )
    joined = per_setting.join(broadcast_if_small(reg), "device_id", "inner")
    same = F.col("adc_resolution").eqNullSafe(F.col("registered_resolution")) & F.col("reference_voltage").eqNullSafe(
        F.col("registered_reference_voltage")
    )
    return (
        joined.groupBy("device_id", "registered_resolution", "registered_reference_voltage")
        .agg(F.sum("n").alias("rows"), F.sum(F.when(same, 0).otherwise(F.col("n"))).alias("mismatched_rows"))
        .where(F.col("mismatched_rows") > 0)
        .select("device_id", "rows", "mismatched_rows", "registered_resolution", "registered_reference_voltage")
    )


def stale_devices(raw: DataFrame, devices: DataFrame, silent_hours: float = 24.0) -> DataFrame:
    """Registered devices silent for more than ``silent_hours`` before the newest sample of the
    whole table, or never seen."""
    # One aggregation per device (the null device included, so its rows still count towards the
    # newest time); the reference time is the newest of those maxima.  The per-device rows are
    # checkpointed because both the reference and the join read them.
    ensure_checkpoint_dir(raw.sparkSession)
    last_seen = raw.groupBy("device_id").agg(F.max("event_time").alias("last_event_time")).checkpoint()
    reference = last_seen.select(F.max("last_event_time")).scalar()
    known = devices.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    out = known.join(last_seen, "device_id", "left").select(
        "device_id", "last_event_time", (seconds_between(F.col("last_event_time"), reference) / 3600.0).alias("silent_hours")
    )
    return out.where(F.col("silent_hours").isNull() | (F.col("silent_hours") > silent_hours))


def site_quality_rollup(windows: DataFrame, devices: DataFrame) -> DataFrame:
    """Window counts and anomaly share by (site, model), by site, and overall.  Windows are
    reduced per device before the registry join, and the rollup runs on per-(site, model) sums."""
    per_device = windows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("w"), F.count_if(F.col("quality_label") != NORMAL).alias("a")
    )
    reg = current_registration(devices, ("model", "site"))
    per_group = (
        per_device.join(broadcast_if_small(reg), "device_id", "left")
        .groupBy("site", "model")
        .agg(F.sum("w").alias("w"), F.sum("a").alias("a"))
    )
    rolled = per_group.rollup("site", "model").agg(
        F.sum("w").alias("windows"), F.sum("a").alias("anomaly_windows"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(
        "site",
        "model",
        level.cast("int").alias("level"),
        F.col("windows").cast("long").alias("windows"),
        F.col("anomaly_windows").cast("long").alias("anomaly_windows"),
        (F.col("anomaly_windows") / F.col("windows")).alias("anomaly_share"),
    )


def snr_percentiles_by_model(windows: DataFrame, devices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of window SNR per hardware model (null model is its
    own group).  ``percentile_approx`` keeps a bounded quantile sketch per group and merges them
    across partitions; its rank error is at most n / accuracy."""
    reg = current_registration(devices, ("model",))
    enriched = windows.select("device_id", "snr_db").join(broadcast_if_small(reg), "device_id", "left")
    q = F.percentile_approx("snr_db", [0.5, 0.9], accuracy)
    return (
        enriched.groupBy("model")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("q"))
        .select("model", "windows", F.col("q")[0].alias("p50_snr"), F.col("q")[1].alias("p90_snr"))
    )


def sample_rate_mismatch(batch_rates: DataFrame, devices: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Batch channels whose measured sample rate differs from the current registration's
    ``sample_rate_hz`` by more than ``tolerance`` (relative).  Works on the per-batch rates, one
    row per batch and channel, joined with the registry after a size check."""
    reg = current_registration(devices, ("sample_rate_hz",)).select("device_id", F.col("sample_rate_hz").alias("registered_rate_hz"))
    joined = batch_rates.where(F.col("effective_rate_hz").isNotNull()).join(broadcast_if_small(reg), "device_id")
    rate = F.when(F.col("registered_rate_hz") > 0, F.col("registered_rate_hz"))
    deviation = (F.col("effective_rate_hz") - rate) / rate
    return (
        joined.where(F.col("registered_rate_hz") > 0)
        .withColumn("relative_deviation", deviation)
        .where(F.abs(F.col("relative_deviation")) > tolerance)
        .select("batch_id", "device_id", "channel_id", "samples", "effective_rate_hz",
                F.col("registered_rate_hz").cast("int").alias("registered_rate_hz"), "relative_deviation")
    )


def retired_device_activity(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices whose current registration is retired but which sent samples after
    ``retired_at``.  Samples are reduced per device before the join."""
    reg = current_registration(devices, ("retired_at",)).where(F.col("retired_at").isNotNull())
    joined = raw.select("device_id", "event_time").join(broadcast_if_small(reg), "device_id")
    return (
        joined.where(F.col("event_time") > F.col("retired_at"))
        .groupBy("device_id", "retired_at")
        .agg(F.count(F.lit(1)).alias("rows_after_retirement"), F.min("event_time").alias("first_event_after"),
             F.max("event_time").alias("last_event_after"))
    )


def channel_count_mismatch(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """Registered devices whose samples carry more distinct channel ids (compared exactly, so
    case variants count separately) than the current registration's ``channel_count``.  The
    channels are reduced to distinct (device, channel) pairs first; a device has a handful."""
    pairs = raw.where(F.col("device_id").isNotNull() & F.col("channel_id").isNotNull()).select("device_id", "channel_id").distinct()
    observed = pairs.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("observed_channels"), F.sort_array(F.collect_list("channel_id")).alias("channel_ids")
    )
    reg = current_registration(devices, ("channel_count",)).select("device_id", F.col("channel_count").alias("registered_channels"))
    return observed.join(broadcast_if_small(reg), "device_id").where(F.col("observed_channels") > F.col("registered_channels")).select(
        "device_id", "registered_channels", "observed_channels", "channel_ids"
    )
