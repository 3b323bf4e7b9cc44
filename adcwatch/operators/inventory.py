"""Raw-table catalog and audit operators.  Each is one or two aggregations with map-side
combining, so a hot series or batch is reduced inside every input partition before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.functions.rules import adc_quantize, invalid_reason, is_valid_sample
from adcwatch.functions.time import seconds_between
from adcwatch.operators.metrics import window_start

SERIES = ("device_id", "channel_id")


def series_inventory(raw: DataFrame) -> DataFrame:
    """Per series: rows, valid rows, distinct batches, time range and active 1-second windows.

    The rows are first reduced to one per (series, batch, valid window), so the two exact
    distinct counts run on that small intermediate instead of on every sample."""
    valid = is_valid_sample()
    step = (
        raw.where(F.col("device_id").isNotNull() & F.col("channel_id").isNotNull())
        .select(*SERIES, "batch_id", "event_time", valid.alias("_valid"),
                F.when(valid, window_start("event_time")).alias("_w"))
        .groupBy(*SERIES, "batch_id", "_w")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_valid").alias("nv"),
             F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
    )
    return step.groupBy(*SERIES).agg(
        F.sum("n").alias("rows"),
        F.sum("nv").alias("valid_rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("lo").alias("first_event_time"),
        F.max("hi").alias("last_event_time"),
        F.count_distinct("_w").alias("windows"),
    )


def batch_sample_rate(valid: DataFrame) -> DataFrame:
    """Effective sample rate per batch and channel: (distinct instants - 1) / span in seconds."""
    per = (
        valid.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id", *SERIES)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_distinct("event_time").alias("distinct_times"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    span = seconds_between("first_event_time", "last_event_time")
    rate = F.when(F.col("distinct_times") >= 2, (F.col("distinct_times") - 1) / span)
    return per.withColumn("effective_rate_hz", rate)


def duplicate_sample_report(raw: DataFrame) -> DataFrame:
    """Batches holding repeated rows: rows, distinct rows (all columns, null = null, NaN = NaN)
    and their difference.  The first aggregation collapses copies map-side."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        copies.groupBy("batch_id")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
    )


def late_arrival_report(raw: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per device and event day: rows, rows ingested more than ``late_seconds`` after capture and
    the worst delay."""
    lateness = seconds_between("event_time", "ingested_at")
    return (
        raw.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull() & F.col("ingested_at").isNotNull())
        .select("device_id", F.to_date("event_time").alias("day"), lateness.alias("lateness"))
        .groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lateness") > late_seconds).alias("late_rows"),
             F.max("lateness").alias("max_lateness_seconds"))
    )


def with_expected_code(raw: DataFrame) -> DataFrame:
    """Adds ``expected_code``: the code the converter gives for the row's voltage under the
    row's own resolution and reference voltage."""
    return raw.withColumn("expected_code", adc_quantize("voltage", F.col("reference_voltage"), F.col("adc_resolution")))


def adc_code_audit(raw: DataFrame) -> DataFrame:
    """Per series (null ids are their own group): stored codes that disagree with the code
    recomputed from the voltage, and the largest disagreement."""
    checked = F.col("adc_value").isNotNull() & F.col("expected_code").isNotNull()
    err = F.abs(F.col("adc_value").cast("long") - F.col("expected_code").cast("long"))
    return (
        with_expected_code(raw)
        .groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(checked).alias("checked_rows"),
            F.count_if(checked & (F.col("adc_value") != F.col("expected_code"))).alias("mismatched_rows"),
            F.coalesce(F.max(F.when(checked, err)), F.lit(0).cast("long")).alias("max_abs_error"),
        )
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot enter the metrics, with the first reason each fails validation."""
    return raw.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
