"""Column rules at their edges, metric invariants, partitioning independence and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from adcwatch.functions.rules import adc_quantize, clipping_flag, quality_label
from adcwatch.operators.metrics import valid_samples, window_metrics
from adcwatch.plans import metrics
from adcwatch.sources.readers import SchemaMismatch, read_raw_samples, table_path


@pytest.mark.parametrize(
    "voltage,vref,bits,code,flag",
    [
        (-0.5, 3.3, 12, 0, True),
        (0.0004, 3.3, 12, 0, True),
        (0.0005, 3.3, 12, 1, False),
        (1.65, 3.3, 12, 2048, False),
        (3.2995, 3.3, 12, 4094, False),
        (3.2996, 3.3, 12, 4095, True),
        (3.5, 3.3, 12, 4095, True),
        (2.5, 4095.0, 12, 2, False),  # half to even: 2.5 rounds to 2
        (float("nan"), 3.3, 12, 4095, True),
        (None, 3.3, 12, None, None),
        (1.0, 0.0, 12, None, None),
        (5.0, 5.0, 10, 1023, False),
    ],
)
def test_quantizer(spark, voltage, vref, bits, code, flag):
    df = spark.createDataFrame([(voltage, vref, bits)], "v double, vref double, bits int")
    r = df.select(adc_quantize("v", F.col("vref"), F.col("bits")).alias("code")).select(
        "code", clipping_flag("code").alias("flag")
    ).first()
    assert r.code == code
    if flag is not None and bits == 12:
        assert r.flag == flag


def test_label_thresholds_are_strict(spark):
    df = spark.createDataFrame([(0, 15.0, 0.1), (1, 99.0, 5.0), (0, 14.999, 5.0), (0, 30.0, 0.0999)], "c long, s double, p double")
    got = [r.l for r in df.select(quality_label(F.col("c"), F.col("s"), F.col("p")).alias("l")).collect()]
    assert got == ["normal", "clipping", "noisy", "signal_loss"]


def test_metric_invariants(spark, odd):
    raw = read_raw_samples(spark, table_path(odd, "adc_samples"))
    m = window_metrics(raw)
    assert m.agg(F.sum("samples_count")).first()[0] == valid_samples(raw).count()
    assert m.where((F.col("clipping_count") < 0) | (F.col("clipping_count") > F.col("samples_count"))).count() == 0
    for r in m.collect():
        n = r.samples_count
        expected = r.mean_voltage ** 2 + r.noise_level ** 2 * (n - 1) / n
        assert math.isclose(r.rms_voltage ** 2, expected, rel_tol=1e-6, abs_tol=1e-9)
    anomalies = metrics.signal_anomalies(spark, odd)
    assert anomalies.count() == m.where("quality_label != 'normal'").count()


def test_labels_do_not_depend_on_partitioning(spark, sf01):
    raw = read_raw_samples(spark, table_path(sf01, "adc_samples"))
    one = {tuple(r) for r in window_metrics(raw.coalesce(1)).select("window_start", "device_id", "channel_id", "quality_label").collect()}
    many = {tuple(r) for r in window_metrics(raw.repartition(13)).select("window_start", "device_id", "channel_id", "quality_label").collect()}
    assert one == many


def test_flagship_plan_shape(spark, sf01):
    plan = metrics.signal_window_metrics(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(event_time)" in plan
    assert "sample_index" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "Python" not in plan and "ArrowEval" not in plan


def test_schema_mismatch_is_an_error(spark, tmp_path):
    bad = str(tmp_path / "adc_samples.parquet")
    spark.range(3).select(F.col("id").alias("event_time")).write.parquet(bad)
    with pytest.raises(SchemaMismatch):
        read_raw_samples(spark, bad)


def _static_plan(spark, df) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_read_only_jobs_stay_in_the_jvm_and_scan_raw_once(spark, sf001):
    import re

    from adcwatch.__main__ import available

    writing = {"adcwatch.plans.jobs", "adcwatch.plans.incremental", "adcwatch.plans.learning", "adcwatch.plans.tables"}
    checked = 0
    for name, fn in sorted(available().items()):
        if fn.__module__ in writing or name in ("robust_series_baseline", "raw_table", "valid", "devices", "stored_metrics",
                                                 "stored_anomalies", "window_modes"):
            continue
        plan = _static_plan(spark, fn(spark, sf001))
        assert "EvalPython" not in plan, name
        assert len(re.findall(r"FileScan parquet[^\n]*adc_samples", plan)) <= 1, name
        checked += 1
    assert checked >= 45


def test_single_exchange_rewrites(spark, sf01):
    from adcwatch.plans import raw as raw_jobs
    from adcwatch.plans import windows

    dedup = _static_plan(spark, metrics.signal_window_metrics_dedup(spark, sf01))
    assert dedup.count("Exchange hashpartitioning") == 1
    corr = _static_plan(spark, raw_jobs.channel_correlation(spark, sf01))
    # One exchange places the samples (the self-join's second side reuses it), one carries the
    # small per-pair partial aggregates.
    real = [line for line in corr.split("\n") if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert corr.count("ReusedExchange") == 1 and len(real) == 2
    top = _static_plan(spark, windows.top_noisy_windows(spark, sf01))
    assert "WindowGroupLimit" in top and "Partial" in top
