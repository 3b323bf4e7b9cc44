"""Window metrics against their DuckDB statements and hand-computed windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adcwatch.operators.metrics import window_metrics
from adcwatch.plans import metrics as plans
from adcwatch.schemas import RAW_SAMPLES
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_flagship_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(plans.signal_window_metrics(spark, d), d, plans.SIGNAL_WINDOW_METRICS_SQL)


def test_minute_windows(spark, sf01):
    assert_matches_sql(plans.window_metrics_minute(spark, sf01), sf01, plans.WINDOW_METRICS_MINUTE_SQL)


def test_dedup_windows(spark, odd):
    assert_matches_sql(plans.signal_window_metrics_dedup(spark, odd), odd, plans.SIGNAL_WINDOW_METRICS_DEDUP_SQL)


def test_resolution_aware(spark, odd):
    assert_matches_sql(plans.resolution_aware_clipping(spark, odd), odd, plans.RESOLUTION_AWARE_CLIPPING_SQL)


def test_latest_samples(spark, sf01):
    assert_matches_sql(plans.latest_samples_metrics(spark, sf01), sf01, plans.LATEST_SAMPLES_METRICS_SQL)


def test_anomalies(spark, sf01):
    assert_matches_sql(plans.signal_anomalies(spark, sf01), sf01, plans.SIGNAL_ANOMALIES_SQL)


T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _window(spark, voltages, codes=None):
    rows = []
    for i, v in enumerate(voltages):
        code = codes[i] if codes else 2000
        rows.append((T0 + dt.timedelta(milliseconds=i), "d", "c", i, 12, 3.3, code, v, None, 1, T0))
    df = spark.createDataFrame(rows, RAW_SAMPLES)
    return window_metrics(df).collect()[0]


@pytest.mark.parametrize(
    "name,voltages,codes,mean,rms,p2p,noise,snr,clipped,label",
    [
        ("healthy", [1.5, 1.75, 2.0], None, 1.75, 1.761865, 0.5, 0.25, 16.960650, 0, "normal"),
        ("wide", [1.0, 2.0, 3.0], None, 2.0, 2.160247, 2.0, 1.0, 6.690068, 0, "noisy"),
        ("rails", [-0.5, 1.5, 3.5], [0, 1861, 4095], 1.5, 2.217356, 4.0, 2.0, 0.896108, 2, "clipping"),
        ("quiet", [1.64, 1.65, 1.66], None, 1.65, 1.650020, 0.02, 0.01, 44.349785, 0, "signal_loss"),
        ("single", [1.65], None, 1.65, 1.65, 0.0, 0.0, 0.0, 0, "noisy"),
        ("flat", [0.19, 0.19, 0.19], None, 0.19, 0.19, 0.0, 0.0, 0.0, 0, "noisy"),
        ("edge", [1.6, 1.7], None, 1.65, 1.650757, 0.1, 0.070711, 27.363965, 0, "signal_loss"),
    ],
)
def test_hand_computed_windows(spark, name, voltages, codes, mean, rms, p2p, noise, snr, clipped, label):
    r = _window(spark, voltages, codes)
    assert r.samples_count == len(voltages)
    assert r.mean_voltage == pytest.approx(mean, abs=1e-6)
    assert r.rms_voltage == pytest.approx(rms, abs=1e-6)
    assert r.peak_to_peak == pytest.approx(p2p, abs=1e-6)
    assert r.noise_level == pytest.approx(noise, abs=1e-6)
    assert r.snr_db == pytest.approx(snr, abs=1e-6)
    assert r.clipping_count == clipped
    assert r.quality_label == label


def test_flat_window_split_over_partitions(spark):
    """Merged partial standard deviations of a constant leave a tiny residue; the guard keeps the
    window at zero noise and the ``noisy`` label."""
    df = spark.range(0, 1000, 1, 7).select(
        F.lit(T0).cast("timestamp_ntz").alias("event_time"), F.lit("d").alias("device_id"), F.lit("c").alias("channel_id"),
        F.col("id").alias("sample_index"), F.lit(12).alias("adc_resolution"), F.lit(3.3).alias("reference_voltage"),
        F.lit(236).alias("adc_value"), F.lit(0.19).alias("voltage"), F.lit(None).cast("string").alias("signal_mode"),
        F.lit(1).cast("long").alias("batch_id"), F.lit(T0).cast("timestamp_ntz").alias("ingested_at"),
    )
    r = window_metrics(df).collect()[0]
    assert (r.noise_level, r.snr_db, r.quality_label) == (0.0, 0.0, "noisy")


def test_window_edges_and_ids(spark):
    rows = [
        (T0 + dt.timedelta(milliseconds=999), "d", "ch_1", 0, 12, 3.3, 2000, 1.6, None, 1, T0),
        (T0 + dt.timedelta(seconds=1), "d", "ch_1", 1, 12, 3.3, 2000, 1.6, None, 1, T0),
        (T0, "e", "ch_1", 0, 12, 3.3, 2000, 1.6, None, 1, T0),
        (T0, "e", "CH_1", 0, 12, 3.3, 2000, 1.6, None, 1, T0),
        (T0, "e", "CH_1", 1, 12, 3.3, None, 1.6, None, 1, T0),
        (T0, "e", "CH_1", 2, 12, 3.3, 4095, float("nan"), None, 1, T0),
    ]
    out = window_metrics(spark.createDataFrame(rows, RAW_SAMPLES)).collect()
    assert len(out) == 4
    assert sum(r.samples_count for r in out) == 4
