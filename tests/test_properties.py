"""Property test: window metrics of random samples (values made up by the generator) equal a
direct numpy computation, however the input is partitioned."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adcwatch import schemas
from adcwatch.operators.metrics import window_metrics

T0 = dt.datetime(2026, 3, 2)

sample = st.tuples(
    st.integers(0, 3999),                                   # milliseconds after T0
    st.sampled_from(["a", "b"]),                            # device
    st.sampled_from(["ch_1", "CH_1"]),                      # channel
    st.one_of(st.just(1.65), st.floats(-1.0, 4.5, allow_nan=False)),
    st.integers(0, 4095),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sample, min_size=1, max_size=60), st.integers(1, 9))
def test_window_metrics_match_numpy(spark, rows, parts):
    data = [(T0 + dt.timedelta(milliseconds=ms), d, c, i, 12, 3.3, code, v, None, 1, T0)
            for i, (ms, d, c, v, code) in enumerate(rows)]
    got = {(r.window_start, r.device_id, r.channel_id): r
           for r in window_metrics(spark.createDataFrame(data, schemas.RAW_SAMPLES).repartition(parts)).collect()}
    groups: dict = {}
    for t, d, c, _, _, _, code, v, *_ in data:
        groups.setdefault((t.replace(microsecond=0), d, c), []).append((v, code))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        v = np.array([x for x, _ in vals])
        n = len(v)
        noise = float(v.std(ddof=1)) if n > 1 and v.max() > v.min() else 0.0
        rms = math.sqrt(float((v * v).mean()))
        snr = 20 * math.log10(rms / noise) if noise > 0 else 0.0
        clipped = sum(1 for _, code in vals if code <= 0 or code >= 4095)
        r = got[k]
        assert r.samples_count == n and r.clipping_count == clipped
        assert math.isclose(r.mean_voltage, float(v.mean()), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.rms_voltage, rms, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.noise_level, noise, rel_tol=1e-7, abs_tol=1e-9)
        assert math.isclose(r.snr_db, snr, rel_tol=1e-7, abs_tol=1e-7)
        assert r.peak_to_peak == float(v.max() - v.min())
        label = "clipping" if clipped else "noisy" if snr < 15 else "signal_loss" if v.max() - v.min() < 0.1 else "normal"
        assert r.quality_label == label


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.just(float("nan")), st.floats(-2.0, 7.0, allow_nan=False)),
                          st.sampled_from([3.3, 5.0, 1.8, 0.0]), st.sampled_from([8, 10, 12, 16])), min_size=1, max_size=40))
def test_quantizer_matches_python_rounding(spark, rows):
    from pyspark.sql import functions as F

    from adcwatch.functions.rules import adc_quantize

    df = spark.createDataFrame(rows, "v double, vref double, bits int")
    got = [r.code for r in df.select(adc_quantize("v", F.col("vref"), F.col("bits")).alias("code")).collect()]
    for (v, vref, bits), code in zip(rows, got):
        top = 2 ** bits - 1
        if v is None or vref <= 0:
            assert code is None
        elif math.isnan(v):
            assert code == top
        else:
            # Python's round() is half to even, as the converter model specifies.
            assert code == round(min(max(v, 0.0), vref) / vref * top)
