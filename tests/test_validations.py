"""Validation rules on hand-built rows (values made up for the test), one case per check and
the order in which checks win."""

from __future__ import annotations

import datetime as dt

from adcwatch import schemas
from adcwatch.operators.checks import anomaly_log_problems, stored_metrics_problems

T = dt.datetime(2026, 3, 10)
CLIP, NOISY, LOSS = (
    "ADC clipping was detected in the signal window",
    "Signal-to-noise ratio is below the threshold",
    "Signal amplitude is too low, possible signal loss",
)


def test_anomaly_log_checks(spark):
    rows = [
        (T, "d", "c", "clipping", "clipping_count", 3.0, CLIP, None),
        (T, "d", "c", "noisy", "snr_db", 9.0, NOISY, None),
        (T, "d", "c", "signal_loss", "peak_to_peak", 0.05, LOSS, None),
        (T, "d", None, "noisy", "snr_db", 9.0, NOISY, "null_value"),
        (T, "d", "c", "Noisy", "snr_db", 9.0, NOISY, "unknown_type"),
        (T, "d", "c", "noisy", "peak_to_peak", 9.0, NOISY, "wrong_metric"),
        (T, "d", "c", "noisy", "snr_db", 9.0, NOISY + " ", "wrong_description"),
        (T, "d", "c", "clipping", "clipping_count", 3.0, CLIP.upper(), "wrong_description"),
        (T, "d", "c", "noisy", "snr_db", 17.5, NOISY, "value_out_of_rule"),
        (T, "d", "c", "clipping", "clipping_count", 0.0, CLIP, "value_out_of_rule"),
        (T, "d", "c", "signal_loss", "peak_to_peak", 0.1, LOSS, "value_out_of_rule"),
        (T, "d", "c", "noisy", "peak_to_peak", 17.5, NOISY, "wrong_metric"),
    ]
    df = spark.createDataFrame([r[:7] for r in rows], schemas.ANOMALIES)
    got = sorted((r.anomaly_type, r.metric_name, r.metric_value, r.description, r.problem) for r in anomaly_log_problems(df).collect())
    expected = sorted((r[3], r[4], r[5], r[6], r[7]) for r in rows if r[7])
    assert got == expected


def test_stored_metric_checks(spark):
    def m(label, n=10, clip=0, lo=1.0, hi=2.0, p2p=1.0, snr=20.0, device="d"):
        return (T, device, "c", n, 1.5, 1.6, lo, hi, p2p, 0.1, snr, clip, label)

    rows = [
        (m("normal"), None),
        (m("noisy", snr=14.0), None),
        (m("normal", device=None), "null_value"),
        (m("normal", n=0), "bad_count"),
        (m("clipping", n=3, clip=4), "bad_count"),
        (m("normal", lo=2.5, hi=2.0, p2p=-0.5), "bad_range"),
        (m("normal", p2p=1.001), "bad_range"),
        (m("normal", snr=17.0, p2p=0.05, lo=1.0, hi=1.05), "wrong_label"),
        (m("noisy", snr=17.0), "wrong_label"),
    ]
    df = spark.createDataFrame([r for r, _ in rows], schemas.WINDOW_METRICS)
    got = sorted((str(r.device_id), r.quality_label, r.problem) for r in stored_metrics_problems(df).collect())
    expected = sorted((str(r[1]), r[12], p) for r, p in rows if p)
    assert got == expected
