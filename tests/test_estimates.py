"""Queries whose output is approximate or learned: checked against exact brute-force values
computed here, contract-style error bounds, or held-out accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from adcwatch.plans import raw, registry, windows
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, VALID_SAMPLES_SQL
from tests.conftest import duck


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float = 0.01) -> bool:
    n = len(values)
    lo, hi = (values < v).sum(), (values <= v).sum()
    return lo - tol * n <= q * n <= hi + tol * n


def test_voltage_quantiles_within_rank_bound(spark, sf01):
    got = raw.voltage_quantiles_approx(spark, sf01).toPandas()
    v = duck(sf01).execute(
        f"SELECT date_trunc('hour', event_time) AS hour_start, device_id, channel_id, voltage FROM ({VALID_SAMPLES_SQL})"
    ).df()
    groups = {k: g["voltage"].to_numpy() for k, g in v.groupby(["hour_start", "device_id", "channel_id"])}
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = groups[(pd.Timestamp(r.hour_start), r.device_id, r.channel_id)]
        assert r.samples == len(vals)
        for q, x in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, x, q)


def test_distinct_series_estimate(spark, odd):
    got = {r.hour_start: (r.rows, r.series_estimate) for r in raw.distinct_series_per_hour_approx(spark, odd).collect()}
    exact = duck(odd).execute(
        f"SELECT date_trunc('hour', event_time), count(*), count(DISTINCT (device_id, channel_id)) FROM ({VALID_SAMPLES_SQL}) GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for h, n, s in exact:
        rows, est = got[h]
        assert rows == n
        assert abs(est - s) <= (1 if s < 20 else 0.05 * s)


def test_snr_percentiles_by_model(spark, sf01):
    got = registry.snr_percentiles_by_model(spark, sf01).collect()
    df = duck(sf01).execute(
        f"""SELECT r.model, m.snr_db FROM ({SIGNAL_WINDOW_METRICS_SQL}) m
            LEFT JOIN ({registry.CURRENT_REGISTRATION_SQL}) r USING (device_id)"""
    ).df()
    groups = {(None if pd.isna(k) else k): g["snr_db"].to_numpy() for k, g in df.groupby("model", dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.model]
        assert r.windows == len(vals)
        assert _rank_ok(vals, r.p50_snr, 0.5) and _rank_ok(vals, r.p90_snr, 0.9)


def _brute_clip(x: np.ndarray):
    it = 0
    while True:
        it += 1
        m, s = x.mean(), x.std()
        keep = np.abs(x - m) <= 3 * s
        if keep.all():
            return len(x), m, s, it
        x = x[keep]


def test_robust_baseline_matches_brute_force(spark, sf01):
    got = {(r.device_id, r.channel_id): r for r in windows.robust_series_baseline(spark, sf01).collect()}
    df = duck(sf01).execute(f"SELECT device_id, channel_id, snr_db FROM ({SIGNAL_WINDOW_METRICS_SQL})").df()
    assert len(got) == df.groupby(["device_id", "channel_id"]).ngroups
    for (d, c), g in df.groupby(["device_id", "channel_id"]):
        kept, m, s, it = _brute_clip(g["snr_db"].to_numpy())
        r = got[(d, c)]
        assert (r.windows, r.kept_windows, r.iterations) == (len(g), kept, it)
        assert r.baseline_mean == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.baseline_std == pytest.approx(s, rel=1e-7, abs=1e-9)
