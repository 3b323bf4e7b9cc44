"""Sine fits, spectra, level shifts and registrations against direct computations on small made-up signals."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from adcwatch import schemas
from adcwatch.operators import levels, waveform

START = dt.datetime(2026, 3, 2, 10, 0, 0, 400_000)


def captures() -> dict[int, list[tuple[int, float]]]:
    """(microseconds from START, voltage) of each batch: clean, noisy, shifted, aliased, constant, short and irregular signals."""
    chance = np.random.default_rng(3)
    wave = lambda hz, n, step, noise=0.0, offset=1.65: [
        (i * step, offset + math.sin(2 * math.pi * hz * i * step / 1e6 + 0.4) + noise * chance.normal()) for i in range(n)
    ]
    return {
        1: wave(50, 1500, 1000), 2: wave(50, 700, 2000, 0.2), 3: wave(63, 1500, 1000, 0.05), 4: wave(50, 300, 10_000, 0.1),
        5: [(i * 1000, 1.5) for i in range(50)], 6: wave(50, 2, 1000), 7: wave(50, 3, 4000), 8: wave(50, 1, 1000),
        9: [(t, v) for t, v in wave(48, 900, 1000, 0.01) if t % 7000], 10: [(int(t * 1.037), v) for t, v in wave(50, 200, 1000, 0.3)],
        11: wave(50, 600, 1000, 0.1, offset=1e5), 12: wave(50, 40, 600_000), 13: wave(50, 30, 5000, 1e-6),
    }


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for batch, signal in captures().items():
        for i, (micros, voltage) in enumerate(signal):
            row = (START + dt.timedelta(microseconds=micros), f"d{batch}", "ch_1", i, 12, 3.3, 2000, voltage, None, batch, START)
            rows += [row] * (1 + (i % 50 == 3))  # some are delivered twice
        rows.append((START, f"d{batch}", "ch_1", 10**6, 12, 3.3, None, None, None, batch, START))
    return spark.createDataFrame(rows, schemas.RAW_SAMPLES).repartition(5)


def test_sine_fit_equals_least_squares(raw):
    windows = defaultdict(list)
    for r in raw.where("voltage IS NOT NULL").select("device_id", "event_time", "voltage").collect():
        windows[r.device_id, r.event_time.replace(microsecond=0)].append((r.event_time.microsecond, r.voltage))
    found = {(r.device_id, r.window_start): r for r in waveform.sine_fit(raw).collect()}
    assert found.keys() == windows.keys()
    short = 0
    for key, samples in windows.items():
        t, v = (np.array(x, float) for x in zip(*samples))
        angle = 2 * np.pi * 50 * t / 1e6
        terms = np.column_stack([np.ones(len(t)), np.cos(angle), np.sin(angle)])
        fit = np.linalg.lstsq(terms, v, rcond=1e-9)[0]
        residual, amplitude = math.sqrt(((v - terms @ fit) ** 2).mean()), math.hypot(*fit[1:])
        residual, amplitude = (0.0 if x < 1e-4 else x for x in (residual, amplitude))
        row = found[key]
        assert row.samples_count == len(v) and row.residual_rms == pytest.approx(residual, rel=1e-6, abs=1e-12)
        if len(set(t % 20_000)) < 3:
            short += 1
            assert (row.offset_voltage, row.amplitude, row.sinad_db) == (None, None, None)
        else:
            assert (row.offset_voltage, row.amplitude) == pytest.approx((fit[0], amplitude), rel=1e-6)
            both = residual and amplitude
            assert row.sinad_db == (pytest.approx(20 * math.log10(amplitude / math.sqrt(2) / residual), rel=1e-6) if both else None)
    assert short >= 5 and len(found) - short >= 10


def direct_spectrum(signal: list[tuple[int, float]]) -> tuple:
    t, v = np.array([x[0] for x in signal]) + 400_000, np.array([x[1] for x in signal])
    gaps = np.diff(np.unique(t))
    top = 1_000_000 // (2 * int(gaps.min())) if len(gaps) >= 2 else 0
    if top < 1 or v.min() == v.max():
        return None, None, False
    x = v - v.mean()
    power = np.array([abs((x * np.exp(-2j * np.pi * (f * t % 1_000_000) / 1e6)).sum()) ** 2 for f in range(1, top + 1)])
    strongest = int(np.flatnonzero(power >= power.max() * (1 - 1e-6))[0]) + 1
    share = power.max() / (len(x) * (x**2).sum())
    return strongest, share, bool(share >= 0.25 and abs(strongest - 50) * int(t.max() - t.min() + gaps.min()) > 1_000_000)


@pytest.mark.parametrize("batch_rows", [10_000, 37])
def test_frequencies_equal_the_direct_sum(spark, raw, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = {r.batch_id: r for r in waveform.frequency_changes(raw).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == captures().keys()
    for batch, signal in captures().items():
        strongest, share, changed = direct_spectrum(signal)
        row = found[batch]
        assert (row.samples, row.dominant_hz, row.changed) == (len(signal), strongest, changed), batch
        assert row.peak_share == (share if share is None else pytest.approx(share, rel=1e-6))
    assert found[3].changed and found[9].changed and not found[1].changed


def test_long_captures_fold_in_bounded_memory():
    capture, direct = waveform.Capture(), []
    for second in range(30):  # far more samples than places in a second
        micros = np.arange(0, 1_000_000, 10) + second * 1_000_000
        voltage = np.sin(2 * np.pi * 123 * micros / 1e6)
        capture.add(micros, micros // 10, voltage)
        direct.append(capture.size)
    assert max(direct) <= 2_100_000 and capture.samples == 3_000_000
    assert capture.strongest() == (123, pytest.approx(0.5, rel=1e-6))


def windows_of(spark, values):
    rows = [(START + dt.timedelta(hours=7 * i), d, "ch_1", 5, 1.0, 1.0, 0.0, 1.0, 1.0, 0.1, float(v), 0, "normal") for d, vs in values.items() for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, schemas.WINDOW_METRICS)


def test_level_shift_tries_every_split(spark):
    chance = np.random.default_rng(5)
    values = {"tie": [1, 0, 0, 1], "flat": [3.0] * 6, "one": [4.0], "up": [5, 5, 5, 20, 20], "long": list(chance.normal(size=60) + 3 * (np.arange(60) > 41))}
    found = {r.device_id: r for r in levels.level_shift(windows_of(spark, values)).collect()}
    assert found.keys() == {"tie", "up", "long"}
    for name, row in found.items():
        v = np.array(values[name], float)
        total = ((v - v.mean()) ** 2).sum()
        explained = [1 - (((v[:k] - v[:k].mean()) ** 2).sum() + ((v[k:] - v[k:].mean()) ** 2).sum()) / total for k in range(1, len(v))]
        k = next(i for i, e in enumerate(explained, 1) if e >= max(explained) - 1e-6)
        assert (row.windows_before, row.windows_after, row.shifted_at) == (k, len(v) - k, START + dt.timedelta(hours=7 * k))
        assert (row.mean_snr_before, row.mean_snr_after, row.explained) == pytest.approx((v[:k].mean(), v[k:].mean(), max(explained)), rel=1e-9)


def test_registrations_of_a_busy_device(spark):
    at = lambda hour: dt.datetime(2026, 3, 2, hour)
    device = lambda d, hour, firmware: (d, None, None, firmware, 12, 3.3, 1000, 1, None if hour is None else at(hour), None, None)
    registry = [device("a", 0, "1"), device("a", 8, "2"), device("a", 8, "2"), device("a", 16, "3"), device("a", 20, "4"), device("b", 3, "1"), device("c", None, "1"), device("c", 2, "2")]
    # One healthy window an hour under the second registration, flat ones under the others.
    sample = lambda d, hour, i: (at(hour) + dt.timedelta(milliseconds=i), d, "ch_1", i, 12, 3.3, 2000, 1.5 + (0.1 * i if 8 <= hour < 16 else 0), None, 1, at(hour))
    samples = spark.createDataFrame([sample(d, hour, i) for d in "abx" for hour in range(19) for i in range(3)], schemas.RAW_SAMPLES)
    found = sorted(levels.registration_impact(samples, spark.createDataFrame(registry, schemas.DEVICES)).collect())
    assert [(r.device_id, r.installed_at.hour, r.old_firmware, r.new_firmware, r.windows_before, r.windows_after) for r in found] == [
        ("a", 8, "1", "2", 8, 8), ("a", 16, "2", "3", 8, 3), ("a", 20, "3", "4", 3, 0)
    ]
    assert [(r.anomaly_share_before, r.anomaly_share_after) for r in found] == [(1.0, 0.0), (0.0, 1.0), (1.0, None)]
