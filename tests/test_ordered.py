"""Day-partitioned ordering helpers against plain Python, with runs crossing midnight."""

from __future__ import annotations

import datetime as dt
import random


from adcwatch.operators import ordered, series

MIDNIGHT = dt.datetime(2026, 3, 3)


def _times():
    # Seconds around two midnights and a gap of several days.
    offsets = list(range(-5, 5)) + [86400 - 2, 86400 - 1, 86400, 86400 * 4 + 7, 86400 * 4 + 8]
    return [MIDNIGHT + dt.timedelta(seconds=o) for o in offsets]


def test_shift_and_running_sum_cross_days(spark):
    rnd = random.Random(3)
    rows = [(d, "c", t, rnd.randint(0, 9)) for d in ("a", "b") for t in _times()]
    df = spark.createDataFrame(rows, "device_id string, channel_id string, t timestamp_ntz, v int")
    keys = ("device_id", "channel_id")
    got_prev = {(r.device_id, r.t): r.prev_v for r in ordered.shift(df, keys, "t", ["v"]).collect()}
    got_next = {(r.device_id, r.t): r.next_v for r in ordered.shift(df, keys, "t", ["v"], prefix="next_", forward=True).collect()}
    got_sum = {(r.device_id, r.t): r.total for r in ordered.running_sum(df, keys, "t", "v", "total").collect()}
    for d in ("a", "b"):
        seq = sorted((r for r in rows if r[0] == d), key=lambda r: r[2])
        acc = 0
        for i, r in enumerate(seq):
            acc += r[3]
            assert got_prev[(d, r[2])] == (seq[i - 1][3] if i else None)
            assert got_next[(d, r[2])] == (seq[i + 1][3] if i + 1 < len(seq) else None)
            assert got_sum[(d, r[2])] == acc


def _windows(spark, labels_by_offset):
    rows = [
        (MIDNIGHT + dt.timedelta(seconds=o), "d", "c", 10, 1.0, 1.0, 0.5, 1.5, 1.0, 0.1, snr, 0, lab)
        for o, (lab, snr) in labels_by_offset.items()
    ]
    return spark.createDataFrame(
        rows,
        "window_start timestamp_ntz, device_id string, channel_id string, samples_count long, mean_voltage double, "
        "rms_voltage double, min_voltage double, max_voltage double, peak_to_peak double, noise_level double, "
        "snr_db double, clipping_count long, quality_label string",
    )


def test_episode_across_midnight(spark):
    w = _windows(spark, {-2: ("noisy", 5.0), -1: ("clipping", 5.0), 0: ("noisy", 5.0), 1: ("normal", 20.0), 3: ("noisy", 5.0)})
    eps = sorted((r.episode_start, r.episode_end, r.windows, r.clipping_windows) for r in series.anomaly_episodes(w).collect())
    assert eps == [
        (MIDNIGHT - dt.timedelta(seconds=2), MIDNIGHT + dt.timedelta(seconds=1), 3, 1),
        (MIDNIGHT + dt.timedelta(seconds=3), MIDNIGHT + dt.timedelta(seconds=4), 1, 0),
    ]


def test_rolling_baseline_looks_back_across_midnight(spark):
    w = _windows(spark, {-400: ("noisy", 1.0), -200: ("noisy", 2.0), -1: ("noisy", 4.0), 50: ("noisy", 9.0)})
    got = {r.window_start: r for r in series.rolling_snr_baseline(w, 300).collect()}
    r = got[MIDNIGHT + dt.timedelta(seconds=50)]
    assert r.prior_windows == 2 and r.prior_mean_snr == 3.0
    assert got[MIDNIGHT - dt.timedelta(seconds=400)].prior_windows == 0
    assert got[MIDNIGHT - dt.timedelta(seconds=1)].prior_windows == 1


def test_transition_looks_back_over_empty_days(spark):
    w = _windows(spark, {0: ("noisy", 5.0), 86400 * 3: ("normal", 20.0)})
    t = series.label_transitions(w).collect()
    assert [(r.previous_window_start, r.previous_label, r.quality_label) for r in t] == [(MIDNIGHT, "noisy", "normal")]
    a = series.alert_state_changes(w).collect()
    assert sorted(r.state for r in a) == ["firing", "resolved"]


def _random_samples(seed: int):
    """Made-up samples around midnight: runs of clipped codes crossing seconds and the day
    boundary, a long all-clipped stretch, and gaps."""
    rnd = random.Random(seed)
    rows, t = [], MIDNIGHT - dt.timedelta(seconds=3)
    idx = 0
    while t < MIDNIGHT + dt.timedelta(seconds=4):
        stuck = MIDNIGHT - dt.timedelta(seconds=1) <= t < MIDNIGHT + dt.timedelta(seconds=1, milliseconds=300)
        clipped = stuck or rnd.random() < 0.3
        code = rnd.choice([0, 4095]) if clipped else 2000
        rows.append((t, "d", "c", idx, 12, 3.3, code, rnd.uniform(0, 3.3), None, 1, t))
        idx += 1
        t += dt.timedelta(milliseconds=rnd.choice([50, 100, 250])) if rnd.random() > 0.02 else dt.timedelta(seconds=1, milliseconds=500)
    return rows


def _brute_episodes(rows):
    seq = sorted(rows, key=lambda r: (r[0], r[3], r[9]))
    out, i = {}, 0
    while i < len(seq):
        r = seq[i]
        clipped = r[6] <= 0 or r[6] >= 4095
        if not clipped:
            i += 1
            continue
        j = i
        while j < len(seq) and (seq[j][6] <= 0 or seq[j][6] >= 4095):
            j += 1
        w = r[0].replace(microsecond=0)
        n, longest = out.get(w, (0, 0))
        out[w] = (n + 1, max(longest, j - i))
        i = j
    return out


def test_clipping_runs_match_brute_force(spark):
    from adcwatch import schemas
    from adcwatch.operators.signals import clipping_episodes

    for seed in (1, 2, 3):
        rows = _random_samples(seed)
        got = {r.window_start: (r.episodes_started, r.longest_episode, r.clipped_samples)
               for r in clipping_episodes(spark.createDataFrame(rows, schemas.RAW_SAMPLES)).collect()}
        brute = _brute_episodes(rows)
        clipped_per_window = {}
        for r in rows:
            if r[6] <= 0 or r[6] >= 4095:
                w = r[0].replace(microsecond=0)
                clipped_per_window[w] = clipped_per_window.get(w, 0) + 1
        assert set(got) == set(clipped_per_window)
        for w, (n, longest, clipped) in got.items():
            assert clipped == clipped_per_window[w]
            assert (n, longest) == brute.get(w, (0, 0))


def test_sessions_match_brute_force(spark):
    from adcwatch import schemas
    from adcwatch.operators.signals import capture_sessions

    rows = _random_samples(5)
    got = sorted((r.session_start, r.session_end, r.samples_count) for r in
                 capture_sessions(spark.createDataFrame(rows, schemas.RAW_SAMPLES)).collect())
    times = sorted(r[0] for r in rows)
    sessions, start, last, n = [], times[0], times[0], 0
    for t in times:
        if (t - last).total_seconds() > 1.0:
            sessions.append((start, last, n))
            start, n = t, 0
        last, n = t, n + 1
    sessions.append((start, last, n))
    assert got == sessions
