"""What the samples say about the sampled wave itself: its noise and its frequency."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.functions.time import naive_micros
from adcwatch.operators.metrics import valid_samples, window_start

SECOND = 1_000_000  # microseconds
CAPTURE = ("batch_id", "device_id", "channel_id")
#: Voltages and shares of them below this are rounding errors.
LEAST_VOLTAGE = 1e-4


def sine_fit(raw: DataFrame, frequency_hz: int = 50) -> DataFrame:
    """Per 1-second window and series: the least-squares fit of offset and one sine to the valid samples,
    and the noise that it leaves.

    One aggregation gathers the means and covariances of the normal equations.  With fewer than three
    distinct phases of the wave, offset and amplitude are not unique and stay null.  The best
    fit then goes through the mean of each phase, as a straight line through two points does."""
    phase = F.pmod(naive_micros("event_time") * frequency_hz, F.lit(SECOND))
    samples = valid_samples(raw).select(
        window_start("event_time").alias("window_start"), "device_id", "channel_id", F.col("voltage").alias("v"), phase.alias("p")
    )
    angle = F.col("p") * (2 * np.pi / SECOND)
    samples = samples.withColumns({"c": F.cos(angle), "s": F.sin(angle)})
    pairs = [("v", "c"), ("v", "s"), ("c", "s"), ("v", "p")]
    sums = samples.groupBy("window_start", "device_id", "channel_id").agg(
        F.count("*").alias("samples_count"),
        *[F.avg(x).alias(f"m_{x}") for x in "vcs"],
        *[F.var_pop(x).alias(f"{x}{x}") for x in "vcsp"],
        *[F.covar_pop(x, y).alias(x + y) for x, y in pairs],
        # Each term is 0 for the smallest and the largest phase and positive for any other.
        (F.sum("p") * (F.min("p") + F.max("p")) - F.sum(F.col("p") * F.col("p")) - F.count("*") * F.min("p") * F.max("p")).alias("between"),
    )
    fitted = sums.selectExpr("*", "IF(between > 0, cc * ss - cs * cs, NULL) AS det").selectExpr(
        "*", "(vc * ss - vs * cs) / det AS a", "(vs * cc - vc * cs) / det AS b"
    )
    line = "vv - IF(pp > 0, vp * vp / pp, 0D)"
    fitted = fitted.selectExpr(
        "*", "m_v - a * m_c - b * m_s AS offset_voltage", "sqrt(a * a + b * b) AS raw_amplitude",
        f"sqrt(greatest(0D, IF(det IS NULL, {line}, vv - a * vc - b * vs))) AS raw_residual",
    ).selectExpr(
        "*", f"IF(raw_amplitude < {LEAST_VOLTAGE}D, 0D, raw_amplitude) AS amplitude", f"IF(raw_residual < {LEAST_VOLTAGE}D, 0D, raw_residual) AS residual_rms"
    )
    sinad = F.when((F.col("amplitude") > 0) & (F.col("residual_rms") > 0), 20 * F.log10(F.col("amplitude") / np.sqrt(2) / F.col("residual_rms")))
    return fitted.select(
        "window_start", "device_id", "channel_id", "samples_count", "offset_voltage", "amplitude", "residual_rms", sinad.alias("sinad_db")
    )


class Capture:
    """What a spectrum needs to know of a capture, gathered from its samples in order of time.

    A whole number of hertz repeats every second, so samples at the same place within a second add up:
    the memory for a capture doesn't grow with its length."""

    def __init__(self) -> None:
        self.samples, self.mean, self.squares, self.times, self.gap = 0, 0.0, 0.0, 0, None
        self.low, self.high, self.last, self.held, self.size = np.inf, -np.inf, None, [], 0

    def add(self, micros: np.ndarray, index: np.ndarray, voltage: np.ndarray) -> None:
        seen = self.last or (None, None)
        new = np.append((micros[0], index[0]) != seen, (np.diff(micros) != 0) | (np.diff(index) != 0))
        micros, voltage = micros[new], voltage[new]
        if not len(micros):
            return
        if self.last is None:
            self.first, self.times = int(micros[0]), 1
        steps = np.diff(micros, prepend=micros[0] if self.last is None else self.last[0])
        steps = steps[steps > 0]
        self.times += len(steps)
        if len(steps):
            self.gap = int(min(steps.min(), self.gap or steps.min()))
        self.last = (int(micros[-1]), int(index[-1]))
        n, mean, apart = len(voltage), voltage.mean(), voltage.mean() - self.mean
        self.squares += ((voltage - mean) ** 2).sum() + apart**2 * self.samples * n / (self.samples + n)
        self.samples += n
        self.mean += apart * n / self.samples
        self.low, self.high = min(self.low, voltage.min()), max(self.high, voltage.max())
        self.held.append(pd.DataFrame({"place": (micros - self.first) % SECOND, "n": 1, "v": voltage}))
        self.size += n
        if self.size > 2 * SECOND:
            self.held = [self.folded()]
            self.size = len(self.held[0])

    def folded(self) -> pd.DataFrame:
        return pd.concat(self.held).groupby("place", as_index=False).sum()

    def strongest(self) -> tuple[int | None, float | None]:
        """The frequency of most power, the lowest of equally strong ones, and its share of the power."""
        highest = SECOND // (2 * self.gap) if self.times >= 3 else 0
        if highest < 1 or self.low == self.high:
            return None, None
        folded = self.folded()
        grid = int(np.gcd.reduce(folded["place"].to_numpy(), initial=SECOND))
        signal = np.zeros(SECOND // grid)
        signal[folded["place"].to_numpy() // grid] = folded["v"] - self.mean * folded["n"]
        power = np.abs(np.fft.rfft(signal)[1 : highest + 1]) ** 2
        best = int(np.flatnonzero(power >= power.max() * (1 - 1e-6))[0])
        return best + 1, float(power.max() / (self.samples * self.squares))


def frequency_changes(raw: DataFrame, nominal_hz: int = 50, least_share: float = 0.25) -> DataFrame:
    """Per capture (upload batch, device and channel): the strongest whole frequency up to half the sample
    rate, its share of the power, and whether it differs from the nominal one by more than the
    capture's length can blur.

    Samples of a capture that share their index are copies and count once.  A capture is read in order of
    time by one task, batch by batch."""
    samples = valid_samples(raw).select(*CAPTURE, naive_micros("event_time").alias("micros"), "sample_index", "voltage")
    ordered = samples.repartition(*CAPTURE).sortWithinPartitions(*CAPTURE, "micros", "sample_index")

    def measured(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        capture = Capture()
        for rows in batches:
            if len(rows):
                capture.add(*(rows[c].to_numpy() for c in ("micros", "sample_index", "voltage")))
        strongest, share = capture.strongest()
        changed = False
        if strongest is not None:
            length = capture.last[0] - capture.first + capture.gap
            changed = share >= least_share and abs(strongest - nominal_hz) * length > SECOND
        yield pd.DataFrame([(*key, capture.samples, strongest, share, changed)], columns=columns).astype({"dominant_hz": "Int32"})

    columns = [*CAPTURE, "samples", "dominant_hz", "peak_share", "changed"]
    schema = "batch_id long, device_id string, channel_id string, samples long, dominant_hz int, peak_share double, changed boolean"
    return ordered.groupBy(*CAPTURE).applyInPandas(measured, schema)
