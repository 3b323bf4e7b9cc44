"""Thresholds and fixed texts of the signal-quality rules."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Labelling thresholds.  Defaults are the production rule.

    min_snr_db:   a window whose SNR is strictly below this is ``noisy``.
    min_p2p:      a window whose peak-to-peak range is strictly below this is ``signal_loss``.
    max_code:     the upper rail of the converter; a code at or above it, or at or below 0,
                  counts as clipped.
    """

    min_snr_db: float = 15.0
    min_p2p: float = 0.1
    max_code: int = 4095


DEFAULT_THRESHOLDS = Thresholds()

# Quality labels, in the order the rule tries them; "normal" is the fallback.
CLIPPING = "clipping"
NOISY = "noisy"
SIGNAL_LOSS = "signal_loss"
NORMAL = "normal"
ANOMALY_LABELS = (CLIPPING, NOISY, SIGNAL_LOSS)

# The metric that decides each anomaly type, and the fixed description written with it.
ANOMALY_METRIC = {
    CLIPPING: "clipping_count",
    NOISY: "snr_db",
    SIGNAL_LOSS: "peak_to_peak",
}
ANOMALY_DESCRIPTION = {
    CLIPPING: "ADC clipping was detected in the signal window",
    NOISY: "Signal-to-noise ratio is below the threshold",
    SIGNAL_LOSS: "Signal amplitude is too low, possible signal loss",
}

# Default run time stamped on anomaly records when a caller does not pass one.
DEFAULT_DETECTED_AT = _dt.datetime(2026, 3, 10, 0, 0, 0)

# Simulator signal modes carried by the raw table.
SIGNAL_MODES = ("normal", "noisy", "clipping", "signal_loss", "frequency_change")
