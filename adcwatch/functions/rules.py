"""The signal-quality rules as Spark column expressions.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcwatch.config import CLIPPING, DEFAULT_THRESHOLDS, NOISY, NORMAL, SIGNAL_LOSS, Thresholds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def is_valid_sample(
    event_time="event_time", device_id="device_id", channel_id="channel_id", adc_value="adc_value", voltage="voltage"
) -> Column:
    """True for a sample that may enter the metrics: the five fields that feed a result are
    present and the voltage is a number (not NaN)."""
    v = _col(voltage)
    return (
        _col(event_time).isNotNull()
        & _col(device_id).isNotNull()
        & _col(channel_id).isNotNull()
        & _col(adc_value).isNotNull()
        & v.isNotNull()
        & ~F.isnan(v)
    )


# Validation reasons, in the order they are tried.
INVALID_REASONS = (
    ("missing_event_time", lambda: F.col("event_time").isNull()),
    ("missing_device_id", lambda: F.col("device_id").isNull()),
    ("missing_channel_id", lambda: F.col("channel_id").isNull()),
    ("missing_adc_value", lambda: F.col("adc_value").isNull()),
    ("missing_voltage", lambda: F.col("voltage").isNull()),
    ("nan_voltage", lambda: F.isnan(F.col("voltage"))),
)


def invalid_reason() -> Column:
    """The first validation rule a raw row fails, or null for a valid sample."""
    expr = None
    for reason, cond in INVALID_REASONS:
        expr = F.when(cond(), reason) if expr is None else expr.when(cond(), reason)
    return expr


def adc_quantize(voltage="voltage", reference_voltage=3.3, resolution=12) -> Column:
    """Converter code of a voltage: clamp to [0, vref], divide by vref, scale to 2^bits - 1 and
    round half to even.

    ``reference_voltage`` and ``resolution`` may be columns (per-row converter settings) or
    constants.  A null input, or a reference voltage <= 0, gives null; NaN maps to the top code
    (Spark orders NaN above every number, so the clamp sends it to the rail).
    """
    v = _col(voltage)
    vref = _lit(reference_voltage).cast("double")
    bits = _lit(resolution)
    max_code = F.pow(F.lit(2.0), bits.cast("double")) - F.lit(1.0)
    # least/greatest skip nulls, so the null guard must come first.
    clamped = F.greatest(F.lit(0.0), F.least(vref, v))
    code = F.rint(clamped / vref * max_code).cast("int")
    return F.when(v.isNull() | vref.isNull() | bits.isNull() | (vref <= 0), F.lit(None).cast("int")).otherwise(
        F.when(F.isnan(v), max_code.cast("int")).otherwise(code)
    )


def clipping_flag(adc_value="adc_value", max_code=DEFAULT_THRESHOLDS.max_code) -> Column:
    """True when the code sits at or beyond either rail.  ``max_code`` may be a column, such as
    ``2^adc_resolution - 1``, to judge each sample by its own converter."""
    code = _col(adc_value)
    return (code <= 0) | (code >= _lit(max_code))


def noise_level(stddev: Column, min_v: Column, max_v: Column) -> Column:
    """Sample standard deviation of the window, forced to 0.0 for a single sample or a window
    whose values are all equal.  The guard keeps merged partial aggregates, which can leave a
    1e-17 residue on constant input, from turning a flat window into a 300 dB ``signal_loss``."""
    return F.when(max_v > min_v, F.coalesce(stddev, F.lit(0.0))).otherwise(F.lit(0.0))


def snr_db(rms: Column, noise: Column) -> Column:
    """20*log10(rms / noise) when noise > 0, else 0.0.  The division stays inside the branch
    so that ANSI mode never sees a division by zero."""
    return F.when(noise > 0, F.lit(20.0) * F.log10(rms / noise)).otherwise(F.lit(0.0))


def quality_label(
    clipping_count: Column, snr: Column, peak_to_peak: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """First matching rule: clipping, then low SNR, then low range; otherwise normal.
    Every comparison is strict, and values are compared unrounded."""
    return (
        F.when(clipping_count > 0, F.lit(CLIPPING))
        .when(snr < thresholds.min_snr_db, F.lit(NOISY))
        .when(peak_to_peak < thresholds.min_p2p, F.lit(SIGNAL_LOSS))
        .otherwise(F.lit(NORMAL))
    )
