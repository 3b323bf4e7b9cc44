"""Column-level rules: Column -> Column functions built only from Spark's built-in expressions."""

from adcwatch.functions.rules import (
    adc_quantize,
    clipping_flag,
    invalid_reason,
    is_valid_sample,
    noise_level,
    quality_label,
    snr_db,
)

__all__ = [
    "adc_quantize",
    "clipping_flag",
    "invalid_reason",
    "is_valid_sample",
    "noise_level",
    "quality_label",
    "snr_db",
]
