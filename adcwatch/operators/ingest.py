"""Validation at ingest: rows missing a required field go to a quarantine, the rest are kept
unchanged (repeats included) for the append."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields every stored sample must carry; signal_mode may be null and NaN voltages are accepted.
REQUIRED_FIELDS = (
    "event_time", "device_id", "channel_id", "sample_index",
    "adc_resolution", "reference_voltage", "adc_value", "voltage",
)


def missing_field(required=REQUIRED_FIELDS):
    """``missing_<field>`` for the first required field that is null, else null."""
    expr = None
    for f in required:
        cond = F.col(f).isNull()
        expr = F.when(cond, F.lit(f"missing_{f}")) if expr is None else expr.when(cond, F.lit(f"missing_{f}"))
    return expr


def split_batch(incoming: DataFrame, required=REQUIRED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    tagged = incoming.withColumn("reason", missing_field(required))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected
