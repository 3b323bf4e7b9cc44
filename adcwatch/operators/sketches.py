"""Approximate summaries with bounded memory per group.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size sketch per group that is
built per input partition and merged after the shuffle, so the state of a hot group never grows
with its row count.  Heavy hitters need no sketch at all: an exact per-series count is one
map-side-combined aggregation whose output has one row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.functions.time import hour_start

SERIES = ("device_id", "channel_id")


def voltage_quantiles(valid: DataFrame, quantiles=(0.05, 0.5, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate voltage quantiles per clock hour and series (rank error at most n/accuracy)."""
    q = F.percentile_approx("voltage", list(quantiles), accuracy)
    return (
        valid.groupBy(hour_start("event_time").alias("hour_start"), *SERIES)
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
        .select("hour_start", *SERIES, "samples", *[F.col("q")[i].alias(f"p{int(round(x * 100)):02d}") for i, x in enumerate(quantiles)])
    )


def distinct_series_per_hour(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of active series per clock hour."""
    return valid.groupBy(hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*SERIES), rsd).alias("series_estimate"),
    )


def heavy_hitter_series(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Series holding at least ``share`` of all valid samples, with their counts."""
    counts = valid.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = counts.select(F.sum("estimated_rows")).scalar()
    return counts.where(F.col("estimated_rows") >= total * F.lit(share))
