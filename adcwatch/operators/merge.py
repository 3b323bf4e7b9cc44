"""Merges of fresh results into stored tables.  Each is an anti-join on the replaced key plus a
union, so only the key columns of the fresh side are shuffled against the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.operators.anomalies import detected_at_literal
from adcwatch.schemas import WINDOW_KEY


def upsert_by_key(stored: DataFrame, fresh: DataFrame, key=WINDOW_KEY) -> DataFrame:
    """Stored rows whose key the fresh rows do not hold (repeats kept), plus every fresh row.
    Keys compare exactly."""
    keys = fresh.select(*key).distinct()
    kept = stored.join(keys, list(key), "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def replace_range(stored: DataFrame, fresh: DataFrame, column: str, start, end) -> DataFrame:
    """Stored rows outside ``start <= column < end`` (repeats kept), plus the fresh rows."""
    t = stored.schema[column].dataType
    inside = (F.col(column) >= F.lit(start).cast(t)) & (F.col(column) < F.lit(end).cast(t))
    return stored.where(~F.coalesce(inside, F.lit(False))).unionByName(fresh.select(*stored.columns))


def replace_run(history: DataFrame, fresh: DataFrame, detected_at) -> DataFrame:
    """History rows of other runs (repeats kept), plus this run's records: rerunning a run
    replaces its rows instead of adding them again."""
    other = ~F.col("detected_at").eqNullSafe(detected_at_literal(detected_at))
    return history.where(other).unionByName(fresh.select(*history.columns))
