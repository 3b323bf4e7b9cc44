"""Removal of repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; null equals null and NaN equals NaN, as in
    Spark's grouping.  Planned as a partial aggregate before the shuffle, so a batch that was
    delivered many times collapses on the map side first."""
    return df.dropDuplicates()
