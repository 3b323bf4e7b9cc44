"""Row selection by recency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATEST_TIEBREAK = ("device_id", "channel_id", "sample_index", "batch_id")


def latest_samples(raw: DataFrame, n: int = 6000) -> DataFrame:
    """The newest ``n`` rows over all series together, ties broken by the rest of the sort key.

    Spark plans ``orderBy().limit(n)`` as a per-partition top-n followed by one merge of
    ``n * partitions`` rows, so it suits a bounded ``n``; to select a time span at scale filter on
    ``event_time`` instead, which reaches the Parquet scan.
    """
    return raw.orderBy(F.desc("event_time"), *LATEST_TIEBREAK).limit(n)
