"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows; the callers prune it to a
# handful of narrow columns first, so the bound also bounds the broadcast's bytes.
DEFAULT_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for a broadcast join only after counting it.  Above the bound it stays a
    plain side, so Spark plans a shuffle join (and adaptive execution can still switch to a
    broadcast once it has measured the shuffle output)."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
