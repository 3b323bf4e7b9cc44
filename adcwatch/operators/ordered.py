"""Series-ordered operations that never put a whole series in one task.

``lag``/``lead`` and running sums in time order are computed in two levels:

1. inside each (series, day) partition with ordinary window functions, and
2. across days through one summary row per (series, day) - the day's last (or first) row and
   its totals - ordered per series.  A series has one such row per day, so this level stays
   tiny.

Both levels read one checkpointed copy of the input partitioned by (series, day).  The day-level
values are joined back on (series, day); the rows are already partitioned by that key, so only
the small summary side is shuffled for the join.  A series that holds
a third of all rows is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcwatch.session import ensure_checkpoint_dir

BUCKET = "_day"


def scan(df: DataFrame, keys, order: str, lags=(), sums: dict | None = None, prefix: str = "prev_", forward: bool = False) -> DataFrame:
    """One ordered pass per series: for each column in ``lags`` adds ``<prefix><col>`` from the
    previous row (the next row when ``forward``), and for each ``name: value`` in ``sums`` the
    inclusive running sum ``name`` (in ascending order; not with ``forward``).  ``order`` must
    be unique within a series."""
    keys, lags, sums = list(keys), list(lags), dict(sums or {})
    if forward and sums:
        raise ValueError("running sums run forward in time only")
    d = df.withColumn(BUCKET, F.to_date(F.col(order)))
    for name, value in sums.items():
        d = d.withColumn(f"_v_{name}", F.col(value) if isinstance(value, str) else value)
    # The input is partitioned by (series, day) once and checkpointed to the shared checkpoint
    # folder: both the in-day window and the per-day summary read it without another exchange,
    # and whatever produced it (a scan and aggregation of raw samples) runs only once.
    ensure_checkpoint_dir(df.sparkSession)
    d = d.repartition(*keys, BUCKET).checkpoint()
    o = F.col(order).desc() if forward else F.col(order).asc()
    w = Window.partitionBy(*keys, BUCKET).orderBy(o)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = d.withColumn("_edge", F.row_number().over(w) == 1)
    for c in lags:
        local = local.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    for name in sums:
        local = local.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(upto))
    pick = F.min_by if forward else F.max_by
    day_aggs = [pick(F.struct(*lags), order).alias("_b")] if lags else []
    day_aggs += [F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    per_day = d.groupBy(*keys, BUCKET).agg(*day_aggs)
    wd = Window.partitionBy(*keys).orderBy(F.col(BUCKET).desc() if forward else F.col(BUCKET).asc())
    carry_cols = [F.lag("_b").over(wd).alias("_carry")] if lags else []
    carry_cols += [
        F.coalesce(F.sum(f"_t_{name}").over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_before_{name}")
        for name in sums
    ]
    carry = per_day.select(*keys, BUCKET, *carry_cols)
    out = local.join(carry, [*keys, BUCKET], "left")
    for c in lags:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}")))
    for name in sums:
        out = out.withColumn(name, F.col(f"_l_{name}") + F.col(f"_before_{name}"))
    drop = ["_edge", BUCKET] + (["_carry"] if lags else [])
    drop += [x for name in sums for x in (f"_v_{name}", f"_l_{name}", f"_before_{name}")]
    return out.drop(*drop)


def shift(df: DataFrame, keys, order: str, cols, prefix: str = "prev_", forward: bool = False) -> DataFrame:
    """Adds ``<prefix><col>`` holding ``col`` of the previous row (or the next row when
    ``forward``) of the same series in ``order``, across day boundaries."""
    return scan(df, keys, order, lags=cols, prefix=prefix, forward=forward)


def running_sum(df: DataFrame, keys, order: str, value: Column | str, name: str) -> DataFrame:
    """Adds ``name``: the inclusive running sum of ``value`` in series ``order``, across day
    boundaries."""
    return scan(df, keys, order, sums={name: value})
