"""Iterated sigma clipping per series, run as distributed passes.

Each pass is two aggregations: statistics of every still-active series' current set, then how
many of its values survive the clip.  Series whose pass removed nothing are final and leave the
loop; the survivors of the others form the next pass's input.  Only the loop condition (is any
series still active) reaches the driver.  Each pass's input is checkpointed to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes at most one pass.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcwatch.session import ensure_checkpoint_dir

SERIES = ("device_id", "channel_id")


def robust_baseline(windows: DataFrame, value: str = "snr_db", k: float = 3.0) -> DataFrame:
    """Per series: windows, kept_windows, baseline_mean, baseline_std (population) and the number
    of passes, repeating ``keep |x - m| <= k*s`` until a pass removes nothing.  Every other pass
    removes at least one value, so this ends."""
    ensure_checkpoint_dir(windows.sparkSession)
    totals = windows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("windows"))
    cur = windows.where(F.col(value).isNotNull()).select(*SERIES, F.col(value).alias("x")).checkpoint()
    finished = []
    for p in count(1):
        stats = cur.groupBy(*SERIES).agg(
            F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s")
        )
        marked = cur.join(stats, list(SERIES)).withColumn("keep", F.abs(F.col("x") - F.col("m")) <= F.lit(k) * F.col("s"))
        summary = marked.groupBy(*SERIES, "n", "m", "s").agg(F.count_if("keep").alias("kept")).checkpoint()
        finished.append(
            summary.where(F.col("kept") == F.col("n")).select(
                *SERIES,
                F.col("n").alias("kept_windows"),
                F.col("m").alias("baseline_mean"),
                F.col("s").alias("baseline_std"),
                F.lit(p).alias("iterations"),
            )
        )
        active = summary.where(F.col("kept") < F.col("n")).select(*SERIES)
        if active.isEmpty():
            break
        cur = marked.where("keep").join(active, list(SERIES), "left_semi").select(*SERIES, "x").checkpoint()
    done = reduce(DataFrame.unionByName, finished)
    return totals.join(done, list(SERIES), "left").select(
        *SERIES, "windows", "kept_windows", "baseline_mean", "baseline_std", F.col("iterations").cast("int")
    )
