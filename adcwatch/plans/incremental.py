"""Incremental signal quality: process samples as they arrive.

A run takes the rows ingested after the last committed mark and up to its own mark, finds the
windows they touch, recomputes each touched window over every valid sample received so far
(late rows included), and replaces those windows' metric rows and anomaly records.  The mark is
written last, after both tables are committed.  A run interrupted before its mark is simply
redone: recomputing a window from all rows received is idempotent, so nothing is lost or
counted twice.

Both result tables are partitioned by the window's day (``adcwatch.plans.daytables``), so a run
rewrites only the days it touched, not the whole history.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.operators.anomalies import anomaly_records
from adcwatch.operators.joins import broadcast_if_small
from adcwatch.operators.metrics import valid_samples, window_metrics, window_start
from adcwatch.plans import daytables
from adcwatch.session import ensure_checkpoint_dir, new_work_dir
from adcwatch.sources.readers import read_raw_samples, table_path
from adcwatch.sources.versions import has_table, load
from adcwatch.sources.writers import append_table

MARK = T.StructType([T.StructField("processed_up_to", T.TimestampNTZType()), T.StructField("run", T.LongType())])
ANOMALIES_WITH_WINDOW = T.StructType(schemas.ANOMALIES.fields + [T.StructField("window_start", T.TimestampNTZType())])


class IncrementalState:
    """Locations of one incremental pipeline's tables and mark."""

    def __init__(self, root: str):
        self.root = root
        self.metrics = f"{root}/signal_window_metrics"
        self.anomalies = f"{root}/signal_anomalies"
        self.mark = f"{root}/_processed_up_to"

    def last_mark(self, spark: SparkSession):
        if not has_table(spark, self.mark):
            return None, 0
        row = load(spark, self.mark, schema=MARK).orderBy(F.desc("run")).first()
        return (row["processed_up_to"], row["run"]) if row else (None, 0)

    def metrics_table(self, spark: SparkSession) -> DataFrame:
        return daytables.read(spark, self.metrics, schemas.WINDOW_METRICS)

    def anomalies_table(self, spark: SparkSession) -> DataFrame:
        return daytables.read(spark, self.anomalies, ANOMALIES_WITH_WINDOW)


def _init(spark: SparkSession, state: IncrementalState) -> None:
    daytables.create(spark, state.metrics, schemas.WINDOW_METRICS)
    daytables.create(spark, state.anomalies, ANOMALIES_WITH_WINDOW)


def recompute_windows(spark: SparkSession, new: DataFrame, received) -> tuple[DataFrame, DataFrame] | None:
    """The keys of all windows that a valid row of ``new`` falls into, and their metrics over all rows received so
    far; None if there are none.  ``received(start, end)`` gives those rows for a range of event times."""
    ensure_checkpoint_dir(spark)
    touched = (
        valid_samples(new).select(window_start("event_time").alias("window_start"), "device_id", "channel_id").distinct().checkpoint()
    )
    bounds = touched.groupBy(F.to_date("window_start")).agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).collect()
    if not bounds:
        return None
    # The touched windows' time span limits the re-read of received rows at the scan (and, on a raw
    # table laid out by event date, to the folders of those days); so does each day's own span, which
    # skips the days between a late row and the others.
    second = dt.timedelta(seconds=1)
    span = received(min(b["lo"] for b in bounds), max(b["hi"] for b in bounds) + second)
    spans = [(F.col("event_time") >= F.lit(b["lo"])) & (F.col("event_time") < F.lit(b["hi"] + second)) for b in bounds]
    keyed = valid_samples(span.where(functools.reduce(operator.or_, spans))).withColumn("_w", window_start("event_time"))
    t = broadcast_if_small(touched.withColumnRenamed("window_start", "_w"))
    recomputed = window_metrics(keyed.join(t, ["_w", "device_id", "channel_id"], "left_semi").drop("_w"), assume_valid=True)
    return touched, recomputed.checkpoint()


def refresh_windows(spark: SparkSession, new: DataFrame, received, metrics: str, anomalies: str, detected_at) -> None:
    """Bring the metrics and anomaly tables up to date with the ``new`` raw rows: each touched window replaces its
    metrics and its anomaly record."""
    windows = recompute_windows(spark, new, received)
    if windows:
        touched, recomputed = windows
        daytables.merge(spark, recomputed, metrics, schemas.WINDOW_METRICS, drop_keys=touched)
        records = anomaly_records(recomputed, detected_at, keep_window=True)
        daytables.merge(spark, records, anomalies, ANOMALIES_WITH_WINDOW, drop_keys=touched)


def incremental_run(spark: SparkSession, source: str, state: IncrementalState, up_to, detected_at=None) -> bool:
    """Process rows with ``last mark <= ingested_at <= up_to``.  Returns False when the mark was
    already at or past ``up_to`` (nothing to do).

    Rows stamped exactly at the last mark are taken again, since some may have landed after that run;
    rows without a stamp are taken in every run.  Windows are recomputed as a whole, so neither
    counts a row twice."""
    _init(spark, state)
    mark, run = state.last_mark(spark)
    up_to_lit = F.lit(up_to).cast("timestamp_ntz")
    if mark is not None and mark >= up_to:
        return False
    raw = read_raw_samples(spark, source)
    unstamped = F.col("ingested_at").isNull()
    has_landed = unstamped | (F.col("ingested_at") <= up_to_lit)
    received = raw.where(has_landed)
    new = received if mark is None else received.where(unstamped | (F.col("ingested_at") >= F.lit(mark).cast("timestamp_ntz")))
    refresh_windows(spark, new, lambda start, end: read_raw_samples(spark, source, start, end).where(has_landed), state.metrics, state.anomalies, detected_at)
    # One row per committed run, appended; the newest run's row is the mark.
    append_table(spark.createDataFrame([(up_to, run + 1)], MARK).coalesce(1), state.mark)
    return True


def run_marks(spark: SparkSession, source: str, runs: int) -> list:
    """``runs`` arrival marks splitting the source's ingestion span evenly; the last is the
    newest ``ingested_at``."""
    raw = read_raw_samples(spark, source)
    b = raw.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if b["lo"] is None:
        return []
    step = (b["hi"] - b["lo"]) / runs
    return [b["lo"] + step * (i + 1) for i in range(runs - 1)] + [b["hi"]]


def incremental_signal_quality(
    spark: SparkSession, tables_dir: str, runs: int = 4, state_dir: str | None = None, detected_at=None
) -> DataFrame:
    """Process ``adc_samples`` in ``runs`` arrival-ordered runs (resuming from the state's mark)
    and return the metrics table afterwards."""
    source = table_path(tables_dir, "adc_samples")
    state = IncrementalState(state_dir or new_work_dir(spark, "incremental"))
    for up_to in run_marks(spark, source, runs):
        incremental_run(spark, source, state, up_to, detected_at)
    return state.metrics_table(spark).select(*schemas.METRIC_COLUMNS)
