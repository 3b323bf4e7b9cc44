"""Writing jobs: the batch run, ingest, merges into stored tables, compaction and the
incremental run.

Tables have versions, so a failure at any point leaves the previous table readable; merges into the
day-partitioned metrics table rewrite only the days they touch (``plans.daytables``).  A rerun with the same parameters
produces the same tables.  Jobs that return a table read it back from storage.  When no target
folder is given, a job writes below a fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.config import DEFAULT_DETECTED_AT
from adcwatch.operators.anomalies import anomaly_records
from adcwatch.operators.checks import row_count_check
from adcwatch.operators.ingest import split_batch
from adcwatch.operators.inventory import quarantine
from adcwatch.operators.merge import replace_run
from adcwatch.operators.metrics import valid_samples, window_metrics
from adcwatch.operators.selection import latest_samples
from adcwatch.plans import daytables
from adcwatch.plans.metrics import SIGNAL_ANOMALIES_SQL, SIGNAL_WINDOW_METRICS_SQL, VALID_SAMPLES_SQL, window_metrics_sql
from adcwatch.session import new_work_dir
from adcwatch.sources.readers import read_anomalies, read_raw_samples, read_table, table_path
from adcwatch.sources.versions import load
from adcwatch.sources.writers import append_table, overwrite_table, replace_table, sorted_for_write

SUMMARY = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("input_rows", "invalid_rows", "metric_rows", "anomaly_rows")]
)
QUARANTINE = T.StructType(schemas.RAW_SAMPLES.fields + [T.StructField("reason", T.StringType())])

DECLARED = {
    "adc_samples": schemas.RAW_SAMPLES,
    "adc_devices": schemas.DEVICES,
    "window_metrics": schemas.WINDOW_METRICS,
    "anomaly_events": schemas.ANOMALIES,
}


# --------------------------------------------------------------------------- batch run

def run_signal_quality(
    spark: SparkSession, source: str, target: str, latest: int | None = None, detected_at=DEFAULT_DETECTED_AT,
    fmt: str = "parquet", options: dict | None = None, source_format: str = "parquet",
) -> DataFrame:
    """Read ``source`` (a path, or with ``source_format="table"`` a catalog table) under the declared schema, check it, quarantine invalid rows, replace the
    metrics and anomaly tables below ``target`` and return the run's totals.

    Raises before any write when the source is empty or holds no valid sample, so earlier
    results stay as they are.  Anomalies are built from the metrics as written.  Parquet
    and ORC results are replaced in one step each; with ``fmt="jdbc"``, where ``target`` is a table-name
    prefix and ``options`` hold the connection, Spark's writer replaces them.
    """
    def replace(df: DataFrame, name: str) -> str:
        where = f"{target}/{name}" if fmt != "jdbc" else f"{target}_{name}"
        if fmt == "jdbc":
            overwrite_table(df, where, fmt, options)
        else:
            replace_table(df, where, fmt=fmt)
        return where

    def read(where: str, schema: T.StructType) -> DataFrame:
        return read_table(spark, where, schema, fmt, options)

    raw = read_raw_samples(spark, source, fmt=source_format, options=options if source_format == "jdbc" else None)
    samples = valid_samples(raw)
    # One-row probes instead of counts; a valid sample also proves the table is not empty.
    if samples.isEmpty():
        if raw.isEmpty():
            raise RuntimeError(f"table {source} has 0 rows, fewer than the minimum 1")
        raise RuntimeError(f"no valid raw sample in {source}; nothing written")

    invalid_rows = read(replace(quarantine(raw), "quarantine"), QUARANTINE).count()
    if latest is not None:
        samples = latest_samples(samples, latest)
    metrics = window_metrics(samples, assume_valid=True)
    written = read(replace(sorted_for_write(metrics, schemas.WINDOW_KEY), "signal_window_metrics"), schemas.WINDOW_METRICS)
    # Every valid row lands in exactly one window, so the written counts give the valid total.
    totals = written.agg(F.count(F.lit(1)).alias("rows"), F.sum("samples_count").alias("samples")).first()
    metric_rows = totals["rows"]
    if metric_rows < 1:
        raise RuntimeError(f"table signal_window_metrics has {metric_rows} rows, fewer than the minimum 1")
    valid_rows = totals["samples"] if latest is None else valid_samples(raw).count()
    input_rows = valid_rows + invalid_rows

    records = sorted_for_write(anomaly_records(written, detected_at, keep_window=True), schemas.WINDOW_KEY)
    anomaly_rows = read(replace(records.select(*schemas.ANOMALY_COLUMNS), "signal_anomalies"), schemas.ANOMALIES).count()
    return spark.createDataFrame([(input_rows, invalid_rows, metric_rows, anomaly_rows)], SUMMARY)


def signal_quality_job(
    spark: SparkSession, tables_dir: str, target: str | None = None, latest: int | None = None, detected_at=DEFAULT_DETECTED_AT,
    source: str | None = None, source_format: str = "parquet",
) -> DataFrame:
    """The whole batch run over ``source``, by default ``<tables_dir>/adc_samples.parquet``; returns the totals row."""
    target = target or new_work_dir(spark, "signal_quality")
    return run_signal_quality(spark, source or table_path(tables_dir, "adc_samples"), target, latest, detected_at, source_format=source_format)


def table_row_check(spark: SparkSession, tables_dir: str, table: str = "adc_samples", min_rows: int = 1) -> DataFrame:
    """Row count of a table against a minimum; raises below it."""
    path = table_path(tables_dir, table)
    df = read_table(spark, path, DECLARED[table]) if table in DECLARED else spark.read.parquet(path)
    return row_count_check(df, table, min_rows)


# --------------------------------------------------------------------------- ingest

def ingest_batch(spark: SparkSession, incoming: str, raw_table: str, quarantine_table: str) -> None:
    """Append the accepted rows of the files at ``incoming`` to ``raw_table`` by column name and
    the rejected ones, with the missing field named, to ``quarantine_table``."""
    batch = read_raw_samples(spark, incoming)
    accepted, rejected = split_batch(batch)
    append_table(rejected, quarantine_table, QUARANTINE)
    append_table(accepted, raw_table, schemas.RAW_SAMPLES)


def raw_sample_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest ``adc_samples`` as one incoming batch into an empty raw table and return the raw
    table's rows."""
    target = target or new_work_dir(spark, "raw_ingest")
    raw_table, quarantine_table = f"{target}/raw_adc_samples", f"{target}/quarantine"
    ingest_batch(spark, table_path(tables_dir, "adc_samples"), raw_table, quarantine_table)
    return read_raw_samples(spark, raw_table)


# --------------------------------------------------------------------------- merges

def _seeded(spark: SparkSession, tables_dir: str, name: str, target: str | None) -> str:
    """The table to merge into: ``target`` when given, else a copy of the stored table in a
    fresh work folder."""
    if target:
        return target
    path = f"{new_work_dir(spark, name)}/{name}"
    replace_table(read_table(spark, table_path(tables_dir, name), DECLARED[name]), path)
    return path


def _seeded_by_day(spark: SparkSession, tables_dir: str, target: str | None) -> str:
    """The day-partitioned metrics table to merge into: ``target`` when given, else a copy of
    the stored metrics in a fresh work folder, laid out by window day."""
    if target:
        return target
    path = f"{new_work_dir(spark, 'window_metrics')}/window_metrics"
    daytables.seed(read_table(spark, table_path(tables_dir, "window_metrics"), schemas.WINDOW_METRICS), path)
    return path


def upsert_metrics(spark: SparkSession, fresh: DataFrame, target: str) -> DataFrame:
    """Merge ``fresh`` window metrics into the day-partitioned metrics table at ``target``,
    rewriting only the days of the fresh windows."""
    daytables.upsert(spark, fresh, target, schemas.WINDOW_METRICS)
    return daytables.read(spark, target, schemas.WINDOW_METRICS).select(*schemas.METRIC_COLUMNS)


def metrics_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Flagship metrics merged into the stored metrics table, replacing recomputed windows."""
    fresh = window_metrics(read_raw_samples(spark, table_path(tables_dir, "adc_samples")))
    return upsert_metrics(spark, fresh, _seeded_by_day(spark, tables_dir, target))


BACKFILL_START = dt.datetime(2026, 3, 4)
BACKFILL_END = dt.datetime(2026, 3, 5)


def metrics_backfill_range(
    spark: SparkSession, tables_dir: str, start=BACKFILL_START, end=BACKFILL_END, target: str | None = None
) -> DataFrame:
    """Recompute the metrics of ``start <= event_time < end`` and replace just that range of
    the stored metrics table; the time filter reaches the Parquet scan and only the days the
    range overlaps are rewritten."""
    target = _seeded_by_day(spark, tables_dir, target)
    fresh = window_metrics(read_raw_samples(spark, table_path(tables_dir, "adc_samples"), start, end))
    daytables.replace_range(spark, fresh, target, schemas.WINDOW_METRICS, "window_start", start, end)
    return daytables.read(spark, target, schemas.WINDOW_METRICS).select(*schemas.METRIC_COLUMNS)


def anomaly_history_append(
    spark: SparkSession, tables_dir: str, detected_at=DEFAULT_DETECTED_AT, target: str | None = None
) -> DataFrame:
    """This run's anomaly records added to the accumulated history; a rerun of the same run
    time replaces its rows."""
    target = _seeded(spark, tables_dir, "anomaly_events", target)
    fresh = anomaly_records(window_metrics(read_raw_samples(spark, table_path(tables_dir, "adc_samples"))), detected_at)
    replace_table(replace_run(read_anomalies(spark, target), fresh, detected_at), target)
    return read_anomalies(spark, target)


# --------------------------------------------------------------------------- compaction

RAW_WITH_DATE = T.StructType(schemas.RAW_SAMPLES.fields + [T.StructField("event_date", T.DateType())])


def compact_raw(spark: SparkSession, source: str, target: str | None = None) -> str:
    """Rewrite the raw table partitioned by event date, each file sorted by the raw sort key.

    Rows are range-partitioned on (date, sort key) so each task writes one contiguous, sorted
    slice.  With no ``target`` the source folder gets the result as its new version.
    Returns the table location.
    """
    target = target or source
    raw = read_raw_samples(spark, source).withColumn("event_date", F.to_date("event_time"))
    key = ["event_date", *schemas.RAW_SORT_KEY]
    replace_table(sorted_for_write(raw, key), target, partition_by="event_date")
    return target


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    return load(spark, path, schema=RAW_WITH_DATE).select(*schemas.RAW_COLUMNS)


def raw_compaction(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compact ``adc_samples`` into a date-partitioned, sorted copy and read it back."""
    target = target or f"{new_work_dir(spark, 'raw_compaction')}/raw_adc_samples"
    return read_compacted(spark, compact_raw(spark, table_path(tables_dir, "adc_samples"), target))


# --------------------------------------------------------------------------- reference SQL


SIGNAL_QUALITY_JOB_SQL = f"""
SELECT (SELECT count(*) FROM adc_samples) AS input_rows,
       (SELECT count(*) FROM adc_samples) - (SELECT count(*) FROM ({VALID_SAMPLES_SQL})) AS invalid_rows,
       (SELECT count(*) FROM ({SIGNAL_WINDOW_METRICS_SQL})) AS metric_rows,
       (SELECT count(*) FROM ({SIGNAL_ANOMALIES_SQL})) AS anomaly_rows"""

TABLE_ROW_CHECK_SQL = """
SELECT 'adc_samples' AS table_name, count(*) AS row_count, CAST(1 AS BIGINT) AS min_rows, count(*) >= 1 AS passed FROM adc_samples"""

RAW_SAMPLE_INGEST_SQL = """
SELECT * FROM adc_samples WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND channel_id IS NOT NULL
  AND sample_index IS NOT NULL AND adc_resolution IS NOT NULL AND reference_voltage IS NOT NULL
  AND adc_value IS NOT NULL AND voltage IS NOT NULL"""

METRICS_UPSERT_SQL = f"""
WITH src AS ({SIGNAL_WINDOW_METRICS_SQL})
SELECT * FROM window_metrics s WHERE NOT EXISTS (
  SELECT 1 FROM src WHERE src.window_start = s.window_start AND src.device_id = s.device_id AND src.channel_id = s.channel_id)
UNION ALL SELECT * FROM src"""

METRICS_BACKFILL_RANGE_SQL = f"""
SELECT * FROM window_metrics WHERE NOT (window_start >= TIMESTAMP '2026-03-04' AND window_start < TIMESTAMP '2026-03-05')
UNION ALL SELECT * FROM ({window_metrics_sql(source="(" + VALID_SAMPLES_SQL + " AND event_time >= TIMESTAMP '2026-03-04' AND event_time < TIMESTAMP '2026-03-05')")})"""

ANOMALY_HISTORY_APPEND_SQL = f"""
SELECT * FROM anomaly_events WHERE detected_at IS DISTINCT FROM TIMESTAMP '2026-03-10 00:00:00'
UNION ALL SELECT * FROM ({SIGNAL_ANOMALIES_SQL})"""

RAW_COMPACTION_SQL = "SELECT * FROM adc_samples"
