"""The recurring run: each upload day's samples become part of the raw, metrics and anomaly tables once.

A run appends one day's uploads to the raw table, checks it, brings the metrics and anomalies up to date
and logs what the tables hold then.  The log decides what is still to do: start the job as often as
you like, from any scheduler, and it runs the upload days that have no entry, oldest first.

Every step can be repeated.  The raw table keeps each upload day apart, so appending a day again
replaces it, and windows are recomputed from all rows received.  A run that stopped anywhere before
its log entry is thus done again, with the same tables and the same entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.config import DEFAULT_DETECTED_AT
from adcwatch.plans import daytables
from adcwatch.plans.incremental import ANOMALIES_WITH_WINDOW, refresh_windows
from adcwatch.plans.metrics import VALID_SAMPLES_SQL, window_metrics_sql
from adcwatch.session import new_work_dir
from adcwatch.sources.readers import read_raw_samples, table_path, time_range
from adcwatch.sources.versions import VersionedTable, create_table

UPLOAD_DAY = "upload_day"
RAW_BY_UPLOAD_DAY = T.StructType(schemas.RAW_SAMPLES.fields + [T.StructField(UPLOAD_DAY, T.DateType())])
RUN_LOG = T.StructType(
    [T.StructField("run_date", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ("appended_rows", "raw_rows", "metric_rows", "anomaly_rows")]
)


def run_upload_day(spark: SparkSession, uploads: DataFrame, day: dt.date, raw: str, metrics: str, anomalies: str, min_rows: int, detected_at) -> tuple:
    """One run: the log entry of ``day``, whose raw rows are ``uploads``.  Fails before it touches metrics or
    anomalies if the raw table then has fewer than ``min_rows`` rows."""
    table = VersionedTable(spark, raw)
    table.replace_partitions(uploads.withColumn(UPLOAD_DAY, F.lit(day)), UPLOAD_DAY, [day], note=f"uploads of {day}")
    received = table.read(RAW_BY_UPLOAD_DAY)
    today = received.where(F.col(UPLOAD_DAY) == F.lit(day))
    appended, held = received.agg(F.count_if(F.col(UPLOAD_DAY) == F.lit(day)), F.count("*")).first()
    if held < min_rows:
        raise RuntimeError(f"table {raw} has {held} rows, fewer than the minimum {min_rows}")
    refresh_windows(spark, today, lambda start, end: time_range(received, "event_time", start, end), metrics, anomalies, detected_at)
    return (day, appended, held, VersionedTable(spark, metrics).read().count(), VersionedTable(spark, anomalies).read().count())


def scheduled_quality_runs(
    spark: SparkSession, tables_dir: str, source: str | None = None, source_format: str = "parquet", target: str | None = None,
    raw: str | None = None, metrics: str | None = None, anomalies: str | None = None, run_log: str | None = None,
    min_rows: int = 1, detected_at=DEFAULT_DETECTED_AT,
) -> DataFrame:
    """Run every upload day of ``source`` that the run log lacks, and return the log.

    ``source`` is a path, or with ``source_format="table"`` a catalog table; by default it is
    ``<tables_dir>/adc_samples.parquet``.  The tables ``raw``, ``metrics``, ``anomalies`` and ``run_log`` are created
    if missing, by default below ``target``.  Rows without an upload time belong to no upload day
    and stay in the source."""
    target = target or new_work_dir(spark, "scheduled_quality")
    raw, metrics = raw or f"{target}/raw_adc_samples", metrics or f"{target}/signal_window_metrics"
    anomalies, run_log = anomalies or f"{target}/signal_anomalies", run_log or f"{target}/run_log"
    create_table(spark, raw, RAW_BY_UPLOAD_DAY, UPLOAD_DAY)
    daytables.create(spark, metrics, schemas.WINDOW_METRICS)
    daytables.create(spark, anomalies, ANOMALIES_WITH_WINDOW)
    create_table(spark, run_log, RUN_LOG)
    log = VersionedTable(spark, run_log)

    samples = read_raw_samples(spark, source or table_path(tables_dir, "adc_samples"), fmt=source_format)
    days = {row[0] for row in samples.select(F.to_date("ingested_at")).distinct().collect()}
    done = {row[0] for row in log.read(RUN_LOG).select("run_date").collect()}
    for day in sorted(days - done - {None}):
        uploads = time_range(samples, "ingested_at", dt.datetime.combine(day, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
        entry = run_upload_day(spark, uploads, day, raw, metrics, anomalies, min_rows, detected_at)
        log.append(spark.createDataFrame([entry], RUN_LOG).coalesce(1), note=f"uploads of {day}")
    return log.read(RUN_LOG)


SCHEDULED_QUALITY_RUNS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS run_date FROM adc_samples WHERE ingested_at IS NOT NULL),
windows AS (
  SELECT d.run_date, m.quality_label
  FROM days d, LATERAL ({window_metrics_sql(source=f"({VALID_SAMPLES_SQL} AND CAST(ingested_at AS DATE) <= d.run_date)")}) m)
SELECT run_date,
       (SELECT count(*) FROM adc_samples s WHERE CAST(s.ingested_at AS DATE) = d.run_date) AS appended_rows,
       (SELECT count(*) FROM adc_samples s WHERE CAST(s.ingested_at AS DATE) <= d.run_date) AS raw_rows,
       (SELECT count(*) FROM windows w WHERE w.run_date = d.run_date) AS metric_rows,
       (SELECT count(*) FROM windows w WHERE w.run_date = d.run_date AND w.quality_label <> 'normal') AS anomaly_rows
FROM days d"""
