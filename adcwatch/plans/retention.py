"""Expiry of raw samples, whose window metrics stay for good.

The metrics of expiring dates are archived completely before any sample goes.  The archive notes from which
version of the raw table it was made, so a run that stopped after archiving goes on with the expiry
instead of taking the same samples for late ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.operators.metrics import valid_samples, window_metrics, window_start
from adcwatch.plans import daytables
from adcwatch.plans.jobs import RAW_WITH_DATE, compact_raw
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL
from adcwatch.session import new_work_dir
from adcwatch.sources.readers import table_path
from adcwatch.sources.versions import VersionedTable, create_table

REPORT = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("expired", T.BooleanType())]
    + [T.StructField(name, T.LongType()) for name in ("rows_before", "rows_after", "archived_windows", "archived_samples")]
)


def expire_samples(spark: SparkSession, raw: str, archive: str, late: str, keep_days: int = 3) -> DataFrame:
    """Remove the samples of all but the newest ``keep_days`` calendar dates from ``raw``, a table laid out by event
    date, after archiving their window metrics.  Returns a line for each date that the raw table or the archive holds.

    Samples that arrive for a window after it was archived don't change it.  They go to the table
    ``late``, and their date's ``rows_before`` counts them.  Samples without an event time never expire."""
    table, archived, kept_late = (VersionedTable(spark, path) for path in (raw, archive, late))
    daytables.create(spark, archive, schemas.WINDOW_METRICS)
    create_table(spark, late, RAW_WITH_DATE)
    rows = table.read(RAW_WITH_DATE)
    before = {row["event_date"]: row["count"] for row in rows.groupBy("event_date").count().collect()}  # one row a date
    dates = sorted(date for date in before if date is not None)
    first_kept = dates[-1] - dt.timedelta(days=keep_days - 1) if dates else None
    expired = [date for date in dates if date < first_kept]
    mark = f"raw version {table.current()}"
    if expired and archived.note() != mark:
        samples = valid_samples(daytables.on_days(rows, expired, "event_date")).withColumn("window_start", window_start("event_time"))
        known = daytables.on_days(archived.read(daytables.METRICS_BY_DAY), expired).select(*schemas.WINDOW_KEY)
        if not known.isEmpty():
            if kept_late.note() != mark:
                kept_late.append(samples.join(known, list(schemas.WINDOW_KEY), "left_semi").select(*RAW_WITH_DATE.fieldNames()), note=mark)
            samples = samples.join(known, list(schemas.WINDOW_KEY), "left_anti")
        daytables.merge(spark, window_metrics(samples, assume_valid=True), archive, schemas.WINDOW_METRICS, note=mark)
    if expired:
        table.replace_partitions(rows.limit(0), "event_date", expired, note=f"expired before {first_kept}")
    older = [version for version in table.versions() if version != table.current()]
    if older:
        table.remove(older)

    totals = archived.read(daytables.METRICS_BY_DAY).groupBy(daytables.DAY).agg(F.count("*"), F.sum("samples_count")).collect()
    held = {day: (windows, samples) for day, windows, samples in totals}
    lines = [
        (date, date in expired or date not in before, before.get(date, 0), 0 if date in expired else before.get(date, 0), *held.get(date, (0, 0)))
        for date in sorted({*dates, *held})
    ]
    return spark.createDataFrame(lines, REPORT)


def raw_retention(spark: SparkSession, tables_dir: str, keep_days: int = 3, target: str | None = None) -> DataFrame:
    """Expire the samples below ``target``, by default those of a fresh copy of ``adc_samples``."""
    raw = f"{target or new_work_dir(spark, 'raw_retention')}/raw_adc_samples"
    if not target:
        compact_raw(spark, table_path(tables_dir, "adc_samples"), raw)
    folder = raw.rsplit("/", 1)[0]
    return expire_samples(spark, raw, f"{folder}/archived_window_metrics", f"{folder}/late_samples", keep_days)


RAW_RETENTION_SQL = f"""
WITH dates AS (SELECT CAST(event_time AS DATE) AS event_date, count(*) AS n FROM adc_samples WHERE event_time IS NOT NULL GROUP BY 1),
windows AS (SELECT CAST(window_start AS DATE) AS event_date, count(*) AS windows, CAST(sum(samples_count) AS BIGINT) AS samples
            FROM ({SIGNAL_WINDOW_METRICS_SQL}) GROUP BY 1),
judged AS (SELECT *, event_date < (SELECT max(event_date) - 2 FROM dates) AS expired FROM dates LEFT JOIN windows USING (event_date))
SELECT event_date, expired, n AS rows_before, CASE WHEN expired THEN 0 ELSE n END AS rows_after,
       CASE WHEN expired THEN coalesce(windows, 0) ELSE 0 END AS archived_windows, CASE WHEN expired THEN coalesce(samples, 0) ELSE 0 END AS archived_samples
FROM judged"""
