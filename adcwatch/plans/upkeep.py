"""Jobs that look after the metrics table: repair, periods for long reports, and published versions."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.operators.repair import choose_rows, present_label, roll_up
from adcwatch.plans import daytables
from adcwatch.plans.incremental import recompute_windows
from adcwatch.plans.metrics import VALID_SAMPLES_SQL, window_metrics_sql
from adcwatch.session import ensure_checkpoint_dir, new_work_dir
from adcwatch.sources.readers import read_raw_samples, read_window_metrics, table_path, time_range
from adcwatch.sources.versions import VersionedTable, create_table
from adcwatch.sources.writers import replace_table

VERSIONS = T.StructType(
    [T.StructField("version", T.IntegerType()), T.StructField("upload_day", T.DateType())]
    + [T.StructField(name, T.LongType()) for name in ("windows", "added_windows", "changed_windows", "relabelled_windows")]
)


def repair_metrics(spark: SparkSession, table: str, dropped: str) -> DataFrame:
    """Give a stored metrics table one row per window with a label by the present rule.

    Rows that differ from the one that stays for their window are added to the table ``dropped`` first.  It notes the
    version they come from, so a repair that stopped in between doesn't add them twice.  A table in
    good order keeps its version."""
    ensure_checkpoint_dir(spark)
    source = f"rows of version {VersionedTable(spark, table).current()}"
    stored = read_window_metrics(spark, table)
    rows = choose_rows(stored).checkpoint()
    kept = rows.where("stays").drop("stays")
    outdated = F.count_if(~F.col("quality_label").eqNullSafe(present_label()))
    create_table(spark, dropped, schemas.WINDOW_METRICS)
    if tuple(kept.agg(F.count("*"), outdated).first()) != (stored.count(), 0):
        side, others = VersionedTable(spark, dropped), rows.where("NOT stays").drop("stays")
        if side.note() != source and not others.isEmpty():
            side.append(others, note=source)
        replace_table(kept.withColumn("quality_label", present_label()), table)
    return read_window_metrics(spark, table)


def stored_metrics_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The stored metrics table below ``target``, by default a fresh copy of ``window_metrics``, after its repair."""
    table = f"{target or new_work_dir(spark, 'metrics_repair')}/window_metrics"
    if not target:
        replace_table(read_window_metrics(spark, table_path(tables_dir, "window_metrics")), table)
    return repair_metrics(spark, table, f"{table}_dropped")


def metrics_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly and daily signal quality per channel from the stored windows, whose samples may have expired."""
    rows = choose_rows(read_window_metrics(spark, table_path(tables_dir, "window_metrics"))).where("stays")
    return roll_up(rows.withColumn("quality_label", present_label()))


def metrics_versions(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Publish the window metrics after each upload day as a version of ``table``, numbered from 1, and compare
    each version with the one before.

    Goes on after the newest version.  ``VersionedTable`` reads any version by its number, makes an earlier one current
    again and removes old ones; removed versions have no line here."""
    published = VersionedTable(spark, table or f"{new_work_dir(spark, 'metrics_versions')}/window_metrics")
    samples = read_raw_samples(spark, table_path(tables_dir, "adc_samples"))
    days = sorted(row[0] for row in samples.select(F.to_date("ingested_at")).distinct().collect() if row[0])  # one row a day
    newest, total = max(published.versions(), default=None), 0
    if newest:
        last = json.loads(published.versions()[newest])
        days, total = [day for day in days if str(day) > last["upload_day"]], last["windows"]
    for day in days:
        begin = dt.datetime.combine(day, dt.time())
        end = begin + dt.timedelta(days=1)
        uploaded = time_range(samples, "ingested_at", end=end)
        windows = recompute_windows(spark, time_range(uploaded, "ingested_at", begin), lambda lo, hi, rows=uploaded: time_range(rows, "event_time", lo, hi))
        fresh = (windows[1] if windows else spark.createDataFrame([], schemas.WINDOW_METRICS)).withColumn(daytables.DAY, F.to_date("window_start"))
        touched = [row[0] for row in fresh.select(daytables.DAY).distinct().collect()]
        before = published.read(daytables.METRICS_BY_DAY, newest) if newest else spark.createDataFrame([], daytables.METRICS_BY_DAY)
        before = daytables.on_days(before, touched)
        key = [*schemas.WINDOW_KEY, daytables.DAY]
        old = before.select(*key, F.col("samples_count").alias("old_count"), F.col("quality_label").alias("old_label"))
        changed = F.col("old_count") != F.col("samples_count")
        added, differ, relabelled = fresh.join(old, key, "left").agg(
            F.count_if(F.col("old_count").isNull()), F.count_if(changed), F.count_if(changed & (F.col("old_label") != F.col("quality_label")))
        ).first()
        total += added  # no window ever disappears
        note = {"upload_day": str(day), "windows": total, "added_windows": added, "changed_windows": differ, "relabelled_windows": relabelled}
        rows = before.join(fresh, key, "left_anti").unionByName(fresh)
        newest = published.replace_partitions(rows.select(*daytables.METRICS_BY_DAY.fieldNames()), daytables.DAY, touched, json.dumps(note), onto=newest)
    notes = [(number, json.loads(note)) for number, note in published.versions().items()]
    return spark.createDataFrame([(number, dt.date.fromisoformat(n.pop("upload_day")), *n.values()) for number, n in notes], VERSIONS)


LABEL = "CASE WHEN clipping_count > 0 THEN 'clipping' WHEN snr_db < 15 THEN 'noisy' WHEN peak_to_peak < 0.1 THEN 'signal_loss' ELSE 'normal' END"
STORED_METRICS_REPAIR_SQL = f"""
SELECT * REPLACE ({LABEL} AS quality_label) FROM window_metrics
QUALIFY row_number() OVER (PARTITION BY window_start, device_id, channel_id ORDER BY snr_db, samples_count, mean_voltage, rms_voltage,
                           min_voltage, max_voltage, peak_to_peak, noise_level, clipping_count, quality_label) = 1"""

METRICS_ROLLUPS_SQL = f"""
WITH w AS (SELECT * FROM ({STORED_METRICS_REPAIR_SQL}) WHERE samples_count >= 1),
p AS (SELECT 'hour' AS period, date_trunc('hour', window_start) AS period_start, * FROM w
      UNION ALL SELECT 'day', date_trunc('day', window_start), * FROM w),
m AS (SELECT *, sum(samples_count * mean_voltage) OVER g / sum(samples_count) OVER g AS mean FROM p WINDOW g AS (PARTITION BY period, period_start, device_id, channel_id)),
a AS (SELECT period, period_start, device_id, channel_id, count(*) AS windows, CAST(count_if(quality_label <> 'normal') AS BIGINT) AS anomaly_windows,
             CAST(sum(samples_count) AS BIGINT) AS n, any_value(mean) AS mean_voltage, sqrt(sum(samples_count * rms_voltage ** 2) / sum(samples_count)) AS rms_voltage,
             min(min_voltage) AS min_voltage, max(max_voltage) AS max_voltage, CAST(sum(clipping_count) AS BIGINT) AS clipping_count,
             sum((samples_count - 1) * noise_level ** 2 + samples_count * (mean_voltage - mean) ** 2) AS squares
      FROM m GROUP BY 1, 2, 3, 4),
s AS (SELECT *, CASE WHEN n = 1 OR max_voltage = min_voltage THEN 0e0 ELSE sqrt(squares / (n - 1)) END AS noise_level FROM a)
SELECT period, CAST(period_start AS TIMESTAMP) AS period_start, device_id, channel_id, windows, anomaly_windows, n AS samples_count, mean_voltage, rms_voltage,
       min_voltage, max_voltage, noise_level, CASE WHEN noise_level > 0 THEN 20 * log10(rms_voltage / noise_level) ELSE 0e0 END AS snr_db, clipping_count
FROM s"""

METRICS_VERSIONS_SQL = f"""
WITH days AS (SELECT upload_day, CAST(row_number() OVER (ORDER BY upload_day) AS INTEGER) AS version
              FROM (SELECT DISTINCT CAST(ingested_at AS DATE) AS upload_day FROM adc_samples WHERE ingested_at IS NOT NULL)),
w AS (SELECT d.*, m.* FROM days d, LATERAL ({window_metrics_sql(source=f"({VALID_SAMPLES_SQL} AND CAST(ingested_at AS DATE) <= d.upload_day)")}) m)
SELECT d.version, d.upload_day, count(w.device_id) AS windows, count(w.device_id) - count(o.device_id) AS added_windows,
       count(*) FILTER (o.samples_count <> w.samples_count) AS changed_windows,
       count(*) FILTER (o.samples_count <> w.samples_count AND o.quality_label <> w.quality_label) AS relabelled_windows
FROM days d LEFT JOIN w USING (version)
LEFT JOIN w o ON o.version = w.version - 1 AND o.window_start = w.window_start AND o.device_id = w.device_id AND o.channel_id = w.channel_id
GROUP BY 1, 2"""
