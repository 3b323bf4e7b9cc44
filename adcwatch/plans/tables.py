"""Table-level jobs: appends, ordered and clustered outputs, counts and guards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcwatch import schemas
from adcwatch.operators.anomalies import anomaly_filter
from adcwatch.operators.metrics import metrics_ordered as order_metrics
from adcwatch.plans.metrics import SIGNAL_WINDOW_METRICS_SQL, raw_table, signal_window_metrics
from adcwatch.session import new_work_dir
from adcwatch.sources.readers import read_raw_samples, read_window_metrics, table_path
from adcwatch.sources.writers import append_table, init_tables, replace_table, sorted_for_write


def raw_samples_append(spark: SparkSession, tables_dir: str, times: int = 2) -> DataFrame:
    """Append the sample table ``times`` times to a fresh raw table (created empty first) and
    return its rows: the append keeps repeats, so a redelivered batch doubles."""
    target = init_tables(spark, new_work_dir(spark, "raw_append"))["raw_adc_samples"]
    for _ in range(times):
        append_table(read_raw_samples(spark, table_path(tables_dir, "adc_samples")), target, schemas.RAW_SAMPLES)
    return read_raw_samples(spark, target)


def metrics_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship metrics sorted by window, device and channel."""
    return order_metrics(signal_window_metrics(spark, tables_dir))


def sorted_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship metrics written clustered by their sort key (range partitions, sorted inside)
    and read back."""
    target = f"{new_work_dir(spark, 'sorted_metrics')}/signal_window_metrics"
    replace_table(sorted_for_write(signal_window_metrics(spark, tables_dir), schemas.WINDOW_KEY), target)
    return read_window_metrics(spark, target)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many metric rows and anomaly rows a run over the sample table produces."""
    m = signal_window_metrics(spark, tables_dir)
    return m.agg(F.count(F.lit(1)).alias("metric_rows"), F.count_if(F.col("quality_label") != "normal").alias("anomaly_rows"))


def table_row_count(spark: SparkSession, tables_dir: str, table: str = "adc_samples") -> DataFrame:
    """Total rows of a table, repeats and invalid rows included."""
    return spark.read.parquet(table_path(tables_dir, table)).agg(F.count(F.lit(1)).alias("row_count"))


def non_empty_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows, after checking (with a one-row probe) that there is at least one; raises on
    an empty table so nothing downstream runs."""
    raw = raw_table(spark, tables_dir)
    if raw.isEmpty():
        raise RuntimeError(f"no raw samples in {table_path(tables_dir, 'adc_samples')}")
    return raw


def anomaly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship windows whose label is not normal, with all their metrics."""
    return anomaly_filter(signal_window_metrics(spark, tables_dir))


RAW_SAMPLES_APPEND_SQL = "SELECT * FROM adc_samples UNION ALL SELECT * FROM adc_samples"
METRICS_ORDERED_SQL = SIGNAL_WINDOW_METRICS_SQL
SORTED_TABLE_WRITE_SQL = SIGNAL_WINDOW_METRICS_SQL
RUN_SUMMARY_SQL = f"""
SELECT count(*) AS metric_rows, CAST(count_if(quality_label <> 'normal') AS BIGINT) AS anomaly_rows
FROM ({SIGNAL_WINDOW_METRICS_SQL})"""
TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM adc_samples"
NON_EMPTY_GUARD_SQL = "SELECT * FROM adc_samples"
ANOMALY_WINDOWS_SQL = f"SELECT * FROM ({SIGNAL_WINDOW_METRICS_SQL}) WHERE quality_label <> 'normal'"
