"""Table writers.

* ``append_table``   adds rows by column name and keeps repeats (the raw table is append-only).
* ``replace_table``  replaces a table's whole contents, also with zero rows and also with rows that were
  read from it.  Readers see the old table until the new one is complete.
* ``overwrite_table`` does the same through Spark's own writer, for stores other than files.
* ``sorted_for_write`` clusters rows by a sort key (range partitions sorted inside), so that
  Parquet row-group statistics let later range filters skip data.

Tables of files have versions (``adcwatch.sources.versions``); read them with the functions of
``adcwatch.sources``, or with ``load``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.sources.versions import VersionedTable, create_table, has_table, is_versioned


def sorted_for_write(df: DataFrame, key, num_partitions: int | None = None) -> DataFrame:
    """Range-partition by ``key`` and sort inside each partition: each output file then covers
    one contiguous key range in order."""
    key = list(key)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *key).sortWithinPartitions(*key)


def append_table(df: DataFrame, target: str, declared: T.StructType | None = None, fmt: str = "parquet", options=None):
    """Append ``df`` by column name (the target's column order is the declared one).  A new table gets
    versions; a folder of plain files stays one."""
    if declared is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
    spark = df.sparkSession
    if fmt == "jdbc" or has_table(spark, target) and not is_versioned(spark, target):
        df.write.format(fmt).options(**(options or {})).mode("append").save(target)
    else:
        VersionedTable(spark, target, fmt).append(df)


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet", options=None, partition_by=None):
    """Replace the whole table, leaving it empty when ``df`` has no rows.  With ``fmt="jdbc"``
    the target is the database table name and ``options`` carry the connection."""
    w = df.write.format(fmt).options(**(options or {})).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "jdbc":
        w.option("dbtable", target).save()
    else:
        w.save(target)


def replace_table(df: DataFrame, target: str, partition_by: str | None = None, fmt: str = "parquet") -> int:
    """Make ``df`` the whole contents of the table at ``target``; returns the number of its new version.
    Earlier versions stay readable until they are removed."""
    return VersionedTable(df.sparkSession, target, fmt).replace(df, partition_by)


def init_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the raw, metrics and anomaly tables below ``root`` if they do not exist yet.
    Safe to repeat: an existing table is left as it is."""
    paths = {
        "raw_adc_samples": (f"{root}/raw_adc_samples", schemas.RAW_SAMPLES),
        "signal_window_metrics": (f"{root}/signal_window_metrics", schemas.WINDOW_METRICS),
        "signal_anomalies": (f"{root}/signal_anomalies", schemas.ANOMALIES),
    }
    for path, schema in paths.values():
        create_table(spark, path, schema)
    return {k: v[0] for k, v in paths.items()}
