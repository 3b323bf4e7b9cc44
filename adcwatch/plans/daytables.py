"""Result tables partitioned by window day, merged by rewriting only the days they touch.

A merge reads the stored rows of the affected days, applies the change and writes those days anew in
a new version of the table (``adcwatch.sources.versions``).  All other days keep their files, so the cost
follows the size of the change, and a merge stopped at any point leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.session import ensure_checkpoint_dir
from adcwatch.sources.versions import VersionedTable, create_table

DAY = "day"


def by_day(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(DAY, T.DateType())])


METRICS_BY_DAY = by_day(schemas.WINDOW_METRICS)


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """An empty day-partitioned table at ``path`` unless one exists."""
    create_table(spark, path, by_day(schema), DAY)


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return VersionedTable(spark, path).read(by_day(schema))


def seed(df: DataFrame, path: str, day_of: str = "window_start") -> None:
    """Make ``df`` the whole day-partitioned table at ``path``."""
    VersionedTable(df.sparkSession, path).replace(df.withColumn(DAY, F.to_date(day_of)), DAY)


def on_days(rows: DataFrame, days: list, column: str = DAY) -> DataFrame:
    """Rows of these days, which may include null; as a partition filter it spares all other days."""
    known = [d for d in days if d is not None]
    held = F.col(column).isin(known) if known else F.lit(False)
    return rows.where(F.coalesce(held, F.lit(False)) | F.col(column).isNull() if None in days else held)


def merge(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType, drop_keys: DataFrame | None = None,
          key=schemas.WINDOW_KEY, day_of: str = "window_start", note: str = "") -> int:
    """Drop the stored rows whose ``key`` is in ``drop_keys`` (default: the fresh rows' keys), keep all others
    and add the fresh rows; returns the table's new version.  Only the days of the dropped keys and the fresh rows are rewritten.
    ``day_of`` must be a key column."""
    ensure_checkpoint_dir(spark)
    key = list(key)
    fresh = fresh.withColumn(DAY, F.to_date(day_of)).checkpoint()
    drop = fresh.select(*key, DAY) if drop_keys is None else drop_keys.select(*key).withColumn(DAY, F.to_date(day_of))
    drop = drop.distinct().checkpoint()
    days = [row[DAY] for row in drop.select(DAY).union(fresh.select(DAY)).distinct().collect()]  # one row a day
    kept = on_days(read(spark, path, schema), days).join(drop, [*key, DAY], "left_anti")
    return VersionedTable(spark, path).replace_partitions(kept.unionByName(fresh.select(*kept.columns)), DAY, days, note)


def upsert(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType, key=schemas.WINDOW_KEY,
           day_of: str = "window_start") -> None:
    """Replace the stored rows whose ``key`` the fresh rows hold, keep all others, add the fresh
    rows; only the days of the fresh rows are rewritten."""
    merge(spark, fresh, path, schema, None, key, day_of)


def replace_range(spark: SparkSession, fresh: DataFrame, path: str, schema: T.StructType, column: str, start, end,
                  day_of: str = "window_start") -> None:
    """Replace the stored rows with ``start <= column < end`` by ``fresh``, whose rows lie in that range.
    ``column`` must be the one the days come from.  Only the days that overlap the range are rewritten."""
    t = schema[column].dataType
    inside = (F.col(column) >= F.lit(start).cast(t)) & (F.col(column) < F.lit(end).cast(t))
    ensure_checkpoint_dir(spark)
    stored = read(spark, path, schema)
    fresh = fresh.withColumn(DAY, F.to_date(day_of)).checkpoint()
    days = [row[DAY] for row in stored.where(inside).select(DAY).union(fresh.select(DAY)).distinct().collect()]
    kept = on_days(stored, days).where(~F.coalesce(inside, F.lit(False)))
    VersionedTable(spark, path).replace_partitions(kept.unionByName(fresh.select(*kept.columns)), DAY, days)
