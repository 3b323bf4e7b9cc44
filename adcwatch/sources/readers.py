"""Readers that enforce the declared schemas.

A stored column whose type differs from the declared one is an error, never a silent cast: the
files' own schema (from their footers, no data read) is compared with the declaration before the
scan is built with ``.schema(declared)``.  Filters applied after these readers reach the Parquet
scan as pushed filters, and unused columns are pruned from the read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adcwatch import schemas
from adcwatch.sources.versions import is_versioned, load


class SchemaMismatch(TypeError):
    """A stored column has another type than the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _check_types(found: T.StructType, declared: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_table(
    spark: SparkSession, source: str, declared: T.StructType, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read a table under ``declared``.  ``source`` is a path, or a catalog table name when
    ``fmt`` is ``"table"``.  Other formats (for example ``jdbc``) pass ``options`` through."""
    if fmt == "table":
        df = spark.table(source)
        _check_types(df.schema, declared, source)
        return df.select(*declared.fieldNames())
    if fmt == "parquet" or fmt != "jdbc" and is_versioned(spark, source):
        _check_types(load(spark, source).schema, declared, source)
        return load(spark, source, schema=declared)
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(source) if fmt != "jdbc" else reader.option("dbtable", source).load()
    _check_types(df.schema, declared, source)
    return df.select(*declared.fieldNames())


def time_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Half-open ``start <= column < end`` filter; either bound may be omitted."""
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast(df.schema[column].dataType))
    if end is not None:
        df = df.where(F.col(column) < F.lit(end).cast(df.schema[column].dataType))
    return df


RAW_PARTITION = "event_date"


def read_raw_samples(spark: SparkSession, source: str, start=None, end=None, fmt="parquet", options=None) -> DataFrame:
    """Raw samples under the declared eleven-column schema, optionally limited to
    ``start <= event_time < end`` (pushed down to the scan).

    A raw table laid out in ``event_date=`` folders (as ``raw_compaction`` writes it) is read
    with that partition column, and the time range also becomes a filter on it, so Spark lists
    and reads only the folders of the days in range.
    """
    if fmt == "parquet":
        found = load(spark, source).schema
        _check_types(found, schemas.RAW_SAMPLES, source)
        if RAW_PARTITION not in found.fieldNames():
            return time_range(load(spark, source, schema=schemas.RAW_SAMPLES), "event_time", start, end)
        layout = T.StructType(schemas.RAW_SAMPLES.fields + [T.StructField(RAW_PARTITION, T.DateType())])
        df = load(spark, source, schema=layout)
        if start is not None:
            df = df.where(F.col(RAW_PARTITION) >= F.to_date(F.lit(start).cast("timestamp_ntz")))
        if end is not None:
            df = df.where(F.col(RAW_PARTITION) <= F.to_date(F.lit(end).cast("timestamp_ntz")))
        return time_range(df, "event_time", start, end).select(*schemas.RAW_COLUMNS)
    return time_range(read_table(spark, source, schemas.RAW_SAMPLES, fmt, options), "event_time", start, end)


def read_devices(spark: SparkSession, source: str, fmt="parquet", options=None) -> DataFrame:
    return read_table(spark, source, schemas.DEVICES, fmt, options)


def read_window_metrics(spark: SparkSession, source: str, start=None, end=None, fmt="parquet", options=None) -> DataFrame:
    return time_range(read_table(spark, source, schemas.WINDOW_METRICS, fmt, options), "window_start", start, end)


def read_anomalies(spark: SparkSession, source: str, start=None, end=None, fmt="parquet", options=None) -> DataFrame:
    return time_range(read_table(spark, source, schemas.ANOMALIES, fmt, options), "detected_at", start, end)
