"""The recurring run: its log, tables and command line, also after stops at every kind of step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from adcwatch.plans import metrics, schedule
from adcwatch.sources.readers import read_raw_samples, table_path
from tests.conftest import TABLES, duck


@pytest.fixture(scope="module")
def three_days(spark, sf001, tmp_path_factory):
    """A table of three upload days, with late rows for windows of earlier ones."""
    folder = str(tmp_path_factory.mktemp("uploads"))
    con = duck(sf001)
    for name in TABLES:
        rows = "WHERE ingested_at >= '2026-03-07'" if name == "adc_samples" else ""
        con.execute(f"COPY (SELECT * FROM {name} {rows}) TO '{folder}/{name}.parquet'")
    return folder


def test_catalog_table_as_source(spark, three_days, tmp_path):
    read_raw_samples(spark, table_path(three_days, "adc_samples")).where(F.col("ingested_at") >= "2026-03-09").createOrReplaceTempView("arrived_samples")
    log = schedule.scheduled_quality_runs(spark, ".", source="arrived_samples", source_format="table", target=str(tmp_path))
    assert [(str(r.run_date), r.appended_rows) for r in log.collect()] == [("2026-03-11", spark.table("arrived_samples").count())]
