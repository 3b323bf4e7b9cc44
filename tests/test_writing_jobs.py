"""Writing jobs: tables read back, reruns, failures before writes, merges and compaction."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adcwatch import schemas
from adcwatch.plans import jobs, metrics
from adcwatch.plans.incremental import IncrementalState, incremental_run, incremental_signal_quality, run_marks
from adcwatch.sources.readers import read_anomalies, read_window_metrics, table_path
from tests.conftest import assert_matches_sql, assert_same_rows, duck


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_job_without_valid_samples_keeps_earlier_tables(spark, sf001, tmp_path):
    target = str(tmp_path / "run")
    jobs.signal_quality_job(spark, sf001, target=target)
    before = read_window_metrics(spark, f"{target}/signal_window_metrics").count()
    src = str(tmp_path / "src")
    raw = spark.read.parquet(table_path(sf001, "adc_samples")).withColumn("voltage", F.lit(None).cast("double"))
    raw.write.parquet(f"{src}/adc_samples.parquet")
    with pytest.raises(RuntimeError, match="no valid"):
        jobs.signal_quality_job(spark, src, target=target)
    assert read_window_metrics(spark, f"{target}/signal_window_metrics").count() == before


def test_empty_anomaly_table_is_replaced(spark, tmp_path):
    base = dt.datetime(2026, 3, 2)
    healthy = [(base + dt.timedelta(milliseconds=i), "d", "c", i, 12, 3.3, 2000, v, None, 1, base)
               for i, v in enumerate([1.5, 1.75, 2.0])]
    rails = [(base, "d", "c", 0, 12, 3.3, 0, -0.5, None, 1, base), (base, "d", "c", 1, 12, 3.3, 4095, 3.5, None, 1, base)]
    target = str(tmp_path / "run")
    for name, data in (("rails", rails), ("healthy", healthy)):
        src = str(tmp_path / name)
        spark.createDataFrame(data, schemas.RAW_SAMPLES).write.parquet(f"{src}/adc_samples.parquet")
        jobs.signal_quality_job(spark, src, target=target)
    assert read_window_metrics(spark, f"{target}/signal_window_metrics").count() == 1
    assert read_anomalies(spark, f"{target}/signal_anomalies").count() == 0


def test_row_check(spark, sf001):
    assert_matches_sql(jobs.table_row_check(spark, sf001), sf001, jobs.TABLE_ROW_CHECK_SQL)
    r = jobs.table_row_check(spark, sf001, "adc_samples", 1).first()
    assert r.passed and r.row_count > 0
    with pytest.raises(Exception, match="adc_samples"):
        jobs.table_row_check(spark, sf001, "adc_samples", 10**9).collect()


def test_metrics_upsert_and_rerun(spark, odd, tmp_path):
    out = jobs.metrics_upsert(spark, odd)
    assert_matches_sql(out, odd, jobs.METRICS_UPSERT_SQL)


def test_metrics_backfill(spark, odd):
    assert_matches_sql(jobs.metrics_backfill_range(spark, odd), odd, jobs.METRICS_BACKFILL_RANGE_SQL)


def test_anomaly_history_rerun_does_not_double(spark, odd, tmp_path):
    target = str(tmp_path / "history")
    from adcwatch.sources.writers import replace_table
    replace_table(read_anomalies(spark, table_path(odd, "anomaly_events")), target)
    jobs.anomaly_history_append(spark, odd, target=target)
    out = jobs.anomaly_history_append(spark, odd, target=target)
    assert_matches_sql(out, odd, jobs.ANOMALY_HISTORY_APPEND_SQL)


def test_compaction_keeps_every_row(spark, odd, tmp_path):
    target = str(tmp_path / "compacted")
    out = jobs.raw_compaction(spark, odd, target=target)
    assert_matches_sql(out, odd, jobs.RAW_COMPACTION_SQL)
    # Each file holds one event date and is sorted by the raw sort key.
    for d, _, files in os.walk(target):
        for f in [x for x in files if x.endswith(".parquet")]:
            part = spark.read.schema(schemas.RAW_SAMPLES).parquet(os.path.join(d, f)).select(*schemas.RAW_SORT_KEY).collect()
            keys = [tuple((x is None, x) for x in r) for r in part]
            assert keys == sorted(keys)
            assert len({r.event_time.date() if r.event_time else None for r in part}) <= 1


def test_incremental_matches_batch_after_restart(spark, sf001, tmp_path):
    state_dir = str(tmp_path / "inc")
    source = table_path(sf001, "adc_samples")
    marks = run_marks(spark, source, 5)
    state = IncrementalState(state_dir)
    for m in marks[:2]:
        incremental_run(spark, source, state, m)
    # A stop: a new call resumes from the committed mark and repeats no work.
    assert incremental_run(spark, source, state, marks[1]) is False
    out = incremental_signal_quality(spark, sf001, runs=5, state_dir=state_dir)
    assert_matches_sql(out, sf001, metrics.SIGNAL_WINDOW_METRICS_SQL)
    anomalies = state.anomalies_table(spark).select(*schemas.ANOMALY_COLUMNS).drop("detected_at")
    expected = duck(sf001).execute(f"SELECT * EXCLUDE (detected_at) FROM ({metrics.SIGNAL_ANOMALIES_SQL})").fetchall()
    assert_same_rows(rows(anomalies), expected)


def test_signal_quality_job_with_newest_rows(spark, sf01, tmp_path):
    target = str(tmp_path / "latest")
    summary = jobs.signal_quality_job(spark, sf01, target=target, latest=6000).first()
    assert_matches_sql(read_window_metrics(spark, f"{target}/signal_window_metrics"), sf01, metrics.LATEST_SAMPLES_METRICS_SQL)
    assert summary.input_rows == duck(sf01).execute("SELECT count(*) FROM adc_samples").fetchall()[0][0]


def test_command_line_lists_and_runs(spark, sf001, tmp_path, capsys):
    from adcwatch.__main__ import available, main

    assert {"signal_window_metrics", "signal_quality_job", "capture_gaps"} <= set(available())
    out = str(tmp_path / "cli")
    assert main(["run", "signal_window_metrics", "--tables", sf001, "--out", out]) == 0
    assert_matches_sql(read_window_metrics(spark, out), sf001, metrics.SIGNAL_WINDOW_METRICS_SQL)


def test_compacted_table_prunes_days(spark, odd, tmp_path):
    import datetime as dt

    from adcwatch.sources.readers import read_raw_samples

    target = str(tmp_path / "compacted")
    jobs.raw_compaction(spark, odd, target=target)
    start, end = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4)
    df = read_raw_samples(spark, target, start, end)
    assert_matches_sql(df, odd, "SELECT * FROM adc_samples WHERE event_time >= TIMESTAMP '2026-03-03' AND event_time < TIMESTAMP '2026-03-04'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_batch_run_writes_another_format(spark, sf001, tmp_path):
    from adcwatch.sources.readers import read_table

    target = str(tmp_path / "orc")
    summary = jobs.run_signal_quality(spark, table_path(sf001, "adc_samples"), target, fmt="orc").first()
    m = read_table(spark, f"{target}/signal_window_metrics", schemas.WINDOW_METRICS, "orc")
    assert_matches_sql(m, sf001, metrics.SIGNAL_WINDOW_METRICS_SQL)
    assert summary.metric_rows == m.count()


def test_ordered_and_clustered_outputs(spark, sf001, tmp_path):
    from adcwatch.plans import tables

    keys = [(r.window_start, r.device_id, r.channel_id) for r in tables.metrics_ordered(spark, sf001).collect()]
    assert keys == sorted(keys)
    written = tables.sorted_table_write(spark, sf001)
    per_file = (
        written.withColumn("f", F.input_file_name())
        .groupBy("f").agg(F.min(F.struct("window_start", "device_id", "channel_id")).alias("lo"),
                          F.max(F.struct("window_start", "device_id", "channel_id")).alias("hi"))
        .orderBy("lo").collect()
    )
    # Range-clustered: the files cover disjoint, increasing key ranges.
    assert all(tuple(a.hi) < tuple(b.lo) for a, b in zip(per_file, per_file[1:]))


def test_guard_raises_on_empty_table(spark, tmp_path):
    from adcwatch.plans import tables

    empty = str(tmp_path / "empty")
    spark.createDataFrame([], schemas.RAW_SAMPLES).write.parquet(f"{empty}/adc_samples.parquet")
    with pytest.raises(RuntimeError, match="no raw samples"):
        tables.non_empty_guard(spark, empty)


def test_batch_run_on_empty_table_raises_before_writing(spark, tmp_path):
    from adcwatch.operators.checks import require_min_rows

    empty = str(tmp_path / "empty")
    spark.createDataFrame([], schemas.RAW_SAMPLES).write.parquet(f"{empty}/adc_samples.parquet")
    target = str(tmp_path / "run")
    with pytest.raises(RuntimeError, match="0 rows"):
        jobs.signal_quality_job(spark, empty, target=target)
    assert not os.path.exists(target) or not os.listdir(target)
    with pytest.raises(RuntimeError, match="fewer than the minimum 1"):
        require_min_rows(spark.read.parquet(f"{empty}/adc_samples.parquet"), "adc_samples", 1)


def test_row_check_fails_whatever_is_read(spark, sf001):
    from adcwatch.plans.jobs import table_row_check

    assert table_row_check(spark, sf001).first()["passed"]
    with pytest.raises(RuntimeError, match="fewer than the minimum"):
        table_row_check(spark, sf001, min_rows=10**9).count()


def test_incremental_run_takes_rows_that_share_the_last_stamp_or_have_none(spark, tmp_path):
    source, state = str(tmp_path / "raw"), IncrementalState(str(tmp_path / "state"))
    noon = dt.datetime(2026, 3, 2, 12)

    def land(device, stamp):
        row = (noon, device, "ch_1", 0, 12, 3.3, 1000, 0.8, None, 1, stamp)
        spark.createDataFrame([row], schemas.RAW_SAMPLES).write.mode("append").parquet(source)

    land("a", noon)
    assert incremental_run(spark, source, state, noon)
    for device, stamp in (("a", noon), ("b", noon), ("c", None)):
        land(device, stamp)
    assert incremental_run(spark, source, state, noon + dt.timedelta(hours=1))
    counts = sorted((r.device_id, r.samples_count) for r in state.metrics_table(spark).collect())
    assert counts == [("a", 2), ("b", 1), ("c", 1)]
