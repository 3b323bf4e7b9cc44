"""Day-partitioned merges: only touched days change, and a day emptied by a merge disappears."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from adcwatch import schemas
from adcwatch.plans import daytables

D1, D2, D3 = dt.datetime(2026, 3, 2, 10), dt.datetime(2026, 3, 3, 10), dt.datetime(2026, 3, 4, 10)


def _m(spark, rows):
    full = [(t, d, "ch_1", n, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0, "noisy") for t, d, n in rows]
    return spark.createDataFrame(full, schemas.WINDOW_METRICS)


def _state(spark, path):
    return sorted((r.window_start, r.device_id, r.samples_count) for r in daytables.read(spark, path, schemas.WINDOW_METRICS).collect())


def _files(spark, path):
    """The files that hold each day's rows."""
    found = daytables.read(spark, path, schemas.WINDOW_METRICS).select("day", F.input_file_name().alias("file")).distinct().collect()
    return {(str(r.day), r.file, os.path.getmtime(r.file.removeprefix("file://"))) for r in found}


def test_upsert_rewrites_only_touched_days(spark, tmp_path):
    path = str(tmp_path / "m")
    daytables.seed(_m(spark, [(D1, "a", 1), (D2, "a", 1), (D2, "b", 1), (D3, "a", 1)]), path)
    before = _files(spark, path)
    daytables.upsert(spark, _m(spark, [(D2, "a", 5), (D2 + dt.timedelta(seconds=1), "c", 7)]), path, schemas.WINDOW_METRICS)
    assert _state(spark, path) == [(D1, "a", 1), (D2, "a", 5), (D2, "b", 1), (D2 + dt.timedelta(seconds=1), "c", 7), (D3, "a", 1)]
    same = before & _files(spark, path)
    assert {day for day, _, _ in same} == {"2026-03-02", "2026-03-04"}


def test_merge_that_empties_a_day(spark, tmp_path):
    path = str(tmp_path / "m")
    daytables.seed(_m(spark, [(D1, "a", 1), (D2, "a", 1)]), path)
    drop = _m(spark, [(D2, "a", 0)]).select("window_start", "device_id", "channel_id")
    daytables.merge(spark, _m(spark, []).where(F.lit(False)), path, schemas.WINDOW_METRICS, drop_keys=drop)
    assert _state(spark, path) == [(D1, "a", 1)]


def test_range_replacement_that_empties_a_day(spark, tmp_path):
    path = str(tmp_path / "m")
    daytables.seed(_m(spark, [(D1, "a", 1), (D2, "a", 1), (D3, "a", 1), (D3 + dt.timedelta(hours=5), "b", 2)]), path)
    start, end = dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4, 12)
    daytables.replace_range(spark, _m(spark, [(D3, "z", 9)]), path, schemas.WINDOW_METRICS, "window_start", start, end)
    assert _state(spark, path) == [(D1, "a", 1), (D3, "z", 9), (D3 + dt.timedelta(hours=5), "b", 2)]


def test_range_replacement_that_empties_a_day_keeps_windows_without_a_start(spark, tmp_path):
    path = str(tmp_path / "m")
    daytables.seed(_m(spark, [(None, "a", 5), (D1, "a", 1), (D2, "a", 1)]), path)
    daytables.replace_range(spark, _m(spark, []), path, schemas.WINDOW_METRICS, "window_start", dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4))
    kept = daytables.read(spark, path, schemas.WINDOW_METRICS).collect()
    assert {(r.window_start, r.samples_count) for r in kept} == {(None, 5), (D1, 1)} and len(kept) == 2


def test_unpartitioned_merge_operators(spark):
    from adcwatch.operators.merge import replace_range, upsert_by_key

    stored = _m(spark, [(D1, "a", 1), (D1, "a", 2), (D2, "a", 1), (D3, "a", 1)])
    fresh = _m(spark, [(D1, "a", 9), (D2, "b", 3)])
    up = sorted((r.window_start, r.device_id, r.samples_count) for r in upsert_by_key(stored, fresh).collect())
    assert up == [(D1, "a", 9), (D2, "a", 1), (D2, "b", 3), (D3, "a", 1)]
    rr = replace_range(stored, fresh.where("device_id = 'b'"), "window_start", dt.datetime(2026, 3, 3), dt.datetime(2026, 3, 4))
    assert sorted((r.window_start, r.device_id, r.samples_count) for r in rr.collect()) == [
        (D1, "a", 1), (D1, "a", 2), (D2, "b", 3), (D3, "a", 1)
    ]


def test_init_tables_is_safe_to_repeat(spark, tmp_path):
    from adcwatch.sources.readers import read_raw_samples
    from adcwatch.sources.writers import append_table, init_tables

    root = str(tmp_path / "db")
    paths = init_tables(spark, root)
    assert set(paths) == {"raw_adc_samples", "signal_window_metrics", "signal_anomalies"}
    assert read_raw_samples(spark, paths["raw_adc_samples"]).count() == 0
    rows = [(D1, "d", "c", 0, 12, 3.3, 2000, 1.6, None, 1, D1)]
    append_table(spark.createDataFrame(rows, schemas.RAW_SAMPLES), paths["raw_adc_samples"], schemas.RAW_SAMPLES)
    init_tables(spark, root)  # again: existing tables keep their rows
    assert read_raw_samples(spark, paths["raw_adc_samples"]).count() == 1


def test_append_matches_columns_by_name(spark, tmp_path):
    from adcwatch.sources.readers import read_raw_samples
    from adcwatch.sources.writers import append_table

    target = str(tmp_path / "raw")
    rows = [(D1, "d", "c", 0, 12, 3.3, 2000, 1.6, "normal", 7, D1)]
    df = spark.createDataFrame(rows, schemas.RAW_SAMPLES)
    shuffled = df.select(*reversed(df.columns))
    append_table(shuffled, target, schemas.RAW_SAMPLES)
    append_table(shuffled, target, schemas.RAW_SAMPLES)
    got = [tuple(r) for r in read_raw_samples(spark, target).collect()]
    assert got == rows * 2
