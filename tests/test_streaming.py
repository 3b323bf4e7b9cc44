"""Streaming jobs on small landing files built here (values made up for the test), including a
stop and restart in the middle of the stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adcwatch import schemas
from adcwatch.operators.metrics import window_metrics
from adcwatch.operators.signals import capture_sessions
from adcwatch.streaming import jobs as st
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def sample(sec, ms, dev, ch, v, code=2000, ingest_delay=5.0, idx=0, ingested=True):
    t = T0 + dt.timedelta(seconds=sec, milliseconds=ms)
    at = t + dt.timedelta(seconds=ingest_delay) if ingested else None
    return (t, dev, ch, idx, 12, 3.3, code, v, "normal", 1, at)


def heartbeat(sec):
    t = T0 + dt.timedelta(seconds=sec)
    return (t, None, None, None, None, None, None, None, None, None, t)


FILES = [
    [sample(0, 0, "d1", "ch_1", 1.5), sample(0, 500, "d1", "ch_1", 1.9, idx=1), sample(0, 10, "d2", "ch_1", 0.2, code=0),
     sample(1, 0, "d1", "ch_1", 1.7, idx=2), sample(1, 0, "d1", "ch_1", 1.7, idx=2)],
    [sample(2, 100, "d1", "ch_1", 1.6, idx=3), sample(2, 900, "d1", "ch_1", 1.61, idx=4),
     sample(0, 700, "d2", "ch_1", 0.3, ingest_delay=3600.0),  # late: an hour after capture
     sample(3, 0, "d2", "ch_1", 0.4, ingested=False),  # late: never stamped
     sample(2, 0, "d2", "ch_1", float("nan")), sample(2, 1, "d2", None, 1.0)],
    [sample(5, 0, "d2", "ch_1", 1.0), sample(5, 200, "d2", "ch_1", 1.4, idx=1), sample(300, 0, "d1", "ch_1", 1.65, idx=5)],
    [heartbeat(7200)],
    [heartbeat(10800)],
]


def _write(spark, landing, i):
    spark.createDataFrame(FILES[i], schemas.RAW_SAMPLES).coalesce(1).write.parquet(f"{landing}/f{i:02d}")


def _all(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.RAW_SAMPLES)


def _on_time(df):
    return df.where(F.col("device_id").isNotNull() | F.col("event_time").isNull()).where(~st.is_late())


def test_window_metrics_restart_and_late_rows(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in (0, 1):
        _write(spark, landing, i)
    st.drain(st.start_window_metrics(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    for i in (2, 3, 4):
        _write(spark, landing, i)
    st.drain(st.start_window_metrics(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    got = spark.read.schema(schemas.WINDOW_METRICS).parquet(f"{out}/signal_window_metrics")
    expected = window_metrics(_on_time(_all(spark)))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    late = spark.read.parquet(f"{out}/late_samples")
    assert late.count() == 2 == st.late_row_count(spark, out)
    st.drain([st.start_anomaly_alerts(spark, out, ck)])
    alerts = spark.read.parquet(f"{out}/signal_anomalies")
    assert alerts.count() == expected.where("quality_label != 'normal'").count()


def test_sessions_stream(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(len(FILES)):
        _write(spark, landing, i)
    st.drain(st.start_sessions(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    got = spark.read.parquet(f"{out}/capture_sessions")
    valid = _on_time(_all(spark)).where(F.col("device_id").isNotNull() & F.col("channel_id").isNotNull() & ~F.isnan("voltage"))
    expected = capture_sessions(valid)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_a_fast_clock_loses_no_rows_of_others(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    day = 86_400
    files = [
        [sample(0, 0, "d1", "ch_1", 1.5), *(sample(day + i // 2, 500 * (i % 2), "fast", "ch_1", 1.0 + i, ingest_delay=-day - i / 2, idx=i) for i in range(5))],
        [sample(2, 0, "d1", "ch_1", 1.7, ingest_delay=590.0), sample(4, 0, "d2", "ch_1", 1.1), sample(4, 500, "d2", "ch_1", 1.2)],
        [sample(30, 0, "d1", "ch_1", 1.8), (T0, None, None, 7, None, None, None, 1.0, None, 3, None)],  # the last one is late and names no device
        [heartbeat(7200)], [heartbeat(10800)],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.RAW_SAMPLES).coalesce(1).write.parquet(f"{landing}/f{i:02d}")
    everything = spark.createDataFrame([r for rows in files for r in rows if r[1]], schemas.RAW_SAMPLES)
    st.drain(st.start_window_metrics(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    got = spark.read.schema(schemas.WINDOW_METRICS).parquet(f"{out}/signal_window_metrics")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in window_metrics(everything).collect()])
    assert [r.sample_index for r in spark.read.parquet(f"{out}/late_samples").collect()] == [7]
    st.drain(st.start_sessions(spark, f"{landing}/*", f"{out}/s", f"{ck}/s", files_per_trigger=1))
    assert_same_rows([tuple(r) for r in spark.read.parquet(f"{out}/s/capture_sessions").collect()], [tuple(r) for r in capture_sessions(everything).collect()])


def test_ingest_exactly_once_across_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, landing, 0)
    st.drain(st.start_raw_ingest(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    _write(spark, landing, 1)
    _write(spark, landing, 2)
    st.drain(st.start_raw_ingest(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    st.drain(st.start_raw_ingest(spark, f"{landing}/*", out, ck, files_per_trigger=1))
    raw = spark.read.schema(schemas.RAW_SAMPLES).parquet(f"{out}/raw_adc_samples")
    accepted = [r for f in FILES[:3] for r in f if all(x is not None for x in r[:8])]
    assert sorted(map(str, (tuple(r) for r in raw.collect()))) == sorted(map(str, accepted))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert sorted(r.reason for r in quarantined.collect()) == ["missing_channel_id"]


def test_device_last_seen(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in (0, 1, 2):
        _write(spark, landing, i)
    st.drain([st.start_device_last_seen(spark, f"{landing}/*", out, ck, files_per_trigger=1)])
    got = {r.device_id: (r.rows, r.last_event_time) for r in spark.read.parquet(f"{out}/device_last_seen").collect()}
    rows = [r for f in FILES[:3] for r in f if r[1] is not None]
    assert got["d1"][0] == sum(1 for r in rows if r[1] == "d1")
    assert got["d2"] == (sum(1 for r in rows if r[1] == "d2"), max(r[0] for r in rows if r[1] == "d2"))


def test_command_line_stream_drain(spark, tmp_path):
    from adcwatch.__main__ import main

    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(len(FILES)):
        _write(spark, landing, i)
    assert main(["stream", "window_metrics", "--landing", f"{landing}/*", "--out", out, "--checkpoints", ck, "--drain",
                 "--files-per-trigger", "1"]) == 0
    got = spark.read.schema(schemas.WINDOW_METRICS).parquet(f"{out}/signal_window_metrics")
    assert got.count() == window_metrics(_on_time(_all(spark))).count()
