"""Streaming jobs.  Each ``start_*`` function starts its queries and returns them; ``drain``
runs them until all available input is processed and stops them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adcwatch import schemas
from adcwatch.config import DEFAULT_THRESHOLDS, Thresholds
from adcwatch.functions.rules import clipping_flag, is_valid_sample
from adcwatch.functions.time import as_instant, epoch_seconds, seconds_between
from adcwatch.operators.anomalies import anomaly_records
from adcwatch.operators.ingest import split_batch
from adcwatch.operators.metrics import finish_metrics, measure_aggregates, window_start

# A clock may run ahead of its upload time by this much; the watermark waits as much longer.
AHEAD_SECONDS = 60
LATE = "11 minutes"


# Files per micro-batch.  Any size keeps results exact: every row of a later batch arrived after
# every row of an earlier one, which is all the lateness rule and the watermark rely on.
FILES_PER_TRIGGER = 100


def sample_stream(spark: SparkSession, landing: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw sample files arriving in ``landing``, read under the declared schema in arrival order."""
    return (
        spark.readStream.schema(schemas.RAW_SAMPLES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def is_late(lateness_seconds: float = 600.0):
    """A row ingested more than ``lateness_seconds`` after its event time, or never stamped."""
    return F.col("ingested_at").isNull() | (seconds_between("event_time", "ingested_at") > lateness_seconds)


def is_ahead():
    """A sample from the future: its second begins well after its own upload, so its device's clock is fast."""
    return F.coalesce(F.floor(epoch_seconds("event_time")) - epoch_seconds("ingested_at") > AHEAD_SECONDS, F.lit(False))


def _on_time_valid(stream: DataFrame, lateness: str, lateness_seconds: float) -> DataFrame:
    """Valid rows that are not late, with the instant that drives the watermark.  That is the event time, but the
    upload time for samples from the future: they stay in the result without making other devices' rows late."""
    on_time = stream.where(~F.coalesce(is_late(lateness_seconds), F.lit(False)))
    # One conjunct that references the watermark column, so the optimizer keeps it above the
    # watermark and heartbeat rows still advance event time before they are discarded.
    valid = F.when(F.col("event_instant").isNotNull(), is_valid_sample()).otherwise(F.lit(False))
    instant = F.when(is_ahead(), F.col("ingested_at")).otherwise(F.col("event_time"))
    with_instant = on_time.withColumn("event_instant", as_instant(instant))
    return with_instant.withWatermark("event_instant", lateness).where(valid)


def _late_rows(stream: DataFrame, lateness_seconds: float) -> DataFrame:
    """Late rows, whatever they lack.  Heartbeats hold times only and are none."""
    content = [F.col(c).cast("string") for c in schemas.RAW_COLUMNS if c not in ("event_time", "ingested_at")]
    return stream.where(F.coalesce(is_late(lateness_seconds), F.lit(False)) & F.coalesce(*content).isNotNull())


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).start(path)


def streaming_window_metrics(stream: DataFrame, duration: str = "1 second", lateness: str = LATE,
                             lateness_seconds: float = 600.0, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Final window metrics of on-time valid samples, emitted once the watermark passes the
    window's end.  Windows of a fast clock are emitted once it passes their upload; one that two uploads
    share then gives a row for each."""
    samples = _on_time_valid(stream, lateness, lateness_seconds).withColumn("window_start", window_start("event_time", duration))
    agg = (
        samples.select(
            F.window("event_instant", duration).alias("w"), "window_start", "device_id", "channel_id", "voltage",
            clipping_flag(max_code=thresholds.max_code).alias("_clipped"),
        )
        .groupBy("w", "window_start", "device_id", "channel_id")
        .agg(*measure_aggregates(clipped=F.col("_clipped")))
    )
    return finish_metrics(agg, thresholds)


def streaming_sessions(stream: DataFrame, gap: str = "1 second", lateness: str = LATE,
                       lateness_seconds: float = 600.0, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Capture-session metrics of on-time valid samples, each session emitted once it has been
    idle for longer than ``gap`` (consecutive instants at most ``gap`` apart share a session).  With a
    fast clock, each upload is a session."""
    samples = _on_time_valid(stream, lateness, lateness_seconds)
    agg = (
        samples.select(
            F.session_window("event_instant", gap).alias("s"), F.when(is_ahead(), F.col("batch_id")).alias("upload"),
            "device_id", "channel_id", "voltage", "event_time",
            clipping_flag(max_code=thresholds.max_code).alias("_clipped"),
        )
        .groupBy("s", "upload", "device_id", "channel_id")
        .agg(*measure_aggregates(clipped=F.col("_clipped")), F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"))
    )
    out = finish_metrics(agg, thresholds, keys=("device_id", "channel_id", "session_start", "session_end"))
    return out


def start_window_metrics(spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_trigger: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Final metrics to ``<out>/signal_window_metrics`` and late rows to ``<out>/late_samples``."""
    stream = sample_stream(spark, landing, files_per_trigger)
    return [
        _file_sink(streaming_window_metrics(stream), f"{out}/signal_window_metrics", f"{checkpoints}/metrics"),
        _file_sink(_late_rows(stream, 600.0), f"{out}/late_samples", f"{checkpoints}/late"),
    ]


def start_anomaly_alerts(spark: SparkSession, out: str, checkpoints: str) -> StreamingQuery:
    """Anomaly records of the committed window metrics, stamped with their emission time."""
    metrics = spark.readStream.schema(schemas.WINDOW_METRICS).parquet(f"{out}/signal_window_metrics")
    records = anomaly_records(metrics, keep_window=True).withColumn(
        "detected_at", F.current_timestamp().cast("timestamp_ntz")
    )
    return _file_sink(records, f"{out}/signal_anomalies", f"{checkpoints}/anomalies")


def start_sessions(spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_trigger: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    stream = sample_stream(spark, landing, files_per_trigger)
    return [
        _file_sink(streaming_sessions(stream), f"{out}/capture_sessions", f"{checkpoints}/sessions"),
        _file_sink(_late_rows(stream, 600.0), f"{out}/late_samples", f"{checkpoints}/late"),
    ]


def start_raw_ingest(spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_trigger: int = FILES_PER_TRIGGER) -> list[StreamingQuery]:
    """Accepted rows appended to ``<out>/raw_adc_samples``, rejected ones (with the missing
    field) to ``<out>/quarantine``; each file sink commits every input row exactly once."""
    accepted, rejected = split_batch(sample_stream(spark, landing, files_per_trigger))
    return [
        _file_sink(accepted, f"{out}/raw_adc_samples", f"{checkpoints}/accepted"),
        _file_sink(rejected, f"{out}/quarantine", f"{checkpoints}/rejected"),
    ]


def start_device_last_seen(spark: SparkSession, landing: str, out: str, checkpoints: str, files_per_trigger: int = FILES_PER_TRIGGER) -> StreamingQuery:
    """Per device: latest event time, latest ingestion time and rows, kept in the state store and
    written as the whole table each epoch, so a replayed epoch rewrites the same contents."""
    stream = sample_stream(spark, landing, files_per_trigger)
    state = stream.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.max("event_time").alias("last_event_time"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    table = f"{out}/device_last_seen"

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return (
        state.writeStream.outputMode("complete").option("checkpointLocation", f"{checkpoints}/last_seen")
        .foreachBatch(write).start()
    )


def drain(queries) -> None:
    """Run the queries until every file available now has been processed, then stop them (also
    when one of them fails)."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def late_row_count(spark: SparkSession, out: str) -> int:
    """Rows routed to the late side output so far (committed files only)."""
    return spark.read.schema(schemas.RAW_SAMPLES).parquet(f"{out}/late_samples").count()
