"""Declared schemas of the four tables.  Each is declared once and used by readers and writers."""

from pyspark.sql import types as T

RAW_SAMPLES = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("sample_index", T.LongType()),
        T.StructField("adc_resolution", T.IntegerType()),
        T.StructField("reference_voltage", T.DoubleType()),
        T.StructField("adc_value", T.IntegerType()),
        T.StructField("voltage", T.DoubleType()),
        T.StructField("signal_mode", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("adc_resolution", T.IntegerType()),
        T.StructField("reference_voltage", T.DoubleType()),
        T.StructField("sample_rate_hz", T.IntegerType()),
        T.StructField("channel_count", T.IntegerType()),
        T.StructField("installed_at", T.TimestampNTZType()),
        T.StructField("retired_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)

WINDOW_METRICS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("samples_count", T.LongType()),
        T.StructField("mean_voltage", T.DoubleType()),
        T.StructField("rms_voltage", T.DoubleType()),
        T.StructField("min_voltage", T.DoubleType()),
        T.StructField("max_voltage", T.DoubleType()),
        T.StructField("peak_to_peak", T.DoubleType()),
        T.StructField("noise_level", T.DoubleType()),
        T.StructField("snr_db", T.DoubleType()),
        T.StructField("clipping_count", T.LongType()),
        T.StructField("quality_label", T.StringType()),
    ]
)

ANOMALIES = T.StructType(
    [
        T.StructField("detected_at", T.TimestampNTZType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("channel_id", T.StringType()),
        T.StructField("anomaly_type", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)

RAW_COLUMNS = RAW_SAMPLES.fieldNames()
METRIC_COLUMNS = WINDOW_METRICS.fieldNames()
ANOMALY_COLUMNS = ANOMALIES.fieldNames()
WINDOW_KEY = ("window_start", "device_id", "channel_id")
SERIES_KEY = ("device_id", "channel_id")
# Sort key of the raw table (also the clustering of compacted files).
RAW_SORT_KEY = ("event_time", "device_id", "channel_id", "sample_index")
