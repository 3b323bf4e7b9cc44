"""adcwatch: signal-quality analytics for analog-to-digital converter (ADC) sample tables on Spark.

Every job is a composition of DataFrame operations: raw samples are read under a declared
schema, aggregated into per-window signal metrics, labelled, turned into anomaly records and
written back as tables.  Sub-packages:

* ``functions``  column-level rules (quantizer, clipping flag, SNR, quality label, validity)
* ``sources``    declared-schema readers and table writers
* ``operators``  DataFrame -> DataFrame building blocks (window metrics, anomalies, sequences,
                 registry joins, sketches, checks)
* ``plans``      end-to-end jobs that read a folder of tables and return a DataFrame
* ``streaming``  Structured Streaming versions of the metrics, anomaly and ingest jobs
"""

from adcwatch.config import Thresholds, DEFAULT_THRESHOLDS

__all__ = ["Thresholds", "DEFAULT_THRESHOLDS"]
