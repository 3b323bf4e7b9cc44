"""Structured Streaming versions of the metrics, anomaly, session, liveness and ingest jobs.

Input is a landing folder of Parquet sample files read under the declared schema, one file per
trigger by default so files are consumed in arrival order.  Every sink is exactly-once across
restarts: file sinks commit through their metadata log, and the liveness table is replaced per
epoch from the complete aggregate.  Each query keeps its progress in its own checkpoint folder.

Windows and sessions are emitted once, when final: a row is late when it was ingested more than
``lateness`` after its event time (or has no ingestion time).  Late rows are routed to a side
table, and the event-time watermark trails the newest event by the same ``lateness``, so no
on-time row is ever dropped by the watermark.  Gateways advance event time with heartbeat rows:
rows whose ``event_time`` and ``ingested_at`` are set and whose ``device_id`` is null; they move
the watermark and are then discarded as invalid, which closes the windows of quiet devices.
"""
