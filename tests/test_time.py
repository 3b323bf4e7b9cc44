"""Naive-timestamp arithmetic does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt


from adcwatch.functions.time import as_instant, as_naive, micros_between, naive_micros


def test_differences_ignore_daylight_saving(spark):
    # 2026-03-08 02:00 is skipped in New York; naive differences must not notice.
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30, 0, 250000)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(micros_between("a", "b").alias("d"), naive_micros("a").alias("m"),
                            as_naive(as_instant("b")).alias("back"), "b").collect()
            assert [r.d for r in got] == [7_200_250_000, 1_500_000]
            assert got[1].m == -500_000
            assert all(r.back == r.b for r in got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
