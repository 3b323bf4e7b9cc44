"""Data-quality checks over raw and stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcwatch.config import ANOMALY_DESCRIPTION, ANOMALY_METRIC, CLIPPING, DEFAULT_THRESHOLDS, NOISY, SIGNAL_LOSS, Thresholds
from adcwatch.functions.rules import quality_label
from adcwatch.schemas import METRIC_COLUMNS, WINDOW_KEY


def row_count_check(df: DataFrame, table_name: str, min_rows: int = 1) -> DataFrame:
    """One row (table_name, row_count, min_rows, passed) for a table that holds enough rows.  A
    smaller one raises at once, whatever the caller would read from the result."""
    n = require_min_rows(df, table_name, min_rows)
    schema = "table_name string, row_count long, min_rows long, passed boolean"
    return df.sparkSession.createDataFrame([(table_name, n, min_rows, True)], schema)


def require_min_rows(df: DataFrame, table_name: str, min_rows: int = 1) -> int:
    """Count ``df`` and raise ``RuntimeError`` when it has fewer than ``min_rows`` rows."""
    n = df.count()
    if n < min_rows:
        raise RuntimeError(f"table {table_name} has {n} rows, fewer than the minimum {min_rows}")
    return n


def _first_failing(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, cond in checks:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def stored_metrics_problems(metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Stored metric rows breaking a metric rule, each with the first failing check."""
    c = F.col
    any_null = reduce(lambda a, b: a | b, [c(x).isNull() for x in METRIC_COLUMNS])
    tol = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(c("peak_to_peak")))
    checks = [
        ("null_value", any_null),
        ("bad_count", (c("samples_count") < 1) | (c("clipping_count") < 0) | (c("clipping_count") > c("samples_count"))),
        ("bad_range", (c("min_voltage") > c("max_voltage")) | (F.abs(c("peak_to_peak") - (c("max_voltage") - c("min_voltage"))) > tol)),
        ("wrong_label", c("quality_label") != quality_label(c("clipping_count"), c("snr_db"), c("peak_to_peak"), thresholds)),
    ]
    return (
        metrics.withColumn("problem", _first_failing(checks))
        .where(c("problem").isNotNull())
        .select(*WINDOW_KEY, "quality_label", "problem")
    )


def anomaly_log_problems(anomalies: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Stored anomaly records whose metric name, description or value contradicts their type."""
    c = F.col
    t = c("anomaly_type")
    any_null = reduce(lambda a, b: a | b, [c(x).isNull() for x in anomalies.columns])
    expected_metric = F.when(t == CLIPPING, ANOMALY_METRIC[CLIPPING]).when(t == NOISY, ANOMALY_METRIC[NOISY]).when(t == SIGNAL_LOSS, ANOMALY_METRIC[SIGNAL_LOSS])
    expected_text = (
        F.when(t == CLIPPING, ANOMALY_DESCRIPTION[CLIPPING])
        .when(t == NOISY, ANOMALY_DESCRIPTION[NOISY])
        .when(t == SIGNAL_LOSS, ANOMALY_DESCRIPTION[SIGNAL_LOSS])
    )
    v = c("metric_value")
    out_of_rule = (
        ((t == CLIPPING) & (v < 1))
        | ((t == NOISY) & (v >= thresholds.min_snr_db))
        | ((t == SIGNAL_LOSS) & (v >= thresholds.min_p2p))
    )
    checks = [
        ("null_value", any_null),
        ("unknown_type", ~t.isin(CLIPPING, NOISY, SIGNAL_LOSS)),
        ("wrong_metric", c("metric_name") != expected_metric),
        ("wrong_description", c("description") != expected_text),
        ("value_out_of_rule", out_of_rule),
    ]
    return anomalies.withColumn("problem", _first_failing(checks)).where(c("problem").isNotNull())


def _close(a: Column, b: Column, rel: float) -> Column:
    return (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))


def metrics_reconcile(computed: DataFrame, stored: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Classify every window key of the stored and the recomputed metrics: ``missing_in_store``,
    ``not_recomputed``, ``same`` (every stored row equals the computed one: counts and label
    exact, doubles within ``rel``) or ``changed``.  One shuffle join on the window key."""
    measures = [x for x in METRIC_COLUMNS if x not in WINDOW_KEY]
    s = stored.select(*WINDOW_KEY, *[F.col(m).alias(f"s_{m}") for m in measures], F.lit(1).alias("_stored"))
    k = computed.select(*WINDOW_KEY, *[F.col(m).alias(f"c_{m}") for m in measures], F.lit(1).alias("_computed"))
    j = s.join(k, list(WINDOW_KEY), "full_outer")
    eqs = []
    for m in measures:
        a, b = F.col(f"s_{m}"), F.col(f"c_{m}")
        if dict(stored.dtypes)[m] == "double":
            eqs.append(F.coalesce(_close(a, b, rel), F.lit(False)))
        else:
            eqs.append(F.coalesce(a == b, F.lit(False)))
    equal = reduce(lambda x, y: x & y, eqs)
    per_key = j.groupBy(*WINDOW_KEY).agg(
        F.count("_stored").alias("stored_rows"),
        F.max("_computed").alias("_computed"),
        F.bool_and(F.when(F.col("_stored").isNotNull(), equal)).alias("_all_equal"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "missing_in_store")
        .when(F.col("_computed").isNull(), "not_recomputed")
        .when(F.col("_all_equal"), "same")
        .otherwise("changed")
    )
    return per_key.select(*WINDOW_KEY, "stored_rows", status.alias("status"))
