"""Declared schemas of the tables the rollup reads and writes, and metric specs.

Every table is read with its declared schema, never inferred, so a stray file
with a different layout fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# A service is identified by these four columns; names compare exactly as stored.
ENTITY = ("application_id", "service_id", "project_id", "service")

# Replacement key of the stored feature table: project_id is not part of it,
# so rows of two projects that share the other columns replace each other.
TABLE_KEY = ("application_id", "service_id", "service", "metric", "ts_hour")

# The same key with project_id, which keeps such services apart.
PROJECT_KEY = ("application_id", "service_id", "project_id", "service", "metric", "ts_hour")

SERVICE_ID = T.DecimalType(20, 0)

METRICS_5M = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("service_id", SERVICE_ID),
        T.StructField("project_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("success_rate", T.DoubleType()),
        T.StructField("success_target", T.DoubleType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("response_success_rate", T.DoubleType()),
        T.StructField("response_target_percent", T.DoubleType()),
        T.StructField("response_breach_count", T.LongType()),
        T.StructField("sum_response_time", T.DoubleType()),
        T.StructField("p90_latency", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# The measure columns of a 5-minute row (everything but service, time and arrival).
MEASURES = (
    "success_rate",
    "success_target",
    "total_count",
    "response_success_rate",
    "response_target_percent",
    "response_breach_count",
    "sum_response_time",
    "p90_latency",
)

FEATURES = T.StructType(
    [
        T.StructField("application_id", T.LongType()),
        T.StructField("service_id", SERVICE_ID),
        T.StructField("project_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts_hour", T.TimestampType()),
        T.StructField("success_rate_avg", T.DoubleType()),
        T.StructField("success_rate_p50", T.DoubleType()),
        T.StructField("success_rate_p95", T.DoubleType()),
        T.StructField("total_windows", T.IntegerType()),
        T.StructField("bad_windows", T.IntegerType()),
        T.StructField("breach_ratio", T.DoubleType()),
        T.StructField("slo_target", T.DoubleType()),
        T.StructField("day_of_week", T.ShortType()),
        T.StructField("hour", T.ShortType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("response_breach_count", T.LongType()),
        T.StructField("avg_latency", T.DoubleType()),
        T.StructField("p90_latency", T.DoubleType()),
        T.StructField("success_rate_p25", T.DoubleType()),
        T.StructField("success_rate_p75", T.DoubleType()),
    ]
)
FEATURE_COLUMNS = tuple(f.name for f in FEATURES.fields)

# As stored: the features, their version stamp and the month partition.
STORED_FEATURES = T.StructType(
    FEATURES.fields
    + [
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("ts_month", T.IntegerType()),
    ]
)
STORED_COLUMNS = tuple(f.name for f in STORED_FEATURES.fields)

RUN_AUDIT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_latest_safe_hour", T.TimestampType()),
        T.StructField("last_processed_hour_before_run", T.TimestampType()),
        T.StructField("first_hour_processed", T.TimestampType()),
        T.StructField("last_hour_processed", T.TimestampType()),
        T.StructField("total_hours_processed", T.LongType()),
        T.StructField("batch_mode", T.ShortType()),
        T.StructField("batch_count", T.IntegerType()),
        T.StructField("duration_seconds", T.FloatType()),
    ]
)

METRICS_LANDING = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("exporter", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LOADED_METRICS = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [f for f in METRICS_5M.fields if f.name != "ingested_at"]
)

QUARANTINE = T.StructType(
    METRICS_LANDING.fields + [T.StructField("reason", T.StringType())]
)


@dataclass(frozen=True)
class MetricSpec:
    """One metric of the long-format feature table.

    ``value`` is the per-window rate whose mean and quantiles are reported,
    ``target`` the objective it is compared with (a window breaches when
    value < target), and ``latency`` whether the row also carries the
    traffic-weighted latency figures.
    """

    name: str
    value: str
    target: str
    latency: bool = False


SUCCESS_RATE = MetricSpec("success_rate", "success_rate", "success_target")
LATENCY = MetricSpec("latency", "response_success_rate", "response_target_percent", latency=True)
DEFAULT_METRICS = (SUCCESS_RATE, LATENCY)
METRIC_NAMES = tuple(m.name for m in DEFAULT_METRICS)
