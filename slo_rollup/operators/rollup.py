"""Hourly SLO features from 5-minute service metrics.

The rollup groups 5-minute rows by service and UTC hour and reports, for each
metric, the mean and quartiles of the window rates, breach counts against the
row's own target, the hour's highest target, request totals and calendar
features. The table is in long format: one row per service, hour and metric.

Both metrics come out of a single aggregation: the source is scanned once and
shuffled once (partial aggregates are combined map-side), then every group is
fanned out to one row per metric with ``inline``. Exact quantiles use Spark's
``percentile``, whose buffer is a value-to-count map merged map-side, so a hot
service with many rows per window costs memory in proportion to its distinct
rates, not its rows. ``quantiles="approx"`` swaps in the fixed-size
``percentile_approx`` sketch for groups where even that is too much, and
``quantiles="spread"`` keeps them exact for groups of any size by ranking values
over many tasks, at the price of two more passes per metric, and
``quantiles="none"`` leaves them NULL for callers that read none: Catalyst can't
prune an aggregate that only a discarded field of ``inline`` uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import add_hours, hour_floor, hour_of_day, iso_weekday
from slo_rollup.operators.quantiles import exact_quantiles
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, FEATURES, MetricSpec

QUANTILES = (0.25, 0.5, 0.75, 0.95)
# Relative rank accuracy of the approximate quantiles: 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000

MEASURE_COLUMNS = tuple(f.name for f in FEATURES.fields[6:])


def time_slice(metrics: DataFrame, start: datetime, end: datetime, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``: start included, end excluded.

    Literal bounds on the raw column reach the Parquet scan as pushed filters.
    """
    return metrics.where((F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end)))


def source_bounds(metrics: DataFrame) -> DataFrame:
    """One row: the earliest source hour and the newest hour safe to roll up.

    The safe hour is the hour before the one holding the newest row; only that
    newest hour is held back. Both are NULL on an empty source.
    """
    return metrics.agg(
        hour_floor(F.min("ts")).alias("earliest_hour"),
        add_hours(hour_floor(F.max("ts")), -1).alias("latest_safe_hour"),
    )


def closed_rows(metrics: DataFrame) -> DataFrame:
    """The rows of every closed hour: all hours but the one holding the newest row.

    The bound is probed first (one small aggregate) so that the main scan gets a
    literal ``ts`` filter that Parquet can use to skip row groups.
    """
    row = metrics.agg(hour_floor(F.max("ts")).alias("end")).first()
    end = row["end"] if row else None
    if end is None:
        return metrics.where(F.lit(False))
    return metrics.where(F.col("ts") < F.lit(end))


def _quantile(value: Column, quantiles: str) -> Column:
    if quantiles == "none":
        return F.lit(None).cast("array<double>")
    if quantiles == "exact":
        return F.percentile(value, list(QUANTILES))
    if quantiles == "approx":
        return F.percentile_approx(value, list(QUANTILES), APPROX_ACCURACY)
    raise ValueError(f"quantiles must be 'exact', 'approx' or 'none', not {quantiles!r}")


def _metric_struct(i: int, spec: MetricSpec) -> Column:
    q = F.col(f"_q{i}")
    no_double = F.lit(None).cast("double")
    return F.struct(
        F.lit(spec.name).alias("metric"),
        F.col(f"_avg{i}").alias("success_rate_avg"),
        F.get(q, 1).alias("success_rate_p50"),
        F.get(q, 3).alias("success_rate_p95"),
        F.col(f"_bad{i}").alias("bad_windows"),
        F.col(f"_target{i}").alias("slo_target"),
        (F.col("_slow") if spec.latency else F.lit(None).cast("long")).alias("response_breach_count"),
        (F.try_divide(F.col("_rt"), F.col("_requests")) if spec.latency else no_double).alias("avg_latency"),
        (F.try_divide(F.col("_p90w"), F.col("_requests")) if spec.latency else no_double).alias("p90_latency"),
        F.get(q, 0).alias("success_rate_p25"),
        F.get(q, 2).alias("success_rate_p75"),
    )


def hour_aggregates(specs: Sequence[MetricSpec] = DEFAULT_METRICS, quantiles: str = "exact") -> list[Column]:
    """The aggregate columns of one group, every metric side by side.

    ``_n`` windows, ``_requests``, latency sums, and per metric ``i``:
    ``_avg{i}``, ``_q{i}`` (quantile array), ``_bad{i}``, ``_target{i}``.
    """
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum("total_count").alias("_requests")]
    if any(s.latency for s in specs):
        aggs += [
            F.sum("response_breach_count").alias("_slow"),
            F.sum("sum_response_time").alias("_rt"),
            F.sum(F.col("p90_latency") * F.col("total_count")).alias("_p90w"),
        ]
    for i, spec in enumerate(specs):
        v, t = F.col(spec.value), F.col(spec.target)
        aggs += [
            F.avg(v).alias(f"_avg{i}"),
            _quantile(v, quantiles).alias(f"_q{i}"),
            F.count_if(v < t).alias(f"_bad{i}"),
            F.max(t).alias(f"_target{i}"),
        ]
    return aggs


def hourly_groups(
    metrics: DataFrame,
    specs: Sequence[MetricSpec] = DEFAULT_METRICS,
    keys: Sequence[str] = ENTITY,
    quantiles: str = "exact",
) -> DataFrame:
    """One row per key and UTC hour with every metric's aggregates side by side."""
    if quantiles != "spread":
        return metrics.groupBy(*keys, hour_floor("ts").alias("ts_hour")).agg(*hour_aggregates(specs, quantiles))
    found = hourly_groups(metrics, specs, keys, "none").drop(*(f"_q{i}" for i in range(len(specs))))
    rows = metrics.withColumn("ts_hour", hour_floor("ts"))
    for i, spec in enumerate(specs):
        of_metric = exact_quantiles(rows, [*keys, "ts_hour"], F.col(spec.value), QUANTILES, f"_q{i}")
        found = found.join(of_metric, [*keys, "ts_hour"], "left")
    return found


def to_long(grouped: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Fan grouped aggregates (with ``ts_hour``) out to one feature row per metric."""
    specs = tuple(specs)
    long = grouped.select(
        *keys,
        "ts_hour",
        "_n",
        "_requests",
        F.inline(F.array(*[_metric_struct(i, s) for i, s in enumerate(specs)])),
    )
    return long.select(
        *keys,
        "metric",
        "ts_hour",
        "success_rate_avg",
        "success_rate_p50",
        "success_rate_p95",
        F.col("_n").cast("int").alias("total_windows"),
        F.col("bad_windows").cast("int").alias("bad_windows"),
        F.try_divide(F.col("bad_windows"), F.col("_n")).cast("double").alias("breach_ratio"),
        "slo_target",
        iso_weekday("ts_hour").alias("day_of_week"),
        hour_of_day("ts_hour").alias("hour"),
        F.col("_requests").alias("total_requests"),
        "response_breach_count",
        "avg_latency",
        "p90_latency",
        "success_rate_p25",
        "success_rate_p75",
    )


def hourly_features(
    metrics: DataFrame,
    specs: Sequence[MetricSpec] = DEFAULT_METRICS,
    keys: Sequence[str] = ENTITY,
    quantiles: str = "exact",
) -> DataFrame:
    """Roll 5-minute rows up to one feature row per key, UTC hour and metric.

    Every input row counts: repeats count twice and a NULL rate counts as a
    window but not as a breach or in the mean. No hour is held back here; apply
    ``closed_rows`` or ``time_slice`` first.
    """
    specs = tuple(specs)
    return to_long(hourly_groups(metrics, specs, keys, quantiles), specs, keys)


def hourly_wide(metrics: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Both default metrics side by side, one row per key and hour.

    Read straight off the grouped aggregates, so the pivot costs no shuffle.
    Success-rate columns are prefixed ``sr_``, latency ones ``lat_``.
    """
    g = hourly_groups(metrics, DEFAULT_METRICS, keys)
    return g.select(
        *keys,
        "ts_hour",
        F.col("_avg0").alias("sr_avg"),
        F.get("_q0", 1).alias("sr_p50"),
        F.get("_q0", 3).alias("sr_p95"),
        F.col("_bad0").cast("int").alias("sr_bad_windows"),
        F.try_divide(F.col("_bad0"), F.col("_n")).cast("double").alias("sr_breach_ratio"),
        F.col("_target0").alias("sr_target"),
        F.col("_avg1").alias("lat_avg"),
        F.get("_q1", 1).alias("lat_p50"),
        F.get("_q1", 3).alias("lat_p95"),
        F.col("_bad1").cast("int").alias("lat_bad_windows"),
        F.try_divide(F.col("_bad1"), F.col("_n")).cast("double").alias("lat_breach_ratio"),
        F.col("_target1").alias("lat_target"),
        F.col("_slow").alias("response_breach_count"),
        F.try_divide(F.col("_rt"), F.col("_requests")).alias("avg_latency"),
        F.try_divide(F.col("_p90w"), F.col("_requests")).alias("p90_latency"),
        F.col("_n").cast("int").alias("total_windows"),
        F.col("_requests").alias("total_requests"),
        iso_weekday("ts_hour").alias("day_of_week"),
        hour_of_day("ts_hour").alias("hour"),
    )


def closed_hourly_features(
    metrics: DataFrame,
    specs: Sequence[MetricSpec] = DEFAULT_METRICS,
    keys: Sequence[str] = ENTITY,
    quantiles: str = "exact",
) -> DataFrame:
    """``hourly_features`` over every closed hour (all but the newest)."""
    return hourly_features(closed_rows(metrics), specs, keys, quantiles)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the rollup returns, used to test it. Times are compared as UTC.
CLOSED_ROWS_SQL = """
SELECT *, date_trunc('hour', ts AT TIME ZONE 'UTC') AS h
FROM metrics_5m
WHERE ts AT TIME ZONE 'UTC' < (SELECT date_trunc('hour', max(ts AT TIME ZONE 'UTC')) FROM metrics_5m)
"""

def _hourly_sql(keys: str) -> str:
    """Reference SQL of the closed-hour rollup grouped by ``keys`` and hour."""
    return f"""
WITH closed AS ({CLOSED_ROWS_SQL}),
per_metric AS (
  SELECT {keys}, h, 'success_rate' AS metric,
         success_rate AS v, success_target AS t, total_count,
         NULL::BIGINT AS slow, NULL::DOUBLE AS rt, NULL::DOUBLE AS p90
  FROM closed
  UNION ALL
  SELECT {keys}, h, 'latency',
         response_success_rate, response_target_percent, total_count,
         response_breach_count, sum_response_time, p90_latency
  FROM closed
)
SELECT {keys}, metric, h AS ts_hour,
       avg(v) AS success_rate_avg,
       quantile_cont(v, 0.5) AS success_rate_p50,
       quantile_cont(v, 0.95) AS success_rate_p95,
       count(*)::INTEGER AS total_windows,
       (count(*) FILTER (WHERE v < t))::INTEGER AS bad_windows,
       (count(*) FILTER (WHERE v < t))::DOUBLE / count(*) AS breach_ratio,
       max(t) AS slo_target,
       isodow(h)::SMALLINT AS day_of_week,
       hour(h)::SMALLINT AS hour,
       sum(total_count)::BIGINT AS total_requests,
       CASE WHEN metric = 'latency' THEN sum(slow)::BIGINT END AS response_breach_count,
       CASE WHEN metric = 'latency' THEN sum(rt) / nullif(sum(total_count), 0) END AS avg_latency,
       CASE WHEN metric = 'latency' THEN sum(p90 * total_count) / nullif(sum(total_count), 0) END AS p90_latency,
       quantile_cont(v, 0.25) AS success_rate_p25,
       quantile_cont(v, 0.75) AS success_rate_p75
FROM per_metric
GROUP BY {keys}, metric, h
"""


HOURLY_FEATURES_SQL = _hourly_sql("application_id, service_id, project_id, service")
SUCCESS_RATE_HOURLY_SQL = f"SELECT * FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'success_rate'"
LATENCY_HOURLY_SQL = f"SELECT * FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'latency'"
APPLICATION_HOURLY_ROLLUP_SQL = _hourly_sql("application_id")

TIME_SLICE_SQL = """
SELECT * FROM metrics_5m
WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-12-02 00:00:00+00'
"""

SOURCE_BOUNDS_SQL = """
SELECT date_trunc('hour', min(ts AT TIME ZONE 'UTC')) AS earliest_hour,
       date_trunc('hour', max(ts AT TIME ZONE 'UTC')) - INTERVAL 1 HOUR AS latest_safe_hour
FROM metrics_5m
"""
