"""Where an incremental run stands: source bounds, resume cursor, pending range.

The feature table is the only progress state. An hour counts as done once the
table holds every configured metric for it (for any service), and the next
run resumes after the newest such hour. Holes and lagging services before the
cursor are not revisited; ``range_backfill`` repairs them on request.

Everything here reduces to one-row frames computed with aggregates, so a run
only ever brings single rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import add_hours, hours_between
from slo_rollup.operators.rollup import source_bounds
from slo_rollup.schemas import METRIC_NAMES

CHUNK_HOURS = 24


def metric_completeness(features: DataFrame, metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """Per stored hour: distinct metric values across all rows, and whether every configured metric is there.

    Other metric values count in ``metric_count`` but not for ``complete``.
    """
    known = F.when(F.col("metric").isin(list(metrics)), F.col("metric"))
    return (
        features.groupBy("ts_hour")
        .agg(F.collect_set("metric").alias("_all"), F.collect_set(known).alias("_known"))
        .select(
            "ts_hour",
            F.size("_all").cast("long").alias("metric_count"),
            (F.size("_known") == len(metrics)).alias("complete"),
        )
    )


def resume_cursor(features: DataFrame, metrics: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """One row: the newest hour holding every configured metric (NULL if none).

    Only the configured metric values are counted, so a stray third value does
    not disqualify an hour. The grouping pre-aggregates map-side, so the
    shuffle carries at most one row per hour and metric from each task.
    """
    per_hour = (
        features.where(F.col("metric").isin(list(metrics)))
        .groupBy("ts_hour")
        .agg(F.count_distinct("metric").alias("n"))
        .where(F.col("n") == F.lit(len(metrics)))
    )
    return per_hour.agg(F.max("ts_hour").alias("cursor_hour"))


def stored_months(features: DataFrame) -> list[int]:
    """The months that the table holds, newest first."""
    return sorted((row[0] for row in features.select("ts_month").distinct().collect()), reverse=True)


def newest_complete_month(
    features: DataFrame, months: Sequence[int] | None = None, metrics: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """The rows of the newest month with an hour that holds every configured metric; no rows if there is none.

    Months are tried one by one from the newest, so a long history is not read:
    the resume cursor almost always lies in the first of them.
    """
    for month in stored_months(features) if months is None else months:
        rows = features.where(F.col("ts_month") == F.lit(month))
        if resume_cursor(rows, metrics).first()["cursor_hour"] is not None:
            return rows
    return features.where(F.lit(False))


def plan_range(bounds: DataFrame, cursor: DataFrame) -> DataFrame:
    """One row planning a run from the source bounds and the resume cursor (see ``plan_ranges``)."""
    return plan_ranges(bounds.crossJoin(cursor))


def plan_ranges(runs: DataFrame) -> DataFrame:
    """The plan of each run, given its earliest_hour, latest_safe_hour and cursor_hour; other columns stay.

    ``status`` is ``noop`` without source data, ``up_to_date`` when nothing is
    pending, else ``success`` with the inclusive hour range and batch figures:
    ``batch_mode`` 1 from 24 hours on, ``batch_count`` full 24-hour chunks and
    ``remainder_hours`` the single hours after them.
    """
    start = F.coalesce(
        F.greatest(add_hours("cursor_hour", 1), F.col("earliest_hour")), F.col("earliest_hour")
    )
    planned = runs.withColumn("_start", start)
    no_source = F.col("latest_safe_hour").isNull() | F.col("earliest_hour").isNull()
    pending = ~no_source & (F.col("_start") <= F.col("latest_safe_hour"))
    hours = F.when(pending, hours_between("_start", "latest_safe_hour") + 1).otherwise(F.lit(0)).cast("long")
    status = (
        F.when(no_source, F.lit("noop"))
        .when(~pending, F.lit("up_to_date"))
        .otherwise(F.lit("success"))
    )
    out = planned.select(
        *runs.columns,
        status.alias("status"),
        F.when(pending, F.col("_start")).alias("range_start"),
        F.when(pending, F.col("latest_safe_hour")).alias("range_end"),
        hours.alias("hours"),
    )
    batch_mode = F.when(F.col("hours") >= CHUNK_HOURS, F.lit(1)).otherwise(F.lit(0))
    batch_count = F.when(batch_mode == 1, F.floor(F.col("hours") / CHUNK_HOURS)).otherwise(F.lit(0))
    return out.select(
        "*",
        batch_mode.cast("short").alias("batch_mode"),
        batch_count.cast("int").alias("batch_count"),
        (F.col("hours") - batch_count * CHUNK_HOURS).cast("long").alias("remainder_hours"),
    )


def pending_range(metrics: DataFrame, features: DataFrame, metric_names: Sequence[str] = METRIC_NAMES) -> DataFrame:
    """The plan of the next incremental run over these tables (see ``plan_range``)."""
    recent = newest_complete_month(features, metrics=metric_names)
    return plan_range(source_bounds(metrics), resume_cursor(recent, metric_names))


def chunk_plan(plan: DataFrame, chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """Split a planned range into the chunks a run commits, oldest first.

    From ``chunk_hours`` hours on, full chunks of that size start at the range
    start (not at midnight); the remaining hours, and every hour of a shorter
    range, are one chunk each. No rows unless the plan's status is ``success``.
    """
    full = F.when(F.col("hours") >= chunk_hours, F.floor(F.col("hours") / chunk_hours)).otherwise(F.lit(0))
    todo = plan.where(F.col("status") == "success").select(
        "range_start", "hours", full.cast("long").alias("_full")
    )
    single = F.col("hours") - F.col("_full") * chunk_hours
    # Chunk k (0-based): full chunks first, then single hours after them.
    ks = todo.select(
        "range_start",
        "_full",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_full") + single - 1)).alias("k"),
    )
    offset = F.when(
        F.col("k") < F.col("_full"), F.col("k") * chunk_hours
    ).otherwise(F.col("_full") * chunk_hours + (F.col("k") - F.col("_full")))
    size = F.when(F.col("k") < F.col("_full"), F.lit(chunk_hours)).otherwise(F.lit(1))
    return ks.select(
        (F.col("k") + 1).cast("int").alias("chunk_no"),
        add_hours("range_start", offset).alias("chunk_start"),
        add_hours("range_start", offset + size).alias("chunk_end"),
        size.cast("int").alias("hours"),
    )


def chunk_bounds(range_start: datetime, hours: int, chunk_hours: int = CHUNK_HOURS) -> list[tuple[datetime, datetime]]:
    """The chunks of ``chunk_plan`` for one planned range, computed on the driver.

    A run needs the list itself to commit chunk by chunk; it is range
    metadata (at most one entry per hour), not data.
    """
    full = hours // chunk_hours if hours >= chunk_hours else 0
    sizes = [chunk_hours] * full + [1] * (hours - full * chunk_hours)
    out, start = [], range_start
    for size in sizes:
        end = start + timedelta(hours=size)
        out.append((start, end))
        start = end
    return out


# Reference SQL (DuckDB, tables registered as views under their names).
HOUR_METRIC_COMPLETENESS_SQL = """
SELECT ts_hour AT TIME ZONE 'UTC' AS ts_hour, count(DISTINCT metric) AS metric_count,
       bool_or(metric = 'success_rate') AND bool_or(metric = 'latency') AS complete
FROM service_features_hourly GROUP BY ts_hour
"""

RESUME_CURSOR_SQL = """
SELECT max(ts_hour) AT TIME ZONE 'UTC' AS cursor_hour FROM (
  SELECT ts_hour FROM service_features_hourly
  WHERE metric IN ('success_rate', 'latency')
  GROUP BY ts_hour HAVING count(DISTINCT metric) = 2
)
"""

PENDING_RANGE_SQL = f"""
WITH b AS (
  SELECT date_trunc('hour', min(ts AT TIME ZONE 'UTC')) AS earliest,
         date_trunc('hour', max(ts AT TIME ZONE 'UTC')) - INTERVAL 1 HOUR AS safe
  FROM metrics_5m
), c AS ({RESUME_CURSOR_SQL}),
p AS (
  SELECT earliest, safe,
         CASE WHEN cursor_hour IS NULL THEN earliest
              ELSE greatest(cursor_hour + INTERVAL 1 HOUR, earliest) END AS s
  FROM b, c
), q AS (
  SELECT *,
         CASE WHEN safe IS NULL OR earliest IS NULL THEN 'noop'
              WHEN s > safe THEN 'up_to_date' ELSE 'success' END AS status
  FROM p
), r AS (
  SELECT status,
         CASE WHEN status = 'success' THEN s END AS range_start,
         CASE WHEN status = 'success' THEN safe END AS range_end,
         CASE WHEN status = 'success' THEN (epoch(safe) - epoch(s)) // 3600 + 1 ELSE 0 END::BIGINT AS hours
  FROM q
)
SELECT status, range_start, range_end, hours,
       (CASE WHEN hours >= 24 THEN 1 ELSE 0 END)::SMALLINT AS batch_mode,
       (CASE WHEN hours >= 24 THEN hours // 24 ELSE 0 END)::INTEGER AS batch_count,
       (hours - 24 * CASE WHEN hours >= 24 THEN hours // 24 ELSE 0 END)::BIGINT AS remainder_hours
FROM r
"""
