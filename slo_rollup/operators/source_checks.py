"""Checks and catalogs over the 5-minute source rows.

Row-level checks run in a single pass with no shuffle. Per-service catalogs
are one aggregation. Totals of the whole table come straight from the source in
one row, which reads one column of it at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slo_rollup.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    add_hours,
    five_minute_floor,
    hour_floor,
    hours_between,
    seconds_between,
)
from slo_rollup.operators.quantiles import exact_quantiles
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MEASURES, METRICS_5M, MetricSpec

WINDOWS_PER_HOUR = 12


def service_activity(rows: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Per service: first and last window, rows, active hours, requests, row share."""
    per = rows.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(hour_floor("ts")).alias("active_hours"),
        F.sum("total_count").alias("total_requests"),
    )
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    return per.crossJoin(F.broadcast(total)).select(
        *keys,
        "first_ts",
        "last_ts",
        "rows",
        "active_hours",
        "total_requests",
        (F.col("rows") / F.col("_all")).alias("row_share"),
    )


def source_freshness(rows: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """How many whole hours each service's newest window trails the newest overall."""
    per = rows.groupBy(*keys).agg(F.max("ts").alias("last_ts"), F.max("ingested_at").alias("last_ingested"))
    newest = rows.agg(F.max("ts").alias("_global"))
    behind = hours_between("last_ts", "_global")
    return per.crossJoin(F.broadcast(newest)).select(
        *keys,
        "last_ts",
        "last_ingested",
        behind.alias("hours_behind"),
        (behind >= 1).alias("stalled"),
    )


def row_violations(rows: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Every row breaking a basic rule, with the sorted names of the rules it breaks.

    Rows are flagged, not removed; repeats appear repeatedly. A NULL field
    breaks no rule other than ``null_measure``.
    """

    def outside(c: str, lo: float, hi: float):
        return (F.col(c) < lo) | (F.col(c) > hi)

    # Listed in name order, so the array comes out sorted.
    rules = [
        ("breach_gt_total", F.col("response_breach_count") > F.col("total_count")),
        ("early_arrival", F.col("ingested_at") < F.col("ts")),
        ("negative_count", (F.col("total_count") < 0) | (F.col("response_breach_count") < 0)),
        ("negative_latency", (F.col("sum_response_time") < 0) | (F.col("p90_latency") < 0)),
        ("null_measure", F.greatest(*[F.col(c).isNull() for c in MEASURES])),
        ("off_grid", F.pmod(F.unix_micros("ts"), F.lit(5 * MICROS_PER_MINUTE)) != 0),
        ("rate_range", outside("success_rate", 0, 100) | outside("response_success_rate", 0, 100)),
        ("target_range", outside("success_target", 0, 100) | outside("response_target_percent", 0, 100)),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    flagged = rows.select(*keys, "ts", "ingested_at", flags.alias("violations"))
    return flagged.where(F.size("violations") > 0)


def duplicate_windows(rows: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Service windows (exact ``ts``) reported more than once.

    ``identical_rows`` is rows minus distinct whole rows; ``distinct_values``
    counts distinct (success_rate, response_success_rate, total_count)
    triples. NULLs compare equal in both.
    """
    triple = F.struct("success_rate", "response_success_rate", "total_count")
    distinct = rows.groupBy(*[f.name for f in METRICS_5M.fields]).agg(F.count(F.lit(1)).alias("_copies"))
    g = distinct.groupBy(*keys, "ts").agg(
        F.sum("_copies").alias("row_count"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct(triple).alias("distinct_values"),
    )
    return g.where(F.col("row_count") > 1).select(
        *keys,
        "ts",
        "row_count",
        (F.col("row_count") - F.col("_distinct_rows")).alias("identical_rows"),
        "distinct_values",
    )


def missing_windows(rows: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Per service and active hour, the 5-minute slots without any row.

    A service's active hours run from the hour of its first row to that of its
    last, so hours without rows inside that span count 12 missing slots. They
    are filled in between an hour with rows and the next one.
    """
    present = rows.groupBy(*keys, hour_floor("ts").alias("ts_hour")).agg(
        F.count_distinct(five_minute_floor("ts")).alias("present_windows")
    )
    following = F.lead("ts_hour").over(Window.partitionBy(*keys).orderBy("ts_hour"))
    spans = present.select(
        *keys,
        F.col("ts_hour").alias("_hour"),
        F.coalesce(add_hours(following, -1), F.col("ts_hour")).alias("_last"),
        "present_windows",
    )
    hours = spans.select(
        "*", F.explode(F.sequence("_hour", "_last", F.expr("INTERVAL 1 HOUR"))).alias("ts_hour")
    )
    filled = hours.select(
        *keys,
        "ts_hour",
        F.when(F.col("ts_hour") == F.col("_hour"), F.col("present_windows")).otherwise(0).cast("int").alias("present_windows"),
    )
    return filled.select(
        *keys,
        "ts_hour",
        "present_windows",
        (F.lit(WINDOWS_PER_HOUR) - F.col("present_windows")).cast("int").alias("missing_windows"),
    ).where(F.col("missing_windows") > 0)


def ingest_delay_profile(rows: DataFrame) -> DataFrame:
    """Arrival delay per source hour: quantiles, maximum and rows too late for an hourly run.

    A row is late when it arrives after the end of the following hour
    (``ts`` hour + 2 h), when the hourly run would already have closed its hour.
    """
    delay = seconds_between("ts", "ingested_at")
    late_after = F.timestamp_micros(F.unix_micros("ts_hour") + F.lit(2 * MICROS_PER_HOUR))
    rows = rows.select("ts", "ingested_at", hour_floor("ts").alias("ts_hour"))
    counts = rows.groupBy("ts_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(delay).alias("max_delay"),
        F.count_if(F.col("ingested_at") > late_after).alias("late_rows"),
    )
    # Delays are almost all distinct, so an hour's quantiles are found without gathering the hour.
    quantiles = exact_quantiles(rows, ["ts_hour"], delay, [0.5, 0.95], "_q")
    return counts.join(quantiles, "ts_hour", "left").select(
        "ts_hour",
        "rows",
        F.get("_q", F.lit(0)).alias("p50_delay"),
        F.get("_q", F.lit(1)).alias("p95_delay"),
        "max_delay",
        "late_rows",
    )


def project_key_collisions(rows: DataFrame) -> DataFrame:
    """Services sharing application, service id and name across projects.

    Their stored hourly rows replace each other under the table key.
    ``shared_hours`` counts hours in which two or more of those projects report.
    """
    name_key = ["application_id", "service_id", "service"]
    per_hour = rows.groupBy(*name_key, hour_floor("ts").alias("ts_hour")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("project_id").alias("_projects"),
        F.collect_set("project_id").alias("_ids"),
    )
    g = per_hour.groupBy(*name_key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ids")))).alias("project_ids"),
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_projects") >= 2).alias("shared_hours"),
    )
    return g.where(F.size("project_ids") >= 2)


def name_variants(rows: DataFrame) -> DataFrame:
    """Service names that differ only by letter case or surrounding white space.

    The rollup keeps such names apart; this lists each group of variants.
    """
    # Unicode white space at either end, then lower case.
    norm = F.lower(F.regexp_replace(F.col("service"), r"(?U)^\s+|\s+$", ""))
    names = rows.groupBy("application_id", "service_id", "service").agg(F.count(F.lit(1)).alias("_rows"))
    g = names.groupBy("application_id", "service_id", norm.alias("norm")).agg(
        F.array_sort(F.collect_list("service")).alias("variants"),
        F.sum("_rows").alias("rows"),
    )
    return g.where(F.size("variants") >= 2)


def _metric_targets(rows: DataFrame, specs: Sequence[MetricSpec], keys: Sequence[str]) -> DataFrame:
    """One row per source row and metric, with that metric's target."""
    per_metric = [F.struct(F.lit(s.name).alias("metric"), F.col(s.target).alias("target")) for s in specs]
    return rows.select(*keys, "ts", F.inline(F.array(*per_metric)))


def target_changes(
    rows: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Service hours whose objective changed inside the hour, per metric."""
    t = _metric_targets(rows, specs, keys)
    g = t.groupBy(*keys, hour_floor("ts").alias("ts_hour"), "metric").agg(
        F.min("target").alias("min_target"),
        F.max("target").alias("max_target"),
        F.count_distinct("target").alias("distinct_targets"),
    )
    return g.where(F.col("min_target") != F.col("max_target"))


def target_history(
    rows: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Every objective value a service used per metric, with when and how often."""
    t = _metric_targets(rows, specs, keys).where(F.col("target").isNotNull())
    return t.groupBy(*keys, "metric", "target").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
SERVICE_ACTIVITY_SQL = """
SELECT application_id, service_id, project_id, service,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts, count(*) AS rows,
       count(DISTINCT date_trunc('hour', ts AT TIME ZONE 'UTC')) AS active_hours,
       sum(total_count)::BIGINT AS total_requests,
       count(*)::DOUBLE / (SELECT count(*) FROM metrics_5m) AS row_share
FROM metrics_5m GROUP BY ALL
"""

SOURCE_FRESHNESS_SQL = """
SELECT application_id, service_id, project_id, service,
       max(ts) AT TIME ZONE 'UTC' AS last_ts, max(ingested_at) AT TIME ZONE 'UTC' AS last_ingested,
       ((SELECT epoch_us(max(ts)) FROM metrics_5m) - epoch_us(max(ts))) // 3600000000 AS hours_behind,
       ((SELECT epoch_us(max(ts)) FROM metrics_5m) - epoch_us(max(ts))) // 3600000000 >= 1 AS stalled
FROM metrics_5m GROUP BY ALL
"""

DUPLICATE_WINDOWS_SQL = """
WITH g AS (
  SELECT application_id, service_id, project_id, service, ts, count(*) AS row_count
  FROM metrics_5m GROUP BY ALL HAVING count(*) > 1
), d AS (
  SELECT application_id, service_id, project_id, service, ts, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM metrics_5m) GROUP BY ALL
), v AS (
  SELECT application_id, service_id, project_id, service, ts, count(*) AS distinct_values
  FROM (SELECT DISTINCT application_id, service_id, project_id, service, ts,
               success_rate, response_success_rate, total_count FROM metrics_5m) GROUP BY ALL
)
SELECT application_id, service_id, project_id, service, ts AT TIME ZONE 'UTC' AS ts, row_count,
       row_count - distinct_rows AS identical_rows, distinct_values
FROM g JOIN d USING (application_id, service_id, project_id, service, ts)
       JOIN v USING (application_id, service_id, project_id, service, ts)
"""

INGEST_DELAY_PROFILE_SQL = """
WITH r AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS ts_hour,
         (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay,
         epoch_us(ingested_at) > epoch_us(ts) - epoch_us(ts) % 3600000000 + 7200000000 AS late
  FROM metrics_5m
)
SELECT ts_hour, count(*) AS rows, quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.95) AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (WHERE late) AS late_rows
FROM r GROUP BY ts_hour
"""

TARGET_HISTORY_SQL = """
WITH t AS (
  SELECT application_id, service_id, project_id, service, 'success_rate' AS metric, success_target AS target, ts
  FROM metrics_5m
  UNION ALL
  SELECT application_id, service_id, project_id, service, 'latency', response_target_percent, ts FROM metrics_5m
)
SELECT application_id, service_id, project_id, service, metric, target,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts, count(*) AS rows
FROM t WHERE target IS NOT NULL GROUP BY ALL
"""

TARGET_CHANGES_WITHIN_HOUR_SQL = """
WITH t AS (
  SELECT application_id, service_id, project_id, service, date_trunc('hour', ts AT TIME ZONE 'UTC') AS ts_hour,
         'success_rate' AS metric, success_target AS target FROM metrics_5m
  UNION ALL
  SELECT application_id, service_id, project_id, service, date_trunc('hour', ts AT TIME ZONE 'UTC'),
         'latency', response_target_percent FROM metrics_5m
)
SELECT application_id, service_id, project_id, service, ts_hour, metric,
       min(target) AS min_target, max(target) AS max_target, count(DISTINCT target) AS distinct_targets
FROM t GROUP BY ALL HAVING min(target) <> max(target)
"""

MISSING_WINDOWS_SQL = """
WITH p AS (
  SELECT application_id, service_id, project_id, service, date_trunc('hour', ts AT TIME ZONE 'UTC') AS ts_hour,
         count(DISTINCT epoch_us(ts) // 300000000) AS present
  FROM metrics_5m GROUP BY ALL
), s AS (
  SELECT application_id, service_id, project_id, service, min(ts_hour) AS a, max(ts_hour) AS b FROM p GROUP BY ALL
), h AS (
  SELECT application_id, service_id, project_id, service, unnest(range(a, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ts_hour
  FROM s
)
SELECT application_id, service_id, project_id, service, ts_hour,
       coalesce(present, 0)::INTEGER AS present_windows, (12 - coalesce(present, 0))::INTEGER AS missing_windows
FROM h LEFT JOIN p USING (application_id, service_id, project_id, service, ts_hour)
WHERE 12 - coalesce(present, 0) > 0
"""

PROJECT_KEY_COLLISIONS_SQL = """
WITH ph AS (
  SELECT application_id, service_id, service, date_trunc('hour', ts) AS h, count(DISTINCT project_id) AS np
  FROM metrics_5m GROUP BY ALL
), g AS (
  SELECT application_id, service_id, service, list_sort(list(DISTINCT project_id)) AS project_ids, count(*) AS rows
  FROM metrics_5m GROUP BY ALL
)
SELECT g.application_id, g.service_id, g.service, g.project_ids, g.rows,
       (SELECT count(*) FROM ph WHERE ph.application_id = g.application_id AND ph.service_id = g.service_id
          AND ph.service = g.service AND ph.np >= 2) AS shared_hours
FROM g WHERE len(g.project_ids) >= 2
"""
