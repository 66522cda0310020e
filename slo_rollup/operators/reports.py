"""Reports over hourly SLO features: compliance summaries, rankings, episodes,
rolling burn rates, latency jumps and anomalies.

Inputs are long-format feature rows (``hourly_features``), except the daily
summary, which reads the 5-minute rows directly. Windows are always
partitioned by service (and metric), never over the whole table; rankings
use ``row_number() <= k``, which Spark turns into a per-task top-k before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slo_rollup.functions.time import MICROS_PER_HOUR, hour_floor, utc_date, year_month
from slo_rollup.operators.rollup import CLOSED_ROWS_SQL, HOURLY_FEATURES_SQL
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MetricSpec


def _hour_index(ts: str = "ts_hour"):
    """Hours since the epoch, for range frames and run detection."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_HOUR)).cast("long")


def daily_summary(
    rows: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Per service, metric and UTC day: windows, breaches, ratio, requests, latency.

    One aggregation computes every metric side by side, then each group is
    fanned out to one row per metric. ``avg_latency`` is set on latency rows
    only and is NULL without traffic.
    """
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_count").alias("_requests"),
        F.sum("sum_response_time").alias("_rt"),
    ]
    for i, spec in enumerate(specs):
        aggs.append(F.count_if(F.col(spec.value) < F.col(spec.target)).alias(f"_bad{i}"))
    g = rows.groupBy(*keys, utc_date("ts").alias("day")).agg(*aggs)
    per_metric = [
        F.struct(
            F.lit(spec.name).alias("metric"),
            F.col(f"_bad{i}").alias("bad_windows"),
            (F.try_divide(F.col("_rt"), F.col("_requests")) if spec.latency else F.lit(None).cast("double")).alias(
                "avg_latency"
            ),
        )
        for i, spec in enumerate(specs)
    ]
    long = g.select(*keys, "day", "_n", "_requests", F.inline(F.array(*per_metric)))
    return long.select(
        *keys,
        "metric",
        "day",
        F.col("_n").alias("total_windows"),
        F.col("bad_windows").cast("long").alias("bad_windows"),
        F.try_divide(F.col("bad_windows"), F.col("_n")).cast("double").alias("breach_ratio"),
        F.col("_requests").alias("total_requests"),
        "avg_latency",
    )


def monthly_report(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Per service, metric and month (yyyymm, the table's partition value)."""
    g = features.groupBy(*keys, "metric", year_month("ts_hour").alias("ts_month")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_windows").cast("long").alias("total_windows"),
        F.sum("bad_windows").cast("long").alias("bad_windows"),
        F.count_if(F.col("bad_windows") > 0).alias("breached_hours"),
        F.sum("total_requests").alias("total_requests"),
        F.min("success_rate_avg").alias("min_success_rate_avg"),
    )
    return g.select(
        *keys,
        "metric",
        "ts_month",
        "hours",
        "total_windows",
        "bad_windows",
        F.try_divide(F.col("bad_windows"), F.col("total_windows")).cast("double").alias("breach_ratio"),
        "breached_hours",
        "total_requests",
        "min_success_rate_avg",
    )


def error_budget(
    rows: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Per service, metric and month: failed requests against those that the objective allows.

    Each 5-minute row allows the share of its requests that its own target
    leaves. ``exhausted_hour`` is the first hour by whose end the month's
    failures exceed all that the month allows. Rows without a request count,
    rate or target are left out.
    """
    aggs = []
    for i, spec in enumerate(specs):
        v, t, n = F.col(spec.value), F.col(spec.target), F.col("total_count")
        known = n.isNotNull() & v.isNotNull() & t.isNotNull()
        aggs += [
            F.sum(F.when(known, n)).alias(f"_n{i}"),
            F.sum(F.when(known, n * (100 - t) / 100)).alias(f"_allowed{i}"),
            F.sum(F.when(known, n * (100 - v) / 100)).alias(f"_failed{i}"),
        ]
    hourly = rows.groupBy(*keys, hour_floor("ts").alias("ts_hour")).agg(*aggs)
    per_metric = [
        F.struct(
            F.lit(spec.name).alias("metric"),
            F.col(f"_n{i}").alias("_n"),
            F.col(f"_allowed{i}").alias("_allowed"),
            F.col(f"_failed{i}").alias("_failed"),
        )
        for i, spec in enumerate(specs)
    ]
    long = hourly.select(*keys, "ts_hour", year_month("ts_hour").alias("ts_month"), F.inline(F.array(*per_metric)))
    month = Window.partitionBy(*keys, "metric", "ts_month")
    so_far = month.orderBy("ts_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = long.where(F.col("_n").isNotNull()).select(
        "*",
        F.sum("_failed").over(so_far).alias("_failed_so_far"),
        F.sum("_allowed").over(month).alias("_month_allowed"),
    )
    out_of_budget = F.col("_failed_so_far") > F.col("_month_allowed")
    total = spent.groupBy(*keys, "metric", "ts_month").agg(
        F.sum("_n").alias("total_requests"),
        F.sum("_allowed").alias("allowed_failures"),
        F.sum("_failed").alias("failures"),
        F.min(F.when(out_of_budget, F.col("ts_hour"))).alias("exhausted_hour"),
    )
    return total.select(
        *keys,
        "metric",
        "ts_month",
        "total_requests",
        "allowed_failures",
        "failures",
        F.try_divide("failures", "allowed_failures").alias("budget_used"),
        "exhausted_hour",
    )


def breaching_together(features: DataFrame) -> DataFrame:
    """Pairs of services of one application that breached in the same hours.

    The hours of a service are packed into 64-bit masks, one for hours with
    data and one for breached hours, so a pair is compared 64 hours at a time.
    ``lift`` above 1 means that they breach together more often than by chance.
    """
    index = _hour_index()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(index, F.lit(64)).cast("int"))
    masks = features.groupBy(*ENTITY, "metric", F.floor(index / 64).alias("_block")).agg(
        F.bit_or(bit).alias("_seen"),
        F.bit_or(F.when(F.col("bad_windows") > 0, bit).otherwise(F.lit(0).cast("long"))).alias("_bad"),
    )
    who = ("service_id", "project_id", "service")
    sides = [
        masks.select(
            "application_id",
            "metric",
            "_block",
            *(F.col(c).alias(f"{c}_{side}") for c in who),
            F.col("_seen").alias(f"_seen_{side}"),
            F.col("_bad").alias(f"_bad_{side}"),
        )
        for side in "ab"
    ]
    first, second = (F.struct(*(F.col(f"{c}_{side}").alias(c) for c in who)) for side in "ab")
    pairs = sides[0].join(sides[1], ["application_id", "metric", "_block"]).where(first < second)

    def hours(a: str, b: str):
        return F.sum(F.bit_count(F.col(a).bitwiseAND(F.col(b))))

    names = [f"{c}_{side}" for side in "ab" for c in who]
    counted = pairs.groupBy("application_id", "metric", *names).agg(
        hours("_seen_a", "_seen_b").alias("common_hours"),
        hours("_bad_a", "_seen_b").alias("breached_a"),
        hours("_seen_a", "_bad_b").alias("breached_b"),
        hours("_bad_a", "_bad_b").alias("breached_both"),
    )
    by_chance = F.col("breached_a") * F.col("breached_b")
    return counted.where(F.col("breached_both") > 0).withColumn(
        "lift", F.col("breached_both") * F.col("common_hours") / by_chance
    )


def weekday_hour_profile(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Seasonal profile: mean breach ratio and latency per weekday and hour of day.

    Each hour weighs the same whatever its traffic.
    """
    return features.groupBy(*keys, "metric", "day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("breach_ratio").alias("mean_breach_ratio"),
        F.avg("success_rate_avg").alias("mean_success_rate_avg"),
        F.avg("avg_latency").alias("mean_avg_latency"),
    )


def top_breaching(features: DataFrame, k: int = 10, keys: Sequence[str] = ENTITY) -> DataFrame:
    """The ``k`` services with the most breached windows per metric.

    Ties go to the higher breach ratio, then to the smaller service key.
    """
    totals = features.groupBy("metric", *keys).agg(
        F.sum("bad_windows").cast("long").alias("bad_windows"),
        F.sum("total_windows").cast("long").alias("total_windows"),
    )
    totals = totals.withColumn(
        "breach_ratio", F.try_divide(F.col("bad_windows"), F.col("total_windows")).cast("double")
    )
    order = Window.partitionBy("metric").orderBy(
        F.desc("bad_windows"), F.desc("breach_ratio"), *[F.asc(c) for c in keys]
    )
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "metric", F.col("rank").cast("int"), *keys, "bad_windows", "total_windows", "breach_ratio"
    )


def worst_hours(features: DataFrame, k: int = 3, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Each service's ``k`` worst hours per metric by breach ratio."""
    order = Window.partitionBy(*keys, "metric").orderBy(
        F.desc("breach_ratio"), F.desc("bad_windows"), F.asc("ts_hour")
    )
    ranked = features.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        *keys, "metric", F.col("rank").cast("int"), "ts_hour", "breach_ratio", "bad_windows", "total_windows"
    )


def breach_episodes(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Merge consecutive breached hours (bad_windows > 0) into episodes.

    Gaps-and-islands: among breached hours, hour index minus row number is
    constant along a run of consecutive hours. A missing or clean hour ends a
    run.
    """
    breached = features.where(F.col("bad_windows") > 0)
    seq = Window.partitionBy(*keys, "metric").orderBy("ts_hour")
    islands = breached.withColumn("_island", _hour_index() - F.row_number().over(seq))
    return islands.groupBy(*keys, "metric", "_island").agg(
        F.min("ts_hour").alias("start_hour"),
        F.max("ts_hour").alias("end_hour"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("bad_windows").cast("long").alias("bad_windows"),
        F.sum("total_windows").cast("long").alias("total_windows"),
        F.sum("total_requests").alias("total_requests"),
    ).drop("_island")


def rolling_breach_ratio(features: DataFrame, hours: int = 24, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Trailing ``hours``-hour breach ratio at every stored hour, that hour included."""
    frame = (
        Window.partitionBy(*keys, "metric").orderBy(_hour_index()).rangeBetween(-(hours - 1), 0)
    )
    out = features.select(
        *keys,
        "metric",
        "ts_hour",
        F.sum("bad_windows").over(frame).cast("long").alias("rolling_bad"),
        F.sum("total_windows").over(frame).cast("long").alias("rolling_windows"),
        F.count(F.lit(1)).over(frame).cast("int").alias("hours_present"),
    )
    return out.select(
        *keys,
        "metric",
        "ts_hour",
        "rolling_bad",
        "rolling_windows",
        F.try_divide(F.col("rolling_bad"), F.col("rolling_windows")).cast("double").alias("rolling_ratio"),
        "hours_present",
    )


def latency_jumps(features: DataFrame, factor: float = 2.0, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Hours whose mean latency is at least ``factor`` times the previous hour with a row."""
    lat = features.where(F.col("metric") == "latency")
    seq = Window.partitionBy(*keys).orderBy("ts_hour")
    paired = lat.select(
        *keys,
        "ts_hour",
        "avg_latency",
        F.lag("ts_hour").over(seq).alias("prev_hour"),
        F.lag("avg_latency").over(seq).alias("prev_avg_latency"),
    )
    jumps = paired.where(
        F.col("avg_latency").isNotNull()
        & F.col("prev_avg_latency").isNotNull()
        & (F.col("avg_latency") >= F.lit(factor) * F.col("prev_avg_latency"))
    )
    return jumps.select(
        *keys,
        "ts_hour",
        "prev_hour",
        "avg_latency",
        "prev_avg_latency",
        F.try_divide(F.col("avg_latency"), F.col("prev_avg_latency")).alias("ratio"),
    )


def zero_traffic_hours(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Latency rows of hours with windows but no requests."""
    return features.where((F.col("metric") == "latency") & (F.col("total_requests") == 0)).select(
        *keys, "ts_hour", "total_windows", "success_rate_avg", "avg_latency"
    )


def latency_anomalies(
    features: DataFrame, threshold: float = 3.0, min_hours: int = 5, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Latency hours far above the service's usual level for that hour of day.

    Baseline per service and hour of day: mean and population standard
    deviation of non-NULL ``avg_latency`` over all its hours (the flagged hour
    included); it needs ``min_hours`` values and a positive deviation.
    """
    lat = features.where(F.col("metric") == "latency")
    base = Window.partitionBy(*keys, "hour")
    scored = lat.select(
        *keys,
        "ts_hour",
        "avg_latency",
        F.avg("avg_latency").over(base).alias("baseline_mean"),
        F.stddev_pop("avg_latency").over(base).alias("baseline_sd"),
        F.count("avg_latency").over(base).alias("_values"),
    )
    flagged = scored.where(
        (F.col("_values") >= min_hours)
        & (F.col("baseline_sd") > 0)
        & (F.col("avg_latency") > F.col("baseline_mean") + F.lit(threshold) * F.col("baseline_sd"))
    )
    return flagged.select(
        *keys,
        "ts_hour",
        "avg_latency",
        "baseline_mean",
        "baseline_sd",
        ((F.col("avg_latency") - F.col("baseline_mean")) / F.col("baseline_sd")).alias("z"),
    )


def distinct_services_per_hour(rows: DataFrame, rsd: float = 0.01, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Per UTC hour: exact row count and approximate distinct services (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; the sketch has
    a fixed size, so a huge hour costs no more memory than a small one.
    """
    return rows.groupBy(hour_floor("ts").alias("ts_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*keys), rsd).alias("services"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

DAILY_SLO_SUMMARY_SQL = f"""
WITH closed AS ({CLOSED_ROWS_SQL}),
m AS (
  SELECT application_id, service_id, project_id, service, CAST(h AS DATE) AS day, 'success_rate' AS metric,
         success_rate < success_target AS bad, total_count, NULL::DOUBLE AS rt FROM closed
  UNION ALL
  SELECT application_id, service_id, project_id, service, CAST(h AS DATE), 'latency',
         response_success_rate < response_target_percent, total_count, sum_response_time FROM closed
)
SELECT application_id, service_id, project_id, service, metric, day,
       count(*) AS total_windows, count(*) FILTER (WHERE bad) AS bad_windows,
       (count(*) FILTER (WHERE bad))::DOUBLE / count(*) AS breach_ratio,
       sum(total_count)::BIGINT AS total_requests,
       CASE WHEN metric = 'latency' THEN sum(rt) / nullif(sum(total_count), 0) END AS avg_latency
FROM m GROUP BY application_id, service_id, project_id, service, metric, day
"""

MONTHLY_SLO_REPORT_SQL = f"""
SELECT application_id, service_id, project_id, service, metric,
       (year(ts_hour) * 100 + month(ts_hour))::INTEGER AS ts_month,
       count(*) AS hours, sum(total_windows)::BIGINT AS total_windows, sum(bad_windows)::BIGINT AS bad_windows,
       sum(bad_windows)::DOUBLE / sum(total_windows) AS breach_ratio,
       count(*) FILTER (WHERE bad_windows > 0) AS breached_hours,
       sum(total_requests)::BIGINT AS total_requests, min(success_rate_avg) AS min_success_rate_avg
FROM ({HOURLY_FEATURES_SQL}) GROUP BY ALL
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT application_id, service_id, project_id, service, metric, day_of_week, hour,
       count(*) AS hours, avg(breach_ratio) AS mean_breach_ratio,
       avg(success_rate_avg) AS mean_success_rate_avg, avg(avg_latency) AS mean_avg_latency
FROM ({HOURLY_FEATURES_SQL}) GROUP BY ALL
"""

TOP_BREACHING_SERVICES_SQL = f"""
WITH t AS (
  SELECT metric, application_id, service_id, project_id, service,
         sum(bad_windows)::BIGINT AS bad_windows, sum(total_windows)::BIGINT AS total_windows,
         sum(bad_windows)::DOUBLE / sum(total_windows) AS breach_ratio
  FROM ({HOURLY_FEATURES_SQL}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY bad_windows DESC, breach_ratio DESC,
         application_id, service_id, project_id, service COLLATE "C") AS rank FROM t
)
SELECT metric, rank::INTEGER AS rank, application_id, service_id, project_id, service,
       bad_windows, total_windows, breach_ratio
FROM r WHERE rank <= 10
"""

WORST_HOURS_PER_SERVICE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY application_id, service_id, project_id, service, metric
                               ORDER BY breach_ratio DESC, bad_windows DESC, ts_hour) AS rank
  FROM ({HOURLY_FEATURES_SQL})
)
SELECT application_id, service_id, project_id, service, metric, rank::INTEGER AS rank, ts_hour,
       breach_ratio, bad_windows, total_windows
FROM r WHERE rank <= 3
"""

BREACH_EPISODES_SQL = f"""
WITH b AS (
  SELECT *, epoch(ts_hour) // 3600 - row_number() OVER (
           PARTITION BY application_id, service_id, project_id, service, metric ORDER BY ts_hour) AS island
  FROM ({HOURLY_FEATURES_SQL}) WHERE bad_windows > 0
)
SELECT application_id, service_id, project_id, service, metric,
       min(ts_hour) AS start_hour, max(ts_hour) AS end_hour, count(*) AS hours,
       sum(bad_windows)::BIGINT AS bad_windows, sum(total_windows)::BIGINT AS total_windows,
       sum(total_requests)::BIGINT AS total_requests
FROM b GROUP BY application_id, service_id, project_id, service, metric, island
"""

ROLLING_24H_BREACH_RATIO_SQL = f"""
WITH f AS (SELECT *, epoch(ts_hour) // 3600 AS hi FROM ({HOURLY_FEATURES_SQL})),
w AS (
  SELECT application_id, service_id, project_id, service, metric, ts_hour,
         sum(bad_windows) OVER win AS rb, sum(total_windows) OVER win AS rw, count(*) OVER win AS hp
  FROM f
  WINDOW win AS (PARTITION BY application_id, service_id, project_id, service, metric
                 ORDER BY hi RANGE BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT application_id, service_id, project_id, service, metric, ts_hour,
       rb::BIGINT AS rolling_bad, rw::BIGINT AS rolling_windows, rb::DOUBLE / rw AS rolling_ratio,
       hp::INTEGER AS hours_present
FROM w
"""

LATENCY_JUMP_HOURS_SQL = f"""
WITH l AS (
  SELECT application_id, service_id, project_id, service, ts_hour, avg_latency,
         lag(ts_hour) OVER w AS prev_hour, lag(avg_latency) OVER w AS prev_avg_latency
  FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'latency'
  WINDOW w AS (PARTITION BY application_id, service_id, project_id, service ORDER BY ts_hour)
)
SELECT application_id, service_id, project_id, service, ts_hour, prev_hour, avg_latency, prev_avg_latency,
       avg_latency / nullif(prev_avg_latency, 0) AS ratio
FROM l
WHERE avg_latency IS NOT NULL AND prev_avg_latency IS NOT NULL AND avg_latency >= 2 * prev_avg_latency
"""

ZERO_TRAFFIC_HOURS_SQL = f"""
SELECT application_id, service_id, project_id, service, ts_hour, total_windows, success_rate_avg, avg_latency
FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'latency' AND total_requests = 0
"""

WIDE_FEATURE_EXPORT_SQL = f"""
WITH s AS (SELECT * FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'success_rate'),
     l AS (SELECT * FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'latency')
SELECT s.application_id, s.service_id, s.project_id, s.service, s.ts_hour,
       s.success_rate_avg AS sr_avg, s.success_rate_p50 AS sr_p50, s.success_rate_p95 AS sr_p95,
       s.bad_windows AS sr_bad_windows, s.breach_ratio AS sr_breach_ratio, s.slo_target AS sr_target,
       l.success_rate_avg AS lat_avg, l.success_rate_p50 AS lat_p50, l.success_rate_p95 AS lat_p95,
       l.bad_windows AS lat_bad_windows, l.breach_ratio AS lat_breach_ratio, l.slo_target AS lat_target,
       l.response_breach_count, l.avg_latency, l.p90_latency,
       s.total_windows, s.total_requests, s.day_of_week, s.hour
FROM s JOIN l USING (application_id, service_id, project_id, service, ts_hour)
"""

LATENCY_ANOMALY_FLAGS_SQL = f"""
WITH l AS (
  SELECT application_id, service_id, project_id, service, ts_hour, avg_latency,
         avg(avg_latency) OVER w AS baseline_mean, stddev_pop(avg_latency) OVER w AS baseline_sd,
         count(avg_latency) OVER w AS n
  FROM ({HOURLY_FEATURES_SQL}) WHERE metric = 'latency'
  WINDOW w AS (PARTITION BY application_id, service_id, project_id, service, hour)
)
SELECT application_id, service_id, project_id, service, ts_hour, avg_latency, baseline_mean, baseline_sd,
       (avg_latency - baseline_mean) / baseline_sd AS z
FROM l WHERE n >= 5 AND baseline_sd > 0 AND avg_latency > baseline_mean + 3 * baseline_sd
"""

MONTHLY_ERROR_BUDGET_SQL = f"""
WITH closed AS ({CLOSED_ROWS_SQL}),
m AS (
  SELECT application_id, service_id, project_id, service, h, 'success_rate' AS metric,
         success_rate AS v, success_target AS t, total_count AS n FROM closed
  UNION ALL
  SELECT application_id, service_id, project_id, service, h, 'latency',
         response_success_rate, response_target_percent, total_count FROM closed
),
hourly AS (
  SELECT application_id, service_id, project_id, service, metric, h,
         (year(h) * 100 + month(h))::INTEGER AS ts_month, sum(n)::BIGINT AS n,
         sum(n * (100 - t) / 100) AS allowed, sum(n * (100 - v) / 100) AS failed
  FROM m WHERE n IS NOT NULL AND v IS NOT NULL AND t IS NOT NULL GROUP BY ALL
),
spent AS (
  SELECT *, sum(failed) OVER (w ORDER BY h) > sum(allowed) OVER w AS spent FROM hourly
  WINDOW w AS (PARTITION BY application_id, service_id, project_id, service, metric, ts_month)
)
SELECT application_id, service_id, project_id, service, metric, ts_month, sum(n)::BIGINT AS total_requests,
       sum(allowed) AS allowed_failures, sum(failed) AS failures,
       CASE WHEN sum(allowed) <> 0 THEN sum(failed) / sum(allowed) END AS budget_used,
       min(h) FILTER (WHERE spent) AS exhausted_hour
FROM spent GROUP BY application_id, service_id, project_id, service, metric, ts_month
"""

SERVICES_BREACHING_TOGETHER_SQL = f"""
WITH f AS ({HOURLY_FEATURES_SQL})
SELECT a.application_id, a.metric, a.service_id AS service_id_a, a.project_id AS project_id_a, a.service AS service_a,
       b.service_id AS service_id_b, b.project_id AS project_id_b, b.service AS service_b,
       count(*) AS common_hours, count(*) FILTER (WHERE a.bad_windows > 0) AS breached_a,
       count(*) FILTER (WHERE b.bad_windows > 0) AS breached_b,
       count(*) FILTER (WHERE a.bad_windows > 0 AND b.bad_windows > 0) AS breached_both,
       breached_both * common_hours / (breached_a * breached_b) AS lift
FROM f a JOIN f b ON a.application_id = b.application_id AND a.metric = b.metric AND a.ts_hour = b.ts_hour
  AND (a.service_id, a.project_id, a.service) < (b.service_id, b.project_id, b.service)
GROUP BY ALL HAVING breached_both > 0
"""
