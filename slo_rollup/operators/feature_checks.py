"""Checks of the stored feature table, alone and against the source.

Joins between the tables are on (service, hour) and are shuffle joins. Both
sides are first reduced to one row per key by aggregation, except the source
rows whose own arrival time decides whether a run left them out.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import MICROS_PER_HOUR, hour_floor, hour_of_day, hours_between, iso_weekday, year_month
from slo_rollup.operators.versions import latest_versions_by_project
from slo_rollup.schemas import ENTITY, METRIC_NAMES


def broken_rules() -> Column:
    """Sorted names of the rules that a stored row breaks and every correct row keeps.

    Comparisons with NULL break nothing.
    """
    q = [F.col(c) for c in ("success_rate_p25", "success_rate_p50", "success_rate_p75", "success_rate_p95")]
    ratio_off = F.abs(F.col("breach_ratio") - F.col("bad_windows") / F.col("total_windows")) > F.lit(1e-9)
    # Listed in name order, so the array comes out sorted.
    rules = [
        ("bad_gt_total", F.col("bad_windows") > F.col("total_windows")),
        ("calendar", (F.col("day_of_week") != iso_weekday("ts_hour")) | (F.col("hour") != hour_of_day("ts_hour"))),
        (
            "latency_fields",
            (F.col("metric") == "success_rate")
            & (
                F.col("response_breach_count").isNotNull()
                | F.col("avg_latency").isNotNull()
                | F.col("p90_latency").isNotNull()
            ),
        ),
        ("metric", ~F.col("metric").isin(list(METRIC_NAMES))),
        ("month", F.col("ts_month") != year_month("ts_hour")),
        ("not_hour", F.pmod(F.unix_micros("ts_hour"), F.lit(MICROS_PER_HOUR)) != 0),
        ("quantile_order", (q[0] > q[1]) | (q[1] > q[2]) | (q[2] > q[3])),
        ("ratio", F.when(F.col("total_windows") != 0, ratio_off)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def feature_violations(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Stored rows that break a rule, with the rules' names; repeated rows appear repeatedly."""
    out = features.select(*keys, "metric", "ts_hour", "updated_at", broken_rules().alias("violations"))
    return out.where(F.size("violations") > 0)


def metric_pair_mismatch(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Current service hours whose two metric rows disagree on shared counts, or lack one."""
    current = latest_versions_by_project(features)
    sr = F.col("metric") == "success_rate"
    lat = F.col("metric") == "latency"
    pairs = current.groupBy(*keys, "ts_hour").agg(
        F.max(sr).alias("has_success_rate"),
        F.max(lat).alias("has_latency"),
        F.max(F.when(sr, F.col("total_windows"))).alias("windows_sr"),
        F.max(F.when(lat, F.col("total_windows"))).alias("windows_lat"),
        F.max(F.when(sr, F.col("total_requests"))).alias("requests_sr"),
        F.max(F.when(lat, F.col("total_requests"))).alias("requests_lat"),
    )
    mismatch = (
        ~F.col("has_success_rate")
        | ~F.col("has_latency")
        | ~F.col("windows_sr").eqNullSafe(F.col("windows_lat"))
        | ~F.col("requests_sr").eqNullSafe(F.col("requests_lat"))
    )
    return pairs.where(mismatch)


def hour_holes(rows: DataFrame, features: DataFrame, cursor: datetime | None, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Service hours at or before the cursor with source rows but no stored row.

    Incremental runs never go back to them.
    """
    if cursor is None:
        return rows.where(F.lit(False)).select(
            *keys, hour_floor("ts").alias("ts_hour"), F.lit(0).cast("long").alias("source_rows")
        )
    end = F.lit(cursor)
    source = (
        rows.where(F.col("ts") < F.timestamp_micros(F.unix_micros(end) + F.lit(MICROS_PER_HOUR)))
        .groupBy(*keys, hour_floor("ts").alias("ts_hour"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    stored = features.where(F.col("ts_hour") <= end).select(*keys, "ts_hour").distinct()
    return source.join(stored, [*keys, "ts_hour"], "left_anti")


def lagging_services(features: DataFrame, cursor: datetime | None, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Services whose newest complete stored hour trails the global cursor, or have none."""
    per_hour = features.groupBy(*keys, "ts_hour").agg(
        F.count_distinct(F.when(F.col("metric").isin(list(METRIC_NAMES)), F.col("metric"))).alias("_n")
    )
    per_service = per_hour.groupBy(*keys).agg(
        F.max(F.when(F.col("_n") == len(METRIC_NAMES), F.col("ts_hour"))).alias("last_complete_hour")
    )
    lag = hours_between("last_complete_hour", F.lit(cursor)) if cursor is not None else F.lit(None).cast("long")
    out = per_service.select(*keys, "last_complete_hour", lag.alias("lag_hours"))
    return out.where(F.col("last_complete_hour").isNull() | (F.col("lag_hours") > 0))


def stale_rows(
    stored: DataFrame, fresh: DataFrame, cursor: datetime | None, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Reconcile current stored rows with a recomputation, for hours up to the cursor.

    ``status`` is ``missing_stored``, ``missing_fresh`` or ``changed`` (counts
    differ, or the mean rate differs by more than 1e-6 relative).
    """
    key = [*keys, "metric", "ts_hour"]
    if cursor is None:
        upto = F.lit(False)
    else:
        upto = F.col("ts_hour") <= F.lit(cursor)
    s = latest_versions_by_project(stored).where(upto).select(
        *key,
        F.col("total_windows").alias("stored_windows"),
        F.col("bad_windows").alias("_s_bad"),
        F.col("total_requests").alias("stored_requests"),
        F.col("success_rate_avg").alias("_s_avg"),
        F.lit(True).alias("_s"),
    )
    f = fresh.where(upto).select(
        *key,
        F.col("total_windows").alias("fresh_windows"),
        F.col("bad_windows").alias("_f_bad"),
        F.col("total_requests").alias("fresh_requests"),
        F.col("success_rate_avg").alias("_f_avg"),
        F.lit(True).alias("_f"),
    )
    j = s.join(f, key, "full_outer")
    avg_changed = (F.col("_s_avg").isNull() != F.col("_f_avg").isNull()) | (
        F.abs(F.col("_s_avg") - F.col("_f_avg"))
        > F.lit(1e-6) * F.greatest(F.abs(F.col("_s_avg")), F.abs(F.col("_f_avg")))
    )
    changed = (
        ~F.col("stored_windows").eqNullSafe(F.col("fresh_windows"))
        | ~F.col("_s_bad").eqNullSafe(F.col("_f_bad"))
        | ~F.col("stored_requests").eqNullSafe(F.col("fresh_requests"))
        | F.coalesce(avg_changed, F.lit(False))
    )
    status = (
        F.when(F.col("_s").isNull(), F.lit("missing_stored"))
        .when(F.col("_f").isNull(), F.lit("missing_fresh"))
        .when(changed, F.lit("changed"))
    )
    return j.select(
        *key, status.alias("status"), "stored_windows", "fresh_windows", "stored_requests", "fresh_requests"
    ).where(F.col("status").isNotNull())


def late_hours(rows: DataFrame, features: DataFrame, cursor: datetime, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Services and hours up to the cursor with ignored rows, and when the newest of these arrived.

    Both sides are reduced to one row per service and hour before they are joined.
    """
    stored = features.where(F.col("ts_hour") <= F.lit(cursor)).groupBy(*keys, "ts_hour").agg(F.max("updated_at").alias("_at"))
    source = (
        rows.where(F.col("ts") < F.lit(cursor + timedelta(hours=1)))
        .groupBy(*keys, hour_floor("ts").alias("ts_hour"))
        .agg(F.max("ingested_at").alias("newest_arrival"))
    )
    missed = F.col("_at").isNull() | (F.col("newest_arrival") > F.col("_at"))
    return source.join(stored, [*keys, "ts_hour"], "left").where(missed).drop("_at")


def ignored_late_rows(
    rows: DataFrame, features: DataFrame, cursor: datetime | None, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """Source rows of hours at or before the cursor that no stored row includes.

    A row is ignored when it arrived after the newest stored write for its
    service and hour, or when nothing was stored for them at all.
    """
    if cursor is None:
        upto_rows = F.lit(False)
        upto_features = F.lit(False)
    else:
        upto_rows = F.col("ts") < F.timestamp_micros(F.unix_micros(F.lit(cursor)) + F.lit(MICROS_PER_HOUR))
        upto_features = F.col("ts_hour") <= F.lit(cursor)
    stored = features.where(upto_features).groupBy(*keys, "ts_hour").agg(F.max("updated_at").alias("_stored_at"))
    source = rows.where(upto_rows).select(*keys, hour_floor("ts").alias("ts_hour"), "ingested_at", "total_count")
    j = source.join(stored, [*keys, "ts_hour"], "left")
    ignored = j.where(F.col("_stored_at").isNull() | (F.col("ingested_at") > F.col("_stored_at")))
    return ignored.groupBy(*keys, "ts_hour").agg(
        F.count(F.lit(1)).alias("ignored_rows"),
        F.sum("total_count").alias("ignored_requests"),
        F.max(F.col("_stored_at").isNotNull()).alias("stored"),
    )
