"""Replay the hourly schedule over the history of the source.

Each scheduled run saw only the rows that had arrived by its start and the
features that earlier runs had stored. What it stored can be told without
running it: a run stores every hour between the cursor and the newest closed
hour, so an hour is stored by the first run at which it has a row and a later
hour has one too, unless a later hour was stored before. Runs and hours are
compared in tables of one row per clock hour; the 5-minute rows are then rolled
up once, each hour from the rows that its run could see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slo_rollup.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE, add_hours, hour_floor
from slo_rollup.operators.progress import plan_ranges
from slo_rollup.operators.rollup import hourly_features
from slo_rollup.schemas import ENTITY
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources.feature_store import AuditLog, FeatureStore

RUN_MINUTE = 25


def first_run_after(arrival: Column | str, minute: int = RUN_MINUTE) -> Column:
    """Start of the first run at or after an instant; runs start at ``minute`` of every hour."""
    since = F.unix_micros(arrival) - F.lit(minute * MICROS_PER_MINUTE)
    return F.timestamp_micros(F.unix_micros(arrival) + F.pmod(-since, F.lit(MICROS_PER_HOUR)))


def storing_runs(arrivals: DataFrame) -> DataFrame:
    """(ts_hour, run_at) of every hour that a run stores, from (ts_hour, run_at): the hours and runs that rows reach.

    The windows order one row per clock hour of the source, so one task holds them.
    """
    later = Window.orderBy(F.desc("ts_hour")).rowsBetween(Window.unboundedPreceding, -1)
    seen = arrivals.groupBy("ts_hour").agg(F.min("run_at").alias("seen"))
    # An hour is closed once a row of a later one is there.
    closed = seen.withColumn("closed", F.min("seen").over(later)).where("closed is not null")
    due = closed.select("ts_hour", F.greatest("seen", "closed").alias("run_at"))
    passed = due.withColumn("passed", F.min("run_at").over(later))
    return passed.where("passed is null or passed >= run_at").select("ts_hour", "run_at")


def run_records(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """The audit row of every hourly run from the first arrival to the last, in the columns of the audit log."""
    reached = arrivals.groupBy("run_at").agg(F.min("ts_hour").alias("oldest"), F.max("ts_hour").alias("newest"))
    written = stored.groupBy("run_at").agg(F.max("ts_hour").alias("last_stored"))
    span = arrivals.agg(F.min("run_at").alias("first"), F.max("run_at").alias("last")).where("first is not null")
    runs = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("run_at"))
    runs = runs.join(reached, "run_at", "left").join(written, "run_at", "left")
    so_far = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    plans = plan_ranges(
        runs.select(
            "run_at",
            F.min("oldest").over(so_far).alias("earliest_hour"),
            add_hours(F.max("newest").over(so_far), -1).alias("latest_safe_hour"),
            F.max("last_stored").over(before).alias("cursor_hour"),
        )
    )
    return plans.select(
        F.uuid().alias("run_id"),
        F.col("run_at").alias("started_at"),
        F.col("run_at").alias("finished_at"),
        "status",
        F.col("latest_safe_hour").alias("source_latest_safe_hour"),
        F.col("cursor_hour").alias("last_processed_hour_before_run"),
        F.col("range_start").alias("first_hour_processed"),
        F.col("range_end").alias("last_hour_processed"),
        F.col("hours").alias("total_hours_processed"),
        "batch_mode",
        "batch_count",
        F.lit(0.0).alias("duration_seconds"),
    )


def replay_schedule(
    metrics: DataFrame,
    store: FeatureStore,
    audit: AuditLog | None = None,
    minute: int = RUN_MINUTE,
    keys: Sequence[str] = ENTITY,
) -> None:
    """Write to an empty feature table what hourly runs would have stored, and one audit row per run.

    ``updated_at`` is the start of the run that stored a row. Rows that arrived
    later change nothing, and a service without a row by then has none for that hour.
    """
    spark = metrics.sparkSession
    store.ensure()
    rows = metrics.withColumn("_run", first_run_after("ingested_at", minute)).withColumn("_hour", hour_floor("ts"))
    path = fresh_work_dir(spark, "replay")
    rows.select(F.col("_hour").alias("ts_hour"), F.col("_run").alias("run_at")).distinct().write.parquet(f"{path}/arrivals")
    arrivals = spark.read.parquet(f"{path}/arrivals")
    # Stored, so that Spark knows its size before it chooses how to join it.
    storing_runs(arrivals).write.parquet(f"{path}/stored")
    stored = spark.read.parquet(f"{path}/stored")
    runs = stored.select(F.col("ts_hour").alias("_hour"), "run_at")
    visible = rows.join(runs, "_hour").where(F.col("_run") <= F.col("run_at"))
    # All rows of an hour have the same run, so it splits no group.
    features = hourly_features(visible, keys=(*keys, "run_at"))
    store.append(features, F.col("run_at"))
    if audit is not None:
        audit.ensure()
        audit.extend(run_records(arrivals, stored))
