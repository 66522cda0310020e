"""Schedule replay against real runs, repair of stored rows wherever it stops, and traffic forecasts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators.feature_checks import feature_violations
from slo_rollup.operators.forecast import traffic_forecast
from slo_rollup.operators.rollup import closed_hourly_features
from slo_rollup.plans import compaction
from slo_rollup.plans.incremental import IncrementalRollup
from slo_rollup.plans.repair import Quarantine, repair_features
from slo_rollup.plans.replay import replay_schedule
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources.feature_store import AuditLog, FeatureStore
from slo_rollup.sources.tables import read_features, read_metrics
from tests.frames import assert_same_rows
from tests.rows import UTC, at, metric_row, metrics_frame

RUN_COLUMNS = [
    "status",
    "source_latest_safe_hour",
    "last_processed_hour_before_run",
    "first_hour_processed",
    "last_hour_processed",
    "total_hours_processed",
    "batch_mode",
    "batch_count",
]


def tables(spark, name):
    work = fresh_work_dir(spark, name)
    return FeatureStore(spark, f"{work}/features"), AuditLog(spark, f"{work}/runs")


def test_replay_equals_the_runs_one_by_one(spark):
    def row(hour, minute, arrives, service=1, total=10):
        return metric_row(service, at(7, hour, minute), total, 98.0, 99.0, 97.0, 95.0, 1, 5.0, 2.0, ingested=arrives)

    rows = [
        row(3, 0, at(7, 3, 25)),  # arrives at the very start of a run
        row(3, 5, at(7, 5, 30)),  # late: hour 3 is stored by then
        row(4, 0, at(7, 4, 10)),
        row(4, 10, at(7, 4, 26), service=2),
        row(4, 15, at(7, 7, 0), service=3),  # its hour is stored without this service
        row(1, 0, at(7, 6, 0)),  # an hour before the cursor is never stored
        row(8, 0, at(7, 8, 1)),  # closes hour 4 onwards after a gap
        row(6, 0, at(7, 8, 40)),  # arrives before any later hour is stored, so it still counts
        row(9, 0, at(7, 10, 0)),
        row(9, 0, at(7, 10, 0)),
        row(10, 5, at(7, 11, 0)),
    ]
    metrics = metrics_frame(spark, rows)
    store, audit = tables(spark, "replay")
    replay_schedule(metrics, store, audit)

    real, runs = tables(spark, "real-runs")
    start = at(7, 3, 25)
    while start <= at(7, 11, 25):
        visible = metrics.where(F.col("ingested_at") <= F.lit(start))
        IncrementalRollup(visible, real, runs, clock=lambda: start).run()
        start += timedelta(hours=1)
    assert_same_rows(store.own().toPandas(), real.own().toPandas())
    columns = ["started_at", *RUN_COLUMNS]
    assert_same_rows(audit.read().select(*columns).toPandas(), runs.read().select(*columns).toPandas())


def test_replay_of_rows_on_time_is_the_batch_result(spark, sf0001):
    metrics = read_metrics(spark, sf0001)
    newest = metrics.agg(F.max("ingested_at")).first()[0]
    store, _ = tables(spark, "on-time")
    replay_schedule(metrics.withColumn("ingested_at", F.lit(newest)), store)
    batch = closed_hourly_features(metrics)
    assert_same_rows(store.own().select(*batch.columns).toPandas(), batch.toPandas())
    empty, audit = tables(spark, "no-rows")
    replay_schedule(metrics.where("false"), empty, audit)
    assert empty.own().count() == audit.read().count() == 0


def test_a_repair_loses_and_doubles_no_row_wherever_it_stops(spark, sf0001, monkeypatch):
    good = read_features(spark, sf0001).limit(40).cache()
    # Made up for the test: one fault per row that can be set right, and one that can't.
    wrong = good.limit(5).withColumns({"day_of_week": F.lit(0).cast("short"), "ts_month": F.lit(202501), "breach_ratio": F.lit(7.0)})
    lost = good.limit(3).withColumn("bad_windows", F.col("total_windows") + 1)
    none = good.limit(2).withColumns({"total_windows": F.lit(0), "bad_windows": F.lit(0)})
    stored = good.unionByName(wrong).unionByName(lost).unionByName(none).cache()
    unrepairable = ["bad_gt_total", "latency_fields", "metric", "not_hour", "quantile_order"]
    kept, rename = None, compaction.fs.rename
    for last in range(12):  # stop before the first move, after it, and so on until a repair gets through
        work = fresh_work_dir(spark, "repair")
        store, quarantine = FeatureStore(spark, f"{work}/features"), Quarantine(spark, f"{work}/quarantine")
        stored.write.partitionBy("ts_month").parquet(store.path)
        moves = 0

        def stop(*args):
            nonlocal moves
            if moves == last:
                raise InterruptedError
            moves += 1
            return rename(*args)

        with monkeypatch.context() as m:
            m.setattr(compaction.fs, "rename", stop)
            try:
                repair_features(store, quarantine)
                whole = True
            except InterruptedError:
                whole = False
        repair_features(store, quarantine)  # finishes a stopped one, and changes nothing after a whole one
        assert feature_violations(store.own()).count() == 0
        parted = quarantine.read().collect()
        assert store.own().count() + len(parted) == stored.count()
        assert len(parted) >= 3 and all(r.violations and set(r.violations) <= set(unrepairable) for r in parted)
        as_stored = Counter(map(tuple, stored.collect()))
        assert not Counter(tuple(r)[:-1] for r in parted) - as_stored
        now = Counter(map(tuple, store.own().collect()))
        assert kept is None or now == kept
        kept = now
        if whole:
            break
    assert whole and last >= 3
    assert sum(n for r, n in kept.items() if r[schemas.STORED_COLUMNS.index("breach_ratio")] is None) >= 1


def hourly(spark, requests):
    rows = [(1, 1, 1, name, "success_rate", hour, n) for name, hour, n in requests]
    schema = "application_id long, service_id long, project_id long, service string, metric string, ts_hour timestamp, total_requests long"
    return spark.createDataFrame(rows, schema)


def test_forecasts_use_the_past_only(spark, sf001):
    first = datetime(2026, 12, 12, tzinfo=UTC)
    features = closed_hourly_features(read_metrics(spark, sf001), specs=(schemas.SUCCESS_RATE,), quantiles="none").cache()
    keys = [*schemas.ENTITY, "ts_hour"]
    found = traffic_forecast(features, first).cache()
    assert found.where("expected_requests is null or expected_requests < 0").count() == 0
    before = features.select(*schemas.ENTITY, (F.col("ts_hour") + F.expr("interval 24 hours")).alias("ts_hour"), F.col("total_requests").alias("earlier"))
    error = found.join(before.where("earlier is not null"), keys).agg(
        F.sum(F.abs(F.col("expected_requests") - F.col("total_requests"))), F.sum(F.abs(F.col("earlier") - F.col("total_requests")))
    )
    ours, repeated = error.first()
    assert ours < 0.9 * repeated
    # Other values from a day on leave that day's forecasts as they were.
    day = datetime(2026, 12, 14, tzinfo=UTC)
    changed = features.withColumn("total_requests", F.when(F.col("ts_hour") >= F.lit(day), F.col("total_requests") * 9).otherwise(F.col("total_requests")))
    until = F.col("ts_hour") < F.lit(day + timedelta(days=1))
    columns = [*keys, "expected_requests"]
    assert_same_rows(traffic_forecast(changed, first).where(until).select(*columns).toPandas(), found.where(until).select(*columns).toPandas())


def test_forecasts_of_new_services_and_new_hours(spark):
    monday = at(8, 0)
    rows = [("old", monday + timedelta(days=d, hours=5), 100) for d in range(3)]
    rows += [("old", monday + timedelta(days=3, hours=9), 70), ("new", monday + timedelta(days=3), 5), ("old", monday + timedelta(days=3, hours=5), None)]
    found = traffic_forecast(hourly(spark, rows), monday + timedelta(days=3)).collect()
    assert [(r.service, r.ts_hour.hour, r.total_requests) for r in found] == [("old", 9, 70)]
    assert found[0].expected_requests == pytest.approx(100)
    assert traffic_forecast(hourly(spark, rows).where("false"), monday).count() == 0
