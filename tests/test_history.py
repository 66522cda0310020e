"""Point-in-time features, long periods, stored totals and layouts, and streams with late rows.

All rows are made up for the tests, except where a test reads the tables of TEST_DATA_DIR.
"""

from __future__ import annotations

import posixpath
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators.point_in_time import known_at_arrival
from slo_rollup.operators.rollup import closed_hourly_features, hourly_features
from slo_rollup.operators.summaries import hourly_summaries, period_percentiles, weekly_turnover
from slo_rollup.operators.versions import latest_versions_by_project
from slo_rollup.plans import totals
from slo_rollup.plans.incremental import IncrementalRollup
from slo_rollup.plans.totals import MonthlyTotals
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import FeatureStore
from slo_rollup.sources.service_store import ServiceStore
from slo_rollup.sources.tables import read_features, read_metrics
from slo_rollup.streaming import corrections, late_rows
from tests.frames import assert_same_rows, duck
from tests.rows import UTC, at, metric_row, metrics_frame

KNOWN_SQL = """
WITH r AS (SELECT row_number() OVER () AS id, * FROM metrics_5m),
long AS (
    SELECT *, 'success_rate' AS metric, success_rate AS value, success_target AS target FROM r
    UNION ALL SELECT *, 'latency', response_success_rate, response_target_percent FROM r
)
SELECT application_id, service_id, project_id, service, metric, ts, ingested_at, value, target,
       known[1] AS feature_hour, known[2] AS feature_updated_at
FROM (
    SELECT long.*, (
        SELECT max((f.ts_hour, f.updated_at)) FROM service_features_hourly f
        WHERE f.application_id = long.application_id AND f.service_id = long.service_id
          AND f.project_id = long.project_id AND f.service = long.service AND f.metric = long.metric
          AND f.updated_at <= long.ingested_at AND f.ts_hour < time_bucket(INTERVAL 1 hour, long.ts)
    ) AS known
    FROM long
)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_features_known_at_arrival_equal_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    found = known_at_arrival(read_metrics(spark, data_dir), read_features(spark, data_dir))
    expected = duck(data_dir, KNOWN_SQL)
    assert_same_rows(found.select(*expected.columns).toPandas(), expected)
    assert found.where(F.col("feature_hour").isNotNull() & F.col("total_windows").isNull()).count() == 0


def random_rows(seed, n=3000, services=6, days=12):
    """Rows in order of arrival: many on time, some hours or days late, some repeated."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = at(25, 0) + timedelta(minutes=5 * rng.randrange(days * 288))
        late = rng.choice([0, 0, 0, 1, 5, 70, 3000])
        rate = None if rng.random() < 0.05 else round(rng.uniform(80, 100), 3)
        row = metric_row(rng.randrange(services), ts, rng.randrange(9), rate, 95.0, 97.0, 98.0, 1, 9.0, 2.0, ingested=ts + timedelta(minutes=late))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return sorted(rows, key=lambda r: r[-1])


def test_percentiles_from_summaries_keep_their_rank(spark):
    rows = random_rows(1)
    values = defaultdict(list)
    for r in rows:
        for period, start in (("day", r[4].date()), ("month", r[4].date().replace(day=1))):
            values[r[1], period, start].append(r[5])
    found = period_percentiles(hourly_summaries(metrics_frame(spark, rows))).where("metric = 'success_rate'").collect()
    assert len(found) == len(values)
    for r in found:
        own = values[int(r["service_id"]), r["period"], r["period_start"]]
        known = np.sort([v for v in own if v is not None])
        assert r["windows"] == len(own)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            if len(known):
                rank = q * (len(known) - 1)
                low, high = max(0, int(rank - 0.01 * len(known))), min(len(known) - 1, int(np.ceil(rank + 0.01 * len(known))))
                assert known[low] <= r[name] <= known[high]
            else:
                assert r[name] is None


def test_turnover_counts_services_gained_and_lost(spark):
    monday = at(1, 0)
    weeks = {0: {1, 2, 3}, 1: {2, 3, 4, 5}, 2: set(), 3: {5}}  # the other application reports in week 2
    rows = [metric_row(s, monday + timedelta(days=7 * w, hours=s), 1, 99.0, 98.0, 99.0, 98.0, 0, 1.0, 1.0) for w, own in weeks.items() for s in own]
    rows.append(metric_row(9, monday + timedelta(days=20), 1, 99.0, 98.0, 99.0, 98.0, 0, 1.0, 1.0, app=2))
    found = {(r[0], (r[1] - monday.date()).days // 7): tuple(r[2:]) for r in weekly_turnover(metrics_frame(spark, rows)).collect()}
    assert found == {(1, 1): (4, 2, 1, 2), (1, 2): (0, 0, 4, 0), (1, 3): (1, 1, 0, 0), (2, 2): (1, 1, 0, 0), (2, 3): (0, 0, 1, 0)}


def test_totals_follow_new_versions_and_survive_a_stop(spark, monkeypatch):
    work = fresh_work_dir(spark, "totals-test")
    store = FeatureStore(spark, posixpath.join(work, "features"))
    kept = MonthlyTotals(store, posixpath.join(work, "totals"))
    rows = random_rows(2)
    metrics = metrics_frame(spark, rows)

    def current(table):
        return sorted(map(str, table.read().collect()))

    IncrementalRollup(metrics_frame(spark, rows[: len(rows) // 2]), store).run()
    assert kept.update() and not kept.update()
    IncrementalRollup(metrics, store).run()
    IncrementalRollup(metrics, store).backfill(at(31, 0), at(1, 5, month=2))
    before = current(kept)
    with monkeypatch.context() as m:
        m.setattr(totals.fs, "rename", lambda *args: False)
        with pytest.raises(OSError):
            kept.update()
    assert current(kept) == before
    assert kept.update() and not kept.update()
    anew = MonthlyTotals(store, posixpath.join(work, "anew"))
    anew.update()
    assert current(kept) == current(anew) != before
    hours = latest_versions_by_project(store.read()).groupBy("ts_month").count().collect()
    assert {r[0]: r[1] for r in hours} == {r[0]: r[1] for r in kept.read().groupBy("ts_month").agg(F.sum("hours")).collect()}


def test_rows_stored_by_service_are_read_and_rolled_up_in_place(spark):
    rows = random_rows(3, n=400, days=3)
    metrics = metrics_frame(spark, rows)
    store = ServiceStore(spark, "metrics_by_service_test", posixpath.join(fresh_work_dir(spark, "by-service"), "metrics"), buckets=4)
    arrival = F.to_date("ingested_at")
    days = sorted(r[0] for r in metrics.select(arrival).distinct().collect())
    for day in [*days, days[-1]]:
        store.put_days(metrics.where(arrival == F.lit(day)))
    assert store.read().exceptAll(metrics).count() == 0 and metrics.exceptAll(store.read()).count() == 0
    one = store.read().where("application_id = 1 AND service_id = 2 AND project_id = 101 AND service = 'svc-2'")
    assert one.count() == sum(r[1] == 2 for r in rows)
    plan = hourly_features(store.read())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    spark.sql(f"DROP TABLE {store.name}")


def replay(spark, rows, cuts, start):
    """Append ``rows`` to a folder in parts, and run the query that ``start`` makes of it after each."""
    work = fresh_work_dir(spark, "replay")
    inbox = posixpath.join(work, "inbox")
    fs.mkdirs(spark, inbox)
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        metrics_frame(spark, rows[low:high]).coalesce(1).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(schemas.METRICS_5M).parquet(inbox)
        start(stream, posixpath.join(work, "checkpoint")).awaitTermination()


def late_by_hand(rows, delay=timedelta(minutes=25)):
    """Per service and hour with late rows: late rows, their requests, kept rows and the delay needed, in seconds."""
    counts = defaultdict(lambda: [0, 0, 0, None])
    for r in rows:
        seen = max((o[4] for o in rows if o[-1] < r[-1]), default=None)
        end = r[4].replace(minute=0) + timedelta(hours=1)
        entry = counts[r[1], end - timedelta(hours=1)]
        if seen is not None and seen - delay >= end:
            entry[0] += 1
            entry[1] += r[7]
            entry[3] = max(entry[3] or 0, (seen - end).total_seconds())
        else:
            entry[2] += 1
    return {k: tuple(v) for k, v in counts.items() if v[0]}


@pytest.mark.parametrize("cuts", [[], [100, 101, 350]], ids=["one batch", "cut within an instant"])
def test_late_rows_are_the_same_however_the_stream_is_cut(spark, cuts):
    rows = random_rows(4, n=450, services=2, days=2)
    path = fresh_work_dir(spark, "parted")
    replay(spark, rows, cuts, lambda stream, checkpoint: late_rows.split_stream(stream, path, checkpoint))
    found = late_rows.late_row_ledger(spark, path).collect()
    found = {(int(r["service_id"]), r["ts_hour"].astimezone(UTC)): tuple(r)[5:] for r in found}
    assert found == late_by_hand(rows)


@pytest.mark.parametrize("cuts", [[], [200, 210]])
def test_late_rows_correct_stored_hours(spark, cuts):
    rows = random_rows(5, n=400, services=2, days=3)
    work = fresh_work_dir(spark, "corrected")
    store = FeatureStore(spark, posixpath.join(work, "features"))
    replay(spark, rows, cuts, lambda stream, checkpoint: corrections.keep_current(stream, store, posixpath.join(work, "kept"), checkpoint))
    current = latest_versions_by_project(store.own()).select(*schemas.FEATURE_COLUMNS)
    assert_same_rows(current.toPandas(), closed_hourly_features(metrics_frame(spark, rows)).toPandas())


def test_rows_are_judged_late_without_a_shuffle(spark):
    rows = metrics_frame(spark, random_rows(6, n=50, services=2, days=1))
    firsts = rows.groupBy("ts").agg(F.min("ingested_at").alias("ingested_at"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to all tasks
    try:
        plan = late_rows.mark_late(rows, late_rows.closing_times(firsts))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_of_changed_hours_are_picked_before_the_shuffle(spark):
    stored = spark.range(20_000).select((F.col("id") % 5000).alias("key"), "id")
    changed = spark.range(0, 5000, 100).select(F.col("id").alias("key"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to all tasks
    try:
        found = corrections.rows_of(stored, changed, ["key"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["id"] for r in found.collect()) == [i for i in range(20_000) if i % 100 == 0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
