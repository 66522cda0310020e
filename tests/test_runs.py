"""Incremental runs on hand-made sources: statuses, resume, hold-back, chunking, recovery."""

from __future__ import annotations

import posixpath
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from slo_rollup.operators import progress, rollup
from slo_rollup.operators.progress import newest_complete_month, resume_cursor
from slo_rollup.operators.versions import latest_versions_by_project
from slo_rollup.plans.incremental import IncrementalRollup
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import AuditLog, FeatureStore
from slo_rollup.streaming import rollup_stream
from tests.rows import GOLDEN, UTC, at, metric_row, metrics_frame


def runner(spark, rows, name="run"):
    work = fresh_work_dir(spark, name)
    store = FeatureStore(spark, posixpath.join(work, "features"))
    audit = AuditLog(spark, posixpath.join(work, "runs"))
    return IncrementalRollup(metrics_frame(spark, rows), store, audit)


def test_empty_source_is_noop(spark):
    r = runner(spark, [])
    rep = r.run()
    assert rep.audit["status"] == "noop"
    assert rep.audit["source_latest_safe_hour"] is None
    assert r.store.own().count() == 0
    assert r.audit.read().count() == 1


def test_single_hour_is_up_to_date(spark):
    rep = runner(spark, [GOLDEN[-1]]).run()
    assert rep.audit["status"] == "up_to_date"
    assert rep.audit["total_hours_processed"] == 0


def test_first_run_then_rerun(spark):
    r = runner(spark, GOLDEN)
    rep = r.run()
    a = rep.audit
    assert a["status"] == "success"
    assert (a["total_hours_processed"], a["batch_mode"], a["batch_count"]) == (2, 0, 0)
    assert a["first_hour_processed"].hour == 9 and a["last_hour_processed"].hour == 10
    written = r.store.own()
    assert written.count() == 6
    assert written.select("ts_month").distinct().collect()[0][0] == 202401
    again = r.run().audit
    assert again["status"] == "up_to_date"
    assert again["last_processed_hour_before_run"].hour == 10
    assert r.store.own().count() == 6


def test_written_rows_equal_one_pass_rollup(spark):
    r = runner(spark, GOLDEN)
    r.run()
    cols = [c for c in rollup.closed_hourly_features(metrics_frame(spark, GOLDEN)).columns]
    got = r.store.own().select(*cols)
    want = rollup.closed_hourly_features(metrics_frame(spark, GOLDEN))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_partial_hour_is_redone(spark):
    r = runner(spark, GOLDEN)
    r.run()
    # Keep the stored rows but the 10:00 latency rows, as a stopped run would leave them.
    kept = r.store.own().where(~((F.col("metric") == "latency") & (F.hour("ts_hour") == 10)))
    work = fresh_work_dir(spark, "partial")
    kept.write.partitionBy("ts_month").parquet(posixpath.join(work, "features"))
    r2 = IncrementalRollup(r.metrics, FeatureStore(spark, posixpath.join(work, "features")))
    a = r2.run().audit
    assert a["status"] == "success" and a["last_processed_hour_before_run"].hour == 9
    assert a["total_hours_processed"] == 1
    assert r2.store.own().count() == 8
    assert latest_versions_by_project(r2.store.own()).count() == 6


def test_late_row_before_cursor_is_ignored(spark):
    r = runner(spark, GOLDEN)
    r.run()
    late = GOLDEN + [metric_row(1, at(7, 9, 30), 1, 0.0, 99.0, 0.0, 95.0, 1, 1.0, 1.0)]
    r2 = IncrementalRollup(metrics_frame(spark, late), r.store)
    assert r2.run().audit["status"] == "up_to_date"


def test_trailing_empty_hours_are_rescanned(spark):
    rows = [metric_row(1, at(7, 9), 1, 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0), metric_row(1, at(7, 13), 1, 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0)]
    r = runner(spark, rows)
    a = r.run().audit
    assert (a["status"], a["total_hours_processed"]) == ("success", 4)
    b = r.run().audit
    assert (b["status"], b["total_hours_processed"]) == ("success", 3)
    assert r.store.own().count() == 2


def test_chunked_commits_match_one_pass(spark):
    # 30 hours of one service, so the range has one 24-hour chunk and 5 single hours.
    rows = [metric_row(3, at(1, 0) + timedelta(minutes=20 * i), 1, 90.0 + i % 7, 95.0, 1.0, 1.0, 0, 1.0, 1.0) for i in range(93)]
    r = runner(spark, rows)
    rep = r.run()
    assert (rep.audit["total_hours_processed"], rep.audit["batch_mode"], rep.audit["batch_count"]) == (30, 1, 1)
    assert [int((e - s).total_seconds() // 3600) for s, e in rep.chunks] == [24] + [1] * 6
    want = rollup.closed_hourly_features(metrics_frame(spark, rows))
    got = r.store.own().select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert not fs.list_names(spark, posixpath.join(r.store.path, "_chunks"))


@pytest.mark.parametrize("n,mode,count,rest", [(1, 0, 0, 1), (23, 0, 0, 23), (24, 1, 1, 0), (25, 1, 1, 1), (48, 1, 2, 0), (719, 1, 29, 23)])
def test_chunk_plan(spark, n, mode, count, rest):
    start = at(1, 0)
    plan = spark.createDataFrame(
        [("success", start, n)], "status string, range_start timestamp, hours long"
    ).select("*", F.lit(None).alias("x"))
    chunks = progress.chunk_plan(plan).orderBy("chunk_no").collect()
    assert sum(c["hours"] for c in chunks) == n
    assert sum(1 for c in chunks if c["hours"] == 24) == count
    assert sum(1 for c in chunks if c["hours"] == 1) == rest
    bounds = progress.chunk_bounds(start, n)
    assert [(c["chunk_start"], c["chunk_end"]) for c in chunks] == [(s.replace(tzinfo=None), e.replace(tzinfo=None)) for s, e in bounds]
    assert all(a[1] == b[0] for a, b in zip(bounds, bounds[1:]))


def test_stop_mid_commit_is_repaired(spark):
    rows = [metric_row(3, at(1, 0) + timedelta(minutes=20 * i), 1, 90.0 + i % 7, 95.0, 1.0, 1.0, 0, 1.0, 1.0) for i in range(93)]
    r = runner(spark, rows)

    def stop(i, start, end):
        if i == 1:
            raise RuntimeError("stopped")

    r.on_chunk = stop
    with pytest.raises(RuntimeError):
        r.run()
    # Leave a marker as a commit stopped half-way would.
    r.store.mark_started(at(2, 1), at(2, 2))
    r.on_chunk = None
    r.run()
    want = rollup.closed_hourly_features(metrics_frame(spark, rows))
    got = latest_versions_by_project(r.store.own()).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert not r.store.open_chunks()


def test_over_a_year_in_one_run(spark):
    rows = [metric_row(1, at(1, 0) + timedelta(days=5 * k), 1, 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0) for k in range(81)]
    r = runner(spark, rows)
    audit = r.run().audit
    assert audit["total_hours_processed"] == 80 * 5 * 24
    assert r.store.own().select("ts_hour").distinct().count() == 80


def test_repair_alone_is_in_the_audit_row(spark):
    r = runner(spark, GOLDEN)
    r.run()
    r.store.mark_started(at(7, 9), at(7, 11))
    audit = r.run().audit
    assert (audit["status"], audit["total_hours_processed"]) == ("success", 2)
    assert (audit["first_hour_processed"], audit["last_hour_processed"]) == (at(7, 9), at(7, 10))


def test_batch_run_resumes_after_the_stream(spark):
    work = fresh_work_dir(spark, "stream-then-batch")
    rows = [metric_row(1, at(7, 0) + timedelta(minutes=5 * k), 1, 1.0, 1.0, 1.0, 1.0, 0, 1.0, 1.0) for k in range(60)]
    metrics = metrics_frame(spark, rows)
    metrics.write.parquet(posixpath.join(work, "inbox"))
    stream = spark.readStream.schema(metrics.schema).parquet(posixpath.join(work, "inbox"))
    store = FeatureStore(spark, posixpath.join(work, "features"))
    features = rollup_stream.hourly_feature_stream(stream, rollup_stream.GRACE)
    rollup_stream.write_to_store(features, store, posixpath.join(work, "checkpoint")).awaitTermination()
    last = store.own().agg(F.max("ts_hour")).first()[0]
    assert last is not None
    audit = IncrementalRollup(metrics, store).run().audit
    assert audit["last_processed_hour_before_run"] == last


def test_late_rows_are_repaired_once(spark):
    r = runner(spark, GOLDEN)
    r.clock = lambda: at(7, 12)
    r.run()
    assert r.repair_late() is None
    late = metric_row(2, at(7, 10, 35), 50, 90.0, 99.0, 80.0, 95.0, 9, 900.0, 40.0, ingested=at(9, 0))
    unseen = metric_row(3, at(7, 9, 5), 7, 100.0, 99.0, 99.0, 95.0, 0, 70.0, 10.0, ingested=at(8, 0))
    r.metrics = metrics_frame(spark, [*GOLDEN, late, unseen])
    version = r.repair_late()
    assert version > at(9, 0)
    new = r.store.own().where(F.col("updated_at") == F.lit(version)).where("metric = 'latency'")
    assert sorted((int(x.service_id), x.total_windows, x.total_requests) for x in new.collect()) == [(2, 2, 100), (3, 1, 7)]
    assert r.store.own().count() == 10
    assert r.repair_late() is None


def test_planning_reads_the_newest_month_only(spark):
    months = [at(31, 22, month=m) for m in (1, 3, 5)]
    r = runner(spark, [metric_row(1, ts, 10, 99.0, 98.0, 99.0, 98.0, 0, 10.0, 1.0) for ts in (*months, at(1, 0, month=6))])
    r.run()
    assert r.store.months() == [202405, 202403, 202401]
    recent = newest_complete_month(r.store.read(), r.store.months())
    pruned = re.findall(r"PartitionFilters: \[.*?\]", recent._jdf.queryExecution().executedPlan().toString())
    assert len(pruned) == 1 and re.search(r"ts_month#\d+ = 202405", pruned[0])
    assert resume_cursor(recent).first()["cursor_hour"].astimezone(UTC) == months[-1]
    assert newest_complete_month(r.store.read(), []).count() == 0
