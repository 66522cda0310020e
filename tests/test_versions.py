"""Newest-version reads, history and compaction on hand-made feature rows."""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators import versions
from slo_rollup.plans import compaction
from slo_rollup.plans.compaction import compact_months
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources.feature_store import FeatureStore

UTC = timezone.utc


def feature(hour, avg, updated, project=101, month=None, service="svc-1"):
    h = datetime(2024, 1, 31, hour, tzinfo=UTC) if month is None else month
    ts_month = h.year * 100 + h.month
    return (1, Decimal(1), project, service, "success_rate", h, avg, avg, avg, 1, 0, 0.0, 99.0, 3, h.hour,
            10, None, None, None, avg, avg, updated, ts_month)


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.STORED_FEATURES)


T1 = datetime(2024, 2, 1, 0, 0, tzinfo=UTC)
T2 = datetime(2024, 2, 1, 1, 0, tzinfo=UTC)


def test_newest_wins_and_ties_are_stable(spark):
    rows = [feature(9, 1.0, T1), feature(9, 2.0, T2), feature(9, 3.0, T2), feature(10, 5.0, T1), feature(10, 5.0, T1)]
    df = frame(spark, rows)
    first = {r["ts_hour"].hour: r["success_rate_avg"] for r in versions.latest_versions(df).collect()}
    again = {r["ts_hour"].hour: r["success_rate_avg"] for r in versions.latest_versions(frame(spark, list(reversed(rows)))).collect()}
    assert first == again and first[10] == 5.0 and first[9] in (2.0, 3.0)


def test_table_key_merges_projects(spark):
    rows = [feature(9, 1.0, T1, project=101), feature(9, 2.0, T2, project=202)]
    df = frame(spark, rows)
    assert versions.latest_versions(df).count() == 1
    assert versions.latest_versions_by_project(df).count() == 2


def test_as_of(spark):
    df = frame(spark, [feature(9, 1.0, T1), feature(9, 2.0, T2)])
    got = versions.versions_as_of(df, datetime(2024, 2, 1, 0, 30, tzinfo=UTC)).collect()
    assert [r["success_rate_avg"] for r in got] == [1.0]


def test_version_history(spark):
    df = frame(spark, [feature(9, 1.0, T1), feature(9, 2.0, T2), feature(9, 3.0, T2), feature(10, 5.0, T1), feature(10, 5.0, T1)])
    h = {r["ts_hour"].hour: r for r in versions.version_history(df).collect()}
    assert (h[9]["versions"], h[9]["distinct_versions"], h[9]["values_changed"], h[9]["tied_latest"]) == (3, 2, True, True)
    assert (h[10]["versions"], h[10]["distinct_versions"], h[10]["values_changed"], h[10]["tied_latest"]) == (2, 1, False, False)


def test_compaction_touches_only_chosen_month(spark):
    jan = datetime(2024, 1, 31, 23, tzinfo=UTC)
    feb = datetime(2024, 2, 1, 0, tzinfo=UTC)
    rows = [
        feature(0, 1.0, T1, month=jan), feature(0, 2.0, T2, month=jan),
        feature(0, 3.0, T1, month=feb), feature(0, 4.0, T2, month=feb),
    ]
    work = fresh_work_dir(spark, "compaction-test")
    store = FeatureStore(spark, posixpath.join(work, "features"))
    frame(spark, rows).write.partitionBy("ts_month").parquet(store.path)
    before = versions.latest_versions(store.own()).collect()
    compact_months(store, [202401])
    after = store.own()
    assert after.where(F.col("ts_month") == 202401).count() == 1
    assert after.where(F.col("ts_month") == 202402).count() == 2
    assert sorted(map(tuple, versions.latest_versions(after).collect())) == sorted(map(tuple, before))


def test_readers_see_no_change_wherever_a_compaction_stops(spark, monkeypatch):
    store = FeatureStore(spark, posixpath.join(fresh_work_dir(spark, "stopped-compaction"), "features"))
    jan, feb = datetime(2024, 1, 31, 23, tzinfo=UTC), datetime(2024, 2, 1, 0, tzinfo=UTC)

    def write(*rows):
        frame(spark, list(rows)).write.mode("append").partitionBy("ts_month").parquet(store.path)

    def current():
        return sorted(map(tuple, versions.latest_versions(store.own()).collect()))

    write(feature(0, 1.0, T1, month=jan), feature(0, 3.0, T1, month=feb))
    write(feature(0, 2.0, T2, month=jan), feature(0, 4.0, T2, month=feb))
    rename, moves = compaction.fs.rename, 0
    for last in range(12):  # stop before the first move, after it, and so on until a run gets through
        moves, seen = 0, current()

        def stop(*args):
            nonlocal moves
            assert current() == seen
            if moves == last:
                raise InterruptedError
            moves += 1
            return rename(*args)

        with monkeypatch.context() as m:
            m.setattr(compaction.fs, "rename", stop)
            try:
                compact_months(store, [202401])
                break
            except InterruptedError:
                assert current() == seen
        write(feature(0, 5.0 + last, datetime(2024, 2, 2 + last, tzinfo=UTC), month=jan, service="later"))
    assert 2 <= last < 11
    compact_months(store, [202401])
    assert store.own().where("ts_month = 202401").count() == 2 and store.own().where("ts_month = 202402").count() == 2
    assert current() == seen
    assert compaction.fs.list_names(spark, posixpath.join(store.path, compaction.COMPACTION_DIR)) == []


def test_compactions_are_logged(spark):
    work = fresh_work_dir(spark, "logged-compaction")
    store, log = FeatureStore(spark, f"{work}/features"), compaction.CompactionLog(spark, f"{work}/log")
    jan = datetime(2024, 1, 31, 23, tzinfo=UTC)
    frame(spark, [feature(0, 1.0, T1, month=jan), feature(0, 2.0, T2, month=jan)]).write.partitionBy("ts_month").parquet(store.path)

    def stop():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        compact_months(store, [202401], log=log, on_staged=stop)
    compact_months(store, [202401], log=log)
    rows = log.read().drop("started_at").orderBy("run_no").collect()
    assert [tuple(r) for r in rows] == [(1, [202401], 2, 2, "kept"), (2, [202401], 2, 1, "removed")]
