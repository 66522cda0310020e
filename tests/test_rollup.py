"""The hourly rollup on hand-made rows with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slo_rollup.operators import rollup
from tests.rows import GOLDEN, at, metric_row, metrics_frame

EXPECTED = {
    # (service_id, metric, hour): avg, p25, p50, p75, p95, windows, bad, ratio, target, requests, slow, avg_lat, p90
    (1, "success_rate", 9): (96.25, 94.5, 97.5, 99.25, 99.85, 4, 2, 0.5, 99.0, 500, None, None, None),
    (1, "latency", 9): (90.75, 87.5, 92.5, 95.75, 97.55, 4, 2, 0.5, 97.0, 500, 42, 26.0, 40.0),
    (1, "success_rate", 10): (100.0, 100.0, 100.0, 100.0, 100.0, 1, 0, 0.0, 99.0, 0, None, None, None),
    (1, "latency", 10): (100.0, 100.0, 100.0, 100.0, 100.0, 1, 0, 0.0, 95.0, 0, 0, None, None),
    (2, "success_rate", 10): (98.0, 98.0, 98.0, 98.0, 98.0, 1, 1, 1.0, 99.0, 50, None, None, None),
    (2, "latency", 10): (96.0, 96.0, 96.0, 96.0, 96.0, 1, 0, 0.0, 95.0, 50, 2, 12.0, 25.0),
}
FIELDS = (
    "success_rate_avg",
    "success_rate_p25",
    "success_rate_p50",
    "success_rate_p75",
    "success_rate_p95",
    "total_windows",
    "bad_windows",
    "breach_ratio",
    "slo_target",
    "total_requests",
    "response_breach_count",
    "avg_latency",
    "p90_latency",
)


def test_golden_rows(spark):
    out = rollup.closed_hourly_features(metrics_frame(spark, GOLDEN)).collect()
    assert len(out) == 6
    for row in out:
        key = (int(row["service_id"]), row["metric"], row["hour"])
        want = EXPECTED[key]
        got = tuple(row[f] for f in FIELDS)
        assert got == pytest.approx(want), key
        assert row["day_of_week"] == 7


def test_newest_hour_is_held_back(spark):
    out = rollup.closed_hourly_features(metrics_frame(spark, GOLDEN))
    assert out.where(F.hour("ts_hour") == 11).count() == 0


def test_repeats_nulls_and_project_split(spark):
    rows = [
        metric_row(5, at(8, 3), 10, 1.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0),
        metric_row(5, at(8, 3, 5), 10, None, 5.0, 1.0, 5.0, 0, 1.0, 1.0),
        metric_row(5, at(8, 3, 10), 10, 9.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0),
        metric_row(5, at(8, 3, 10), 10, 9.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0),
        metric_row(5, at(8, 3, 10), 10, 9.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0, project=202),
        metric_row(5, at(8, 4), 10, 9.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0),
    ]
    out = rollup.closed_hourly_features(metrics_frame(spark, rows)).where("metric = 'success_rate'")
    by_project = {r["project_id"]: r for r in out.collect()}
    assert set(by_project) == {101, 202}
    r = by_project[101]
    assert (r["total_windows"], r["bad_windows"]) == (4, 1)
    assert r["success_rate_avg"] == pytest.approx((1 + 9 + 9) / 3)


def test_unsigned_service_id_survives(spark):
    big = 18446744073709551615
    rows = [metric_row(big, at(8, 3), 10, 1.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0), metric_row(big, at(8, 4), 1, 1.0, 5.0, 1.0, 5.0, 0, 1.0, 1.0)]
    out = rollup.closed_hourly_features(metrics_frame(spark, rows)).collect()
    assert {r["service_id"] for r in out} == {Decimal(big)}


def test_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        out = rollup.closed_hourly_features(metrics_frame(spark, GOLDEN)).select(
            F.unix_seconds("ts_hour").alias("s"), "hour", "day_of_week"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r["s"] % 3600, r["hour"], r["day_of_week"]) for r in out} == {(0, 9, 7), (0, 10, 7)}


def test_approx_quantiles_stay_within_rank_error(spark, sf001):
    from slo_rollup.sources.tables import read_metrics

    m = read_metrics(spark, sf001)
    exact = rollup.closed_hourly_features(m).alias("e")
    approx = rollup.closed_hourly_features(m, quantiles="approx").alias("a")
    keys = ["application_id", "service_id", "project_id", "service", "metric", "ts_hour"]
    j = exact.join(approx, keys)
    assert j.count() == exact.count()
    assert j.where(F.col("e.total_windows") != F.col("a.total_windows")).count() == 0
    # The sketch gives a value of the hour, at most one rank from the exact, interpolated one.
    values = m.select(
        *keys[:4],
        rollup.hour_floor("ts").alias("ts_hour"),
        F.inline(F.array(*(F.struct(F.lit(s.name).alias("metric"), F.col(s.value).alias("v")) for s in rollup.DEFAULT_METRICS))),
    ).where("v IS NOT NULL").groupBy(*keys).agg(F.sort_array(F.collect_list("v")).alias("v"))
    for row in values.join(approx, keys).collect():
        for column, q in (("success_rate_p25", 0.25), ("success_rate_p50", 0.5), ("success_rate_p75", 0.75), ("success_rate_p95", 0.95)):
            rank = q * (len(row["v"]) - 1)
            assert row["v"][max(0, int(rank) - 1)] <= row[column] <= row["v"][min(len(row["v"]) - 1, int(rank) + 1)]


def test_one_scan_and_pushed_filter(spark, sf001):
    from slo_rollup.sources.tables import read_metrics

    plan = rollup.closed_hourly_features(read_metrics(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "LessThan(ts," in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
