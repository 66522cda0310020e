"""Checks of the source, the stored features, the landing records and the audit log.

All rows are made up for the tests; each breaks the rules that its test names.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators import feature_checks, reports, rollup, source_checks
from slo_rollup.operators.model import next_hour_breach
from slo_rollup.plans.incremental import IncrementalRollup
from slo_rollup.session import fresh_work_dir
from slo_rollup.sources.feature_store import FeatureStore
from tests.rows import at, metric_row, metrics_frame

WRITTEN = at(8, 12)


def window(service_id=1, ts=at(8, 3), sr=99.0, total=10, **more):
    return metric_row(service_id, ts, total, sr, 95.0, 99.0, 95.0, 1, 20.0, 3.0, **more)


def stored(spark, rows, updated=WRITTEN):
    """The rollup of ``rows`` as the feature table holds it."""
    features = rollup.hourly_features(metrics_frame(spark, rows))
    return features.select(
        "*", F.lit(updated).alias("updated_at"), (F.year("ts_hour") * 100 + F.month("ts_hour")).alias("ts_month")
    )


def changed(df, where, **columns):
    """``df`` with the given SQL values in the rows that match."""
    return df.withColumns({c: F.when(F.expr(where), F.expr(v)).otherwise(F.col(c)) for c, v in columns.items()})


def test_source_row_checks(spark):
    good = dict(zip(schemas.METRICS_5M.names, window()))
    bad = {
        "breach_gt_total": {"response_breach_count": 11},
        "early_arrival": {"ingested_at": at(8, 2)},
        "negative_latency": {"p90_latency": -1.0},
        "null_measure": {"success_target": None},
        "off_grid": {"ts": at(8, 3, 1), "ingested_at": at(8, 4)},
        "rate_range": {"success_rate": 100.5},
        "target_range": {"response_target_percent": -0.5},
    }
    rows = [tuple((good | {"service": name} | change).values()) for name, change in bad.items()]
    rows += [window(), window(total=-1, service="two rules")]
    found = {r["service"]: r["violations"] for r in source_checks.row_violations(metrics_frame(spark, rows)).collect()}
    assert found == {name: [name] for name in bad} | {"two rules": ["breach_gt_total", "negative_count"]}


def test_name_variants(spark):
    rows = [window(service=s) for s in ("Pay", "pay ", "pay", "pay", "other")] + [window(2, service="PAY")]
    found = source_checks.name_variants(metrics_frame(spark, rows)).collect()
    assert [(r["norm"], r["variants"], r["rows"]) for r in found] == [("pay", ["Pay", "pay", "pay "], 4)]


def test_distinct_services_per_hour(spark):
    rows = [window(s, at(8, 3, m)) for s in range(40) for m in (0, 5)] + [window(1, at(8, 5))]
    found = reports.distinct_services_per_hour(metrics_frame(spark, rows)).orderBy("ts_hour").collect()
    assert [r["rows"] for r in found] == [80, 1] and abs(found[0]["services"] - 40) <= 2 and found[1]["services"] == 1


def test_missing_windows_between_and_inside_hours(spark):
    rows = [window(ts=at(8, 3, 5 * k)) for k in range(12)] + [window(ts=at(8, 6)), window(2, at(8, 3)), window(2, at(8, 3, 1))]
    found = source_checks.missing_windows(metrics_frame(spark, rows)).collect()
    assert {(int(r["service_id"]), r["ts_hour"].astimezone(timezone.utc).hour, r["missing_windows"]) for r in found} == {
        (1, 4, 12), (1, 5, 12), (1, 6, 11), (2, 3, 11),
    }


def test_feature_violations(spark):
    good = stored(spark, [window()])
    assert feature_checks.feature_violations(good).count() == 0
    sr, lat = "metric = 'success_rate'", "metric = 'latency'"
    for rule, where, change in (
        ("bad_gt_total", sr, {"bad_windows": "2", "breach_ratio": "2.0"}),
        ("calendar", sr, {"hour": "4"}),
        ("latency_fields", sr, {"avg_latency": "1.0"}),
        ("metric", lat, {"metric": "'other'"}),
        ("month", sr, {"ts_month": "202402"}),
        ("not_hour", sr, {"ts_hour": "ts_hour + INTERVAL 1 MINUTE"}),
        ("quantile_order", sr, {"success_rate_p25": "99.5"}),
        ("ratio", sr, {"breach_ratio": "0.5"}),
    ):
        assert [r["violations"] for r in feature_checks.feature_violations(changed(good, where, **change)).collect()] == [[rule]]


def test_metric_pair_mismatch(spark):
    features = stored(spark, [window(s) for s in range(1, 5)])
    features = features.where("NOT (service_id = 2 AND metric = 'latency')")
    features = changed(features, "service_id = 3 AND metric = 'latency'", total_requests="total_requests + 1")
    found = {int(r["service_id"]): r for r in feature_checks.metric_pair_mismatch(features).collect()}
    assert set(found) == {2, 3} and not found[2]["has_latency"] and found[3]["requests_lat"] == 11


def test_holes_lag_and_late_rows(spark):
    early = [window(s, at(8, h)) for s in (1, 2) for h in (3, 4)]
    features = stored(spark, early[:3])  # service 2 has no stored row of 4:00
    late = [window(1, at(8, 3, 5), ingested=WRITTEN + timedelta(hours=1)), window(1, at(8, 5))]
    source, cursor = metrics_frame(spark, early + late), at(8, 4)
    holes = feature_checks.hour_holes(source, features, cursor).collect()
    assert [(int(r["service_id"]), r["source_rows"]) for r in holes] == [(2, 1)]
    lagging = feature_checks.lagging_services(features, cursor).collect()
    assert [(int(r["service_id"]), r["lag_hours"]) for r in lagging] == [(2, 1)]
    ignored = feature_checks.ignored_late_rows(source, features, cursor).collect()
    assert {(int(r["service_id"]), r["ignored_rows"], r["ignored_requests"], r["stored"]) for r in ignored} == {
        (1, 1, 10, True), (2, 1, 10, False),
    }
    assert feature_checks.hour_holes(source, features, None).count() == 0


def test_stale_rows(spark):
    rows = [window(s) for s in (1, 2, 3)]
    features = stored(spark, rows[:2] + [window(4)])
    fresh = rollup.hourly_features(metrics_frame(spark, [rows[0], window(2, sr=90.0), rows[2], window(5, at(8, 4))]))
    found = feature_checks.stale_rows(features, fresh, at(8, 3)).collect()
    assert {(int(r["service_id"]), r["metric"], r["status"]) for r in found} == {
        (2, "success_rate", "changed"),
        *((3, m, "missing_stored") for m in schemas.METRIC_NAMES),
        *((4, m, "missing_fresh") for m in schemas.METRIC_NAMES),
    }


def test_range_backfill_replaces_only_its_hours(spark):
    rows = [window(ts=at(8, h)) for h in (3, 4, 5)]
    base = stored(spark, rows)
    late = metrics_frame(spark, [*rows, window(ts=at(8, 4, 5), total=7)])
    store = FeatureStore(spark, fresh_work_dir(spark, "backfill-test"), base=base)
    IncrementalRollup(late, store).backfill(at(8, 4), at(8, 5))
    found = store.own().where("metric = 'latency'").orderBy("ts_hour").collect()
    assert [(r["hour"], r["total_requests"]) for r in found] == [(4, 17), (5, 10)]
    assert all(r["updated_at"].astimezone(timezone.utc) > WRITTEN for r in found)


def test_next_hour_breach_learns_a_pattern(spark):
    """Made-up services that breach every other hour: the hour before tells."""
    rows = [window(s, at(1, 0) + timedelta(hours=h), sr=90.0 if (s + h) % 2 else 99.0) for s in range(6) for h in range(72)]
    hours = rollup.hourly_features(metrics_frame(spark, rows)).checkpoint()
    found = next_hour_breach(hours, at(3, 0)).collect()
    assert len(found) == 6 * 23 and all((r["p_breach"] > 0.5) == (r["label"] == 1) for r in found)


def test_catalogs_need_no_expanded_rows(spark):
    rows = metrics_frame(spark, [window()])
    for report in (source_checks.duplicate_windows, source_checks.missing_windows, source_checks.service_activity):
        assert "Expand" not in report(rows)._jdf.queryExecution().executedPlan().toString()
