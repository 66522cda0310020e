"""Small hand-made metric rows for tests (invented for the tests, not real traffic)."""

from __future__ import annotations

from datetime import datetime, timezone

from slo_rollup import schemas

UTC = timezone.utc


def at(day: int, hour: int, minute: int = 0, month: int = 1, year: int = 2024) -> datetime:
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def metric_row(service_id, ts, total, sr, st, rsr, rtp, slow, rt, p90, app=1, project=101, service=None, ingested=None):
    return (
        app,
        service_id,
        project,
        service if service is not None else f"svc-{service_id}",
        ts,
        sr,
        st,
        total,
        rsr,
        rtp,
        slow,
        rt,
        p90,
        ingested or ts,
    )


# Sunday 2024-01-07: the golden case.
GOLDEN = [
    metric_row(1, at(7, 9, 0), 100, 100.0, 99.0, 98.0, 95.0, 2, 1000.0, 20.0),
    metric_row(1, at(7, 9, 5), 200, 99.0, 99.0, 95.0, 95.0, 10, 4000.0, 30.0),
    metric_row(1, at(7, 9, 10), 100, 96.0, 99.0, 90.0, 95.0, 10, 3000.0, 50.0),
    metric_row(1, at(7, 9, 55), 100, 90.0, 95.0, 80.0, 97.0, 20, 5000.0, 70.0),
    metric_row(1, at(7, 10, 0), 0, 100.0, 99.0, 100.0, 95.0, 0, 0.0, 0.0),
    metric_row(2, at(7, 10, 30), 50, 98.0, 99.0, 96.0, 95.0, 2, 600.0, 25.0),
    metric_row(1, at(7, 11, 0), 10, 50.0, 99.0, 50.0, 95.0, 5, 900.0, 200.0),
]


def metrics_frame(spark, rows):
    from decimal import Decimal

    fixed = [(r[0], Decimal(r[1]), *r[2:]) for r in rows]
    return spark.createDataFrame(fixed, schemas.METRICS_5M)
