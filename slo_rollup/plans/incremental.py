"""Incremental, restartable hourly rollup runs and on-request backfills.

A run probes one-row aggregates (source bounds, resume cursor and, of the months
that it writes to, the newest stored version), plans the pending range, and commits it oldest first:
full 24-hour chunks from the range start, then single hours. The whole range is
computed by one Spark job (pushed-down ``ts`` range scan, one aggregation) and
staged; each chunk is then committed by moving its staged files into the table
between a start marker and its removal, so a run stopped anywhere is repaired
by the next one. Finally one audit row is appended. A failed run raises and
writes no audit row.

Hours at or before the cursor are never revisited, even when late rows arrive
for them; ``backfill`` recomputes a given range on request, and ``repair_late``
the service-hours that missed rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import hour_floor
from slo_rollup.operators.feature_checks import late_hours
from slo_rollup.operators.progress import CHUNK_HOURS, chunk_bounds, newest_complete_month, plan_range, resume_cursor
from slo_rollup.operators.rollup import hourly_features, source_bounds, time_slice
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MetricSpec
from slo_rollup.sources.feature_store import AuditLog, FeatureStore, as_utc


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class RunReport:
    """What a run did: its audit record and the version stamp it wrote."""

    audit: dict
    version: datetime | None = None
    chunks: list[tuple[datetime, datetime]] = field(default_factory=list)


def _contiguous(chunks: Sequence[tuple[datetime, datetime]]) -> bool:
    return all(a[1] == b[0] for a, b in zip(chunks, chunks[1:]))


def _any_range(chunks: Sequence[tuple[datetime, datetime]]):
    cond = F.lit(False)
    for start, end in chunks:
        cond = cond | ((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return cond


class IncrementalRollup:
    """Scheduled rollup of every closed hour after the resume cursor."""

    def __init__(
        self,
        metrics: DataFrame,
        store: FeatureStore,
        audit: AuditLog | None = None,
        specs: Sequence[MetricSpec] = DEFAULT_METRICS,
        keys: Sequence[str] = ENTITY,
        chunk_hours: int = CHUNK_HOURS,
        clock: Callable[[], datetime] = utc_now,
        on_chunk: Callable[[int, datetime, datetime], None] | None = None,
    ):
        self.metrics = metrics
        self.store = store
        self.audit = audit
        self.specs = tuple(specs)
        self.keys = tuple(keys)
        self.chunk_hours = chunk_hours
        self.clock = clock
        # Called after each chunk commits; a raise stops the run there.
        self.on_chunk = on_chunk
        self._last_version: datetime | None = None

    # -- building blocks --------------------------------------------------
    def next_version(self, latest_stored: datetime | None) -> datetime:
        """Write time, strictly later than the stored versions that it may replace and every earlier stamp."""
        now = as_utc(self.clock())
        floors = [v for v in (latest_stored, self._last_version) if v is not None]
        if floors:
            floor = max(as_utc(v) for v in floors) + timedelta(microseconds=1)
            now = max(now, floor)
        self._last_version = now
        return now

    def commit_chunks(self, chunks: Sequence[tuple[datetime, datetime]], version: datetime) -> None:
        """Compute the chunks in one job, then commit them one by one, oldest first.

        Chunks are contiguous or, for leftovers of a stopped run, arbitrary;
        each feature row is tagged with the index of the chunk holding its hour.
        """
        if not chunks:
            return
        chunks = sorted(chunks)
        if _contiguous(chunks):
            rows = time_slice(self.metrics, chunks[0][0], chunks[-1][1])
        else:
            rows = self.metrics.where(_any_range(chunks))
        features = hourly_features(rows, self.specs, self.keys)
        # A row's chunk is the last one that starts at or before its hour.
        starts = F.array(*(F.lit(int(start.timestamp())) for start, _ in chunks))
        index = F.size(F.filter(starts, lambda start: start <= F.unix_timestamp("ts_hour"))) - 1
        folder = self.store.stage(features, version, index)
        for i, (start, end) in enumerate(chunks):
            self.store.commit_staged(folder, i, start, end)
            if self.on_chunk is not None:
                self.on_chunk(i, start, end)
        self.store.drop_staging(folder)

    def probe(self) -> dict:
        """Bounds, cursor and plan of the next run, as one driver-side row."""
        return plan_range(source_bounds(self.metrics), self._cursor()).first().asDict()

    def _cursor(self) -> DataFrame:
        """One row with the resume cursor, from the newest month that has one."""
        names = [s.name for s in self.specs]
        return resume_cursor(newest_complete_month(self.store.read(), self.store.months(), names), names)

    def chunks(self, plan: dict) -> list[tuple[datetime, datetime]]:
        if plan["status"] != "success":
            return []
        return chunk_bounds(as_utc(plan["range_start"]), int(plan["hours"]), self.chunk_hours)

    # -- runs ---------------------------------------------------------------
    def run(self) -> RunReport:
        """One scheduled run: repair, plan, commit chunks oldest first, audit.

        Chunks redone for a stopped run count as processed in the audit row.
        """
        t0 = time.monotonic()
        started = as_utc(self.clock()).replace(microsecond=0)
        self.store.ensure()
        if self.audit is not None:
            self.audit.ensure()

        before = self.probe()
        leftovers = self.store.open_chunks()
        plan = before
        version = None
        if leftovers:
            version = self.next_version(self.store.newest_version(leftovers[0][0]))
            self.commit_chunks(leftovers, version)
            plan = self.probe()

        chunks = self.chunks(plan)
        if chunks:
            version = self.next_version(self.store.newest_version(chunks[0][0]))
            self.commit_chunks(chunks, version)

        done = leftovers + chunks
        hours = sum(int((end - start).total_seconds() // 3600) for start, end in done)
        whole_chunks = sum(end - start == timedelta(hours=self.chunk_hours) for start, end in done)
        record = {
            "run_id": str(uuid.uuid4()),
            "started_at": started,
            "status": "success" if done else plan["status"],
            "source_latest_safe_hour": plan["latest_safe_hour"],
            "last_processed_hour_before_run": before["cursor_hour"],
            "first_hour_processed": min(start for start, _ in done) if done else plan["range_start"],
            "last_hour_processed": max(end for _, end in done) - timedelta(hours=1) if done else plan["range_end"],
            "total_hours_processed": hours,
            "batch_mode": int(hours >= self.chunk_hours),
            "batch_count": whole_chunks,
        }
        record["finished_at"] = as_utc(self.clock()).replace(microsecond=0)
        record["duration_seconds"] = round(time.monotonic() - t0, 2)
        if self.audit is not None:
            self.audit.append(record)
        return RunReport(record, version, chunks)

    def backfill(self, first_hour: datetime, last_hour: datetime) -> RunReport:
        """Recompute the inclusive hour range on request, ignoring the cursor.

        Rows are appended as new versions, in 24-hour chunks oldest first, from
        every source row of those hours whatever its arrival; no hour is held
        back inside the range. Hours outside it are untouched.
        """
        first, last = as_utc(first_hour), as_utc(last_hour)
        hours = int((last - first).total_seconds() // 3600) + 1
        if hours <= 0:
            return RunReport({"status": "up_to_date", "total_hours_processed": 0})
        self.store.ensure()
        version = self.next_version(self.store.newest_version(first))
        plan = {"status": "success", "range_start": first, "hours": hours}
        chunks = self.chunks(plan)
        self.commit_chunks(chunks, version)
        return RunReport({"status": "success", "total_hours_processed": hours}, version, chunks)

    def repair_late(self) -> datetime | None:
        """Recompute the stored service-hours that rows missed, and append them as new versions.

        Exactly the hours up to the cursor with rows that came after their last
        write, or that were never stored, are written again, from all their
        source rows. Returns the version, or None if nothing was missed. The
        version is later than every arrival, so a second repair finds nothing.
        """
        self.store.ensure()
        cursor = self._cursor().first()["cursor_hour"]
        if cursor is None:
            return None
        late = late_hours(self.metrics, self.store.read(), cursor, self.keys).persist()
        newest = late.agg(F.max("newest_arrival").alias("t")).first()["t"]
        version = None
        if newest is not None:
            latest = self.store.read().agg(F.max("updated_at").alias("v")).first()["v"]
            version = self.next_version(max(newest, latest))
            hours = late.select(*self.keys, F.col("ts_hour").alias("_hour"))
            upto = self.metrics.where(F.col("ts") < F.lit(cursor + timedelta(hours=1)))
            rows = upto.withColumn("_hour", hour_floor("ts")).join(hours, [*self.keys, "_hour"], "left_semi")
            self.store.append(hourly_features(rows, self.specs, self.keys), version)
        late.unpersist()
        return version
