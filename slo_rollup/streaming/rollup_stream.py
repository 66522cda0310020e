"""Continuous hourly SLO features with Structured Streaming.

The 5-minute rows are aggregated per service and one-hour event-time window
with a watermark of ``max(ts) - delay``. In append mode a window is emitted
once the watermark passes its end and never changes afterwards; a row whose
window had already been emitted when it arrived is dropped, every other row
counts. A delay of zero closes an hour as soon as any row of a later hour has
arrived, which is the batch run's closing rule; ``25 minutes`` gives stragglers
the grace an hourly run at :25 gives them.

State is one set of aggregate buffers per service and open hour (the exact
quantile buffer is a value-count map), kept in the checkpoint, so a restarted
query neither repeats nor loses an hour. Results go to a Parquet sink whose
commit log makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slo_rollup.operators.rollup import hour_aggregates, to_long
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MetricSpec
from slo_rollup.sources.feature_store import FeatureStore, as_utc

GRACE = "25 minutes"
NO_GRACE = "0 seconds"

ALERT_COLUMNS = (
    *ENTITY,
    "metric",
    "ts_hour",
    "breach_ratio",
    "bad_windows",
    "total_windows",
    "slo_target",
    "success_rate_avg",
)


def hourly_feature_stream(
    rows: DataFrame,
    delay: str = GRACE,
    specs: Sequence[MetricSpec] = DEFAULT_METRICS,
    keys: Sequence[str] = ENTITY,
    quantiles: str = "exact",
) -> DataFrame:
    """Streaming hourly features (``hourly_features`` columns), final once emitted.

    ``quantiles="none"`` leaves the quantiles NULL and keeps their buffers out of the state.
    """
    grouped = (
        rows.withWatermark("ts", delay)
        .groupBy(*keys, F.window("ts", "1 hour").alias("_window"))
        .agg(*hour_aggregates(specs, quantiles))
    )
    return to_long(grouped.withColumn("ts_hour", F.col("_window.start")), specs, keys)


def breach_alerts(features: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One alert per closed service hour and metric with at least ``threshold`` of windows breached."""
    return features.where(F.col("breach_ratio") >= threshold).select(*ALERT_COLUMNS)


def write_to_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append emitted rows to a Parquet table with an exactly-once commit log.

    ``available_now`` processes what has arrived and stops (for scheduled
    runs); otherwise the query runs with ``processing_time`` triggers.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def write_to_store(stream: DataFrame, store: FeatureStore, checkpoint: str) -> StreamingQuery:
    """Append emitted hours to the feature table as new versions, processing what has arrived.

    A batch that is replayed after a stop appends the same values once more as
    a later version, which readers of the newest version don't notice.
    """

    def append(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        first = rows.agg(F.min("ts_hour")).first()[0]
        if first is not None:
            newest = store.newest_version(first)
            now = datetime.now(timezone.utc)
            store.append(rows, now if newest is None else max(now, as_utc(newest) + timedelta(microseconds=1)))
        rows.unpersist()

    store.ensure()
    writer = stream.writeStream.foreachBatch(append).outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()
