"""What was known about a service when each of its windows arrived.

Each 5-minute window gets the newest stored hour before its own that had been
written by the time it arrived, in the version current then. The history of
stored hours and the windows' arrivals are merged in time order per service, but
with one entry for all windows of an hour that arrive within the same hour: how
much is merged depends on the length of a service's history, not on its rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import MICROS_PER_HOUR, hour_floor
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MetricSpec

_KNOWN = pa.list_(pa.struct({"from": pa.int64(), "hour": pa.int64(), "version": pa.int64()}))
VALUES = (
    "success_rate_avg",
    "success_rate_p50",
    "success_rate_p95",
    "total_windows",
    "bad_windows",
    "breach_ratio",
    "slo_target",
    "total_requests",
    "response_breach_count",
    "avg_latency",
    "p90_latency",
    "success_rate_p25",
    "success_rate_p75",
)


def newest_known(
    asked: Sequence[tuple[int, int]], hours: np.ndarray, written: np.ndarray
) -> Iterator[list[tuple[int, int, int]]]:
    """For each (hour, arrival hour), the newest earlier hour known from which moment on, with its version.

    ``asked`` is sorted by arrival hour; ``hours`` were written at ``written``,
    in that order. An answer holds (from when, hour, version) in time order.
    """
    known: list[int] = []
    version: dict[int, int] = {}
    done = 0
    for hour, arrival in asked:
        start, end = np.searchsorted(written, [arrival, arrival + MICROS_PER_HOUR]).tolist()
        for k in range(done, start):
            stored = int(hours[k])
            if stored not in version:
                insort(known, stored)
            version[stored] = int(written[k])
        done = max(done, start)
        at = bisect_left(known, hour) - 1
        found = [(arrival, known[at], version[known[at]])] if at >= 0 else []
        for k in range(start, end):
            stored = int(hours[k])
            if stored < hour and (not found or stored >= found[-1][1]):
                found.append((int(written[k]), stored, int(written[k])))
        yield found


def known_at_arrival(
    rows: DataFrame, features: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """One row per source row and metric, with the features of its service known when it arrived.

    The feature columns are NULL if nothing was known. Of different rows of one
    version any whole one is taken, the same on every run.
    """
    keys, metrics = list(keys), [spec.name for spec in specs]
    hour, arrival = F.unix_micros(hour_floor("ts")), F.unix_micros(hour_floor("ingested_at"))
    asked = rows.select(*keys, hour.alias("_hour"), arrival.alias("_arrival")).distinct()
    moments = F.unix_micros("ts_hour").alias("hour"), F.unix_micros("updated_at").alias("version")
    stored = features.select(*keys, "metric", *moments)
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)

    def merge(asked: pa.Table, stored: pa.Table) -> pa.Table:
        asked, stored = asked.sort_by("_arrival"), stored.sort_by("version")
        pairs = list(zip(asked["_hour"].to_pylist(), asked["_arrival"].to_pylist()))
        of_metric = np.array(stored["metric"].to_pylist(), dtype=object)
        hours, written = stored["hour"].to_numpy(), stored["version"].to_numpy()
        parts = []
        for metric in metrics:
            own = of_metric == metric
            answers = newest_known(pairs, hours[own], written[own])
            found = pa.array([[dict(zip(("from", "hour", "version"), x)) for x in answer] for answer in answers], _KNOWN)
            columns = [*(asked[c] for c in (*keys, "_hour", "_arrival")), pa.array([metric] * len(pairs), pa.string()), found]
            parts.append(pa.Table.from_arrays(columns, names=[*keys, "_hour", "_arrival", "_metric", "_known"]))
        return pa.concat_tables(parts)

    schema = f"{kinds}, _hour bigint, _arrival bigint, _metric string, _known array<struct<from:bigint,hour:bigint,version:bigint>>"
    known = asked.groupBy(*keys).cogroup(stored.distinct().groupBy(*keys)).applyInArrow(merge, schema)
    source = rows.withColumn("_hour", hour).withColumn("_arrival", arrival).join(known, [*keys, "_hour", "_arrival"])
    before = F.filter("_known", lambda k: k["from"] <= F.unix_micros("ingested_at"))
    value, target = F.lit(None).cast("double"), F.lit(None).cast("double")
    for spec in specs:
        value = F.when(F.col("_metric") == spec.name, F.col(spec.value)).otherwise(value)
        target = F.when(F.col("_metric") == spec.name, F.col(spec.target)).otherwise(target)
    source = source.withColumn("_last", F.get(before, F.size(before) - 1)).select(
        *keys,
        F.col("_metric").alias("metric"),
        "ts",
        "ingested_at",
        value.alias("value"),
        target.alias("target"),
        F.timestamp_micros("_last.hour").alias("feature_hour"),
        F.timestamp_micros("_last.version").alias("feature_updated_at"),
    )
    versions = features.withColumnsRenamed({"ts_hour": "feature_hour", "updated_at": "feature_updated_at"})
    versions = versions.groupBy(*keys, "metric", "feature_hour", "feature_updated_at").agg(F.max(F.struct(*VALUES)).alias("_values"))
    found = source.join(versions, [*keys, "metric", "feature_hour", "feature_updated_at"], "left")
    return found.select(*source.columns, *(F.col(f"_values.{c}").alias(c) for c in VALUES))
