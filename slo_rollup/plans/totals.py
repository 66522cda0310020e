"""Monthly totals per service, kept current as the feature table gets new versions.

An update reads the versions written since the last one and, of the same months,
the versions that they replace. It stores the difference: what the new versions
add less what the old ones had added. The totals are the sum of all differences.

Each update is written aside and becomes part of the table by one rename, whose
target names the newest version that it covers. So an update that is stopped
counts for nothing and the next one starts from the same place.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.operators.versions import latest_versions_by_project
from slo_rollup.schemas import ENTITY, FEATURES, PROJECT_KEY
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import FeatureStore

GROUP = (*ENTITY, "metric", "ts_month")
SUMS = ("hours", "breached_hours", "total_windows", "bad_windows", "total_requests", "known_requests")
SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in FEATURES.fields if f.name in GROUP), "ts_month int", *(f"{c} bigint" for c in SUMS)])


class MonthlyTotals:
    """A table of monthly totals beside a feature table, whose later writes must carry later write times."""

    def __init__(self, store: FeatureStore, path: str):
        self.store, self.spark, self.path = store, store.spark, path.rstrip("/")

    def _covered(self) -> int:
        """The newest write time counted so far, in microseconds."""
        updates = [name for name in fs.list_names(self.spark, self.path) if name.startswith("upto=")]
        return max((int(name.partition("=")[2]) for name in updates), default=-1)

    def update(self) -> bool:
        """Count the versions written since the last update; False if there are none."""
        done = self._covered()
        features = self.store.read()
        written = F.unix_micros("updated_at")
        new = features.where(F.col("updated_at") > F.timestamp_micros(F.lit(done)))
        span = new.agg(F.max(written).alias("upto"), F.min("ts_hour").alias("first"), F.max("ts_hour").alias("last"), F.collect_set("ts_month").alias("months")).first()
        if span["upto"] is None:
            return False
        new = latest_versions_by_project(new.where(written <= span["upto"]))
        old = features.where(F.col("ts_month").isin(span["months"]) & F.col("ts_hour").between(span["first"], span["last"]))
        old = old.where(F.col("updated_at") <= F.timestamp_micros(F.lit(done))).join(new.select(*PROJECT_KEY), [*PROJECT_KEY], "left_semi")
        signed = new.withColumn("sign", F.lit(1)).unionByName(latest_versions_by_project(old).withColumn("sign", F.lit(-1)))
        values = {
            "hours": F.lit(1),
            "breached_hours": (F.col("bad_windows") > 0).cast("int"),
            "known_requests": F.col("total_requests").isNotNull().cast("int"),
        }
        sums = [F.coalesce(F.sum(F.col("sign") * values.get(c, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in SUMS]
        staged = posixpath.join(self.path, "_staging", uuid.uuid4().hex)
        signed.groupBy(*GROUP).agg(*sums).write.parquet(staged)
        if not fs.rename(self.spark, staged, posixpath.join(self.path, f"upto={span['upto']}")):
            raise OSError(f"could not commit {staged}")
        return True

    def read(self) -> DataFrame:
        """One row per service, metric and month; requests are NULL if no hour knows them."""
        fs.mkdirs(self.spark, self.path)
        sums = self.spark.read.schema(SCHEMA).parquet(self.path).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
        return sums.where("hours > 0").select(
            *GROUP,
            "hours",
            "breached_hours",
            "total_windows",
            "bad_windows",
            F.try_divide("bad_windows", "total_windows").alias("breach_ratio"),
            F.when(F.col("known_requests") > 0, F.col("total_requests")).alias("total_requests"),
        )
