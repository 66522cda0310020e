"""Repair of the stored feature table from its own values, without the source.

Values that follow from others are set anew: the calendar columns, the month
partition and the breach ratio. Rows that then still break a rule can't be right
and move to a quarantine table, as they were stored.

A repair writes both results beside the table, then the list of the files that
they replace. Up to that list a stop changes nothing. From it on the next repair
first finishes this one by moving the files that have not been moved yet, so no
row is lost or doubled by a stop. While files are moved, readers may see a row
both as it was and as repaired. Run one repair or compaction of a table at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slo_rollup import schemas
from slo_rollup.functions.time import hour_of_day, iso_weekday, year_month
from slo_rollup.operators.feature_checks import broken_rules
from slo_rollup.plans.compaction import RETIRED_DIR, data_files, move_files
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import FeatureStore

REPAIR_DIR = "_repair"


def with_derived_values(features: DataFrame) -> DataFrame:
    """Stored rows with every value that follows from others set anew; the breach ratio is NULL without windows."""
    return features.withColumns(
        {
            "day_of_week": iso_weekday("ts_hour"),
            "hour": hour_of_day("ts_hour"),
            "ts_month": year_month("ts_hour"),
            "breach_ratio": F.try_divide("bad_windows", "total_windows").cast("double"),
        }
    )


def judged(features: DataFrame) -> DataFrame:
    """Every stored row with ``stored`` (the row as it was) and ``violations`` (rules broken after the repair)."""
    kept = features.withColumn("stored", F.struct(*schemas.STORED_COLUMNS))
    return with_derived_values(kept).withColumn("violations", broken_rules())


class Quarantine:
    """Rows that a repair took out of the feature table, as they were stored, with the rules they break."""

    SCHEMA = T.StructType(schemas.STORED_FEATURES.fields + [T.StructField("violations", T.ArrayType(T.StringType()))])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        fs.mkdirs(self.spark, self.path)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)


def _finish(store: FeatureStore, quarantine: Quarantine, run: str) -> None:
    """Move the files of a repair whose results are complete; those moved before a stop are not there any more."""
    spark = store.spark
    folder = posixpath.join(store.path, REPAIR_DIR, run)
    listed = {(r.folder, r.name) for r in spark.read.parquet(f"{folder}/replaced").collect()}
    fs.mkdirs(spark, quarantine.path)
    for name in fs.list_names(spark, f"{folder}/quarantine"):
        if not name.startswith((".", "_")):
            move_files(store, [("", name)], f"{folder}/quarantine", quarantine.path, f"{run}-")
    months = [int(name.partition("=")[2]) for name in fs.list_names(spark, f"{folder}/kept") if name.startswith("ts_month=")]
    move_files(store, data_files(store, f"{folder}/kept", months), f"{folder}/kept", store.path, f"{run}-")
    replaced = sorted({int(folder.partition("=")[2]) for folder, _ in listed})
    old = [file for file in data_files(store, store.path, replaced) if file in listed]
    retired = posixpath.join(store.path, RETIRED_DIR)
    move_files(store, old, store.path, posixpath.join(retired, run))
    fs.rename(spark, folder, posixpath.join(retired, f"{run}-repair"))


def repair_features(store: FeatureStore, quarantine: Quarantine, months: Sequence[int] | None = None) -> None:
    """Repair the rows stored in ``months`` (yyyymm folders; all by default), older versions and repeats included.

    Where a newest version leaves, the next older one becomes current. A second
    repair changes no row.
    """
    spark = store.spark
    store.ensure()
    repairs = posixpath.join(store.path, REPAIR_DIR)
    for run in fs.list_names(spark, repairs):
        if fs.exists(spark, f"{repairs}/{run}/replaced/_SUCCESS"):
            _finish(store, quarantine, run)
    chosen = store.months() if months is None else sorted({int(m) for m in months})
    old = data_files(store, store.path, chosen)  # listed before they are read, so nothing unread is replaced
    if not old:
        return
    run = uuid.uuid4().hex
    rows = judged(store.own().where(F.col("ts_month").isin(chosen)))
    kept = rows.where(F.size("violations") == 0).select(*schemas.STORED_COLUMNS)
    (
        kept.hint("rebalance", "ts_month")
        .sortWithinPartitions("ts_month", *schemas.TABLE_KEY)
        .write.partitionBy("ts_month")
        .parquet(f"{repairs}/{run}/kept")
    )
    rows.where(F.size("violations") > 0).select("stored.*", "violations").write.parquet(f"{repairs}/{run}/quarantine")
    spark.createDataFrame(old, "folder string, name string").coalesce(1).write.parquet(f"{repairs}/{run}/replaced")
    _finish(store, quarantine, run)
