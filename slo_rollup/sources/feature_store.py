"""The hourly feature table and the run audit log as Parquet tables.

The feature table is append-only and partitioned by month of ``ts_hour``
(``ts_month = yyyymm``). Each write appends a new version of its rows, stamped
in ``updated_at``; readers take the newest version per key
(``operators.versions.latest_versions``). A table can sit on top of read-only
base data (for example a snapshot handed in by another system): reads see
both, writes go only to the table's own folder.

Writes are staged, then committed chunk by chunk. One Spark job computes a
whole range and writes it under ``_staging/`` (partitioned by chunk and month),
which also cuts the lineage. Each chunk is then committed oldest first by
moving its staged files into the month folders, between a marker file in
``_chunks/`` and its removal (Spark's readers skip ``_``-prefixed paths). A
run that finds a marker redoes that chunk from the source, which is harmless
because the newest version wins.
"""

from __future__ import annotations

import posixpath
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.functions.time import year_month
from slo_rollup.operators.progress import stored_months
from slo_rollup.sources import fs

MARKER_DIR = "_chunks"
STAGING_DIR = "_staging"


def _epoch(dt: datetime) -> int:
    return int(as_utc(dt).timestamp())


def as_utc(dt: datetime) -> datetime:
    """An aware UTC datetime; naive values (as collected) are local wall time."""
    return dt.astimezone(timezone.utc)


class FeatureStore:
    """Append-only, month-partitioned feature table with chunk markers."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self._base_months: list[int] | None = None

    # -- layout ---------------------------------------------------------
    def ensure(self) -> None:
        """Create the table folder if absent (the schema is declared, not stored)."""
        fs.mkdirs(self.spark, self.path)

    def own(self) -> DataFrame:
        """Rows written to this table's folder, every version."""
        self.ensure()
        return self.spark.read.schema(schemas.STORED_FEATURES).parquet(self.path).select(
            *schemas.STORED_COLUMNS
        )

    def read(self) -> DataFrame:
        """Every stored version, base data included."""
        own = self.own()
        if self.base is None:
            return own
        return self.base.select(*schemas.STORED_COLUMNS).unionByName(own)

    def months(self) -> list[int]:
        """The months (yyyymm) that the table holds, newest first; its own are known from their folders."""
        if self._base_months is None:  # base data never changes
            self._base_months = [] if self.base is None else stored_months(self.base)
        own = [name.partition("=")[2] for name in fs.list_names(self.spark, self.path) if name.startswith("ts_month=")]
        return sorted({*self._base_months, *map(int, own)}, reverse=True)

    def newest_version(self, since: datetime) -> datetime | None:
        """The latest write time among rows of the month of ``since`` and later ones; earlier months are not read."""
        month = as_utc(since).year * 100 + as_utc(since).month
        return self.read().where(F.col("ts_month") >= month).agg(F.max("updated_at").alias("v")).first()["v"]

    def append(self, features: DataFrame, version: datetime | Column) -> None:
        """Append feature rows stamped with ``version``, one for all or each row's own, partitioned by month.

        Rows are sorted by month and key inside each task so that the Parquet
        files carry tight min/max statistics for the key columns.
        """
        stamped = features.select(
            *schemas.FEATURE_COLUMNS,
            (version if isinstance(version, Column) else F.lit(as_utc(version))).alias("updated_at"),
            year_month("ts_hour").alias("ts_month"),
        )
        (
            stamped.sortWithinPartitions("ts_month", *schemas.TABLE_KEY)
            .write.mode("append")
            .partitionBy("ts_month")
            .parquet(self.path)
        )

    def stage(self, features: DataFrame, version: datetime, chunk: Column) -> str:
        """Write stamped rows under a new staging folder, partitioned by chunk and month.

        ``chunk`` numbers each row's commit unit. The rebalance hint lets
        adaptive execution split a big chunk over many writers and pack small
        ones together, so files stay near the advisory size. Returns the
        staging folder.
        """
        folder = posixpath.join(self.path, STAGING_DIR, uuid.uuid4().hex)
        stamped = features.select(
            *schemas.FEATURE_COLUMNS,
            F.lit(as_utc(version)).alias("updated_at"),
            year_month("ts_hour").alias("ts_month"),
            chunk.cast("int").alias("chunk"),
        )
        (
            stamped.hint("rebalance", "chunk", "ts_month")
            .sortWithinPartitions("chunk", "ts_month", *schemas.TABLE_KEY)
            .write.mode("overwrite")
            .partitionBy("chunk", "ts_month")
            .parquet(folder)
        )
        return folder

    def commit_staged(self, folder: str, chunk_no: int, start: datetime, end: datetime) -> None:
        """Move one staged chunk into the table between a marker and its removal."""
        self.mark_started(start, end)
        chunk_dir = posixpath.join(folder, f"chunk={chunk_no}")
        for month_dir in fs.list_names(self.spark, chunk_dir):
            if not month_dir.startswith("ts_month="):
                continue
            target = posixpath.join(self.path, month_dir)
            fs.mkdirs(self.spark, target)
            source = posixpath.join(chunk_dir, month_dir)
            for name in fs.list_names(self.spark, source):
                if name.startswith((".", "_")):
                    continue
                # One task writes equally named files under every chunk folder.
                moved = f"chunk{chunk_no}-{name}"
                if not fs.rename(self.spark, posixpath.join(source, name), posixpath.join(target, moved)):
                    raise OSError(f"could not move {name} into {target}")
        self.mark_committed(start, end)

    def drop_staging(self, folder: str) -> None:
        """Remove a staging folder made by ``stage`` in this run."""
        fs.delete(self.spark, folder, recursive=True)

    # -- chunk markers ---------------------------------------------------
    def _marker(self, start: datetime, end: datetime) -> str:
        return posixpath.join(self.path, MARKER_DIR, f"chunk-{_epoch(start)}-{_epoch(end)}")

    def mark_started(self, start: datetime, end: datetime) -> None:
        fs.touch(self.spark, self._marker(start, end))

    def mark_committed(self, start: datetime, end: datetime) -> None:
        fs.delete(self.spark, self._marker(start, end))

    def open_chunks(self) -> list[tuple[datetime, datetime]]:
        """Chunks a stopped run began but did not finish, oldest first."""
        chunks = []
        for name in fs.list_names(self.spark, posixpath.join(self.path, MARKER_DIR)):
            parts = name.split("-")
            if len(parts) == 3 and parts[0] == "chunk":
                chunks.append(
                    (
                        datetime.fromtimestamp(int(parts[1]), timezone.utc),
                        datetime.fromtimestamp(int(parts[2]), timezone.utc),
                    )
                )
        return sorted(chunks)


class AuditLog:
    """Append-only table with one row per finished run; no job reads it back."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def ensure(self) -> None:
        fs.mkdirs(self.spark, self.path)

    def append(self, record: dict) -> None:
        row = tuple(record.get(f.name) for f in schemas.RUN_AUDIT.fields)
        self.spark.createDataFrame([row], schemas.RUN_AUDIT).coalesce(1).write.mode("append").parquet(self.path)

    def extend(self, records: DataFrame) -> None:
        """Append the rows of several runs."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RUN_AUDIT.fields]
        records.select(*columns).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        self.ensure()
        return self.spark.read.schema(schemas.RUN_AUDIT).parquet(self.path)
