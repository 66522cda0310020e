"""Compaction: rewrite chosen month partitions keeping only the newest versions.

Steps, each safe to stop at, as readers see the same newest versions after each
file that is moved:

1. stage: the newest version of every row of the chosen months is written to
   ``_compaction/<id>/`` under the table;
2. publish: the staged files move into the month folders, beside the old ones,
   where their rows count as repeats;
3. retire: exactly the files that the months held before step 1 move to
   ``_retired/<id>/``, which readers skip.

Files written to the months meanwhile stay. After a stop, the next compaction of
the month finds repeats at worst and removes them like any others; staged copies
of stopped runs are retired too. Run one compaction of a table at a time.
Nothing under ``_retired/`` is needed again: delete it once no reader that began
before the compaction is left.

With a ``CompactionLog``, each run appends one row that says what it did, also
when it stops with an error.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup import schemas
from slo_rollup.operators.versions import latest_versions
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import FeatureStore

COMPACTION_DIR = "_compaction"
RETIRED_DIR = "_retired"


class CompactionLog:
    """Append-only table with one row per compaction run."""

    SCHEMA = "run_no int, started_at timestamp, months array<int>, rows_before bigint, rows_after bigint, staged_copy string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        fs.mkdirs(self.spark, self.path)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def append(self, started: datetime, months: Sequence[int], before: int, after: int, staged_copy: str) -> None:
        last = self.read().agg(F.max("run_no")).first()[0] or 0
        row = (last + 1, started, sorted(months), before, after, staged_copy)
        self.spark.createDataFrame([row], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def data_files(store: FeatureStore, root: str, months: Sequence[int]) -> list[tuple[str, str]]:
    """(month folder, name) of the data files of ``months`` under ``root``."""
    folders = [f"ts_month={month}" for month in months]
    names = ((f, name) for f in folders for name in fs.list_names(store.spark, posixpath.join(root, f)))
    return [(folder, name) for folder, name in names if not name.startswith((".", "_"))]


def move_files(store: FeatureStore, files: Sequence[tuple[str, str]], source: str, target: str, prefix: str = "") -> None:
    for folder in {folder for folder, _ in files}:
        fs.mkdirs(store.spark, posixpath.join(target, folder))
    for folder, name in files:
        if not fs.rename(store.spark, posixpath.join(source, folder, name), posixpath.join(target, folder, prefix + name)):
            raise OSError(f"could not move {folder}/{name} to {target}")


def compact_months(
    store: FeatureStore,
    months: Sequence[int],
    key: Sequence[str] = schemas.TABLE_KEY,
    log: CompactionLog | None = None,
    on_staged: Callable[[], None] | None = None,
) -> None:
    """Keep only the newest version per key in each of ``months`` (yyyymm).

    Reads prune to the chosen partitions, and other months stay byte for byte
    as they were. ``on_staged`` is called before any file is published; a raise
    stops the run there.
    """
    spark = store.spark
    store.ensure()
    started = datetime.now(timezone.utc)
    chosen = sorted({int(m) for m in months})
    copies = posixpath.join(store.path, COMPACTION_DIR)
    retired = posixpath.join(store.path, RETIRED_DIR)
    leftovers = fs.list_names(spark, copies)
    run = uuid.uuid4().hex
    staged = posixpath.join(copies, run)

    def stored() -> DataFrame:
        return store.own().where(F.col("ts_month").isin(chosen))

    before = stored().count() if log else 0
    try:
        old = data_files(store, store.path, chosen)  # listed before they are read, so nothing unread is retired
        (
            latest_versions(stored(), key)
            .sortWithinPartitions("ts_month", *schemas.TABLE_KEY)
            .write.partitionBy("ts_month")
            .parquet(staged)
        )
        if on_staged is not None:
            on_staged()
        move_files(store, data_files(store, staged, chosen), staged, store.path, f"{run}-")
        move_files(store, old, store.path, posixpath.join(retired, run))
        for copy in leftovers:
            fs.mkdirs(spark, retired)
            fs.rename(spark, posixpath.join(copies, copy), posixpath.join(retired, copy))
        fs.delete(spark, staged, recursive=True)
    finally:
        if log:
            log.append(started, chosen, before, stored().count(), "kept" if fs.exists(spark, staged) else "removed")
