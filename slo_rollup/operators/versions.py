"""Versioned reads of the append-only feature table.

Every write appends a new version of its rows; readers must see only the
newest version per key. The newest row is picked with one aggregation,
``max(struct(updated_at, <other columns>))`` per key, rather than a sorted
window: the struct order breaks ties on ``updated_at`` by the remaining
columns, so the same whole row wins on every run, and each task keeps one row
per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.schemas import PROJECT_KEY, TABLE_KEY


def latest_versions(features: DataFrame, key: Sequence[str] = TABLE_KEY) -> DataFrame:
    """The row with the greatest ``updated_at`` per key, all columns unchanged.

    The default key is the table's replacement key, which leaves out
    ``project_id``; pass ``PROJECT_KEY`` to keep projects apart. Exact repeats
    give one row; ties on ``updated_at`` resolve to the same row every run.
    """
    key = list(key)
    columns = [c for c in features.columns]
    rest = [c for c in columns if c not in key and c != "updated_at"]
    newest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in rest])).alias("_v")
    picked = features.groupBy(*key).agg(newest)
    return picked.select(*key, "_v.*").select(*columns)


def latest_versions_by_project(features: DataFrame) -> DataFrame:
    """``latest_versions`` keyed with ``project_id`` too."""
    return latest_versions(features, PROJECT_KEY)


def versions_as_of(features: DataFrame, as_of: datetime, key: Sequence[str] = TABLE_KEY) -> DataFrame:
    """What readers saw at ``as_of``: newest version among rows written by then."""
    return latest_versions(features.where(F.col("updated_at") <= F.lit(as_of)), key)


def version_history(features: DataFrame, key: Sequence[str] = PROJECT_KEY) -> DataFrame:
    """Per key: versions, distinct write times, first and last write, and changes.

    ``values_changed`` tells whether rows differ in any column other than
    ``updated_at``; ``tied_latest`` whether two or more different rows share
    the newest ``updated_at``.
    """
    key = list(key)
    rest = [c for c in features.columns if c not in key and c != "updated_at"]
    values = F.struct(*[F.col(c) for c in rest])
    # Rows differ if the smallest and the largest of their values do.
    writes = features.groupBy(*key, "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(values).alias("_low"), F.max(values).alias("_high")
    )
    return writes.groupBy(*key).agg(
        F.sum("_rows").alias("versions"),
        F.count("updated_at").alias("distinct_versions"),
        F.min("updated_at").alias("first_written"),
        F.max("updated_at").alias("last_written"),
        (~F.min("_low").eqNullSafe(F.max("_high"))).alias("values_changed"),
        F.max_by(~F.col("_low").eqNullSafe(F.col("_high")), "updated_at").alias("tied_latest"),
    )
