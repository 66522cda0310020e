"""Readers for the input tables, always with their declared schemas.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of files). Reading with the declared schema skips
schema inference and lets Catalyst push filters and column pruning into the
Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from slo_rollup import schemas

METRICS_5M = "metrics_5m"
METRICS_LANDING = "metrics_landing"
SERVICE_FEATURES_HOURLY = "service_features_hourly"
ROLLUP_RUNS = "rollup_runs"


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{table}.parquet")


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-minute service metrics (one row per service and window, as delivered)."""
    return spark.read.schema(schemas.METRICS_5M).parquet(table_path(data_dir, METRICS_5M))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exporter records: one JSON body per row."""
    return spark.read.schema(schemas.METRICS_LANDING).parquet(table_path(data_dir, METRICS_LANDING))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly feature table, every version of every row."""
    return spark.read.schema(schemas.STORED_FEATURES).parquet(
        table_path(data_dir, SERVICE_FEATURES_HOURLY)
    )


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit log of finished runs."""
    return spark.read.schema(schemas.RUN_AUDIT).parquet(table_path(data_dir, ROLLUP_RUNS))
