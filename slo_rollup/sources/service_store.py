"""The 5-minute rows stored by service.

The table is partitioned by day of arrival and bucketed by service. One service
is read from one bucket of each day, and a rollup by service needs no shuffle,
as all its rows are already together. A day is always written whole: writing it
again replaces it and leaves the other days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup.functions.time import utc_date
from slo_rollup.schemas import ENTITY, METRICS_5M
from slo_rollup.sources import fs

DAY = "arrival_day"


class ServiceStore:
    """A bucketed table ``name`` with its files under ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 64):
        self.spark, self.name = spark, name
        fs.mkdirs(spark, path)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in METRICS_5M.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {DAY} DATE) USING parquet PARTITIONED BY ({DAY}) "
            f"CLUSTERED BY ({', '.join(ENTITY)}) SORTED BY ({', '.join(ENTITY)}, ts) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {name}")  # days that an earlier session wrote
        self.buckets = buckets

    def put_days(self, rows: DataFrame) -> None:
        """Store whole days of arrival; a day that is there already is replaced."""
        columns = [F.col(f.name) for f in METRICS_5M.fields]
        rows = rows.select(*columns, utc_date("ingested_at").alias(DAY)).repartition(self.buckets, *ENTITY)
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            rows.write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)

    def read(self) -> DataFrame:
        """All rows, as they were delivered."""
        return self.spark.table(self.name).select(*(f.name for f in METRICS_5M.fields))
