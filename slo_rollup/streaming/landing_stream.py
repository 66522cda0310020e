"""Continuous landing loader: valid records to the metrics table, failed ones to quarantine.

Each record is judged alone (``sources.landing``), so batching and arrival
order change nothing. Each micro-batch is parsed once and written to both
tables; both writes overwrite a folder named for the batch id, so a batch
replayed after a restart replaces its own output instead of duplicating it,
and the checkpoint makes sure no batch is skipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slo_rollup import schemas
from slo_rollup.sources import landing


def _batch_folder(table: str, batch_id: int) -> str:
    return posixpath.join(table, f"batch={batch_id:012d}")


def start_landing_load(
    records: DataFrame,
    metrics_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of landing records into the two tables."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        judged = landing.judge(batch).persist()
        try:
            landing.loaded(judged).write.mode("overwrite").parquet(_batch_folder(metrics_path, batch_id))
            landing.quarantined(judged).write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            judged.unpersist()

    writer = records.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_loaded(spark, metrics_path: str) -> DataFrame:
    """Rows the loader wrote to the metrics table."""
    return spark.read.schema(schemas.LOADED_METRICS).parquet(metrics_path)


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    """Records the loader put in quarantine."""
    return spark.read.schema(schemas.QUARANTINE).parquet(quarantine_path)
