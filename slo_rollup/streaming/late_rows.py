"""Which rows a watermark leaves out, decided row by row and not batch by batch.

A row is late if, when it arrived, a row had been seen whose time lies more than
the delay after the end of its hour. So each hour has one instant after which
its rows are late, and one small row per hour decides on all arrivals without
shuffling them. What had been seen when a late row came is a running maximum over
the order of arrival, for which the first arrival of each ts is enough. It is
worked out in three steps, each over a bounded number of rows: instants within a
second, seconds within an hour, and hours. The answer doesn't depend on how the
stream is cut into batches.

``split_stream`` parts a stream into rows on time, which the rollup then reads as
its own stream, and late ones. Each batch writes folders of its own number, so a
batch that is repeated after a stop replaces what it wrote before.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slo_rollup.functions.time import MICROS_PER_HOUR, add_hours, floor_to, hour_floor, seconds_between
from slo_rollup.schemas import ENTITY, METRICS_5M
from slo_rollup.sources import fs

DELAY_SECONDS = 25 * 60
ON_TIME, LATE, MARKS = "on_time", "late", "marks"
MARK = "ingested_at timestamp, ts timestamp"
LATE_ROWS = T.StructType([*METRICS_5M.fields, T.StructField("seen", T.TimestampType())])


def seen_before(arrivals: DataFrame) -> DataFrame:
    """(ingested_at, seen) per instant of arrival: the greatest ts among all strictly earlier arrivals, NULL for the first."""
    second, hour = floor_to("ingested_at", 1_000_000), hour_floor("ingested_at")
    instants = arrivals.groupBy("ingested_at").agg(F.max("ts").alias("_ts"))
    seconds = instants.groupBy(second.alias("_second")).agg(F.max("_ts").alias("_ts"))
    hours = seconds.groupBy(hour_floor("_second").alias("_hour")).agg(F.max("_ts").alias("_ts"))

    def before(order: str, *within: str) -> Column:
        return F.max("_ts").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    # One row per hour of the history: few enough for the single task of a window without partitions.
    hours = hours.select("_hour", before("_hour").alias("_by_hour"))
    seconds = seconds.withColumn("_hour", hour_floor("_second"))
    seconds = seconds.select("_second", "_hour", before("_second", "_hour").alias("_by_second")).join(hours, "_hour")
    instants = instants.withColumn("_second", second)
    instants = instants.select("ingested_at", "_second", before("ingested_at", "_second").alias("_by_instant"))
    return instants.join(seconds, "_second").select("ingested_at", F.greatest("_by_hour", "_by_second", "_by_instant").alias("seen"))


def closing_times(firsts: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """(ts_hour, closed_at) per hour of ``firsts``: rows of that hour that arrive after closed_at are late; NULL if none are.

    ``firsts`` has each ts and its first arrival, ingested_at.
    """
    closes = F.timestamp_micros(F.unix_micros("ts") - delay_seconds * 1_000_000)
    closed = firsts.select(add_hours(hour_floor(closes), -1).alias("ts_hour"), F.col("ingested_at").alias("_at"))
    hours = firsts.select(hour_floor("ts").alias("ts_hour"), F.lit(None).cast("timestamp").alias("_at"))
    hours = hours.union(closed).groupBy("ts_hour").agg(F.min("_at").alias("_at"))
    # What closes an hour closes all earlier ones. One row per hour of the history needs no more than one task.
    return hours.select("ts_hour", F.min("_at").over(Window.orderBy(F.desc("ts_hour"))).alias("closed_at"))


def mark_late(rows: DataFrame, closing: DataFrame) -> DataFrame:
    """``rows`` with late, by the ``closing_times`` of their hours."""
    hours = F.broadcast(closing.withColumnRenamed("ts_hour", "_hour"))
    marked = rows.join(hours, hour_floor("ts") == F.col("_hour"), "left")
    return marked.withColumn("late", F.coalesce(F.col("ingested_at") > F.col("closed_at"), F.lit(False))).drop("_hour", "closed_at")


def split_stream(rows: DataFrame, path: str, checkpoint: str, delay_seconds: int = DELAY_SECONDS) -> StreamingQuery:
    """Part the arrived rows into ``on_time/`` and ``late/`` under ``path`` and stop.

    Batches must follow the order of arrival. Each leaves two marks for the next
    one: its last instant, and the greatest ts of all earlier ones.
    """
    spark = rows.sparkSession

    def write(batch: DataFrame, number: int) -> None:
        marks = posixpath.join(path, MARKS)
        earlier = [int(name.partition("=")[2]) for name in fs.list_names(spark, marks)]
        last = max((n for n in earlier if n < number), default=None)
        arrivals = batch.select("ingested_at", "ts")
        if last is not None:
            arrivals = arrivals.union(spark.read.schema(MARK).parquet(posixpath.join(marks, f"batch={last}")))
        firsts = arrivals.groupBy("ts").agg(F.min("ingested_at").alias("ingested_at")).select("ingested_at", "ts").persist()
        marked = mark_late(batch, closing_times(firsts, delay_seconds))
        late = marked.where("late").drop("late")
        seen = seen_before(firsts.union(late.select("ingested_at", "ts")))
        parts = {ON_TIME: marked.where("not late").drop("late"), LATE: late.join(seen, "ingested_at")}
        for name, kept in parts.items():
            kept.write.mode("overwrite").parquet(posixpath.join(path, name, f"batch={number}"))
        end = arrivals.agg(F.max("ingested_at").alias("end"))
        newest = arrivals.join(end, F.col("ingested_at") == F.col("end")).groupBy("ingested_at").agg(F.max("ts").alias("ts"))
        before = arrivals.join(end, F.col("ingested_at") < F.col("end"))
        before = before.agg(F.max("ingested_at").alias("ingested_at"), F.max("ts").alias("ts"))
        mark = newest.union(before.where("ts is not null"))
        mark.coalesce(1).write.mode("overwrite").parquet(posixpath.join(marks, f"batch={number}"))
        firsts.unpersist()

    return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def on_time_stream(spark: SparkSession, path: str) -> DataFrame:
    """The rows on time of ``split_stream`` as a stream, batch after batch."""
    return spark.readStream.schema(METRICS_5M).parquet(posixpath.join(path, ON_TIME, "*"))


def late_row_ledger(spark: SparkSession, path: str, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Per service and hour with late rows: their number and requests, the rows kept, and the delay that would have kept all."""
    hour = hour_floor("ts").alias("ts_hour")
    late = spark.read.schema(LATE_ROWS).parquet(posixpath.join(path, LATE)).groupBy(*keys, hour).agg(
        F.count("*").alias("late_rows"),
        F.sum("total_count").alias("late_requests"),
        F.max(seconds_between(add_hours(hour_floor("ts"), 1), "seen")).alias("needed_delay_seconds"),
    )
    on_time = spark.read.schema(METRICS_5M).parquet(posixpath.join(path, ON_TIME))
    on_time = on_time.groupBy(*keys, hour).agg(F.count("*").alias("_kept"))
    found = late.join(on_time, [*keys, "ts_hour"], "left").withColumn("kept_rows", F.coalesce("_kept", F.lit(0)))
    return found.select(*keys, "ts_hour", "late_rows", "late_requests", "kept_rows", "needed_delay_seconds")
