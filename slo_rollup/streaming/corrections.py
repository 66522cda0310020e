"""A continuous feature table that corrects itself when rows come late.

A watermark forgets an hour once it is closed, so rows that come later are lost
to the features. Here each batch of rows is stored by day, and the hours that it
changes are rolled up again from the stored rows: those that it closes, and
closed ones that it adds rows to, however late. Each gets a new version in the
feature table; others get none. Hours that close are rolled up whole. Of earlier
hours a bitmap of fixed size picks the rows of the changed ones, so that only these
are shuffled. No state grows with the number of hours that may still change.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slo_rollup.functions.time import hour_floor, utc_date
from slo_rollup.operators.rollup import hourly_features
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, METRICS_5M, MetricSpec
from slo_rollup.sources import fs
from slo_rollup.sources.feature_store import FeatureStore, as_utc

ROWS, MARKS = "rows", "newest"
BITS = 1 << 23  # of the bitmap of changed service-hours, in words of 64: about 2 MB for all tasks
STORED_ROWS = T.StructType([*METRICS_5M.fields, T.StructField("batch", T.LongType()), T.StructField("day", T.StringType())])


def rows_of(stored: DataFrame, changed: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``stored`` whose ``on`` is in ``changed``, most others being left out before the shuffle."""
    bit = F.pmod(F.xxhash64(*on), F.lit(BITS))
    word, mask = F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    words = changed.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_mask"))
    near = stored.join(F.broadcast(words), (word == F.col("_word")) & (F.col("_mask").bitwiseAND(mask) != 0), "left_semi")
    return near.join(changed, list(on), "left_semi")


def keep_current(
    rows: DataFrame,
    store: FeatureStore,
    path: str,
    checkpoint: str,
    specs: Sequence[MetricSpec] = DEFAULT_METRICS,
    keys: Sequence[str] = ENTITY,
) -> StreamingQuery:
    """Bring ``store`` up to date with the rows that have arrived and stop.

    After each batch the newest versions in ``store`` equal a rollup of all rows
    read so far, but for the hour of the newest row, which is still open. The
    rows are kept under ``path``. A batch that is repeated after a stop replaces
    its own rows, so none counts twice; its hours then get one more version with
    the same values.
    """
    spark = rows.sparkSession
    table, marks = posixpath.join(path, ROWS), posixpath.join(path, MARKS)

    def update(batch: DataFrame, number: int) -> None:
        by_day = batch.withColumn("day", utc_date("ts").cast("string"))
        by_day.write.mode("overwrite").partitionBy("day").parquet(posixpath.join(table, f"batch={number}"))
        stored = spark.read.schema(STORED_ROWS).parquet(table).where(F.col("batch") <= number).withColumn("ts_hour", hour_floor("ts"))
        new = stored.where(F.col("batch") == number)

        earlier = [int(name.partition("=")[2]) for name in fs.list_names(spark, marks)]
        last = max((n for n in earlier if n < number), default=None)
        before = None if last is None else spark.read.parquet(posixpath.join(marks, f"batch={last}")).first()["hour"]
        low, newest = new.agg(F.min("ts_hour"), F.max("ts_hour")).first()
        newest = max((hour for hour in (before, newest) if hour is not None), default=None)
        if newest is None:
            return
        mark = spark.createDataFrame([(newest,)], "hour timestamp")
        first = min(hour for hour in (before, low) if hour is not None)
        if first < newest:
            again = stored.where(F.col("ts_hour") < F.lit(newest))
            if before is not None:
                closing = again.where((F.col("ts_hour") >= F.lit(before)) & (F.col("day") >= as_utc(before).date().isoformat()))
                late = new.where(F.col("ts_hour") < F.lit(before)).select(*keys, "ts_hour").distinct()
                days = [row[0] for row in late.select(utc_date("ts_hour").cast("string")).distinct().collect()]
                earlier_hours = stored.where(F.col("day").isin(days) & (F.col("ts_hour") < F.lit(before)))
                again = closing.unionByName(rows_of(earlier_hours, late, [*keys, "ts_hour"])) if days else closing
            version, written = datetime.now(timezone.utc), store.newest_version(first)
            if written is not None:
                version = max(version, as_utc(written) + timedelta(microseconds=1))
            store.append(hourly_features(again.drop("ts_hour", "day", "batch"), specs, keys), version)
        mark.coalesce(1).write.mode("overwrite").parquet(posixpath.join(marks, f"batch={number}"))

    store.ensure()
    return rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
