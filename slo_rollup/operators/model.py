"""Predict whether a service's next hour will have breached windows.

Features come only from the service's own success-rate rows at or before the
hour being scored: the hour's breach figures and rates, the previous hour's,
the trailing 24-hour breach ratio and the hour of day. A logistic regression
(Spark MLlib, trained distributed) learns from hours before a cutoff and
scores the hours after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slo_rollup.functions.time import MICROS_PER_HOUR
from slo_rollup.schemas import ENTITY

FEATURES = (
    "breach_ratio",
    "bad_windows",
    "total_windows",
    "success_rate_avg",
    "success_rate_p25",
    "success_rate_p50",
    "prev_breach_ratio",
    "prev_bad",
    "rolling_ratio",
    "rolling_bad",
    "hour_sin",
    "hour_cos",
    "log_requests",
)


def labelled_hours(features: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Success-rate rows with predictors and the next-hour label.

    ``label`` is 1 when the same service's row one hour later has a breached
    window, else 0; rows without a row one hour later are dropped.
    """
    sr = features.where(F.col("metric") == "success_rate")
    idx = F.floor(F.unix_micros("ts_hour") / F.lit(MICROS_PER_HOUR)).cast("long")
    seq = Window.partitionBy(*keys).orderBy(idx)
    trailing = seq.rangeBetween(-23, 0)
    rows = sr.select(
        *keys,
        "ts_hour",
        idx.alias("_idx"),
        F.coalesce("breach_ratio", F.lit(0.0)).alias("breach_ratio"),
        F.col("bad_windows").cast("double").alias("bad_windows"),
        F.col("total_windows").cast("double").alias("total_windows"),
        F.coalesce("success_rate_avg", F.lit(100.0)).alias("success_rate_avg"),
        F.coalesce("success_rate_p25", F.lit(100.0)).alias("success_rate_p25"),
        F.coalesce("success_rate_p50", F.lit(100.0)).alias("success_rate_p50"),
        F.coalesce(F.lag("breach_ratio").over(seq), F.lit(0.0)).alias("prev_breach_ratio"),
        F.coalesce(F.lag("bad_windows").over(seq), F.lit(0)).cast("double").alias("prev_bad"),
        (F.sum("bad_windows").over(trailing) / F.sum("total_windows").over(trailing)).alias("rolling_ratio"),
        F.sum("bad_windows").over(trailing).cast("double").alias("rolling_bad"),
        F.sin(F.col("hour") * F.lit(3.141592653589793 / 12)).alias("hour_sin"),
        F.cos(F.col("hour") * F.lit(3.141592653589793 / 12)).alias("hour_cos"),
        F.log1p(F.greatest(F.col("total_requests"), F.lit(0)).cast("double")).alias("log_requests"),
        F.lead(idx).over(seq).alias("_next_idx"),
        F.lead("bad_windows").over(seq).alias("_next_bad"),
    )
    labelled = rows.where(F.col("_next_idx") == F.col("_idx") + 1)
    return labelled.withColumn("label", (F.col("_next_bad") > 0).cast("int"))


def next_hour_breach(features: DataFrame, cutoff: datetime, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Train before ``cutoff``, score hours at or after it with ``p_breach`` in [0, 1].

    Training reads ``features`` several times, so pass a stored table. The
    regression scales its inputs by itself.
    """
    data = labelled_hours(features, keys).fillna(0.0, subset=list(FEATURES))
    train = data.where(F.col("ts_hour") < F.lit(cutoff))
    test = data.where(F.col("ts_hour") >= F.lit(cutoff))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_x"),
            LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        *keys,
        "ts_hour",
        F.col("label").cast("int"),
        F.get(vector_to_array("probability"), 1).alias("p_breach"),
    )
