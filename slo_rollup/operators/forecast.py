"""Forecast a service's hourly requests for the coming day.

Requests are averaged as logarithms, so that one burst does not move a forecast.
A forecast is the service's mean at that hour of day over the last weeks, plus
what all services lately had more or less on such a day (a working day or a
weekend) than their own means said. Everything that a day's forecasts use is
from before its start.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slo_rollup.functions.time import hour_of_day, iso_weekday, utc_day_number
from slo_rollup.schemas import ENTITY

DAYS = 28  # of history behind a forecast
PRIOR_HOURS = 5  # service-hours as expected that are added, so that a few odd ones say little


def traffic_forecast(features: DataFrame, first_day: datetime, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Requests of each service-hour from ``first_day`` on, and what was expected of it when its day began.

    Reads the success-rate rows with a number of requests. A service new on a
    day has no forecast for it. Where a service has no row at that hour of day
    in the last ``DAYS`` days, its mean over all earlier hours stands in.
    """
    day = Window.orderBy("_day").rangeBetween(-DAYS, -1)
    hours = features.where((F.col("metric") == "success_rate") & F.col("total_requests").isNotNull()).select(
        *keys,
        "ts_hour",
        "total_requests",
        utc_day_number("ts_hour").alias("_day"),
        (iso_weekday("ts_hour") >= 6).alias("_weekend"),
        F.log1p(F.greatest("total_requests", F.lit(0)).cast("double")).alias("_log"),
    )
    at_hour = day.partitionBy(*keys, hour_of_day("ts_hour"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    usual = hours.withColumn("_usual", F.avg("_log").over(at_hour)).withColumn("_mean", F.avg("_log").over(earlier))
    # One row per day: how far all services were from their usual level.
    days = usual.groupBy("_day", "_weekend").agg(
        F.sum(F.col("_log") - F.col("_usual")).alias("off"), F.count("_usual").alias("n")
    )
    alike = day.partitionBy("_weekend")
    shift = F.coalesce(F.sum("off").over(alike) / (F.sum("n").over(alike) + PRIOR_HOURS), F.lit(0.0))
    days = days.select("_day", shift.alias("_shift"))
    found = usual.where((F.col("ts_hour") >= F.lit(first_day)) & F.col("_mean").isNotNull()).join(days, "_day")
    expected = F.greatest(F.expm1(F.coalesce("_usual", "_mean") + F.col("_shift")), F.lit(0.0))
    return found.select(*keys, "ts_hour", "total_requests", expected.alias("expected_requests"))
