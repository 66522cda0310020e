"""Small mergeable summaries: percentiles of long periods, and services gained and lost.

Percentiles can't be averaged and distinct counts can't be added up, but sketches
of both can be merged. So the source is read once, and any later question is
answered from a fixed number of bytes per service and hour, or per application
and week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slo_rollup.functions.time import hour_floor, utc_date
from slo_rollup.schemas import DEFAULT_METRICS, ENTITY, MetricSpec

SKETCH_SIZE = 800  # ranks are off by less than 0.5 %; up to this many values are kept as they are
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SET_SIZE_LOG = 14  # sets of up to 2**14 services are exact, larger ones are off by about 1 %


def hourly_summaries(
    rows: DataFrame, specs: Sequence[MetricSpec] = DEFAULT_METRICS, keys: Sequence[str] = ENTITY
) -> DataFrame:
    """One row per service, hour and metric: its windows and a quantile sketch of its rates (NULL without rates)."""
    sketches = [F.kll_sketch_agg_double(spec.value, SKETCH_SIZE).alias(spec.name) for spec in specs]
    known = [F.count(spec.value).alias(f"{spec.name}_n") for spec in specs]
    hours = rows.groupBy(*keys, hour_floor("ts").alias("ts_hour")).agg(F.count("*").alias("windows"), *sketches, *known)
    metrics = [
        F.struct(F.lit(s.name).alias("metric"), F.when(F.col(f"{s.name}_n") > 0, F.col(s.name)).alias("rates")) for s in specs
    ]
    return hours.select(*keys, "ts_hour", "windows", F.inline(F.array(*metrics)))


def period_percentiles(summaries: DataFrame, keys: Sequence[str] = ENTITY) -> DataFrame:
    """Percentiles of each service's rates per UTC day and month, from the hourly summaries alone."""
    day = utc_date("ts_hour")
    periods = [("day", day), ("month", F.trunc(day, "month"))]
    starts = F.inline(F.array(*(F.struct(F.lit(n).alias("period"), start.alias("period_start")) for n, start in periods)))
    merged = summaries.select(*keys, "metric", "windows", "rates", starts)
    merged = merged.groupBy(*keys, "metric", "period", "period_start").agg(
        F.sum("windows").alias("windows"), F.kll_merge_agg_double("rates").alias("rates"), F.count("rates").alias("known")
    )
    rates = F.when(F.col("known") > 0, F.col("rates"))
    found = [F.kll_sketch_get_quantile_double(rates, F.lit(q)).alias(name) for name, q in PERCENTILES.items()]
    return merged.select(*keys, "metric", "period", "period_start", "windows", *found)


def week_start(ts: Column | str) -> Column:
    """The Monday of the UTC week holding ``ts``."""
    return F.trunc(utc_date(ts), "week")


def weekly_turnover(rows: DataFrame, group: str = "application_id", keys: Sequence[str] = ENTITY) -> DataFrame:
    """Services per ``group`` and week, and how many are new, lost and kept since the week before.

    The first week of the source has nothing to compare with and is left out.
    A group without services in two weeks running has no row for the second one.
    """
    weeks = rows.groupBy(group, week_start("ts").alias("week_start"))
    weeks = weeks.agg(F.theta_sketch_agg(F.xxhash64(*keys), SET_SIZE_LOG).alias("now"))
    before = weeks.select(group, F.date_add("week_start", 7).alias("week_start"), F.col("now").alias("before"))
    span = rows.agg(week_start(F.min("ts")).alias("first"), week_start(F.max("ts")).alias("last"))
    both = weeks.join(before, [group, "week_start"], "full").crossJoin(F.broadcast(span))
    both = both.where((F.col("week_start") > F.col("first")) & (F.col("week_start") <= F.col("last")))

    def size(services: Column, other: Column | None = None) -> Column:
        """Services of one set that the other lacks; a missing set is empty."""
        whole = F.coalesce(F.theta_sketch_estimate(services), F.lit(0))
        return whole if other is None else F.coalesce(F.theta_sketch_estimate(F.theta_difference(services, other)), whole)

    now, earlier = F.col("now"), F.col("before")
    kept = F.coalesce(F.theta_sketch_estimate(F.theta_intersection(now, earlier)), F.lit(0))
    counts = {"services": size(now), "new_services": size(now, earlier), "lost_services": size(earlier, now), "kept_services": kept}
    return both.select(group, "week_start", *(value.cast("bigint").alias(name) for name, value in counts.items()))
