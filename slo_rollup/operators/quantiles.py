"""Exact quantiles of groups too large for one task.

A quantile is a value at a known rank. Groups up to a bounded size are ranked
whole, in one aggregation. For larger ones a first pass brackets each wanted rank
between two approximate quantiles; a second one counts the rows below the
bracket and ranks only the distinct values inside it, about a thousandth of the
group. Both passes combine rows before the shuffle, so no task sees a whole large
group. Large groups are few, at most one per ``WHOLE`` rows, so what is known of
them goes to all tasks and the rows are joined without a shuffle or a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000  # an approximate quantile's rank is off by at most the 10,000th part of the group
MARGIN = 5 / ACCURACY
WHOLE = 20_000  # groups up to this size are ranked whole: there, rounding could exceed the margin


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: Column, probabilities: Sequence[float], name: str = "quantiles") -> DataFrame:
    """One row per group: the keys and ``name``, an array with a quantile for each of ``probabilities``.

    Quantiles are interpolated between the two values around rank q * (n - 1).
    Nulls are skipped; a group without other values has NULL. Null keys are a group.
    """
    keys = list(keys)
    edges = [min(max(q + side * MARGIN, 0.0), 1.0) for q in probabilities for side in (-1, 1)]
    values = rows.select(*keys, value.cast("double").alias("_v"))
    sizes = values.groupBy(*keys).agg(F.count("_v").alias("_n")).where(F.col("_n") > WHOLE)
    sizes = F.broadcast(sizes.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys))))
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & F.col(key).eqNullSafe(F.col(f"_k{i}"))
    whole = values.join(sizes, same, "left_anti").groupBy(*keys).agg(F.percentile("_v", list(probabilities)).alias(name))
    values = values.join(sizes, same, "left_semi")

    sketch = values.groupBy(*keys).agg(F.percentile_approx("_v", edges, ACCURACY).alias("_edges"), F.count("_v").alias("_n"))
    brackets = [
        F.struct(
            F.lit(k).alias("q"),
            (F.lit(float(q)) * (F.col("_n") - 1)).alias("rank"),
            F.get("_edges", F.lit(2 * k)).alias("low"),
            F.get("_edges", F.lit(2 * k + 1)).alias("high"),
        )
        for k, q in enumerate(probabilities)
    ]
    groups = sketch.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), F.array(*brackets).alias("_brackets"))

    # Rows below a bracket count as one value, NULL, which sorts first; those above it are not needed.
    near = F.filter("_brackets", lambda b: F.col("_v") <= b["high"])
    placed = values.join(F.broadcast(groups), same).select(*keys, "_v", F.explode(near).alias("_b"))
    inside = F.when(F.col("_v") >= F.col("_b.low"), F.col("_v")).alias("_x")
    counts = placed.groupBy(*keys, F.col("_b.q").alias("_q"), F.col("_b.rank").alias("_rank"), inside).agg(F.count("*").alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy(*keys, "_q").orderBy(F.col("_x").asc_nulls_first()))
    counts = counts.withColumn("_to", upto).withColumn("_from", F.col("_to") - F.col("_c"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_from") <= rank) & (rank < F.col("_to")), F.col("_x")))

    low, high = at(F.floor("_rank")), at(F.ceil("_rank"))
    part = F.first("_rank") - F.floor(F.first("_rank"))
    found = counts.groupBy(*keys, "_q").agg((low + (high - low) * part).alias("_value"))
    # A bracket that missed its rank would leave a NULL here; the margin rules it out, and this makes sure.
    missed = F.raise_error(F.lit("a quantile lies outside its bracket"))
    found = found.withColumn("_value", F.when(F.col("_value").isNull(), missed.cast("double")).otherwise(F.col("_value")))
    pairs = F.map_from_entries(F.collect_list(F.struct("_q", "_value")))
    found = found.groupBy(*keys).agg(pairs.alias("_found"))
    found = found.select(*keys, F.array(*(F.col("_found")[F.lit(k)] for k in range(len(probabilities)))).alias(name))
    return whole.unionByName(found)
