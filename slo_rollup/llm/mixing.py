"""Mix sources to target weights by repeating each document a Poisson number of times.

A source's mean repetition rate is its target share of the output over its
share of the input. Every document draws its own count from that rate with a
number hashed from its id, so no pass over a source's rows is needed, a lost
task draws the same counts again, and a source of any size is spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tables import small, written

MOST_RATE = 64.0  # above this mean, whole copies are made first and the rest is drawn


def _uniform(draw: Column) -> Column:
    return (F.pmod(draw, F.lit(1 << 52)) + 0.5) / float(1 << 52)


def poisson_count(uniform: Column, rate: Column) -> Column:
    """Invert the Poisson distribution: how many of its cumulative probabilities lie below ``uniform``."""
    terms = int(MOST_RATE + 12 * math.sqrt(MOST_RATE) + 12)
    # Each step holds (probability, cumulative probability, count so far).
    first = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("sum"), (uniform > F.exp(-rate)).cast("int").alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        total = state["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), (state["n"] + (uniform > total).cast("int")).alias("n"))

    last = F.least(F.ceil(rate + 12 * F.sqrt(rate) + 12), F.lit(terms)).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last), first, step, lambda state: state["n"])


def repetition_rates(docs: DataFrame, source_col: str, weights: DataFrame | None, rows: int | None, power: float) -> DataFrame:
    """(source, rate) for every source of ``docs``.

    ``weights`` (source, weight) gives the target shares; a source that it
    lacks is left out of the mix. Without it, a source weighs its number of
    rows to ``power``, which raises small sources. ``rows`` is the expected
    size of the result, by default that of the input.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        given = weights.select(F.col("source").alias("name"), "weight").dropDuplicates(["name"])
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    sizes = written(sizes.where("weight > 0"), "sizes")
    total = sizes.agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")).first()
    wanted = float(rows if rows is not None else total["size"] or 0)
    return sizes.select("source", (F.col("weight") / F.lit(total["weight"] or 1.0) * wanted / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    rows: int | None = None,
    power: float = 0.5,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with each row repeated by its drawn count, in random order over all files.

    The columns are those of ``docs``. Rows without a source are a source of
    their own. Rows that repeat an id draw the same count. An empty table stays empty.
    """
    rates = small(repetition_rates(docs, source_col, weights, rows, power)).toDF("name", "rate")
    # The caller's columns travel as one, so no name inside can clash with theirs.
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    packed = docs.select(docs[source_col].alias("source"), F.xxhash64(docs[id_col], F.lit(seed)).alias("draw"), row)
    drawn = packed.join(rates, F.col("source").eqNullSafe(F.col("name")))
    whole = F.when(F.col("rate") > MOST_RATE, F.floor(F.col("rate") - MOST_RATE / 2)).otherwise(0)
    count = (whole + poisson_count(_uniform(F.col("draw")), F.col("rate") - whole)).cast("int")
    copies = drawn.withColumn("count", count).where("count > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    copies = copies.select("row", F.xxhash64("draw", "copy").alias("order"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.repartition(partitions, "order").sortWithinPartitions("order").select("row.*")
