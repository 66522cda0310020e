"""Exact quantiles of large, small, tied and empty groups against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from slo_rollup.operators import quantiles
from slo_rollup.operators.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.25, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("whole", [0, 20_000])
def test_quantiles_equal_numpy(spark, monkeypatch, whole):
    monkeypatch.setattr(quantiles, "WHOLE", max(whole, 5000))
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.normal(size=60_000),
        "tied": np.where(rng.random(40_000) < 0.7, 3.0, rng.normal(size=40_000)),
        "one value": np.full(30_000, 7.0),
        "small": rng.normal(size=10),
        "single": np.array([1.5]),
        None: rng.integers(0, 5, 25_000).astype(float),
    }
    path = [(g, float(v)) for g, values in groups.items() for v in values]
    rows = spark.createDataFrame(path + [("small", None), ("empty", None)], "g string, v double").repartition(8)
    found = {r["g"]: r["quantiles"] for r in exact_quantiles(rows, ["g"], F.col("v"), PROBABILITIES).collect()}
    assert found.pop("empty", None) is None
    assert set(found) == set(groups)
    for group, values in groups.items():
        assert found[group] == pytest.approx(np.quantile(values, PROBABILITIES).tolist(), rel=1e-12), group


def test_rows_are_joined_without_a_sort(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").cast("double").alias("v"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to all tasks
    try:
        plan = exact_quantiles(rows, ["g"], F.col("v"), PROBABILITIES)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
