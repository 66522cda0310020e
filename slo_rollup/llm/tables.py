"""Written intermediate tables, size-checked broadcasts and connected components."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.session import fresh_work_dir

BROADCAST_ROWS = 200_000


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet under the session's shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` narrow rows.

    A larger one comes back unmarked, so Spark shuffles both sides. Count a
    stored table, not a long plan.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def map_texts(
    docs: DataFrame, keep: list[str], text_col: str, compute: Callable[[pa.Array], Iterator[list[pa.Array]]], added: str
) -> DataFrame:
    """The columns ``keep`` and, beside them, the columns ``added`` that ``compute`` makes from the texts.

    ``compute`` gets a column of texts and yields the added columns for one run
    of its rows after another. A kept column that has the name of an added one
    gives way to it.
    """
    new = [a.split()[0] for a in re.sub("<.*?>+", "", added).split(", ")]
    keep = [c for c in keep if c not in new]
    at = keep.index(text_col) if text_col in keep else len(keep)
    rows = docs.select(*(docs[c].alias(f"c{k}") for k, c in enumerate(keep)), *([docs[text_col].alias("text")] if at == len(keep) else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for columns in compute(batch.column(at).cast(pa.string())):
                kept = [batch.column(k).slice(row, len(columns[0])) for k in range(len(keep))]
                row += len(columns[0])
                yield pa.RecordBatch.from_arrays([*kept, *columns], names=[*(f"c{k}" for k in range(len(keep))), *new])
        pa.default_memory_pool().release_unused()  # the worker process lives on

    kinds = [f"c{k} {docs.schema[c].dataType.simpleString()}" for k, c in enumerate(keep)]
    return rows.mapInArrow(run, ", ".join([*kinds, added])).toDF(*keep, *new)


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (a, b: bigint): the smallest id reachable.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then its smaller neighbours are. Each step
    is a minimum per node and a join, so no node's neighbours meet in one task's
    memory, and the number of rounds grows with the logarithm of the longest path.
    """
    spark = edges.sparkSession
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        step = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
        links = written(step.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("b", "b"))
