"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct word shingles. One hash per shingle puts
it in one of ``BINS`` bins; the smallest hash of a bin is its value, and an
empty bin borrows the value of a filled one that a fixed random sequence names
(optimal densification). ``ROWS`` bins make a band; documents that agree on a
band share a bucket. Every bucket is a star: its members are compared with one
hub only. What the stars leave apart is compared across the components of a
bucket, so a link is lost only if its ends agree on no band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slo_rollup.llm.tables import connected_components, small, written
from slo_rollup.llm.tokens import distinct_per_row, mix, shingle_hashes, text_slices, word_hashes

BANDS, ROWS = 26, 5  # a pair at similarity 0.8 agrees on no band once in 30,000 times
BINS = BANDS * ROWS
HUBS = 3  # hubs a document is compared with before the components are known
BLOCK = 2000  # documents of a bucket that meet in one task
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def one_permutation(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``BINS`` values for each non-empty row of sorted distinct hashes (empty rows stay unfilled)."""
    counts = np.diff(rows)
    owner = np.repeat(np.arange(len(counts)), counts)
    bins = ((values >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    cell = owner * BINS + bins
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]  # sorted hashes: the first of a bin is its smallest
    filled = np.full(len(counts) * BINS, _EMPTY)
    filled[cell[first]] = values[first]
    out = filled.copy()
    gaps = np.flatnonzero((filled == _EMPTY) & np.repeat(counts > 0, BINS))
    attempt = 0
    while len(gaps):
        attempt += 1
        probe = mix(np.arange(BINS, dtype=np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32)) % np.uint64(BINS)
        found = filled[gaps - gaps % BINS + probe[gaps % BINS].astype(np.int64)]
        out[gaps] = found
        gaps = gaps[found == _EMPTY]
    return out.reshape(-1, BINS)


def _lists(values: np.ndarray, keep: np.ndarray) -> pa.Array:
    """A row of ``values`` per kept row, an empty list for the others."""
    ends = np.concatenate([[0], np.cumsum(np.where(keep, values.shape[1], 0))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values[keep]).view(np.int64).ravel()))


def _sketches(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sets, rows = distinct_per_row(*shingle_hashes(*word_hashes(data, offsets, lower=True), shingle))
                signature = one_permutation(sets, rows)
                some = np.diff(rows) > 0
                bands = np.zeros((len(some), BANDS), dtype=np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + signature[:, k::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(v)]) for v in (sets, mix(sets ^ np.uint64(0x5DEECE66D)))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(some)),
                        pa.array(np.diff(rows)),
                        *(pa.array((t[rows[1:]] - t[rows[:-1]]).view(np.int64)) for t in totals),
                        _lists(bands, some),
                    ],
                    names=["id", "n", "set1", "set2", "bands"],
                )
        pa.default_memory_pool().release_unused()

    return run


def _sets(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sets, rows = distinct_per_row(*shingle_hashes(*word_hashes(data, offsets, lower=True), shingle))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(rows) - 1),
                        pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(sets.view(np.int64))),
                    ],
                    names=["id", "shingles"],
                )
        pa.default_memory_pool().release_unused()

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    size = F.size("set_a") + F.size("set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    near = pairs.join(one, "a").join(two, "b").withColumn("common", common)
    return near.where(F.col("common") * 100 >= (size - F.col("common")) * percent).select("a", "b")


def _links_across(percent: int):
    """Links between different components in one block of a bucket, one per document and component."""

    def run(table: pa.Table) -> pa.Table:
        node, part, half = (table.column(c).to_numpy() for c in ("node", "part", "half"))
        lists = table.column("shingles").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        ends = np.cumsum(sizes)
        _, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(node)), sizes)[np.argsort(code, kind="stable")]
        counts = np.bincount(code)
        starts = np.cumsum(counts) - counts
        parts, where, members = np.unique(part, return_inverse=True, return_counts=True)
        links = []
        for k in np.flatnonzero(where != members.argmax()):
            own = code[ends[k] - sizes[k] : ends[k]]
            held = counts[own]
            at = np.arange(held.sum()) + np.repeat(starts[own] - np.cumsum(held) + held, held)
            common = np.bincount(owner[at], minlength=len(node))
            near = (common * 100 >= (sizes + sizes[k] - common) * percent) & (part != part[k])
            if half[0] != half[-1] or half.min() != half.max():
                near &= half != half[k]
            near = np.flatnonzero(near)
            near = near[np.unique(part[near], return_index=True)[1]]
            links += [(min(node[k], node[j]), max(node[k], node[j])) for j in near]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id and kept.

    Words are runs outside ASCII white space, A-Z lower-cased. Documents whose
    distinct ``shingle``-word sets overlap by ``percent`` of their union are
    linked; ``component_id`` is the smallest id reachable over links, and the
    document that has it is kept. A text with fewer words is one shingle; a
    null text or one without words has none, is linked with nothing and kept.
    Ids are whole numbers; rows that repeat an id count as one document. A row
    without an id is kept and has no component unless a copy has an id.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(
            _sketches(shingle), "id bigint, n bigint, set1 bigint, set2 bigint, bands array<bigint>"
        ),
        "sketches",
    )
    # Documents with equal sets are one node, named by their smallest id.
    same = ["n", "set1", "set2"]
    nodes = sketches.where("n > 0").groupBy(*same).agg(F.min("id").alias("node"))
    members = written(
        sketches.join(nodes, same, "left").select(
            "id", "n", "node", F.when(F.col("id") == F.col("node"), F.col("bands")).alias("bands")
        ),
        "members",
    )
    nodes = members.where("bands is not null").dropDuplicates(["node"]).select("node", "bands")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    # XOR with the bucket's hash orders the ids anew in every bucket, and undoes itself.
    shuffled = F.col("node").bitwiseXOR(F.col("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min(shuffled).alias("hub"), F.count("*").alias("size")).where("size > 1")
    shared = written(
        buckets.join(hubs, "bucket").select("bucket", "node", F.col("hub").bitwiseXOR(F.col("bucket")).alias("hub")),
        "buckets",
    )
    wanted = written(shared.select(F.col("node").alias("id")).distinct(), "candidates")
    sets = written(
        texts.join(small(wanted), "id", "left_semi").mapInArrow(_sets(shingle), "id bigint, shingles array<bigint>")
        .dropDuplicates(["id"]),
        "sets",
    )
    # First every document against the hubs it meets most often.
    stars = shared.where("node <> hub").groupBy("node", "hub").count()
    best = Window.partitionBy("node").orderBy(F.desc("count"), "hub")
    stars = stars.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= HUBS)
    stars = stars.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = written(_confirmed(stars, sets, percent), "links")
    groups = written(connected_components(links), "groups")
    # Then the documents of a bucket that are still apart.
    placed = shared.select("bucket", "node").join(groups, F.col("node") == F.col("id"), "left")
    placed = placed.select("bucket", "node", F.coalesce("component", "node").alias("part"))
    mixed = placed.groupBy("bucket").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size")
    )
    mixed = mixed.where("low < high")
    # A bucket of many documents is dealt out in blocks, and every two blocks meet in one task.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = placed.join(mixed.select("bucket", blocks.alias("blocks")), "bucket")
    placed = placed.withColumn("half", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = placed.select("bucket", "node", "part", "half", other)
    placed = placed.withColumns({"low": F.least("half", "other"), "high": F.greatest("half", "other")})
    placed = placed.join(sets.toDF("node", "shingles"), "node")
    more = placed.groupBy("bucket", "low", "high").applyInArrow(_links_across(percent), "a bigint, b bigint")
    more = written(more.distinct(), "links")
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    groups = groups.toDF("node", "component")
    out = members.select("id", "n", "node").join(groups, "node", "left")
    out = out.withColumn("component_id", F.coalesce("component", "node", "id"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
