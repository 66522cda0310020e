"""Manifest of a dataset as Merkle trees: one tree per group of rows, and one over the groups.

A row's leaf is the hash of its columns. Every eight neighbouring nodes are
hashed into one until a single root is left. A row's witness holds what its
leaf was hashed with on the way up, so anyone who has the root can check one
row without the others.

Nodes are appended in order to blocks of some thousand leaves, each in one task. An
open run of a block gives every new subtree the digests before it, and each
later sibling extends the witnesses of the earlier ones. The roots of the
blocks are appended in the same way to the trees above, so no task sees more
than a block, whatever the size of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slo_rollup.llm.tables import written

RUN = 8  # nodes hashed into one
HEIGHT = 4  # levels of a block, which has RUN**HEIGHT leaves


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of the values, each as its number of bytes, ``:`` and text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(witness: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to if it is hashed with the digests of ``witness``."""


    def up(digest: Column, level: Column) -> Column:
        return F.when(level == "", digest).otherwise(F.sha2(F.replace(level, F.lit("*"), digest), 256))

    return F.aggregate(F.split(witness, "/"), leaf, up)


def witness_digests(witness: Column) -> Column:
    """The digests of a witness from left to right and level by level, joined."""
    return F.translate(witness, "*/", "")


class Subtree:
    """A node with its digest and, once it has siblings, the digests left and right of it."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str, left: str) -> None:
        self.digest, self.left, self.right, self.parent = digest, left, "", None

    def witness(self) -> list[str]:
        """For each level up to the root: the digests beside the path, ``*`` standing for the path's own."""
        levels, node = [], self
        while node.parent is not None:
            levels.append(f"{node.left}*{node.right}")
            node = node.parent
        return levels


class GrowingTree:
    """Takes leaves in order; runs of ``RUN`` subtrees close as soon as they are full."""

    def __init__(self) -> None:
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str, level: int = 0) -> Subtree:
        if level == len(self.open):
            self.open.append([])
        run = self.open[level]
        node = Subtree(digest, "".join(sibling.digest for sibling in run))
        for sibling in run:
            sibling.right += digest
        run.append(node)
        if len(run) == RUN:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        parent = self.append(sha256("".join(node.digest for node in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def finish(self, height: int | None) -> str:
        """Close what is open up to ``height`` levels, or until one node is left, and return its digest."""
        level = 0
        while True:
            run = self.open[level]
            alone = len(run) == 1 and not any(self.open[level + 1 :])
            if alone if height is None else level == height:
                return run[0].digest
            if run:
                self._close(level)
            level += 1


def _grow(digests: list[str], total: int, height: int) -> tuple[list[Subtree], str]:
    """The leaves of one block and its root; a block of a larger tree always has ``height`` levels."""
    tree = GrowingTree()
    leaves = [tree.append(digest) for digest in digests]
    return leaves, tree.finish(height if total > RUN**height else None)


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with pos, their place from 0 in their tree by ``order``, and total, the tree's size.

    Rows are dealt out by ranges of their order, so a tree of any size is
    spread over all tasks; the places where the ranges begin are then added up.
    """
    by = [F.col(c).asc_nulls_first() for c in (tree, *order)]
    ranges = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    ranges = written(ranges.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id()), "ordered")
    sizes = ranges.groupBy(tree, "_part").agg(F.min("_seq").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    before = F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(tree, "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("total"))
    found = ranges.join(sizes, [tree, "_part"]).withColumn("pos", F.col("_seq") - F.col("_first") + F.col("_before"))
    return found.drop("_part", "_seq", "_first", "_before")


def with_witnesses(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``nodes`` (tree, pos, total, digest and other columns), each with its witness and its tree's root."""
    size = RUN**height
    block = F.floor(F.col("pos") / size).alias("block")
    names = [c for c in nodes.columns if c not in ("pos", "total")]
    kinds = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in names)

    def in_order(rows: pa.Table) -> tuple[pa.Table, list[Subtree], str]:
        rows = rows.sort_by("pos")
        return rows, *_grow(rows["digest"].to_pylist(), rows["total"][0].as_py(), height)

    def root(rows: pa.Table) -> pa.Table:
        first = rows.slice(0, 1)
        above = -(-first["total"][0].as_py() // size)
        columns = {"tree": first["tree"], "pos": [first["pos"][0].as_py() // size], "total": [above], "digest": [in_order(rows)[2]]}
        return pa.table(columns)

    def witnesses(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, leaves, _ = in_order(rows)
        top, whole = above["witness"][0].as_py(), above["root"][0].as_py()
        found = ["/".join([*leaf.witness(), *([top] if top else [])]) for leaf in leaves]
        return pa.table({**{c: rows[c] for c in names}, "witness": found, "root": [whole] * len(found)})

    blocks = nodes.select("tree", "pos", "total", "digest").groupBy("tree", block)
    blocks = written(blocks.applyInArrow(root, "tree string, pos bigint, total bigint, digest string"), "block-roots")
    done = blocks.where("total = 1").select("tree", F.col("pos").alias("block"), F.lit("").alias("witness"), F.col("digest").alias("root"))
    larger = blocks.where("total > 1")
    if not larger.isEmpty():
        larger = with_witnesses(larger.withColumn("block", F.col("pos")), height)
        done = done.unionByName(larger.select("tree", "block", "witness", "root"))
    both = nodes.groupBy("tree", block).cogroup(done.groupBy("tree", "block"))
    return both.applyInArrow(witnesses, f"{kinds}, witness string, root string")


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    tampered: Column | None = None,
    height: int = HEIGHT,
) -> DataFrame:
    """One row per row of ``docs``: id_col, leaf, witness, subroot and root.

    ``columns`` are hashed into the leaf. Rows of one value of ``group_col``
    make a tree, ordered by ``id_col``; rows that repeat an id follow one
    another by their leaves, so the result never depends on the order of the
    input. The trees' roots (subroot), ordered by group, make the last tree.
    Nulls come first and are a group of their own. ``tampered``, if given, is
    carried along as a column of that name. Blocks have ``height`` levels, which
    changes the tasks but not the result. An empty table gives no rows.
    """
    group = F.coalesce(F.concat(F.lit("+"), docs[group_col].cast("string")), F.lit(""))  # sorts null first
    rest = [] if tampered is None else [tampered.alias("tampered")]
    leaves = docs.select(docs[id_col].alias("id"), group.alias("tree"), row_hash([docs[c] for c in columns]).alias("digest"), *rest)
    leaves = written(with_witnesses(numbered(written(leaves, "leaves"), "tree", ["id", "digest"]), height), "witnesses")
    subroots = leaves.groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("name"))
    top = with_witnesses(numbered(subroots, "tree", ["name"]))
    top = top.select(F.col("name").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    witness = F.concat_ws("/", *(F.when(F.col(c) != "", F.col(c)) for c in ("witness", "above")))
    found = leaves.join(top, "tree")
    roots = [F.col("root").alias("subroot"), F.col("top").alias("root")]
    extra = ["tampered"] if rest else []
    return found.select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), witness.alias("witness"), *roots, *extra)
