"""Fingerprints of texts as Merkle trees over sections, paragraphs and sentences.

Equal roots mean equal texts. Where roots differ, comparing sections and then
their sentences finds what was edited, without the texts. Only native functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slo_rollup.llm.quality_rules import let

SECTION = 8  # paragraphs in a section
BLOCKS = 2000  # most ranges of ids that neighbours are sought in


def tree(text: Column) -> Column:
    """struct(fingerprint, leaves) of a text.

    A paragraph is a line and its leaves are the hashes of its sentences, with
    the spaces after them. The fingerprint is the root, 64 hex digits, then for
    each section ``|``, its hash, ``:`` and the first eight digits of its leaves,
    paragraphs parted by ``;``. ``leaves`` holds the latter without repeats.
    """

    def paragraph(line: Column) -> Column:
        return F.transform(F.split(line, r"(?<=[.!?] )"), lambda part: F.md5(part))

    def section(lines: Column) -> Column:
        full = F.md5(F.concat_ws(";", F.transform(lines, lambda p: F.concat_ws("", p))))
        short = F.transform(lines, lambda p: F.concat_ws("", F.transform(p, lambda leaf: F.substring(leaf, 1, 8))))
        return F.struct(full.alias("hash"), F.concat_ws(";", short).alias("leaves"))

    def whole(lines: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines), F.lit(SECTION))
        leaves = F.array_distinct(F.transform(F.flatten(lines), lambda leaf: F.substring(leaf, 1, 8)))

        def root(sections: Column) -> Column:
            top = F.sha2(F.concat_ws("|", F.transform(sections, lambda s: s["hash"])), 256)
            parts = F.transform(sections, lambda s: F.concat(F.lit("|"), F.substring(s["hash"], 1, 16), F.lit(":"), s["leaves"]))
            return F.concat(top, F.concat_ws("", parts))

        sections = F.transform(starts, lambda s: section(F.slice(lines, s, SECTION)))
        return F.struct(let(sections, root).alias("fingerprint"), leaves.alias("leaves"))

    return let(F.transform(F.split(text, "\n"), paragraph), whole)


def edited_sections(one: Column, two: Column) -> Column:
    """Numbers, from 0, of the sections in which two fingerprints differ."""

    def differing(a: Column, b: Column) -> Column:
        last = F.greatest(F.size(a), F.size(b)) - 2
        every = F.sequence(F.lit(0), last)
        return F.filter(every, lambda k: ~F.get(a, k + 1).eqNullSafe(F.get(b, k + 1)))

    return let(F.split(one, r"\|"), lambda a: let(F.split(two, r"\|"), lambda b: differing(a, b)))


def likeness(one: Column, two: Column) -> Column:
    """Share of the leaves that two trees have in common, 0 to 1."""
    return F.size(F.array_intersect(one, two)) * 2.0 / (F.size(one) + F.size(two))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(id, text, tree) and the text and tree of the next lower id; the highest follows the lowest.

    Ids are cut into ranges at ids that exist. The highest row of a range is
    also sent to the range above, where it follows the lowest row, so every
    row meets its neighbour in one task and no range depends on another.
    """
    blocks = min(BLOCKS, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shares = F.array(*(F.lit((k + 1) / blocks) for k in range(blocks)))
    # The last share is 1, so the last border is the highest id.
    borders = docs.agg(F.percentile_approx("id", shares, 20_000)).first()[0] or []
    highest = docs.agg(F.max("id")).first()[0]
    borders = sorted({*borders, highest} - {None})
    ends = F.array(*map(F.lit, borders)) if borders else F.array(F.lit(0))
    block = F.size(F.filter(ends, lambda end: end < F.col("id"))).alias("block")
    placed = docs.where("id is not null").select("id", "text", block, F.array_contains(ends, F.col("id")).alias("border"))
    above = F.pmod(F.col("block") + 1, F.lit(max(len(borders), 1)))
    own = F.struct(F.col("block").alias("block"), F.lit(False).alias("guest"))
    guest = F.struct(above.alias("block"), F.lit(True).alias("guest"))
    placed = placed.select("id", "text", F.inline(F.when(F.col("border"), F.array(own, guest)).otherwise(F.array(own))))
    placed = placed.repartition("block").withColumn("tree", tree(F.col("text")))
    order = Window.partitionBy("block").orderBy("guest", F.desc("id"), F.xxhash64("text"))
    after = F.lead(F.struct("text", "tree")).over(order).alias("next")
    return placed.select("id", "text", "tree", "guest", after).where(~F.col("guest"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how its fingerprint compares with an edited text's and the next document's.

    In the edited text, the last half of the characters gives way to as many
    from the start of the next document by descending id. A null text is empty.
    Rows that repeat an id follow one another by a hash of their text; rows
    without an id are left out.
    """
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next.text"), F.lit(1), half))
    rows = with_next_text(texts).select("id", "tree", F.col("next.tree").alias("after"), n.alias("n"), edited.alias("edited"))
    rows = rows.select("id", "tree", "after", "n", F.inline(F.array(F.struct(F.sha2("edited", 256).alias("sha"), tree(F.col("edited")).alias("changed")))))
    return rows.select(
        F.col("id").alias(id_col),
        F.col("n").cast("bigint").alias("n_chars"),
        F.col("sha").alias("edited_sha256"),
        F.col("tree.fingerprint").alias("fingerprint"),
        F.col("changed.fingerprint").alias("edited_fingerprint"),
        likeness(F.col("tree.leaves"), F.col("changed.leaves")).alias("near_edited"),
        likeness(F.col("tree.leaves"), F.col("after.leaves")).alias("near_next"),
    )
