"""How far the sources of a language differ in their use of words.

Only terms found in enough documents count, and most distinct terms are not. So
the texts are read level by level: first the number of documents with each short
byte prefix is counted, then only terms whose prefix is frequent enough are
looked at with a longer one, and only what is left in the end is counted whole.

The frequent prefixes go to all tasks as a bitmap of fixed size. Two prefixes
that share a bit can only let through terms that the whole count then discards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slo_rollup.llm.tables import small, written
from slo_rollup.llm.tokens import mix, run_hashes, text_slices, word_spans

LEVELS = (4, 12)  # bytes of the prefixes
BITS = 1 << 27  # 16 MB
CHUNK = 1 << 15  # bits in a row of Spark's bitmap function
KEPT = 1 << 21  # counts that a task holds before it adds up equal ones
SCALE = 1_000_000_000
PRIOR = 5
TERMS = 4096  # terms for which all sources of a language are compared at once
# Everything but letters and bytes outside ASCII parts terms; A-Z become a-z.
_TERM = np.full(256, 32, dtype=np.uint8)
_TERM[97:123] = _TERM[65:91] = np.arange(97, 123)
_TERM[128:] = np.arange(128, 256)


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, start and end of every term, and the row of each."""
    data = _TERM[data]
    starts, ends, rows = word_spans(data, offsets)
    return data, starts, ends, np.repeat(np.arange(len(rows) - 1), np.diff(rows))


def prefix_bits(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: np.ndarray, length: int) -> np.ndarray:
    """The bit of each term's first ``length`` bytes in its language."""
    found = run_hashes(data, starts, np.minimum(ends, starts + length))
    return (mix(found ^ langs) % np.uint64(BITS)).astype(np.int64)


def _frequent(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(inverse, weights=np.concatenate(counts), minlength=len(key)).astype(np.int64)


def _prefix_counts(level: int, known: Broadcast | None):
    """Counts of documents per bit, over the terms whose shorter prefix is frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            langs = batch.column("lang_hash").to_numpy().view(np.uint64)
            for row, data, offsets in text_slices(batch.column("text")):
                data, starts, ends, owner = terms(data, offsets)
                of_term = langs[row + owner]
                if known is not None:
                    on = _frequent(known.value, prefix_bits(data, starts, ends, of_term, LEVELS[level - 1]))
                    starts, ends, owner, of_term = starts[on], ends[on], owner[on], of_term[on]
                bit = prefix_bits(data, starts, ends, of_term, LEVELS[level])
                each = np.unique(owner * BITS + bit) % BITS  # once per document
                key, n = np.unique(each, return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > KEPT:
                    key, n = _added(keys, counts)
                    keys, counts, held = [key], [n], 0
                    if len(key) > KEPT // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["bit", "docs"])
                        keys, counts = [], []
        if keys:
            key, n = _added(keys, counts)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["bit", "docs"])

    return run


class TermCounts:
    """Sightings and documents per group and term; terms are known by their hashes."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.words: list[str] = []
        self.hashes, self.numbers = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.parts: list[np.ndarray] = []
        self.held = 0

    def _number(self, found: np.ndarray, word_at) -> np.ndarray:
        """The numbers of the terms with the sorted hashes ``found``; new ones are read by ``word_at``."""
        at = np.searchsorted(self.hashes, found)
        new = np.flatnonzero(~np.isin(found, self.hashes))
        if len(new):
            numbers = len(self.words) + np.arange(len(new))
            self.words += [word_at(k) for k in new.tolist()]
            self.hashes = np.insert(self.hashes, at[new], found[new])
            self.numbers = np.insert(self.numbers, at[new], numbers)
            at = np.searchsorted(self.hashes, found)
        return self.numbers[at]

    def add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, group: np.ndarray) -> None:
        """Count the terms of some documents; ``owner`` is each term's document and ``group`` each document's group."""
        found, at, term = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        first, last = starts[at], ends[at]
        number = self._number(found, lambda k: data[first[k] : last[k]].tobytes().decode("utf-8", "replace"))
        pair, n = np.unique(owner << 32 | number[term], return_counts=True)  # a document and a term
        self.parts.append(np.stack([group[pair >> 32] << 32 | pair & 0xFFFFFFFF, n, np.ones_like(n)]))
        self.held += len(pair)
        if self.held > KEPT:
            self._add_up()

    def _add_up(self) -> None:
        keys, n, docs = np.concatenate(self.parts, axis=1)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        self.parts = [np.stack([keys[first], *(np.add.reduceat(x[order], first) for x in (n, docs))])] if len(keys) else []
        self.held = len(first)

    def rows(self) -> pa.RecordBatch:
        """All counts, added up."""
        self.parts.append(np.zeros((3, 0), dtype=np.int64))
        self._add_up()
        keys, n, docs = self.parts[0] if self.parts else np.zeros((3, 0), dtype=np.int64)
        groups = [pa.array([g[i] for g in self.groups], pa.string()).take(pa.array(keys >> 32)) for i in range(2)]
        words = pa.array(self.words, pa.string()).take(pa.array(keys & 0xFFFFFFFF))
        return pa.RecordBatch.from_arrays([*groups, words, pa.array(n), pa.array(docs)], names=["lang", "source", "term", "count", "docs"])


def _term_counts(known: Broadcast):
    """Sightings and documents of every whole term with a frequent prefix, by language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TermCounts()
        for batch in batches:
            langs = batch.column("lang_hash").to_numpy().view(np.uint64)
            names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            group = np.array([counts.groups.setdefault(g, len(counts.groups)) for g in names], dtype=np.int64)
            for row, data, offsets in text_slices(batch.column("text")):
                data, starts, ends, owner = terms(data, offsets)
                on = _frequent(known.value, prefix_bits(data, starts, ends, langs[row + owner], LEVELS[-1]))
                counts.add(data, starts[on], ends[on], owner[on], group[row:])
            if counts.held > KEPT // 2:
                yield counts.rows()
                counts = TermCounts()
        yield counts.rows()

    return run


def term_counts(texts: DataFrame, least: int) -> DataFrame:
    """(lang, source, term, count, docs) of all terms whose prefixes are in ``least`` documents of their language.

    ``texts`` has lang, source and text, none of them null but text.
    """
    sc = texts.sparkSession.sparkContext
    texts = texts.select("lang", "source", "text", F.xxhash64("lang").alias("lang_hash"))
    known = None
    for level in range(len(LEVELS)):
        counts = texts.select("text", "lang_hash").mapInArrow(_prefix_counts(level, known), "bit bigint, docs bigint")
        often = counts.groupBy("bit").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
        chunk = F.floor(F.col("bit") / CHUNK).alias("chunk")
        bits = np.zeros(BITS // 8, dtype=np.uint8)
        for k, part in often.groupBy(chunk).agg(F.bitmap_construct_agg(F.col("bit") % CHUNK)).toLocalIterator():
            bits[k * CHUNK // 8 : (k + 1) * CHUNK // 8] = np.frombuffer(part, dtype=np.uint8)
        known = sc.broadcast(bits)
    found = texts.mapInArrow(_term_counts(known), "lang string, source string, term string, count bigint, docs bigint")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Smoothed shares of ``counts`` in ``total``, in billionths and exact."""
    if len(counts) and counts.max() > (1 << 62) // SCALE:
        counts = counts.astype(object)  # beyond 64 bits
    return (1 + SCALE * (counts + PRIOR) // max(total, 1)).astype(np.int64)


def _compare(top: int):
    """Differences between all sources of a language over some of its terms, and the terms that each overuses."""

    def run(counts: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        coded = counts["term"].combine_chunks().dictionary_encode()
        words, n = coded.dictionary, len(names)
        seen = np.zeros((n, len(words)), dtype=np.int64)
        seen[pc.index_in(counts["source"], names).to_numpy(), coded.indices.to_numpy()] = counts["count"].to_numpy()
        own = np.stack([shares(row, total) for row, total in zip(seen, sources["total"].to_pylist())])
        whole = shares(seen.sum(axis=0), sources["lang_total"][0].as_py())
        found = []
        for k in range(n):
            apart = np.abs(own - own[k]).sum(axis=1)
            others = np.flatnonzero(np.arange(n) != k)
            more = np.where(seen[k] > 0, own[k] - whole, 0)
            least = max(np.partition(more, -top)[-top], 1) if len(more) > top else 1  # terms that tie with the last one stay
            often = np.flatnonzero(more >= least)
            found += [(k, "pair", names.take(pa.array(others)), apart[others]), (k, "term", words.take(pa.array(often)), more[often])]
        items = pa.concat_arrays([items for _, _, items, _ in found])
        lengths = [len(values) for *_, values in found]
        source = names.take(pa.array(np.repeat([k for k, *_ in found], lengths)))
        part = pa.array(np.repeat([part for _, part, *_ in found], lengths), pa.string())
        lang = pa.repeat(sources["lang"][0], len(items))
        values = pa.array(np.concatenate([values for *_, values in found]))
        return pa.Table.from_arrays([lang, source, part, items, values], names=["lang", "source", "part", "item", "value"])

    return run


def source_divergence(
    docs: DataFrame, least: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Per language and source: its distance to every other source, and the terms it overuses most.

    Rows (lang, source, part, item, value, rank). ``pair``: item is another
    source of the language, value the summed difference of the shares of all
    terms found in ``least`` of the language's documents. ``term``: item is one
    of the ``top`` such terms whose share exceeds the language's most, value the
    excess. Shares are in billionths. A null text, language or source counts as
    empty. A source without such terms still has its pairs; without any document
    there are no rows.
    """
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for n, c in names.items()))
    found = written(term_counts(texts, least), "terms")
    kept = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("all"))
    counts = written(found.drop("docs").join(kept.where(F.col("docs") >= least).drop("docs"), ["lang", "term"]), "kept-terms")

    of_lang = counts.groupBy("lang", "term").agg(F.first("all").alias("all"))
    of_lang = of_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("all"))
    of_group = counts.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    groups = texts.select("lang", "source").distinct().join(of_group, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.fillna(0, ["n", "kept", "all"])
    totals = [(F.col(n) + PRIOR * F.col("kept")).alias(name) for n, name in (("n", "total"), ("all", "lang_total"))]
    parts = F.greatest(F.ceil(F.col("kept") / TERMS), F.lit(1)).alias("parts")
    groups = written(groups.select("lang", "source", parts, *totals), "groups")

    some = counts.join(small(groups.select("lang", "parts").distinct()), "lang")
    some = some.select("lang", "source", "term", "count", F.pmod(F.xxhash64("term"), "parts").alias("k")).groupBy("lang", "k")
    every = groups.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).groupBy("lang", "k")
    kinds = "lang string, source string, part string, item string, value bigint"
    found = written(some.cogroup(every).applyInArrow(_compare(top), kinds), "differences")

    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, terms = (rows.withColumn("rank", F.row_number().over(order)) for rows in (pairs, found.where("part = 'term'")))
    return pairs.unionByName(terms.where(F.col("rank") <= top))
