"""Remove passages that occur more than once in a collection of texts.

A passage is a window of ``min_words`` words. Its anchor is the run of ``GRAM``
words in it with the smallest hash, so equal windows have equal anchors. The
windows around one anchor make a stretch of text. Stretches whose anchor occurs
once hold nothing repeated. The others go to the shard of their anchor, whose
distinct stretches are the reference: a suffix automaton is built from them and
each stretch is read through it for the longest text ending at each word that
occurs twice. What reaches ``min_words`` is removed.

So every text meets only the part of the reference that it can match, and each
shard is small: an anchor with too many different stretches is split up further
by giving each of its windows a shard of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tables import written
from slo_rollup.llm.tokens import sequence_hashes, text_slices, word_hashes, word_spans

GRAM = 12  # words of an anchor
CROWD = 2000  # different stretches in one automaton
_PLACE = np.uint64((1 << 28) - 1)
_SPANS = "array<struct<a:int,b:int>>"
_SPAN_LISTS = pa.list_(pa.struct({"a": pa.int32(), "b": pa.int32()}))
_STRETCH = ["anchor", "stretch", "times"]


def stretches(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Row, first word, number of windows, anchor and hash of each run of windows that share an anchor."""
    gram = min(GRAM, size)
    many = np.maximum(np.diff(rows) - size + 1, 0)  # windows of each row
    first = np.concatenate([[0], np.cumsum(many)])
    starts = np.arange(first[-1]) + np.repeat(rows[:-1] - first[:-1], many)
    if not len(starts):
        return (starts,) * 3 + (words[:0],) * 2
    at = np.arange(len(words) - gram + 1)
    grams = sequence_hashes(words, at, at + gram)
    # The place in the low bits tells where the smallest hash is, the leftmost if there are several.
    least, span = (grams & ~_PLACE) | at.astype(np.uint64), 1
    while span < size - gram + 1:
        step = min(span, size - gram + 1 - span)
        least, span = np.minimum(least[: len(least) - step], least[step:]), span + step
    place = (least[starts] & _PLACE).astype(np.int64)
    begin = np.flatnonzero(np.diff(place, prepend=-1))
    n = np.diff(begin, append=len(place))
    at = starts[begin]
    row = np.searchsorted(rows, at, side="right") - 1
    return row, at - rows[row], n, grams[place[begin]], sequence_hashes(words, at, at + n + size - 1)


class SuffixAutomaton:
    """All runs of words of some texts; a state stands for runs that end in the same places."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _exact(self, p: int, word: int) -> int:
        """The state of the longest run of ``p`` with ``word`` after it, split off if longer runs share it."""
        q, length = self.next[p][word], self.length[p] + 1
        if self.length[q] == length:
            return q
        split = self._state(length, self.link[q], self.next[q].copy())
        self.link[q] = split
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = split
            p = self.link[p]
        return split

    def add(self, text: list[int]) -> None:
        last = 0
        for word in text:
            if word in self.next[last]:
                last = self._exact(last, word)
                continue
            new, p = self._state(self.length[last] + 1, 0, {}), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = new
                p = self.link[p]
            if p >= 0:
                self.link[new] = self._exact(p, word)
            last = new

    def windows(self, text: list[int], size: int) -> list[int]:
        """The state of each run of ``size`` words of a text that was added."""
        state, found = 0, []
        for k, word in enumerate(text, 1):
            state = self.next[state][word]
            if k >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]  # what is left out can't be part of a later match of this size
                found.append(state)
        return found


def repeated_windows(texts: list[list[int]], times: list[int], size: int) -> list[list[bool]]:
    """For each window of each text, whether it occurs twice or more; text k occurs ``times[k]`` times."""
    automaton = SuffixAutomaton()
    for text in texts:
        automaton.add(text)
    windows = [automaton.windows(text, size) for text in texts]
    seen: dict[int, int] = {}
    for states, n in zip(windows, times):
        for state in states:
            seen[state] = seen.get(state, 0) + n
    return [[seen[state] > 1 for state in states] for states in windows]


def _runs(flags: list[bool]) -> list[dict[str, int]]:
    """Half-open runs of true flags."""
    edges = np.flatnonzero(np.diff(np.array(flags, dtype=np.int8), prepend=0, append=0)).tolist()
    return [{"a": a, "b": b} for a, b in zip(edges[::2], edges[1::2])]


def _find_stretches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hi, lo = (batch.column(c).to_numpy() for c in ("hi", "lo"))
            for start, data, offsets in text_slices(batch.column("text")):
                row, at, n, anchor, stretch = stretches(*word_hashes(data, offsets), size)
                columns = hi[start + row], lo[start + row], at.astype(np.int32), n.astype(np.int32)
                columns += anchor.view(np.int64), stretch.view(np.int64)
                names = ["hi", "lo", "at", "n", "anchor", "stretch"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def _cut_stretches(size: int):
    """The words, as hashes, of the stretches that each text is the home of."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = batch.column("homes")
            for start, data, offsets in text_slices(batch.column("text")):
                words, rows = word_hashes(data, offsets)
                here = homes.slice(start, len(rows) - 1)
                flat = here.flatten()
                row = np.repeat(np.arange(len(here)), here.value_lengths().to_numpy())
                at = flat.field("at").to_numpy() + rows[row]
                ends = at + flat.field("n").to_numpy() + size - 1
                texts = [words[a:b].tobytes() for a, b in zip(at.tolist(), ends.tolist())]
                names = [*_STRETCH, "crowded"]
                columns = [*(flat.field(c) for c in names), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "words"])

    return run


def _match_stretches(size: int):
    """Runs of repeated windows of each stretch; the input is sorted by anchor."""

    def matched(anchor: int, rows: list[tuple]) -> pa.RecordBatch:
        texts = [np.frombuffer(words, dtype=np.uint64).tolist() for _, _, words in rows]
        spans = [_runs(flags) for flags in repeated_windows(texts, [n for _, n, _ in rows], size)]
        columns = [pa.array([anchor] * len(rows)), pa.array([r[0] for r in rows]), pa.array(spans, _SPAN_LISTS)]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "stretch", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, done, held = None, [], [], 0
        for batch in batches:
            for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "stretch", "times", "words"))):
                if anchor != now and rows:
                    done.append(matched(now, rows))
                    held, rows = held + len(rows), []
                    if held > 10_000:
                        yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                        done, held = [], 0
                now = anchor
                rows.append(tuple(row))
        if rows:
            done.append(matched(now, rows))
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()

    return run


def _crowded_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *stretch, raw in zip(*(batch.column(c).to_pylist() for c in (*_STRETCH, "words"))):
                words = np.frombuffer(raw, dtype=np.uint64)
                at = np.arange(len(words) - size + 1)
                window = sequence_hashes(words, at, at + size).view(np.int64)
                columns = *(np.full(len(at), x) for x in stretch), at.astype(np.int32), window
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*_STRETCH, "a", "window"])

    return run


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in text_slices(batch.column("text")):
            starts, ends, rows = word_spans(data, offsets)
            spans = batch.column("spans").slice(start, len(rows) - 1)
            flat = spans.flatten()
            base = np.repeat(rows[:-1], spans.value_lengths().fill_null(0).to_numpy())
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, base + flat.field("a").to_numpy(), 1)
            np.add.at(change, base + flat.field("b").to_numpy(), -1)
            kept = np.cumsum(change)[:-1] == 0
            total = np.concatenate([[0], np.cumsum(kept)])
            # Keep the bytes of kept words and, but for the row's last one, the space after each.
            edges = np.zeros(len(data) + 1, dtype=np.int8)
            edges[starts[kept]] += 1
            edges[ends[kept]] -= 1
            inside = np.cumsum(edges, dtype=np.int8)[:-1] > 0
            last = np.zeros(len(starts), dtype=bool)
            which = np.flatnonzero(kept)
            last[which[total[rows[1:]][np.diff(total[rows]) > 0] - 1]] = True
            spaces = ends[kept & ~last]
            data = data.copy()
            data[spaces] = 32
            inside[spaces] = True
            text = np.concatenate([[0], np.cumsum(inside)])[offsets].astype(np.int32)
            texts = pa.StringArray.from_buffers(len(spans), pa.py_buffer(text), pa.py_buffer(data[inside]))
            many = np.diff(rows)
            columns = [batch.column("id").slice(start, len(spans)), pa.array(many), pa.array(many - np.diff(total[rows])), texts]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, min_words: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id_col, n_words, n_removed and kept, the words left, joined by spaces.

    Every word goes that lies in ``min_words`` words in a row which also start
    anywhere else, be it in the same text; the first occurrence goes like the
    others. A null text is empty. Rows that repeat id and text are texts of their own.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    texts = texts.select("id", "text", F.xxhash64("id", "text").alias("hi"), F.xxhash64("text", "id", F.lit("lo")).alias("lo"))
    pieces = texts.select("hi", "lo", "text").mapInArrow(
        _find_stretches(min_words), "hi bigint, lo bigint, at int, n int, anchor bigint, stretch bigint"
    )
    pieces = written(pieces, "stretches")

    home = F.min(F.struct("hi", "lo", "at", "n")).alias("home")
    distinct = pieces.groupBy("anchor", "stretch").agg(F.count("*").alias("times"), home)
    anchors = distinct.groupBy("anchor").agg(F.sum("times").alias("all"), F.count("*").alias("kinds")).where(F.col("all") > 1)
    shared = written(distinct.join(anchors.drop("all"), "anchor"), "shared")
    alone = shared.where("kinds = 1")  # all occurrences of the anchor have the same words around it
    alone = alone.select("anchor", "stretch", F.array(F.struct(F.lit(0).alias("a"), F.col("home.n").alias("b"))).alias("spans"))
    entry = F.struct("home.at", "home.n", "anchor", "stretch", "times", (F.col("kinds") > CROWD).alias("crowded"))
    homes = shared.where("kinds > 1").groupBy("home.hi", "home.lo").agg(F.collect_set(entry).alias("homes"))
    cut = texts.select("hi", "lo", "text").join(homes, ["hi", "lo"]).select("text", "homes")
    kinds = "anchor bigint, stretch bigint, times bigint"
    cut = cut.mapInArrow(_cut_stretches(min_words), f"{kinds}, crowded boolean, words binary")
    cut = written(cut.dropDuplicates(["anchor", "stretch"]), "reference")

    sharded = cut.where("not crowded").repartition("anchor").sortWithinPartitions("anchor")
    found = sharded.mapInArrow(_match_stretches(min_words), f"anchor bigint, stretch bigint, spans {_SPANS}")
    windows = cut.where("crowded").mapInArrow(_crowded_windows(min_words), f"{kinds}, a int, window bigint")
    often = windows.groupBy("window").agg(F.sum("times").alias("all")).where(F.col("all") > 1).select("window")
    single = F.collect_list(F.struct("a", (F.col("a") + 1).alias("b"))).alias("spans")
    crowded = windows.join(often, "window").groupBy("anchor", "stretch").agg(single)
    found = written(alone.union(found).union(crowded).where(F.size("spans") > 0), "repeats")

    spans = pieces.join(found, ["anchor", "stretch"]).select("hi", "lo", "at", F.inline("spans"))
    first, end = F.col("at") + F.col("a"), F.col("at") + F.col("b") + min_words - 1
    spans = spans.groupBy("hi", "lo").agg(F.collect_set(F.struct(first.alias("a"), end.alias("b"))).alias("spans"))
    rows = texts.join(spans, ["hi", "lo"], "left").select("id", "text", "spans")
    found = rows.mapInArrow(_remove_spans, f"id {id_type}, n_words bigint, n_removed bigint, kept string")
    return found.withColumnRenamed("id", id_col)
