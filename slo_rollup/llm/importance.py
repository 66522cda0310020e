"""Choose texts that resemble a target by importance resampling.

Two models count hashed words and word pairs: one over the target texts, one
over all texts. A text's weight is the ratio of its probabilities under the two, per
word or pair and then for ``LENGTH`` of them, whatever the text's own length. Adding Gumbel noise to the logarithm of the weights and taking the k
largest sums draws k texts without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tables import map_texts, written
from slo_rollup.llm.tokens import mix, text_slices, word_hashes

BUCKETS = 1 << 14
TARGET_TEXTS = 50_000  # labelled target texts that the target model is fitted on, picked by hash
PRIOR = 5.0  # sightings added to both models, so that rare words say little
LENGTH = 100  # features that every text is weighed as, so that long and short ones are drawn alike
EVIDENCE = 0.2  # log ratio per feature from which a text is clearly unlike the target; the others set how many are drawn
# Marks are words of their own: this puts each byte into a class, and a word ends where the class changes.
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def feature_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair of the rows, and the row of each."""
    kind = _KIND[data]
    border = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] != 0) & (kind[:-1] != 0)) + 1
    # A space put in at each border parts the marks from the letters.
    words, rows = word_hashes(np.insert(data, border, 32), offsets + np.searchsorted(border, offsets))
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    pairs[words[:-1] == words[1:]] = 0  # a word said twice is one feature, whatever the word
    inside = owner[:-1] == owner[1:] if len(owner) else np.zeros(0, dtype=bool)
    found = np.concatenate([words, pairs[inside]]) % np.uint64(BUCKETS)
    return found.astype(np.int64), np.concatenate([owner, owner[:-1][inside]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in batches:
        wanted = batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
        for row, data, offsets in text_slices(batch.column("text")):
            found, owner = feature_counts(data, offsets)
            raw += np.bincount(found, minlength=BUCKETS)
            target += np.bincount(found[wanted[row:][owner]], minlength=BUCKETS)
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(raw[at]), pa.array(target[at])], names=["bucket", "raw", "target"])


def log_ratios(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log of target over raw probability of every feature bucket; ``target`` holds ids of target texts."""
    wanted = target.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    wanted = F.broadcast(wanted.orderBy(F.xxhash64("id"), "id").limit(TARGET_TEXTS).withColumn("wanted", F.lit(True)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(wanted, "id", "left").select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = np.zeros((2, BUCKETS))
    found = texts.mapInArrow(_count, "bucket bigint, raw double, target double").groupBy("bucket")
    for bucket, raw, goal in found.agg(F.sum("raw"), F.sum("target")).collect():
        counts[:, bucket] = raw, goal
    raw, goal = counts
    expected = raw * (goal.sum() / max(raw.sum(), 1))  # in the target, if it were like all texts
    return np.log((goal + PRIOR) / (expected + PRIOR))


def _smallest_drawn(keys: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``key``, by counting ever finer ranges; the lowest if there are fewer."""
    low, high, rows = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= rows:
        return -np.inf
    while low < high:
        part = F.floor((F.col("key") - low) / (high - low) * 1000).alias("part")
        ranges = keys.where(F.col("key").between(low, high)).groupBy(part)
        ranges = ranges.agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("n")).collect()
        for r in sorted(ranges, key=lambda r: -r.part):
            if r.n >= k:
                low, high = r.low, r.high
                break
            k -= r.n
    return low


def resample(
    docs: DataFrame, target: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", k: int | None = None
) -> DataFrame:
    """``k`` drawn rows of ``docs``: the columns ``keep``, log_weight and key (log_weight with its noise).

    ``target`` holds, in ``id_col``, ids of texts to resemble. Without ``k``, as
    many rows are drawn as there are texts not clearly unlike the target, whose
    words and pairs are on average at most exp(``EVIDENCE``) times less likely
    under its model: which ones of those near that border stay is drawn. Noise depends on the
    id alone, so a repeated run draws the same rows; rows that tie with the last
    drawn one are drawn too. A null or empty text weighs 0 and is treated like
    the others. Without any target, nothing tells texts apart and all weigh 0.
    The added columns take the place of kept ones with their names.
    """
    ratio = log_ratios(docs, target, id_col, text_col)

    def compute(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for _, data, offsets in text_slices(texts):
            found, owner = feature_counts(data, offsets)
            total = np.bincount(owner, weights=ratio[found], minlength=len(offsets) - 1).astype(float)
            yield [pa.array(LENGTH * total / np.maximum(np.bincount(owner, minlength=len(total)), 1))]

    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.col("log_weight") - F.log(-F.log(uniform))
    added = "log_weight double"
    scored = written(map_texts(docs, [id_col], text_col, compute, added).select("log_weight", key.alias("key")), "weights")
    if k is None:
        k = scored.where(F.col("log_weight") >= -EVIDENCE * LENGTH).count()
    drawn = F.col("key") >= (_smallest_drawn(scored, k) if k > 0 else np.inf)
    # The texts are weighed again: cheaper than to store or shuffle them.
    rows = map_texts(docs, list(dict.fromkeys([*keep, id_col])), text_col, compute, added)
    return rows.withColumn("key", key).where(drawn).select(*(c for c in keep if c not in ("log_weight", "key")), "log_weight", "key")
