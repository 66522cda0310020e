"""Language of whole texts by the nearest of several centroids per language.

A text is the TF-IDF vector, scaled to length one, of its hashed letter
trigrams. Each language's training texts are clustered; a text takes the
language of the cluster centre with the highest cosine, and is rejected if it
lies farther from it than training texts of its length do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slo_rollup.llm.tables import map_texts
from slo_rollup.llm.tokens import text_slices

BUCKETS = 4096
CLUSTERS = 4  # centres per language
SAMPLE = 1000  # different training texts per language that the centres are fitted on
SLACK = 1 / 3  # share of the farthest training text's similarity that a text of its length must reach
LEAST_TRIGRAMS = 8
BANDS = 24  # lengths, by powers of two
UNKNOWN = "und"
_GROUND = np.full(256, 32, dtype=np.uint8)  # a byte that is no letter counts as a space
_GROUND[97:123] = np.arange(97, 123)
_GROUND[128:] = np.arange(128, 256)


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centre
    centres: np.ndarray  # centres x BUCKETS
    idf: np.ndarray
    floors: np.ndarray  # least similarity that is accepted, by length band


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed letter trigrams of each row of lower-case UTF-8 bytes, rows x BUCKETS."""
    letters = _GROUND[data]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32  # a run of spaces is one
    rows = np.concatenate([[0], np.cumsum(keep)])[offsets]
    x = letters[keep].astype(np.uint32)
    n = len(rows) - 1
    if len(x) < 3:
        return np.zeros((n, BUCKETS), dtype=np.float32)
    grams = (x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(20)
    owner = np.repeat(np.arange(n), np.diff(rows))
    inside = owner[:-2] == owner[2:]
    cells = owner[:-2][inside] * BUCKETS + grams[inside]
    return np.bincount(cells, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _band(total: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(total, 1)).astype(int).clip(0, BANDS - 1)


def _slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(column), " ", "")  # words at the ends count as the others do
    for row, data, offsets in text_slices(padded):
        yield row, trigram_counts(data, offsets)


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    latin = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False).copy()
    for k in np.flatnonzero(~latin):
        latin[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))
    return latin


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for _, counts in _slices(batch.column(0)):
            total += np.count_nonzero(counts, axis=0)
            rows += len(counts)
    at = np.append(np.flatnonzero(total), BUCKETS)  # the last entry counts the texts
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.append(total, rows)[at])], names=["bucket", "n"])


def _cluster(idf: np.ndarray):
    def run(table: pa.Table) -> pa.Table:
        counts = np.concatenate([c for _, c in _slices(table.column("text").combine_chunks())])
        order = np.argsort(table.column("pick").to_numpy(), kind="stable")  # the same start in every run
        counts = counts[order]
        x = _vectors(counts, idf)
        centres = x[:1]
        while len(centres) < min(CLUSTERS, len(x)):  # start from texts far apart
            centres = np.concatenate([centres, x[[np.argmin((x @ centres.T).max(axis=1))]]])
        for _ in range(20):
            nearest = np.argmax(x @ centres.T, axis=1)
            means = [x[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)]
            centres = np.stack([m / max(np.linalg.norm(m), 1e-9) for m in means])
        near = (x @ centres.T).max(axis=1)
        band = _band(counts.sum(axis=1))
        floors = [float(near[band == b].min()) if (band == b).any() else None for b in range(BANDS)]
        return pa.table(
            {
                "lang": [table.column("lang")[0].as_py()] * len(centres),
                "centre": pa.array(centres.astype(float).tolist(), pa.list_(pa.float64())),
                "floors": pa.array([floors] * len(centres), pa.list_(pa.float64())),
            }
        )

    return run


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows that have both a text and a language.

    Document frequencies come from all of them, the centres from about
    ``SAMPLE`` different texts of each language, picked by hash. The driver
    receives the frequencies and a few centres per language.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    frequencies = np.zeros(BUCKETS + 1)
    found = rows.select("text").mapInArrow(_document_frequencies, "bucket bigint, n bigint").groupBy("bucket").sum("n")
    for bucket, n in found.collect():
        frequencies[bucket] = n
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    # Equal texts share a pick, so a large group of copies is drawn as one text.
    picked = rows.withColumn("pick", F.xxhash64("text"))
    sizes = F.broadcast(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("size")))
    part = (F.col("pick").cast("double") / 2.0**64 + 0.5) * F.col("size")
    picked = picked.join(sizes, "lang").where(part < SAMPLE * 1.2).dropDuplicates(["lang", "pick"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    picked = picked.withColumn("rank", rank).where(F.col("rank") <= SAMPLE).select("lang", "text", "pick")
    fitted = picked.groupBy("lang").applyInArrow(_cluster(idf), "lang string, centre array<double>, floors array<double>")
    fitted = sorted(fitted.collect(), key=lambda r: (r.lang, r.centre))
    floors = np.array([[np.nan if v is None else v for v in r.floors] for r in fitted]).reshape(-1, BANDS)
    lowest = np.where(np.isnan(floors), np.inf, floors).min(axis=0, initial=np.inf)
    # A band without training texts is as strict as the next longer one, and beyond the longest text as that one's.
    lowest = np.minimum.accumulate(lowest[::-1])[::-1]
    known = lowest[np.isfinite(lowest)]
    lowest = np.where(np.isinf(lowest), known[-1] if len(known) else 0.0, lowest) * SLACK
    centres = np.array([r.centre for r in fitted], dtype=np.float32).reshape(-1, BUCKETS)
    return LanguageModel([r.lang for r in fitted], centres, idf.astype(np.float32), lowest)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with lang_pred, score (cosine, 0 to 1) and accepted for every row.

    A text without letters, or null, is ``und`` with score 0 and not accepted.
    A text too far from every centre keeps the nearest language but is not
    accepted; one of fewer than ``LEAST_TRIGRAMS`` tells too little to be
    turned down. Ties go to the first language by name.
    """
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def compute(texts: pa.Array) -> Iterator[list[pa.Array]]:
        for row, counts in _slices(texts):
            readable = _has_letter(texts.slice(row, len(counts))) & bool(model.languages)
            best, score = np.zeros(len(counts), dtype=int), np.zeros(len(counts))
            if model.languages:
                cosine = _vectors(counts, model.idf) @ model.centres.T
                best = np.argmax(cosine, axis=1)
                score = np.where(readable, cosine.max(axis=1).clip(0, 1), 0.0).astype(float)
            total = counts.sum(axis=1)
            near = (score >= model.floors[_band(total)]) | (total < LEAST_TRIGRAMS)
            yield [names.take(pa.array(np.where(readable, best, len(names) - 1))), pa.array(score), pa.array(readable & near)]

    return map_texts(docs, keep, text_col, compute, "lang_pred string, score double, accepted boolean")
