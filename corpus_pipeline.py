"""From raw documents to token ids: choose, name the language, drop near-copies, mix and encode.

Each stage is a function of (spark, docs, folder of the tables) that returns a
DataFrame; its result is stored before the next stage reads it. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup.llm.importance import resample
from slo_rollup.llm.language_id import fit_languages, identify_languages
from slo_rollup.llm.mixing import mix_sources
from slo_rollup.llm.near_dedup import near_duplicates
from slo_rollup.llm.piece_bpe import MODEL_FILE, encoded_texts
from slo_rollup.llm.tables import small, written
from slo_rollup.session import configure


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with names that no operator adds, and the new name of each column."""
    name = {c: f"document_{c}" for c in docs.columns}
    return docs.toDF(*name.values()), name


def choose_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents by their likeness to those labelled as good, as many as are not clearly unlike them."""
    configure(spark)
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    rows, name = renamed(docs)
    good = good.select(F.col("doc_id").alias(name["doc_id"]))
    return resample(rows, good, rows.columns, name["doc_id"], name["text"]).select(*rows.columns).toDF(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language that the others are labelled with."""
    configure(spark)
    rows, name = renamed(docs)
    found = identify_languages(rows, fit_languages(docs), rows.columns, name["text"])
    return found.where("accepted").select(*rows.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    configure(spark)
    copies = written(near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "copies")
    return docs.join(small(copies), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that a source weighs the square root of its size, in random order."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, the end id last, and the text that they decode to."""
    configure(spark)
    return encoded_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", choose_good),
    ("language", known_languages),
    ("near-duplicates", one_of_each),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
