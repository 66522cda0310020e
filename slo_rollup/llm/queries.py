"""The training-text operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slo_rollup.llm.divergence import source_divergence
from slo_rollup.llm.importance import resample
from slo_rollup.llm.language_id import fit_languages, identify_languages
from slo_rollup.llm.license_scan import scan_licenses
from slo_rollup.llm.manifest import dataset_manifest, folded, row_hash, witness_digests
from slo_rollup.llm.merkle import fingerprint_edits
from slo_rollup.llm.mixing import mix_sources
from slo_rollup.llm.near_dedup import near_duplicates
from slo_rollup.llm.page_text import main_texts
from slo_rollup.llm.piece_bpe import MODEL_FILE, encoded_texts
from slo_rollup.llm.quality_rules import judge_quality
from slo_rollup.llm.repeats import without_repeats
from slo_rollup.llm.warc import archived_pages
from slo_rollup.session import configure, fresh_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = _table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def documents_like_good_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as of good quality."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return resample(_table(spark, data_dir, "documents"), good, ["doc_id"])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with each source weighing the square root of its size."""
    return mix_sources(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encoded_texts(_table(spark, data_dir, "documents"), model, digests=True)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, against that of an edited text and of the next document."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document, and whether it passes its group's limits."""
    return judge_quality(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(_table(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return archived_pages(_table(spark, data_dir, "pages"), fresh_work_dir(spark, "archives"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and whether it uncovers texts whose capitals were lost.

    A third of the documents are checked with a text in lower case; their
    recomputed root differs from the manifest's if the text had a capital.
    """
    docs = _table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    small_letters = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    tampered = F.when(chosen, row_hash([small_letters if c == "text" else docs[c] for c in columns]))
    found = dataset_manifest(docs, columns, tampered=tampered)
    root = folded(F.col("witness"), F.coalesce("tampered", "leaf"))
    proof = F.sha2(witness_digests(F.col("witness")), 256)
    found = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), root.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return source_divergence(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of what is left of every document once passages of 35 words or more that occur twice are gone."""
    found = without_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
