"""Quality rules whose limits follow each language and source.

Every document is measured once. Quantile sketches of the measures are built
per language and source; sketches merge, so a source with few documents takes
the limits of its whole language. A document is kept if no measure lies far
outside the middle half of its group. Only native functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slo_rollup.llm.tables import small, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
FEW = 100  # documents below which a source takes its language's limits
REACH = 4.0  # interquartile ranges that a measure may lie outside the middle half
#: Measure and the distance from the middle half that is always allowed.
MEASURES = {"symbol_share": 0.03, "repeat_share": 0.2, "duplicate_line_share": 0.5, "word_length": 1.0, "capital_share": 0.2}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more."""

    def windows(hashes: Column) -> Column:
        each = F.transform(
            hashes, lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("w"), i.alias("i"))
        )
        return F.sort_array(F.slice(each, 1, F.greatest(F.size(hashes) - 2, F.lit(0))))

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered, lambda x, k: (x["w"] == F.get(ordered, k - 1)["w"]) | (x["w"] == F.get(ordered, k + 1)["w"])
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(let(hashes, windows), repeated), covered)


def measure(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines and n_capitals."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def counts(text: Column) -> Column:
        words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.ltrim(line, F.lit(SPACES))) > 0)
        of_words = let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
        of_lines = let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("same")))
        length = F.length(text)
        return F.struct(
            of_words.alias("words"),
            of_lines.alias("lines"),
            (F.length(F.translate(text, SPACES, ""))).alias("chars"),
            (length - F.length(F.translate(text, SYMBOLS, ""))).alias("symbols"),
            (length - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("capitals"),
        )

    found = docs.select(*keep, let(text, counts).alias("_m"))
    # A generator keeps the optimizer from computing the measures once per column.
    found = found.select(*keep, F.inline(F.array("_m")))
    return found.select(
        *keep,
        F.col("words.n").cast("bigint").alias("n_words"),
        F.col("chars").cast("bigint").alias("word_chars"),
        F.col("symbols").cast("bigint").alias("n_symbols"),
        F.col("lines.same").cast("bigint").alias("n_dup_lines"),
        F.col("words.repeated").cast("bigint").alias("n_repeat_words"),
        F.col("lines.n").cast("bigint").alias("n_lines"),
        F.col("capitals").cast("bigint").alias("n_capitals"),
    )


def _limits(measured: DataFrame) -> DataFrame:
    """Lower and upper limit of every measure for each language and source."""
    sketches = [F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    groups = written(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches), "sketches")
    merged = groups.groupBy(F.col("lang").alias("whole")).agg(*(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES))
    groups = groups.join(merged, F.col("lang").eqNullSafe(F.col("whole")))
    limits = []
    for m, slack in MEASURES.items():
        sketch = F.when(F.col("n") < FEW, F.col(f"{m}_all")).otherwise(F.col(m))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = (high - low) * REACH + slack
        limits += [(low - reach).alias(f"{m}_low"), (high + reach).alias(f"{m}_high")]
    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits)


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """One row per document: id_col, its counts, base_failed and kept.

    A text of fewer than 50 words, or with over half of its words in repeated
    three-word windows, fails whatever its group; a null or empty text is one.
    Texts that pass are held against the limits of their language and source,
    which come from the texts that pass. A missing language or source is a
    group of its own.
    """
    named = docs.select(docs[id_col].alias("id"), docs[lang_col].alias("lang"), docs[source_col].alias("source"), docs[text_col].alias("text"))
    found = measure(named, ["id", "lang", "source"])
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    found = found.withColumns(
        {
            "base_failed": failed,
            "symbol_share": F.col("n_symbols") / chars,
            "repeat_share": F.col("n_repeat_words") / words,
            "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "word_length": F.col("word_chars") / words,
            "capital_share": F.col("n_capitals") / chars,
        }
    )
    found = written(found, "measures")
    limits = small(_limits(found.where(~F.col("base_failed"))))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return found.join(limits, same, "left").select(F.col("id").alias(id_col), *counts, kept.alias("kept"))
