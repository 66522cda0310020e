"""Manifests, word use of sources and repeated passages against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slo_rollup.llm import repeats
from slo_rollup.llm.divergence import source_divergence
from slo_rollup.llm.importance import resample
from slo_rollup.llm.manifest import dataset_manifest, folded, row_hash, witness_digests
from slo_rollup.llm.repeats import repeated_windows, without_repeats

# Columns after the fourth clash with names that the operators use inside.
SCHEMA = "doc_id bigint, text string, lang string, source string, tree string, digest string, id int, spans int, hi int, kept int"
COLUMNS = ["doc_id", "lang", "text"]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "t", None, 1, 2, None, 3) for row in rows], SCHEMA)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))


def root_and_siblings(nodes):
    """Root of a tree over ``nodes``, and the digests beside each node's path, level by level."""
    beside, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for member in members[own]:
                    beside[member] += [nodes[k] for k in run if k != own]
        members = [sum((members[k] for k in run), []) for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], beside


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_equals_one_built_in_memory(spark, height):
    sizes = {None: 1, "": 9, "a": 8, "b": 75, "ü": 2, "c": 64, "d": 1, "e": 3, "f": 1}
    rows, k = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            k = (k * 7 + 5) % 1009
            rows.append((k, None if k % 9 == 0 else f"Text {k} Ä", lang, None))
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[2] == lang)
        leaves = [leaf(*r[:3]) for r in own]
        trees[lang] = [r[0] for r in own], leaves, *root_and_siblings(leaves)
    root, tops = root_and_siblings([t[2] for t in trees.values()])
    expected = {
        (doc_id, own, subroot, root, digest(*beside, *top), True)
        for (ids, leaves, subroot, siblings), top in zip(trees.values(), tops)
        for doc_id, own, beside in zip(ids, leaves, siblings)
    }
    docs = frame(spark, rows)
    found = dataset_manifest(docs, COLUMNS, height=height)
    proof = F.sha2(witness_digests(F.col("witness")), 256)
    verified = folded(F.col("witness"), F.col("leaf")) == F.col("root")
    assert {tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", proof, verified).collect()} == expected


def test_manifest_uncovers_changed_rows_and_takes_odd_ones(spark):
    docs = frame(spark, [(1, "A", "x", None), (1, "A", "x", None), (None, None, None, None), (2, "b", "x", None)])
    lowered = row_hash([F.lower("text") if c == "text" else docs[c] for c in COLUMNS])
    found = dataset_manifest(docs, COLUMNS, tampered=lowered)
    verified = folded(F.col("witness"), F.col("tampered")) == F.col("root")
    assert sorted((r[0] or 0, r[1]) for r in found.select("doc_id", verified).collect()) == [(0, True), (1, False), (1, False), (2, True)]
    assert dataset_manifest(frame(spark, []), COLUMNS).collect() == []


def word_use(rows, least, top):
    """The divergence report by counting everything in memory."""
    documents, sightings = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang or ""].update(set(found))
        sightings[lang or "", source or ""].update(found)
    out = set()
    for lang, source in sightings:
        kept = [t for t, n in documents[lang].items() if n >= least]
        of_lang = {s: c for (x, s), c in sightings.items() if x == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, whole = shares(of_lang[source]), shares(sum(of_lang.values(), Counter()))
        others = {s: shares(c) for s, c in of_lang.items() if s != source}
        pairs = {s: sum(abs(own[t] - p[t]) for t in kept) for s, p in others.items()}
        excess = {t: own[t] - whole[t] for t in kept if of_lang[source][t] and own[t] > whole[t]}
        for part, values, most in (("pair", pairs, len(pairs)), ("term", excess, top)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
            out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(ranked, 1)}
    return out


def test_word_use_equals_counting_everything(spark):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("Ab", "éé", "abcdefgh", "x") for b in ("cd", "CDEFGHIJKLMNOP", "ж") for c in "aqz"]
    rows = []
    for k in range(150):
        lang, source = rng.choice([None, "en", "fr"]), rng.choice([None, "s", "t", "u"])
        own = words if source == "s" else words[::2]
        rows.append((k, "-1 ".join(rng.choices(own, k=rng.randint(0, 12))), lang, source))
    rows += [(1, None, "de", "s"), (1, "", "de", None), (2, "12 [34]", "en", "only marks"), rows[0]]
    found = source_divergence(frame(spark, rows), least=8, top=3).collect()
    assert {tuple(r) for r in found} == word_use(rows, 8, 3) and len(found) == len({tuple(r) for r in found})
    assert source_divergence(frame(spark, [])).collect() == []


def left_over(texts, size):
    """(words, removed, kept text) of each text by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[k : k + size]) for w in split for k in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {k + j for k in range(len(words) - size + 1) if seen[tuple(words[k : k + size])] > 1 for j in range(size)}
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def repetitive_texts():
    rng = random.Random(9)
    words = [f"w{k}" for k in range(300)] + ["é", "a", "a"]
    base = rng.choices(words, k=400)
    texts = [None, "", " \n", "a " * 100, "a b " * 40, "a b " * 17, " ".join(words), "  ".join(words[:35]), "\t".join(words[:34])]
    for _ in range(60):  # near copies, each with changed words and cut elsewhere
        copy = [rng.choice(words) if rng.random() < 0.03 else w for w in base]
        texts.append(" \n".join(copy[rng.randint(0, 300) :]))
        texts.append(" ".join(rng.choices(words, k=rng.randint(1, 80)) + base[:40] * rng.randint(0, 1)))
    return texts


@pytest.mark.parametrize("crowd, size", [(2000, 35), (2, 35), (2000, 5)], ids=["shards", "crowded anchors", "short passages"])
def test_repeats_equal_comparing_all_windows(spark, monkeypatch, crowd, size):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = repetitive_texts()
    rows = [(k // 2, t, None, None) for k, t in enumerate(texts)]
    found = without_repeats(frame(spark, rows), size).collect()
    expected = [(k // 2, *x) for k, x in enumerate(left_over(texts, size))]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_repeats_of_an_empty_table(spark):
    assert without_repeats(frame(spark, [])).collect() == []


def test_automaton_counts_windows_of_any_texts():
    rng = random.Random(2)
    for _ in range(200):
        texts = [rng.choices(range(3), k=rng.randint(3, 20)) for _ in range(5)]
        times = [rng.randint(1, 2) for _ in texts]
        seen = Counter()
        for text, n in zip(texts, times):
            for k in range(len(text) - 2):
                seen[tuple(text[k : k + 3])] += n
        assert repeated_windows(texts, times, 3) == [[seen[tuple(t[k : k + 3])] > 1 for k in range(len(t) - 2)] for t in texts]


def clashing_documents(spark):
    """Documents with a column for every name that the stages of the pipeline use inside."""
    rng = random.Random(12)
    plain = "the house and garden with three windows stands near that old river where people walk".split()
    extra = ["name", "rate", "row", "draw", "count", "copy", "order", "key", "log_weight", "score", "accepted", "lang_pred", "kept", "id", "wanted"]
    rows = [(k, " ".join(rng.choices(plain, k=60)), "en", "ab"[k % 2], *(f"{c} {k}" for c in extra)) for k in range(40)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in extra))


def test_stages_keep_the_columns_of_the_caller(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = clashing_documents(spark)
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    given = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r == given[r["doc_id"]] for r in rows), name


def test_draws_follow_the_weights_at_any_length(spark):
    """Of texts of two lengths and two kinds, those of the target's kind are drawn first; equal weights give equal shares."""
    rng = random.Random(14)
    good, bad = [f"g{k}" for k in range(50)], [f"b{k}" for k in range(50)]
    rows = [(k, " ".join(rng.choices(good if k % 2 else bad, k=400 if k % 4 < 2 else 20)), None, None) for k in range(2000)]
    docs = frame(spark, rows)
    found = {r["doc_id"] for r in resample(docs, docs.where("doc_id % 2 = 1").select("doc_id"), ["doc_id"], k=500).collect()}
    assert len(found) == 500 and all(k % 2 for k in found)
    assert 150 < sum(k % 4 < 2 for k in found) < 350
    alike = {r["doc_id"] for r in resample(docs, docs.select("doc_id"), ["doc_id"], k=1000).collect()}
    shares = Counter(k % 4 for k in alike)
    assert len(alike) == 1000 and min(shares.values()) > 200
