"""Training-text operators against brute force, exact round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F

from slo_rollup.llm import importance, license_scan, merkle, mixing, near_dedup, page_text, quality_rules, warc
from slo_rollup.llm.language_id import fit_languages, identify_languages
from slo_rollup.llm.piece_bpe import MODEL_FILE, PieceEncoder, encoded_texts
from slo_rollup.llm.tables import connected_components
from slo_rollup.session import fresh_work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, key double, block string"  # with names used inside
VOCABULARY = {
    "en": "the house and garden with three windows stands near that old river where people walk".split(),
    "fr": "la maison et le jardin avec trois fenêtres près de cette vieille rivière où les gens marchent".split(),
}


def sentence(rng, lang="en", words=30):
    return " ".join(rng.choices(VOCABULARY[lang], k=words)).capitalize() + "."


def odd_rows():
    rng = random.Random(3)
    long = "\n".join(sentence(rng) for _ in range(3000))
    texts = [None, "", " \n\t ", "x", "...", "Ж", "same words here again", "same words here again", long, long, sentence(rng)]
    rows = [(k, t, None if k % 3 else "en", None if k % 2 else "s", None, "b") for k, t in enumerate(texts)]
    return [*rows, (3, "x", "en", "s", 1.0, None)]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def all_operators(docs, model):
    pages = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pages = pages.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html"))
    n, ids = docs.count(), docs.where("doc_id is not null").count()
    return {
        "language": (identify_languages(docs, fit_languages(docs), docs.columns), n),
        "importance": (importance.resample(docs, docs.where("doc_id = 10").select("doc_id"), ["doc_id", "key"], k=10**9), n),
        "fingerprints": (merkle.fingerprint_edits(docs), ids),
        "licenses": (license_scan.scan_licenses(docs), 0),
        "page text": (page_text.main_texts(pages), pages.count()),
        "mixing": (mixing.mix_sources(docs, rows=0), 0),
        "quality": (quality_rules.judge_quality(docs), n),
        "archives": (warc.archived_pages(pages, fresh_work_dir(docs.sparkSession, "odd")), pages.count()),
        "near-duplicates": (near_dedup.near_duplicates(docs), n),
        "pieces": (encoded_texts(docs, model), n),
    }


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, model, rows):
    for name, (result, n) in all_operators(spark.createDataFrame(rows, SCHEMA), model).items():
        assert len(result.collect()) == n, name


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    texts = []
    for size in (4, 12, 60, 200):
        for _ in range(12):
            base = rng.choices(words, k=size)
            for _ in range(rng.choice([1, 2, 6])):
                copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
                texts.append(" ".join(copy).upper() if rng.random() < 0.3 else "\t".join(copy))
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))})
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), shingle=4)
    assert {r.doc_id: (r.component_id, r.n_shingles, r.kept) for r in found.collect()} == {
        k: (p, len(sets[k]), k == p) for k, p in enumerate(part)
    }


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a bigint, b bigint")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_pieces_equal_the_library(model):
    library, encoder, rng = sentencepiece.SentencePieceProcessor(model_file=model), PieceEncoder(model), random.Random(2)
    texts = ["".join(rng.choices("abeeinorst  \n\té漢😀▁.'=", k=rng.randrange(40))) for _ in range(3000)]
    ids = encoder.encode_batch(texts)
    assert ids == [library.encode(t, add_eos=True) for t in texts]
    assert [encoder.decode(x) for x in ids] == [library.decode(x) for x in ids]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, lang), lang) for k, lang in enumerate(["en", "fr"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = fit_languages(docs.where("doc_id >= 40"))
    found = identify_languages(docs.where("doc_id < 40"), model, ["lang"]).collect()
    assert all(r.lang == r.lang_pred and r.accepted for r in found)
    other = spark.createDataFrame([("Сегодня вечером мы идём гулять вдоль старой реки",), ("123",), (None,)], "text string")
    assert [(r.lang_pred == "und", r.accepted) for r in identify_languages(other, model, []).collect()] == [
        (False, False),
        (True, False),
        (True, False),
    ]


def test_long_foreign_texts_are_not_accepted(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(sentence(rng, lang), lang) for lang in ["en", "fr"] * 30], "text string, lang string")
    foreign = "Сегодня вечером мы идём гулять вдоль старой реки. "
    texts = spark.createDataFrame([(foreign * 500,), (sentence(rng, words=5000),)], "text string")
    assert [r.accepted for r in identify_languages(texts, fit_languages(docs), []).collect()] == [False, True]


def test_resampling_prefers_the_target(spark):
    rng = random.Random(5)
    rows = [(k, sentence(rng, "en" if k % 2 else "fr", 80)) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    drawn = importance.resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id"), ["doc_id"], k=100)
    assert sorted(r.doc_id for r in drawn.collect()) == list(range(1, 200, 2))


def test_clean_texts_of_any_length_stay(spark):
    rng = random.Random(14)
    rows = [(k, sentence(rng, ("en", "fr")[k % 2], (20, 3000)[k // 2 % 2])) for k in range(200)]
    rows += [(k, "### $$$ " * 200) for k in range(200, 220)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    good = docs.where("doc_id < 88 or doc_id < 108 and doc_id % 2 = 0").select("doc_id")  # more English than French
    assert sorted(r.doc_id for r in importance.resample(docs, good, ["doc_id"]).collect()) == list(range(200))


def test_fingerprints_locate_edits(spark):
    lines = [f"Line {k}. It ends here." for k in range(30)]
    changed = [*lines[:20], "Another line.", *lines[21:]]
    rows = [(2, "\n".join(lines)), (1, "\n".join(changed)), (0, "\n".join(lines))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r for r in merkle.fingerprint_edits(docs).collect()}
    assert found[2].fingerprint == found[0].fingerprint != found[1].fingerprint and found[0].near_next == 1.0
    half = len(rows[0][1]) // 2
    edited = rows[0][1][: len(rows[0][1]) - half] + rows[1][1][:half]
    assert found[2].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    pair = spark.createDataFrame([(found[2].fingerprint, found[1].fingerprint)], "a string, b string")
    assert pair.select(merkle.edited_sections(F.col("a"), F.col("b"))).first()[0] == [2]


def test_license_in_a_long_text(spark):
    rng = random.Random(6)
    notice = license_scan.NOTICES["MIT"][1].upper().replace(",", " ;")
    rows = [(1, f"{sentence(rng, words=900)} {notice} {sentence(rng, words=500)}"), (2, "licensed under nothing at all, version two")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.doc_id, r.license, r.contained) for r in found] == [(1, "MIT", 1.0)] and 800 < found[0].word <= 900


def test_similar_licenses_are_told_apart(spark):
    rng = random.Random(15)
    wanted = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    wanted.append((None, "This work is licensed under the GNU General Public License, version 1"))
    rows = [(k, f"{sentence(rng)} {text}. {sentence(rng)}") for k, (_, text) in enumerate(wanted)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(wanted) if name]


def test_common_ways_to_name_a_license(spark):
    rng = random.Random(16)
    wanted = [
        ("CC-BY-4.0", "This photo is licensed under the Creative Commons Attribution 4.0 International License"),
        ("CC-BY-SA-2.5", "licensed under a Creative Commons Attribution-ShareAlike 2.5 License"),
        ("CC-BY-SA-3.0", "licensed under the Creative Commons Attribution-Share Alike 3.0 Unported license"),
        ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
        ("GFDL-1.3", "copy it under the terms of the GNU Free Documentation License, Version 1.3 or any later version"),
        ("Artistic-2.0", "You may use it under the terms of the Artistic License 2.0"),
        ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        (None, "licensed under the Creative Commons of the village"),
    ]
    rows = [(k, f"{sentence(rng)}. {text}. {sentence(rng, words=200)}") for k, (_, text) in enumerate(wanted)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(wanted) if name]


def test_windows_equal_a_search_of_every_place(spark):
    """Templates of one shingle to dozens, whole or nearly so, are found wherever they stand in a text."""
    rng = random.Random(17)
    notices = {f"L{n}": [" ".join(f"w{n}x{k}" for k in range(n + 4))] for n in (1, 2, 3, 5, 8, 9, 16, 17, 40)}
    rows = []
    for k in range(300):
        name = rng.choice(list(notices))
        words = notices[name][0].split()
        if len(words) > 30 and k % 2:
            del words[-5:]  # 35 of 40 shingles are left, or fewer than 0.8 of a shorter one's
        rows.append((k, " ".join([sentence(rng, words=rng.randrange(1, 90)), *words, sentence(rng, words=rng.randrange(90))])))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), notices).collect()

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    held = {(k, name) for k, text in rows for name, (t,) in notices.items() if len(shingles(t) & shingles(text)) >= 0.8 * len(shingles(t))}
    assert {(r.doc_id, r.license) for r in found} == held and len(held) == len(rows)


def test_host_boilerplate_goes_and_articles_stay(spark):
    rng = random.Random(7)
    notice = "this shop sends every parcel on the same day it is ordered"
    page = "<body><div class=x>{}</div><div class=y><p>{} &amp;\n <b>so on</b></p></div></body>"
    bodies = [" ".join(f"{w}{rng.randrange(10**6)}" for w in rng.choices(VOCABULARY["en"], k=60)) for _ in range(30)]
    rows = [(k, f"http://shop.example/{k}", page.format(notice, body)) for k, body in enumerate(bodies)]
    rows += [(100 + k, "http://copy.example/", "<nav>a b</nav><article><h1>One</h1><p>two three four five six") for k in range(20)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{k: f"{body} & so on" for k, body in enumerate(bodies)},
        **{100 + k: "One\ntwo three four five six" for k in range(20)},
    }


def unique_words(rng, n):
    return " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))


def test_named_furniture_goes_at_every_table_size(spark):
    rng = random.Random(9)
    page = "<form id=page><div class=has-sidebar><div class=text>{}</div><section class=comments>{}</section></div></form>"
    bodies = [unique_words(rng, 60) for _ in range(40)]
    rows = [(k, "http://news.example/", page.format(body, unique_words(rng, 200))) for k, body in enumerate(bodies)]
    for n in (2, 40):
        found = page_text.main_texts(spark.createDataFrame(rows[:n], "page_id int, url string, html string")).collect()
        assert {r.page_id: r.text for r in found} == dict(enumerate(bodies[:n]))
    assert not page_text.is_furniture("article.post tag-social/header.entry")
    assert page_text.is_furniture("div.comments/article.comment-body") and page_text.is_furniture("aside/article")


def test_unique_blocks_stay_beside_copies(spark):
    rng = random.Random(10)
    notice, copy = "we answer every letter within two working days", unique_words(rng, 80)
    bodies = [unique_words(rng, 60) for _ in range(10)]
    texts = [f"<p>{body}<p>{notice}<p>Yes" for body in bodies] + [f"<p>{copy}"] * 30
    rows = [(k, "http://copies.example/", f"<div class=content>{text}</div>") for k, text in enumerate(texts)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found if r.page_id < 10} == dict(enumerate(bodies))


def test_repeated_parts_of_articles_stay(spark):
    rng = random.Random(11)
    teaser = "read the next part of this series in our spring issue"
    bodies = [unique_words(rng, 40) for _ in range(30)]
    page = "<article><p>{}<p>{}</article>"
    rows = [(k, "http://series.example/", page.format(body, teaser if k < 10 else "")) for k, body in enumerate(bodies)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"{body}\n{teaser}" if k < 10 else body for k, body in enumerate(bodies)}


def test_menus_and_footers_without_telling_names_go(spark):
    rng = random.Random(15)
    items = "".join(f"<li>{word}" for word in "Home News Sport Weather Culture Travel".split())
    page = "<div class=a1><ul>{}</ul></div>{}<div class=b2><p>All rights reserved</div>"
    body = {True: "<article><p>{}</article>", False: "<div class=c3><p>{}</div>"}
    bodies = [unique_words(rng, 40) for _ in range(12)]
    for marked in (True, False):
        rows = [(k, "http://plain.example/", page.format(items, body[marked].format(text))) for k, text in enumerate(bodies)]
        found = page_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
        assert {r.page_id: r.text for r in found} == dict(enumerate(bodies))


def test_a_notice_on_few_pages_of_a_large_host_goes(spark):
    rng = random.Random(13)
    notice = "this page was moved here from our old site last year"
    bodies = [unique_words(rng, 40) for _ in range(5000)]
    rows = [(k, "http://large.example/", f"<div>{body}</div><div class=x>{notice if k < 10 else ''}</div>") for k, body in enumerate(bodies)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(bodies))


def test_poisson_rates_and_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert abs(counts["a"] - 7500) < 400 and abs(counts["b"] - 22500) < 700


def test_quality_counts_and_group_limits(spark):
    rng = random.Random(8)
    rows = [(k, "\n".join(sentence(rng, words=9) for _ in range(12)), "en", "s") for k in range(150)]
    rows += [(900, re.sub(r"(\w+)", r"\1###", rows[0][1]), "en", "s"), (901, "one two three " * 40, "en", "s")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert all(found[k].kept or found[k].base_failed for k in range(150))
    assert not found[900].kept and not found[900].base_failed and found[900].n_symbols == 3 * 108
    assert (found[901].n_words, found[901].n_repeat_words, found[901].base_failed) == (120, 120, True)


def test_archives_round_trip(spark):
    long = "é漢\r\n\r\nWARC/1.1\r\n" * 4000
    rows = [(1, "http://a/", long), (2, "http://b/ c", long), (3, "http://c/", "short"), (4, "http://d/", "short"), (5, "http://e/", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    path = fresh_work_dir(spark, "round-trip")
    found = {r.page_id: r for r in warc.archived_pages(pages, path).collect()}
    for k, _, html in rows:
        payload = (html or "").encode()
        kind, to = ("revisit", 2) if k == 1 else ("response", None)
        want = (len(payload), hashlib.sha1(payload).hexdigest(), kind, to)
        assert (found[k].payload_bytes, found[k].payload_digest, found[k].record_type, found[k].refers_to) == want
    texts = {r.name: r.payload for r in warc.read_archives(spark, path).collect()}
    assert bytes(texts["<urn:page:2>"]).decode() == long
