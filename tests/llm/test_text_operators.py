"""Corpus operators against plain Python versions. All texts are made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from lakekit.llm import bpe, decontaminate, language_id, license_templates, ngram_join, quality_classifier, quality_ledger, queries, token_lengths

ODD = [
    None,
    "",
    " \t\n",
    "one",
    "a b c d",
    "a b c d e",
    "A b C d e",
    "x " * 400,
    "same line here\n" * 5 + "\n\nother",
    "tab\tand\x0bvertical\x0cfeed\r\nline nbsp \u0001 end",
    "日本語 テキスト żółć 😀👍🏽 ### $$ %",
    "a b a b a b c a b a",
    "w" * 3000,
    "one two three four five six seven " * 300,
]


def frame(spark, texts, **more):
    rows = [(i, t, "other", *(m[i] for m in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, " + ", ".join(f"{k} {'int' if isinstance(v[0], int) else 'string'}" for k, v in more.items()) if more else "doc_id long, text string, id string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def sample(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(60).collect()
    return ODD + [r.text for r in rows]


def test_rule_ledger_measures(spark, sample):
    got = {r.doc_id: r for r in quality_ledger.rule_ledger(frame(spark, sample)).collect()}
    assert len(got) == len(sample)
    for i, text in enumerate(sample):
        w = words(text)
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if grams[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want, text


def test_policies_and_ablations(spark):
    texts = ["word%d " % i * 1 for i in range(3)] + [" ".join(f"w{i}" for i in range(80)), " ".join(f"w{i} ###" for i in range(80)), "A B ###"]
    ledger = quality_ledger.rule_ledger(frame(spark, texts)).cache()
    mask = quality_ledger.policy_mask("few_words", "symbols")
    kept = {r.doc_id for r in quality_ledger.apply_policy(ledger, mask).filter("kept").collect()}
    assert kept == {3}
    got = {r.rule: (r.failed, r.failed_alone) for r in quality_ledger.ablations(ledger, mask).collect()}
    assert got == {"few_words": (4, 3), "symbols": (2, 1)}


def jaccard_components(texts):
    sets = []
    for text in texts:
        w = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_all_pairs(spark, sample):
    rng = random.Random(5)
    texts = list(sample)
    base = [f"t{rng.randrange(900)}" for _ in range(300)]
    for edits in (0, 0, 1, 3, 5, 6, 7, 8, 12):  # around the threshold, and chains between copies
        for _ in range(4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(300)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    for cut in range(0, 120, 8):
        texts.append(" ".join(base[cut:] + [f"z{i}" for i in range(cut // 4)]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == jaccard_components(texts)


def test_large_tiles_are_split(spark, monkeypatch):
    rng, base = random.Random(8), [f"t{i}" for i in range(60)]
    texts = []
    for _ in range(90):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(60)] = f"n{rng.randrange(40)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(ngram_join, "SIDE", 7)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(frame(spark, texts)).collect()}
    assert got == jaccard_components(texts) and len({c for _, c in got.values()}) > 5


def test_one_row_of_each_group_is_kept(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (3, "other words"), (3, "other words"), (4, ""), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (3, "other words"), (4, ""), (None, text), (None, text)], key=str)


def test_near_duplicates_of_nothing(spark):
    assert ngram_join.near_duplicates(frame(spark, ["a"]).limit(0)).count() == 0


def test_language_masks_and_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language_id.learn(docs.filter(~queries.held_out()))
    got = language_id.identify(docs, model).filter(queries.held_out())
    assert got.filter("lang_pred = lang").count() >= 0.95 * got.count()
    assert got.filter("score < 0 or score > 1").count() == 0
    odd = {r.text: (r.lang_pred, r.score) for r in language_id.identify(frame(spark, [None, "", "12 ?!", "the"]), model).collect()}
    assert odd[None] == odd[""] == odd["12 ?!"] == ("und", 0.0) and odd["the"][0] in model.languages
    none = language_id.learn(docs.limit(0))
    assert language_id.identify(frame(spark, ["text"]), none).first().lang_pred == "und"


def test_rare_languages_are_learned_and_kept(spark):
    rng = random.Random(6)
    # Made-up words of two alphabets.
    texts = [" ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(40)) for letters, n in (("abcde", 610), ("αβγδε", 2)) for _ in range(n)]
    docs = frame(spark, texts, lang=["common"] * 610 + ["rare"] * 2)
    model = language_id.learn(docs, max_docs=6)
    assert sorted(model.languages) == ["common", "rare"]
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).filter("lang = 'rare'").collect()}
    assert got == {610: "rare", 611: "rare"}


def test_documents_without_language_labels_are_kept(spark):
    docs = frame(spark, ["some words of a text without a label", "12", None]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == 3


def test_filter_names_every_language_of_a_gram():
    import numpy as np

    known = [(f"l{i}", np.arange(i, 3000 + i, dtype=np.uint32)) for i in range(70)]
    model = language_id.build_filter(known)
    masks = model.containing(np.array([69, 2999], np.uint32))
    assert all(language_id.has_language(masks, i).tolist() == [1, 1] for i in range(70))


def test_bpe_equals_library_and_round_trips(spark, sample):
    path = queries.ranks_path()
    texts = sample + ["aaaa" * 700, "ab" * 999, "    x" * 50]
    library = token_lengths.tokenizer(path)
    for r in bpe.encode(frame(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        assert r.token_ids == library.encode_ordinary(text) and r.n_tokens == len(r.token_ids)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in r.token_ids)).hexdigest()


def test_length_histogram(spark):
    lengths = [0, 3, 3, 5000, 9000, 9000, 12]
    table = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    got = {r.n_tokens: r for r in table.collect()}
    assert set(got) == set(lengths)
    for n, r in got.items():
        assert r.docs_at_least == sum(x >= n for x in lengths) and r.tokens_at_least == sum(x for x in lengths if x >= n)
        assert r.truncated_tokens == sum(min(x, n) for x in lengths) and r.quantile == sum(x <= n for x in lengths) / len(lengths)
    report = {r.context_limit: (r.tokens_kept, r.docs_cut) for r in token_lengths.limit_report(table, [10, 8192]).collect()}
    assert report == {limit: (sum(min(x, limit) for x in lengths), sum(x > limit for x in lengths)) for limit in (10, 8192)}


def test_license_phrases_and_templates(spark):
    texts = [
        None,
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "x\nReleased under the MIT License.",
        "licensed under the MIT-like License",
        "CC BY, cc by; General Public\nLicense",
        "Copyright (c) 2020 Some Holder Inc. All Rights Reserved",
        "General Public all rights reserved License",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    got = [tuple(r)[1:7] for r in license_templates.license_scan(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [
        (0, 0, None, None, "", ""),
        (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc,reserved"),
        (6, 0, None, None, "", "mit"),
        (6, 0, None, None, "", ""),
        (7, 3, 0, 4, "cc-by,gpl", "cc-by,gpl"),
        (9, 1, 6, 6, "reserved", "reserved"),
        (6, 1, 2, 2, "reserved", "reserved"),
        (12, 1, 7, 7, "gpl", "gpl"),
    ]


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (90, 140))
        assert decontaminate.best_distance(item, text) == plain_distance(item, text)


def test_leaks_with_edits(spark):
    rng = random.Random(4)
    items = ["".join(rng.choice("abcdefgh  ") for _ in range(200)).strip() for _ in range(4)]
    noise = "".join(rng.choice("ijklm ") for _ in range(900))
    bent = list(items[1])
    for at in (3, 50, 51, 120, 180, 190):
        bent[at] = "Z"
    cut = items[2][:60] + items[2][80:]
    texts = [None, "", noise, noise + items[0].upper() + noise, "".join(bent), noise + cut, items[3][:100], items[0].replace(" ", "\n") + " . " + items[3]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None), (10, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_leaks(frame(spark, texts), benchmark).collect()}
    assert {k for k in got} == {(3, 0), (4, 1), (7, 0), (7, 3)} and got[(3, 0)] == 0 and 4 <= got[(4, 1)] <= 6
    assert decontaminate.find_leaks(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who wrote  Hamlet?"), (2, "art"), (3, "首都はどこ"), (4, " "), (5, "Name the capital of Peru")]
    texts = ["Q: who wrote\nhamlet? A:", "a party starts", "Art.", "日本の首都はどこですか", "name the capitol of peru", "who wrote hamlet", "parts of art", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, decontaminate.find_leaks(frame(spark, texts), benchmark).collect()))
    assert got == [(0, 1, 0), (2, 2, 0), (3, 3, 0), (6, 2, 0)]


def test_leaks_in_several_passes(spark, sf001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    once = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 2000)
    assert once and sorted(map(tuple, decontaminate.find_leaks(docs, items).collect())) == once


def test_quality_held_out(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    taught, asked = labels.filter("doc_id % 3 <> 0"), labels.filter("doc_id % 3 = 0")
    scored = quality_classifier.score_quality(docs, quality_classifier.learn(docs, taught), keep=["doc_id"]).join(asked, "doc_id")
    right = scored.filter("(quality_score >= 0.5) = (quality = 1)").count()
    assert right >= 0.93 * scored.count()


def test_quality_without_labels(spark):
    docs = frame(spark, ODD, quality_score=[1] * len(ODD))
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 1)], "doc_id long, quality int")
    model = quality_classifier.learn(docs, labels)
    got = quality_classifier.score_quality(docs, model)
    assert model is None and got.filter("quality_score = 1").count() == len(ODD)
