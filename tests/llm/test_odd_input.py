"""Corpus operators and stages on empty tables, repeated ids, clashing names and very long texts.
All texts are made up for these tests."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakekit.llm import decontaminate, ngram_join, quality_classifier, queries, token_lengths, warc
from lakekit.session import work_dir


@pytest.fixture()
def tables(spark):
    """Write small tables where the ready-made jobs look for them."""

    def write(**frames):
        folder = work_dir(spark, "odd-tables")
        for name, frame in frames.items():
            frame.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_archived_pages(spark, tables, adaptive):
    long = "same page " * 20
    rows = [(3, "u", long), (2, "u", long), (4, "v", "short"), (5, "v", "short"), (6, "w", None), (7, "w", long + "é")]
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for some in (rows, rows[:2], []):
            pages = spark.createDataFrame(some, "page_id long, url string, html string")
            got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, tables(pages=pages)).collect()}
            body = {k: (html or "").encode() for k, _, html in some}
            want = {k: (len(b), hashlib.sha256(b).hexdigest(), *(("revisit", 2) if k == 3 else ("response", None))) for k, b in body.items()}
            assert got == want
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_rule_ledger_verdicts(spark, tables):
    texts = [None, "few words", " ".join(f"word{i}" for i in range(60)), "again and again " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in queries.rule_ledger(spark, tables(documents=docs)).collect()}
    assert [got[i].base_failed for i in range(4)] == [True, True, False, True]
    assert not any(got[i].kept for i in (0, 1, 3))


def test_lengths_of_long_blank_texts(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000 + "end", "plain words"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.n_tokens for r in token_lengths.encoded_lengths(docs.coalesce(1), queries.ranks_path()).collect()]
    assert got[2] == 2 and all(0 < n <= 1_000_001 for n in got[:2])


def test_long_texts_have_the_same_length_either_way(spark, sf001, monkeypatch):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(40)
    usual = [r.n_tokens for r in token_lengths.encoded_lengths(docs, queries.ranks_path()).collect()]
    monkeypatch.setattr(token_lengths, "LONG_CHARS", 0)
    assert [r.n_tokens for r in token_lengths.encoded_lengths(docs, queries.ranks_path()).collect()] == usual


@pytest.mark.parametrize("turned", [False, True])
def test_texts_that_share_an_id_keep_their_links(spark, turned):
    one, two = (" ".join(f"{w}{i}" for i in range(80)) for w in "ab")
    rows = [(5, one), (5, two), (7, one + " more"), (3, two + " more"), (9, "something else")]
    docs = spark.createDataFrame(rows[::-1] if turned else rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.component_id) for r in ngram_join.near_duplicates(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 5), (7, 5), (9, 9)]


def test_pool_of_any_table_size(spark):
    hashes = spark.range(2_000_000).select(F.xxhash64("id").alias("h"))
    picked = [hashes.filter(quality_classifier.drawn(F.col("h"), 6000 / docs)).count() for docs in (6000, 12_000_000, 10_000_000_000)]
    assert picked[0] == 2_000_000 and 900 < picked[1] < 1100 and picked[2] < 10
    least = F.min(F.shiftrightunsigned("h", 11))
    smallest = hashes.agg(least.alias("least")).first().least
    assert hashes.filter(quality_classifier.drawn(F.col("h"), (smallest + 1) / 2.0**53)).count() == 1


def test_stages_keep_all_columns(spark, sf001, tables):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    named = docs.select("*", *[F.col("doc_id").alias(c) for c in ("more", "More0", "score", "leaks", "lang_pred", "quality_score", "row", "component_id")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, named, sf001)
        assert kept.columns == named.columns
        assert 0 < kept.count() == kept.filter("more = doc_id and score = doc_id and leaks = doc_id and row = doc_id and quality_score = doc_id").count()
        assert stage(spark, named.limit(0), sf001).count() == 0


def test_pipeline_from_documents_to_ids(spark, sf001, tables):
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = benchmark.filter("length(text) > 80").first().text
    clean = docs.filter("lang = 'en' and length(text) > 500").orderBy("doc_id").first()
    extra = [(-1, clean.text + " " + item), (-2, None), (-3, "123 456")]
    more = spark.createDataFrame([(i, t, "en", "src0", 0) for i, t in extra], docs.schema)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = corpus_pipeline.run(spark, tables(documents=docs.union(more), labels=labels, benchmark=benchmark))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert len(ids) > 0.4 * docs.count() and not ids & {-1, -2, -3}


def plain_distance(item, text):
    """Least edit distance of an item to any stretch of a text."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, d in enumerate(item):
            new.append(min(row[i] + (c != d), row[i + 1] + 1, new[i] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_leaks_equal_plain_search(spark):
    import random

    pick = random.Random(3)
    items = ["".join(pick.choice("abcde ") for _ in range(60)).strip() for _ in range(5)]
    items = [" ".join(i.split()) for i in items]
    texts = []
    for n in range(40):
        bent = list(items[n % 5])
        for _ in range(pick.randrange(6)):
            at = pick.randrange(len(bent))
            bent[at] = pick.choice(["", "x", bent[at] + "y"])
        texts.append("zz " + "".join(bent) + " zz")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if plain_distance(item, " ".join(t.split())) <= int(0.05 * len(item))}
    assert got == want and 5 < len(want) < 40
