"""Web archives and reply trees: exact round trips. All inputs are made up for these tests."""

import gzip
import hashlib
import os
import random

import pytest

from lakekit.llm import reply_trees, warc
from lakekit.session import work_dir

PAGES = [
    (5, "http://a/1", "x" * 300),
    (3, None, "x" * 300),
    (9, "http://a/2\r\nInjected: 1", "x" * 300),
    (1, "http://a/3", "small"),
    (2, "http://a/4", "small"),
    (4, "u", None),
    (6, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n0\r\n\r\nüé" * 2000),
    (7, "u", "0\r\n\r\n"),
    (None, "u", "page without a key, long enough to be referred to by others, if it had one, but it hasn't any key at all"),
]


def test_archives_round_trip(spark):
    path = work_dir(spark, "archive-test")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, path, segment_bytes=1000)
    records = warc.read_records(spark, path)
    assert records.filter("type = 'continuation'").count() > 10
    got = {r.key: r for r in warc.reassemble(records).collect()}
    assert len(got) == len(PAGES)
    for key, _, html in PAGES:
        r, body = got[key and str(key)], (html or "").encode()
        assert r.length == len(body) and r.digest == hashlib.sha256(body).hexdigest()
        if key in (5, 9):
            assert (r.type, r.refers_to, r.payload) == ("revisit", "3", None)
        else:
            assert (r.type, r.refers_to, bytes(r.payload)) == ("response", None, body)


def test_lost_segment_gives_no_payload(spark):
    path = work_dir(spark, "archive-test")
    pages = spark.createDataFrame([(1, "u", "y" * 5000), (2, "u", "z" * 5000)], "page_id long, url string, html string")
    warc.write_archives(pages, path, segment_bytes=1000)
    first = warc.read_records(spark, path)
    lost = first.filter("not (segment = 3 and contains(origin, 'page:1#'))")
    got = {r.key: r.payload for r in warc.reassemble(lost).collect()}
    assert got["1"] is None and bytes(got["2"]) == b"z" * 5000


def test_damaged_chunks():
    payload = os.urandom(30_000)
    framed = warc.frame_chunks(payload)
    assert warc.decode_chunks(framed) == payload
    assert warc.decode_chunks(framed[:-6]) is None and warc.decode_chunks(b"zz\r\n") is None


def tree(spark, rows):
    return spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")


def test_branches_of_a_reply_tree(spark):
    rows = [
        (1, 1, None, "user", "root", 0.0),
        (1, 2, 1, "assistant", "good", 0.9),
        (1, 3, 1, "assistant", "bad", 0.1),
        (1, 4, 2, "user", "thanks", None),
        (1, 5, 2, "user", "more", 0.9),
        (2, 1, 77, None, None, None),
        (None, 1, None, "user", "tree without an id", 1.0),
        (None, 2, 1, "assistant", "answer", 1.0),
    ]
    got = {(r.tree, r.leaf): r for r in reply_trees.format_trees(tree(spark, rows), best=2).collect()}
    assert {k: r.branch_rank for k, r in got.items()} == {(1, 5): 1, (1, 4): 2, (2, 1): 1, (None, 2): 1}
    read = {r.leaf: [(t.role, t.text) for t in r.t] for r in reply_trees.format_trees(tree(spark, rows[:5]), best=None).withColumn("t", reply_trees.parse_turns("formatted")).collect()}
    assert read == {3: [("user", "root"), ("assistant", "bad")], 4: [("user", "root"), ("assistant", "good"), ("user", "thanks")], 5: [("user", "root"), ("assistant", "good"), ("user", "more")]}
    with pytest.raises(ValueError):
        reply_trees.format_trees(tree(spark, [(1, 1, 2, "a", "", 0.0), (1, 2, 1, "a", "", 0.0)])).count()


def test_threads_read_back_exactly(spark):
    rng = random.Random(1)
    parts = ["<turn>", "<says>", "<end>", "\\", "\\l", "\\b", "<", "b", "l", "\n", "é", "[/INST]", "</s>", "😀"]
    told = {c: [(rng.choice(["user", "assistant", "<end>", None]), rng.choice([None, "", "".join(rng.choices(parts, k=9))])) for _ in range(rng.choice([1, 2, 3, 70]))] for c in range(25)}
    rows = [(c, i, role, text) for c, turns in told.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    threads = reply_trees.thread_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.tree: r for r in reply_trees.turn_digests(reply_trees.format_trees(threads)).collect()}
    for c, turns in told.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        r = got[c]
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(loss), len(r.formatted))
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest() and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
