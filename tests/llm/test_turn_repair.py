"""Conversation repairs against a plain search over all edits."""

import hashlib
import random
from heapq import heappop, heappush

import pytest
from pyspark.sql import functions as F

from lakekit.llm import turn_repair

LEGAL = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """Dijkstra's search over (rows done, last role); ties by the edits' text."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        if (i, last) in seen:
            continue
        seen.add((i, last))
        for new in "ua":
            if new in LEGAL[last]:
                name = {"u": "user", "a": "assistant"}[new]
                heappush(heap, (cost + 3, audit + "I", i, new, (*out, f"{name}:")))
                if i < len(rows) and rows[i][2] not in ("blank", "duplicate"):
                    extra = 3 if rows[i][2] else 0
                    heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new, (*out, f"{name}:{rows[i][1]}")))
        if i < len(rows):
            role, text, fault = rows[i]
            heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate") and role[:1] and role[:1] in LEGAL[last]:
                heappush(heap, (cost + (3 if fault else 0), audit + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


def plain_report(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) of (turn, role, text) rows."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, rows = set(), []
    for *_, role, text in turns:
        told = text.strip(SPACE)
        fault = "blank" if not told else "duplicate" if (role, text) in seen else "truncated" if told[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for known, t, *_ in turns if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = plain_repair(rows)
    return (gaps, *(sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_turns(seed, conversations, longest):
    """Invented turns with every fault, repeated and null turn numbers, and unknown roles."""
    pick = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well", " \n", None, "Why? ", "é.\n", "a.", "b.", "c.", "d."]
    return [(c or None, pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts)) for c in range(conversations) for _ in range(pick.randint(1, longest))]


@pytest.mark.parametrize("block,longest", [(1 << 12, 14), (4, 60)])
def test_repairs_equal_plain_search(spark, monkeypatch, block, longest):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rows = made_up_turns(block, 80, longest)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1)).withColumn("cost", F.lit("x"))
    report, repaired = turn_repair.repair(turns)
    digests = {r.conv_id: r.sha256 for r in turn_repair.conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    want = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want


def test_long_runs():
    assert turn_repair.plan("u" * 1000, states=[0]) == [("Kr" * 500, 3, 1500)]
    assert turn_repair.plan("x" * 1000 + "u", states=[0]) == [("D" * 1000 + "Ki", 3, 4003)]


def test_no_turns(spark):
    report, repaired = turn_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and turn_repair.conversation_digests(repaired).count() == 0
