"""Credentials in texts, found by patterns and an inverted index of trigrams.

A pattern such as ``(token|secret)=[a-z]+`` can only match where all trigrams of ``token`` or
all of ``secret`` occur. These needs are derived from each pattern. The index has a posting
list for every trigram that some pattern needs, kept as bitmaps over the documents; and-ing
and or-ing them leaves the candidates, and only those are searched. A pattern without such
trigrams is searched for in every text. All work is DataFrame functions.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex  # the standard library's own view of a pattern
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.stored import stored


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


_NAMED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: In order: of secrets that start together, the earlier kind comes first.
RULES = (
    Rule("assign", _NAMED, 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN (?:[A-Z0-9]+ ){0,4}PRIVATE KEY-----"),
    Rule("code_host", "gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", "xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", "AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)

#: Bits of one bitmap, and how many documents share it. Two documents with one bit only make one more candidate.
BITS, DOCS = 1 << 15, 1 << 13
_GAP, _MOST = "\0", 64


def _texts(tree) -> set[str]:
    """What a pattern can match, one string for each choice; a gap stands for anything."""
    found = {""}
    for kind, value in tree:
        kind = str(kind)
        if kind == "LITERAL":
            part = {chr(value)}
        elif kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(v) for _, v in value}
        elif kind == "BRANCH":
            part = set().union(*map(_texts, value[1]))
        elif kind == "SUBPATTERN":
            part = _texts(value[-1])
        elif kind == "MAX_REPEAT" and value[1] == 1:
            part = _texts(value[2]) | ({""} if value[0] == 0 else set())
        elif kind == "MAX_REPEAT" and value[0]:
            part = {text + _GAP for text in _texts(value[2])}
        elif kind in ("AT", "ASSERT", "ASSERT_NOT"):
            part = {""}
        else:
            part = {_GAP}
        if len(found) * len(part) > _MOST:
            part = {_GAP}
        found = {a + b for a, b in product(found, part)}
    return found


def _cover(piece: str) -> list[str]:
    """Every third trigram of a text, and the last one: as few as cover all its letters."""
    starts = [*range(0, len(piece) - 2, 3), len(piece) - 3] if len(piece) > 2 else []
    return [piece[i : i + 3] for i in starts]


def trigram_needs(pattern: str) -> list[frozenset[str]]:
    """A text that matches has all trigrams of one of these sets, in lower case.

    Empty if the pattern can match without any certain trigram."""
    needs = {frozenset(g for piece in text.lower().split(_GAP) for g in _cover(piece)) for text in _texts(regex.parse(pattern))}
    if frozenset() in needs:
        return []
    return sorted((n for n in needs if not any(other < n for other in needs)), key=sorted)


def _place(rows: DataFrame, text: str) -> DataFrame:
    """Give each row a bitmap (``bucket``) and a bit in it, by a hash."""
    buckets = rows.count() // DOCS + 1
    hashed = F.xxhash64("key", text)
    return rows.withColumns({"bucket": F.pmod(hashed, F.lit(buckets)), "bit": F.pmod(F.shiftright(hashed, 32), F.lit(BITS))})


def posting_lists(placed: DataFrame, grams: list[str]) -> DataFrame:
    """(gram, bucket, docs): which texts of a bucket hold a trigram, as a bitmap. ``gram`` counts from 0."""
    low = F.lower("text")
    held = placed.select("bucket", "bit", F.array_compact(F.array(*[F.when(F.contains(low, F.lit(g)), F.lit(i)) for i, g in enumerate(grams)])).alias("grams"))
    # A bucket's rows meet first, so that each bitmap is built once and not in every task.
    single = held.filter(F.size("grams") > 0).repartition("bucket").select("bucket", "bit", F.explode("grams").alias("gram"))
    return single.groupBy("gram", "bucket").agg(F.bitmap_construct_agg("bit").alias("docs"))


def candidates(postings: DataFrame, grams: list[str], needs: dict[int, list[frozenset[str]]]) -> DataFrame:
    """(bucket, found): for each rule with ``needs``, the bitmap of documents that may match."""
    options = [(rule, need) for rule, sets in needs.items() for need in sets]
    uses = F.array(*[F.array(*[F.lit(o) for o, (_, need) in enumerate(options) if g in need]) for g in grams])
    all_of = postings.select("bucket", "docs", F.explode(F.get(uses, F.col("gram"))).alias("option")).groupBy("option", "bucket").agg(F.bitmap_and_agg("docs").alias("docs"), F.count("*").alias("lists"))
    wanted = F.get(F.array(*[F.lit(len(need)) for _, need in options]), F.col("option"))
    rule = F.get(F.array(*[F.lit(rule) for rule, _ in options]), F.col("option"))
    any_of = all_of.filter(F.col("lists") == wanted).groupBy("bucket", rule.alias("rule")).agg(F.bitmap_or_agg("docs").alias("docs"))
    return any_of.groupBy("bucket").agg(F.collect_list(F.struct("rule", "docs")).alias("found"))


def _has_bit(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1


def _totals(values: Column, start: Column) -> Column:
    empty = F.array().cast("array<long>")
    zero = F.struct(start.cast("long").alias("sum"), empty.alias("all"))
    return F.aggregate(values, zero, lambda a, v: F.struct((a["sum"] + v).alias("sum"), F.concat(a["all"], F.array(a["sum"] + v)).alias("all")), lambda a: a["all"])


def running_totals(values: Column, width: int = 512) -> Column:
    """Sums of an array's first 1, 2, 3 ... values. It goes in pieces, since each step copies the sums before it."""
    pieces = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(width)), lambda i: F.slice(values, i, width))
    sums = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0).cast("long"), lambda a, v: a + v))
    return F.flatten(F.zip_with(pieces, F.zip_with(_totals(sums, F.lit(0)), sums, lambda total, own: total - own), _totals))


_SPANS = "array<struct<start:long,order:int,end:long,kind:string>>"


def _spans(hits: Column, order: int, rule: Rule) -> Column:
    """Places of one rule's matches: a match starts after all gaps and matches before it."""
    sizes = F.transform(hits, lambda m: F.length(m).cast("long"))
    gaps = F.transform(F.split("text", rule.pattern, -1), lambda g: F.length(g).cast("long"))
    steps = F.zip_with(gaps, F.concat(F.array(F.lit(0).cast("long")), sizes), lambda gap, before: gap + before)
    starts = running_totals(F.slice(steps, 1, F.size(hits)))
    spans = F.zip_with(starts, hits, lambda start, m: F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(m)).alias("end"), m.alias("match")))
    if rule.least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least)
    named = F.transform(spans, lambda s: F.struct(s["start"], s["order"], s["end"], F.lit(rule.kind).alias("kind")))
    return F.when(F.size(hits) > 0, named).otherwise(F.array().cast(_SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, order, end, kind), by start and then rule.

    Places count in characters from 0, the end is exclusive. Matches of one rule don't
    overlap. A null text counts as empty. ``key`` only spreads equal texts and may repeat or
    be null. A column called ``secrets`` is replaced; other columns pass through.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(key).alias("key"))
    needs = {i: need for i, rule in enumerate(rules) if (need := trigram_needs(rule.pattern))}
    grams = sorted({g for sets in needs.values() for need in sets for g in need})
    maybe = F.array().cast("array<int>")
    if needs:
        placed = _place(rows, "text")
        found = stored(candidates(posting_lists(placed, grams), grams, needs), "secret-candidates")
        rows = placed.join(found, "bucket", "left")
        maybe = F.coalesce(F.transform(F.filter("found", lambda f: _has_bit(f["docs"], F.col("bit"))), lambda f: f["rule"]), maybe)
    searched = rows.select("row", "text", maybe.alias("maybe"))
    none = F.array().cast("array<string>")
    hits = {i: F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)) for i, rule in enumerate(rules)}
    hits = {f"hits{i}": F.when(F.array_contains("maybe", i), h).otherwise(none) if i in needs else h for i, h in hits.items()}
    spans = [_spans(F.col(f"hits{i}"), i, rule) for i, rule in enumerate(rules)]
    return searched.withColumns(hits).select("row", F.array_sort(F.concat(*spans)).alias("secrets")).select("row.*", "secrets")


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
