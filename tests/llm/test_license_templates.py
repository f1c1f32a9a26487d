"""Templates find what a regular expression made from the same markup finds."""

import random
import re

from lakekit.llm.license_templates import TEMPLATES, license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[|\]|\{[^}]*\}|[^\s\[\]{}]+")


def expression(markup):
    """Each word with a space after it; optional parts as groups, replaceable ones as repeats."""
    def piece(token):
        if token in "[]":
            return "(?:" if token == "[" else ")?"
        return r"(?:\S+ ){1,%s}" % token[1:-1].partition(":")[2] if token[0] == "{" else re.escape(token) + " "
    return re.compile(r"(?<!\S)" + "".join(map(piece, MARKUP.findall(markup))))


def written_out(markup, rng):
    """A made-up text that the template accepts: some optional parts left out, regions filled."""
    while "[" in markup:
        markup = re.sub(r"\[([^\[\]]*)\]", lambda m: m[1] if rng.random() < 0.5 else "", markup)
    words = MARKUP.findall(markup)
    return [w for t in words for w in (["acme"] * rng.randint(1, int(t[1:-1].partition(":")[2])) if t[0] == "{" else [t])]


def test_labels_equal_expressions(spark):
    rng = random.Random(11)
    texts = []
    for _, markup in TEMPLATES * 8:
        words = written_out(markup, rng)
        change = rng.randrange(4)
        if change == 1:
            words[rng.randrange(len(words))] = "changed"
        elif change == 2:
            del words[rng.randrange(len(words))]
        elif change == 3:
            words = words[: len(words) // 2] + written_out(rng.choice(TEMPLATES)[1], rng)
        words = ["intro", *words, "end"]
        texts.append("".join(w.title() + rng.choice([" ", ", ", "\n", ' "']) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    got = {r.doc_id: (r.labels, r.base_labels, r.score) for r in license_scan(docs).collect()}
    patterns = [(label, expression(markup)) for label, markup in TEMPLATES]
    for i, text in enumerate(texts):
        plain = " ".join(WORD.findall(text.lower())) + " "
        found = {label for label, pattern in patterns if pattern.search(plain)}
        labels, base, score = got[i]
        assert set(filter(None, labels.split(","))) == found | set(filter(None, base.split(",")))
        assert (score == 1.0) == bool(found)
    assert {"mit-text", "isc-text", "bsd-text"} <= {label for labels, _, _ in got.values() for label in labels.split(",")}
