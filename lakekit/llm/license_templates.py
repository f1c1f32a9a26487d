"""Licence notices found by templates with optional and replaceable regions.

A template is the notice's wording with markup: ``[...]`` may be left out, ``{name:n}``
stands for one to n words of any kind, everything else must be there word for word. It is
compiled into an automaton over words. A text is scanned only where a template's first
word stands; all other work is array arithmetic over the whole block of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.license_texts import WHOLE_TEXTS
from lakekit.llm.text_blocks import TextBlock, fingerprint, text_slices

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Phrases that give a label wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices by label. Wording in lower case, words as the scan sees them.
TEMPLATES = (
    ("mit", "[released] [distributed] [licensed] under the [terms of the] mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files [the software] to deal in the software without restriction",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc [sa] [nd] {version:2}"),
    ("cc-by-nc", "licensed under [a] [the] creative commons attribution noncommercial [{version:3}] [international] license"),
    ("cc-by", "licensed under [a] [the] creative commons attribution [{version:3}] [international] license"),
    ("gpl", "licensed under the [terms of the] gnu general public license [version {version:2}]"),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    ),
    ("reserved", "copyright [c] {holder:8} all rights reserved"),
    *WHOLE_TEXTS,
)


def compile_template(markup: str) -> list[tuple]:
    """Steps of a template: ("word", w), ("any", n), ("skip", steps ahead)."""
    steps: list[tuple] = []
    opened: list[int] = []
    for token in re.findall(r"\[|\]|\{[^}]*\}|[^\s\[\]{}]+", markup):
        if token == "[":
            opened.append(len(steps))
            steps.append(())
        elif token == "]":
            at = opened.pop()
            steps[at] = ("skip", len(steps) - at)
        elif token[0] == "{":
            steps.append(("any", int(token[1:-1].partition(":")[2] or 1)))
        else:
            steps.append(("word", int(fingerprint(token.encode()))))
    return steps


def first_words(steps: list[tuple], at: int = 0) -> set[int]:
    """Fingerprints of the words that an accepted place can begin with."""
    kind, value = steps[at]
    if kind == "word":
        return {value}
    if kind == "skip":
        return first_words(steps, at + 1) | first_words(steps, at + value)
    raise ValueError("a template can't begin with a replaceable region")


def accepts(steps: list[tuple], words: np.ndarray, at: int) -> bool:
    """Whether the automaton reaches its end on the words from ``at`` on."""
    active = {(0, 0)}
    position = at
    while active:
        after, todo = set(), list(active)
        seen = set(todo)
        while todo:
            step, used = todo.pop()
            if step == len(steps):
                return True
            kind, value = steps[step]
            free = [(step + 1, 0), (step + value, 0)] if kind == "skip" else [(step + 1, 0)] if kind == "any" and used else []
            for state in free:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
            if position < len(words):
                if kind == "word" and int(words[position]) == value:
                    after.add((step + 1, 0))
                elif kind == "any" and used < value:
                    after.add((step, used + 1))
        active, position = after, position + 1
    return False


@lru_cache(maxsize=4)
def _compiled(templates: tuple) -> tuple[list[tuple[str, list[tuple], set[int]]], np.ndarray]:
    ready = [(label, steps := compile_template(markup), first_words(steps)) for label, markup in templates]
    return ready, np.array(sorted({w for _, _, first in ready for w in first}), np.uint64)


def _scan(texts: pa.Array, templates: tuple) -> dict[str, list]:
    block = TextBlock(texts, lower=True)
    starts, ends, first = block.spans(WORD_BYTES[block.data])
    words = block.fingerprints(starts, ends)
    owner = np.repeat(np.arange(len(block)), np.diff(first))
    n = len(block)
    out = {
        "n_words": np.diff(first),
        "n_base": np.zeros(n, np.int64),
        "first_word": [None] * n,
        "last_word": [None] * n,
        "base": [set() for _ in range(n)],
        "found": [set() for _ in range(n)],
    }
    for phrase, label in PHRASES.items():
        parts = [fingerprint(w.encode()) for w in phrase.split()]
        count = max(0, len(words) - len(parts) + 1)
        hit = np.ones(count, bool)
        for k, part in enumerate(parts):
            hit &= words[k : k + count] == part
        hit &= owner[:count] == owner[len(parts) - 1 : len(parts) - 1 + count]
        for at in np.flatnonzero(hit).tolist():
            doc, place = int(owner[at]), at - int(first[owner[at]])
            out["n_base"][doc] += 1
            out["base"][doc].add(label)
            out["first_word"][doc] = place if out["first_word"][doc] is None else min(place, out["first_word"][doc])
            out["last_word"][doc] = place if out["last_word"][doc] is None else max(place, out["last_word"][doc])
    ready, anchors = _compiled(templates)
    near = anchors[np.minimum(np.searchsorted(anchors, words), len(anchors) - 1)] == words
    for at in np.flatnonzero(near).tolist():
        doc = int(owner[at])
        own, word = words[at : first[doc + 1]], int(words[at])
        for label, steps, begins in ready:
            if label not in out["found"][doc] and word in begins and accepts(steps, own, 0):
                out["found"][doc].add(label)
    return out


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple = TEMPLATES) -> DataFrame:
    """One row per document with the licences its text names.

    ``n_base``, ``first_word`` and ``last_word`` count and place the plain phrases (words
    from 0; null without one), ``base_labels`` and ``labels`` are sorted, distinct and joined
    by commas (empty without one). ``score`` is 1 where a template accepts the text, 0.5
    where only a phrase is found, else 0. Null and empty texts have no words and no labels.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = ["n_words long", "n_base long", "first_word long", "last_word long", "base_labels string", "labels string", "score double"]
    schema = f"id {picked.schema['id'].dataType.simpleString()}, " + ", ".join(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = _scan(part.column("text"), templates)
            both = [a | b for a, b in zip(found["base"], found["found"])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    *(pa.array(found[c], pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")),
                    pa.array([",".join(sorted(x)) for x in found["base"]], pa.string()),
                    pa.array([",".join(sorted(x)) for x in both], pa.string()),
                    pa.array([1.0 if t else 0.5 if b else 0.0 for t, b in zip(found["found"], found["base"])], pa.float64()),
                ],
                ["id", *(c.split()[0] for c in columns)],
            )

    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
