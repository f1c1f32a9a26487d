"""Benchmark items found in documents, small edits included.

If a text holds an item with at most k edits, then of k + 1 pieces of the item at least
one stands in it unchanged. Exact piece hits are found in one pass over each text; the
surrounding stretch is then verified with Myers' bit-parallel edit distance. Short items
have to stand in the text unchanged, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakekit.llm.text_blocks import annotate

#: Characters of benchmark text that are held in memory at once; more come in further passes.
PASS_CHARS = 4_000_000
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters: written without spaces, so a word
#: may begin or end at any of them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length with their places in the item."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def best_distance(item: str, text: str, masks: dict[str, int] | None = None) -> int:
    """Least edit distance of ``item`` to any stretch of ``text``: one bit of an integer for
    each character of the item, so that a column of the distance table is a few operations."""
    masks = letter_masks(item) if masks is None else masks
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for letter in text:
        equal = masks.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
            best = min(best, score)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return best


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << i
    return masks


def in_word(letter: str) -> bool:
    return unicodedata.category(letter)[0] in "LMN" and not UNSPACED.match(letter)


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` runs across either end of the stretch."""
    return not any(0 < i < len(text) and in_word(text[i - 1]) and in_word(text[i]) for i in (start, end))


class ItemMatcher:
    """Finds all of some items in a text, those below ``least_chars`` only as exact whole words."""

    def __init__(self, items: list[tuple[int, str]], error_share: float, least_chars: int):
        self.least_chars = least_chars
        self.items = [(key, text, int(len(text) * error_share) if len(text) >= least_chars else 0, letter_masks(text)) for key, text in items]
        self.pieces = ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget, _) in enumerate(self.items):
            for place, piece in pieces(text, budget):
                owners.setdefault(piece, []).append((i, place))
        for piece, where in owners.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item keys with their least distance, for items within their error budget."""
        found: dict[int, int] = {}
        checked: set[tuple[int, int]] = set()
        for end, (length, where) in self.pieces.iter(text):
            for i, place in where:
                key, item, budget, masks = self.items[i]
                start = end + 1 - length - place
                if found.get(key) == 0 or (i, start) in checked:
                    continue
                if len(item) < self.least_chars:  # its only piece is the whole item
                    if whole_words(text, start, end + 1):
                        found[key] = 0
                    continue
                checked.add((i, start))
                if text.startswith(item, max(0, start)) and start >= 0:
                    found[key] = 0
                    continue
                # Where the item would begin is known to within the budget.
                distance = best_distance(item, text[max(0, start - budget) : start + len(item) + budget], masks)
                if distance <= budget:
                    found[key] = min(distance, found.get(key, distance))
        return found


def normal(text: F.Column) -> F.Column:
    """Lower case with single spaces, so that line breaks and capitals make no difference."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def item_passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of ``PASS_CHARS`` characters, read one by one."""
    picked = benchmark.select(F.col(item_col), normal(F.col(text_col).cast("string")).alias("text")).filter("text <> ''").distinct()
    items, size = [], 0
    for key, text in picked.toLocalIterator():
        items.append((key, text))
        size += len(text)
        if size >= PASS_CHARS:
            yield items
            items, size = [], 0
    if items:
        yield items


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", error_share: float = 0.05, least_chars: int = 40, keep: list[str] | None = None
) -> DataFrame:
    """Add ``leaks`` to every row: the benchmark items that its text holds, as (item, distance).

    An item counts as held if some stretch of the text differs from it by at most
    ``error_share`` of its length in edits. White space and case are ignored. Items below
    ``least_chars`` characters count only if they stand there unchanged, as whole words, since
    other texts resemble them by chance. Null and empty texts hold nothing. The benchmark goes to the tasks in passes of bounded size;
    documents are never shuffled. Other columns (or those in ``keep``) stay.
    """
    taken = {c.lower() for c in docs.columns}
    more = next(name for i in count() if (name := f"more{i}") not in taken)
    found = f"array<struct<item:{benchmark.schema[item_col].dataType.simpleString()},distance:int>>"
    key_type = to_arrow_type(benchmark.schema[item_col].dataType)
    kept = [c for c in (docs.columns if keep is None else keep) if c != "leaks"]
    marked = docs.withColumn("leaks", F.array().cast(found))
    for items in item_passes(benchmark, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def work(part: pa.RecordBatch, shared=shared, ready=[]) -> list[pa.Array]:
            if not ready:  # once per task, for all its blocks
                ready.append(ItemMatcher(shared.value, error_share, least_chars))
            hits = [ready[0].find(text.as_py() or "") for text in part.column("text")]
            keys = pa.array([key for hit in hits for key in hit], key_type)
            distances = pa.array([d for hit in hits for d in hit.values()], pa.int32())
            ends = np.cumsum([0, *map(len, hits)]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([keys, distances], ["item", "distance"]))]

        step = annotate(marked, {"text": normal(F.col(text_col).cast("string"))}, f"{more} {found}", work, list(dict.fromkeys([*kept, text_col, "leaks"])))
        marked = step.withColumn("leaks", F.concat("leaks", more)).drop(more)
    return marked.select(*kept, "leaks")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row (id, item, distance) for each benchmark item in each document; see mark_leaks."""
    marked = mark_leaks(docs, benchmark, keep=[id_col], **options)
    return marked.select(id_col, F.explode("leaks").alias("leak")).select(id_col, F.col("leak.item").alias("item_id"), "leak.distance")
