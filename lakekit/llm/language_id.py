"""Language identification with bit-sliced Bloom filters of n-grams.

Every cell of the filter is an integer with one bit per language. An n-gram is looked up
in two cells, and the bits set in both name all the languages that contain it. Counting
the bits over a text and taking off what the filter sets by chance gives each language's
share of known n-grams; the largest decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.stored import stored
from lakekit.llm.text_blocks import TextBlock, annotate, text_slices

#: Letters in lower case, every other ASCII character a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
GRAM = 4
UNKNOWN = "und"


def grams(data: np.ndarray) -> np.ndarray:
    """The 4-byte n-gram that begins at each byte but the last three."""
    b = LETTERS[data].astype(np.uint32)
    return b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)


@dataclass
class LanguageFilter:
    """``planes[i // 64][slot]`` has bit ``i % 64`` set if ``languages[i]`` put an n-gram
    there; ``by_chance[i]`` is the share of unknown n-grams that seem to belong to it."""

    languages: list[str]
    planes: list[np.ndarray]
    by_chance: np.ndarray

    def slots(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shift = np.uint32(33 - len(self.planes[0]).bit_length())
        return (found * np.uint32(0x9E3779B1)) >> shift, ((found ^ found >> np.uint32(15)) * np.uint32(0x85EBCA77)) >> shift

    def containing(self, found: np.ndarray) -> list[np.ndarray]:
        """The bitmasks of languages containing each n-gram."""
        one, two = self.slots(found)
        return [cells[one] & cells[two] for cells in self.planes]


def has_language(masks: list[np.ndarray], i: int) -> np.ndarray:
    plane = masks[i // 64]
    return (plane >> plane.dtype.type(i % 64)) & plane.dtype.type(1)


def build_filter(known: list[tuple[str, np.ndarray]]) -> LanguageFilter:
    """A filter of (language, n-grams), with 16 cells or more for each n-gram of the largest."""
    most = max((len(found) for _, found in known), default=1)
    kind = np.uint8 if len(known) <= 8 else np.uint64
    size = 1 << max(10, (16 * most).bit_length())
    out = LanguageFilter([name for name, _ in known], [np.zeros(size, kind) for _ in range(len(known) // 64 + 1)], np.zeros(len(known)))
    for i, (_, found) in enumerate(known):
        for slots in out.slots(found):
            out.planes[i // 64][slots] |= kind(1 << i % 64)
        out.by_chance[i] = has_language(out.planes, i).mean() ** 2
    return out


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", max_docs: int = 20_000, least_share: float = 2e-5) -> LanguageFilter:
    """Learn the n-grams of each language from labelled documents.

    All documents of a language are used if it has at most ``max_docs``, and otherwise about
    that many, picked by a hash. So a rare language is learned however large the table is, and
    the sample grows with the number of languages only. An n-gram belongs to a language if it
    makes up ``least_share`` of its n-grams, so a language has 1 / least_share of them at most,
    which bounds what reaches the driver. Without labelled text the filter knows no language.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    named = named.filter("lang is not null and text is not null")
    shares = named.groupBy("lang").agg((F.lit(float(max_docs)) / F.count("*")).alias("share"))
    place = F.shiftrightunsigned(F.xxhash64(F.col("id").cast("string"), "text"), 11) / F.lit(2.0**53)  # from 0 to below 1
    picked = named.join(F.broadcast(shares), "lang").filter(place < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, "text"):
            langs = np.asarray(part.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = part.filter(pa.array(langs == lang))
                found, n = np.unique(_joined_grams(own.column("text")), return_counts=True)
                if lang in sums:
                    both = np.concatenate([sums[lang][0], found])
                    found, at = np.unique(both, return_inverse=True)
                    n = np.bincount(at, np.concatenate([sums[lang][1], n]), len(found)).astype(np.int64)
                sums[lang] = found, n
        for lang, (found, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    counts = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stored(counts, "ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * least_share)
    rows = common.groupBy("lang", "total").agg(F.collect_list("gram").alias("grams")).orderBy(F.desc("total"), "lang").collect()
    return build_filter([(r.lang, np.array(r.grams, np.uint32)) for r in rows])


def _joined_grams(texts: pa.Array) -> np.ndarray:
    block = TextBlock(texts)
    if len(block.data) < GRAM:
        return np.zeros(0, np.uint32)
    found, whole = grams(block.data), np.ones(len(block.data) - GRAM + 1, bool)
    for k in range(1, GRAM):  # none runs from one text into the next
        at = block.bounds[1:-1] - k
        whole[at[(at >= 0) & (at < len(whole))]] = False
    return found[whole]


def predict(texts: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    block = TextBlock(texts)
    n, data = len(block), block.data
    shares = np.zeros((len(model.languages), n))
    if len(data) >= GRAM and model.languages:
        masks, count = model.containing(grams(data)), len(data) - GRAM + 1
        first = np.minimum(block.bounds[:-1], count)
        last = np.maximum(np.minimum(block.bounds[1:] - GRAM + 1, count), first)
        total = np.maximum(last - first, 1)
        for i, chance in enumerate(model.by_chance):
            sums = np.zeros(count + 1, np.int64)
            np.cumsum(has_language(masks, i), out=sums[1:])
            shares[i] = ((sums[last] - sums[first]) / total - chance) / max(1e-9, 1 - chance)
    plain = block.sums(((data | 32) >= 97) & ((data | 32) <= 122)) > 0
    wide = block.sums(data >= 128) > 0
    best = shares.argmax(axis=0) if model.languages else np.zeros(n, int)
    names, scores = [], np.zeros(n)
    for i in range(n):
        if model.languages and (plain[i] or wide[i] and any(c.isalpha() for c in texts[i].as_py())):
            names.append(model.languages[best[i]])
            scores[i] = min(1.0, max(0.0, shares[best[i], i]))
        else:
            names.append(UNKNOWN)
    return names, scores


def identify(docs: DataFrame, model: LanguageFilter, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, keeping its other columns (or ``keep``).

    The language is ``und`` with score 0 if the text is null or has no letter. Only the text
    is looked at. Equal scores go to the language with more training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        names, scores = predict(part.column("text"), shared.value)
        return [pa.array(names, pa.string()), pa.array(scores)]

    return annotate(docs, {"text": F.col(text_col).cast("string")}, "lang_pred string, score double", work, keep)
