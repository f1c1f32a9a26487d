"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document. The ledger stores the measurements and one
integer whose bits name the failed rules, so that a policy is only a bit mask: a new
version of a policy, or the effect of leaving one rule out, needs no text again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text_blocks import SPACE, TextBlock, text_slices, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_marks"]


@dataclass(frozen=True)
class Rule:
    """A rule fails where ``fails`` holds for the measurements; its bit never changes."""

    bit: int
    name: str
    fails: Callable[[], F.Column]


RULES = (
    Rule(0, "few_words", lambda: F.col("n_words") < 50),
    Rule(1, "repeated_windows", lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    Rule(2, "symbols", lambda: 100 * F.col("n_symbols") > 30 * F.col("n_words")),
    Rule(3, "repeated_lines", lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
    Rule(4, "long_words", lambda: F.col("word_chars") > 20 * F.col("n_words")),
    Rule(5, "capitals", lambda: 100 * F.col("n_capitals") > 50 * F.col("n_letters")),
    Rule(6, "shouting", lambda: 100 * F.col("n_marks") > 50 * F.col("n_words")),
)


def policy_mask(*names: str) -> int:
    """The bits of the named rules."""
    bits = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bits[name] for name in names)


#: Versioned policies: a document is kept if none of the policy's bits are set.
POLICIES = {
    "base": policy_mask("few_words", "repeated_windows"),
    "v1": policy_mask("few_words", "repeated_windows", "symbols", "capitals"),
    "v2": policy_mask(*(rule.name for rule in RULES)),
}


def _repeated(words: np.ndarray, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    grams = windows(words, width)
    if len(grams) < 2:
        return 0
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams)
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[hit + k] = True
    return int(covered.sum())


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text (all 0 for a null or empty one)."""
    block = TextBlock(texts)
    data, n = block.data, len(block)
    word = ~SPACE[data]
    starts, ends, first = block.spans(word)
    words = block.fingerprints(starts, ends)
    line_starts, line_ends, first_line = block.spans(data != 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, side="right")
    lines = block.fingerprints(line_starts, line_ends)
    out = {
        "n_words": np.diff(first),
        "word_chars": block.sums(word & ((data & 0xC0) != 0x80)),
        "n_symbols": block.sums(SYMBOLS[data]),
        "n_dup_lines": np.zeros(n, np.int64),
        "n_repeat_words": np.zeros(n, np.int64),
        "n_lines": np.zeros(n, np.int64),
        "n_letters": block.sums(((data | 32) >= 97) & ((data | 32) <= 122)),
        "n_capitals": block.sums((data >= 65) & (data <= 90)),
        "n_marks": block.sums((data == 33) | (data == 63)),
    }
    for i in range(n):
        own = lines[first_line[i] : first_line[i + 1]][has_word[first_line[i] : first_line[i + 1]]]
        out["n_lines"][i] = len(own)
        out["n_dup_lines"][i] = len(own) - len(np.unique(own)) if len(own) > 1 else 0
        out["n_repeat_words"][i] = _repeated(words[first[i] : first[i + 1]])
    return out


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, measurements and ``failed_bits``.

    Words are runs of bytes other than ASCII white space. A null or empty text measures 0
    everywhere, and so fails only ``few_words``. Repeated ids stay repeated rows; other
    columns are ignored. No shuffle: documents are measured where they are read.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            values = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(pa.array(values[m], pa.int64()) for m in MEASURES)], ["id", *MEASURES]
            )

    bits = sum((F.when(rule.fails(), F.lit(1 << rule.bit)).otherwise(F.lit(0)) for rule in RULES), F.lit(0))
    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col).withColumn("failed_bits", bits.cast("long"))


def apply_policy(ledger: DataFrame, mask: int, name: str = "kept") -> DataFrame:
    """Mark the documents that fail none of the policy's rules."""
    return ledger.withColumn(name, F.col("failed_bits").bitwiseAND(F.lit(mask)) == 0)


def ablations(ledger: DataFrame, mask: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would return if
    it alone were left out. Counts come from one aggregation over distinct bit patterns."""
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(
        *(F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in RULES if mask >> r.bit & 1)
    )
    each = patterns.select("bits", "count", F.explode(rules).alias("r")).filter(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    alone = F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)
    return each.groupBy(F.col("r.rule").alias("rule")).agg(F.sum("count").alias("failed"), F.sum(alone).alias("failed_alone"))
