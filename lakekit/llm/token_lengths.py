"""Token counts answered from an exact histogram of encoded lengths.

Documents are reduced to one row per encoded length. Sums over the longer lengths then
answer, for every context limit at once, how many documents exceed it, how many tokens
remain after truncation, and where the quantiles lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.bpe import SPLIT_PATTERN, Encoded, merge_table, parse_ranks
from lakekit.llm.stored import stored
from lakekit.llm.text_blocks import text_slices

#: Lengths per band; running sums are made within bands and over band totals.
BAND = 4096
#: Longer texts are encoded by merge replay: a run of a million spaces overflows the tokenizer library's stack.
LONG_CHARS = 1 << 18


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    with open(path, encoding="ascii") as f:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(f.readlines()), special_tokens={})


def encoded_lengths(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``n_tokens`` of every text, null ones 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(ranks_path).encode_ordinary

        def count(text: str) -> int:
            if len(text) < LONG_CHARS:
                return len(encode(text))
            return int(Encoded(pa.array([text]), merge_table(ranks_path), regex.compile(SPLIT_PATTERN)).n_tokens[0])

        for part in text_slices(batches, "text"):
            counts = [count(text.as_py() or "") for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length in ``n_tokens`` with sums over this and longer ones.

    For a context limit of ``n_tokens``: ``docs_at_least`` documents fill it,
    ``tokens_at_least`` are theirs, ``truncated_tokens`` remain of the whole corpus when every
    document is cut to it, and ``quantile`` is the share of documents up to it. An empty
    table gives no rows.
    """
    counts = stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("docs")), "lengths")
    counts = counts.withColumn("band", F.floor(F.col("n_tokens") / BAND))
    counts = counts.withColumn("tokens", F.col("docs") * F.col("n_tokens"))
    longer = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = counts.groupBy("band").agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).select(
        "band",
        F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(every).alias("all_docs"),
        F.sum("tokens").over(every).alias("all_tokens"),
    )
    within = Window.partitionBy("band").orderBy(F.desc("n_tokens"))
    out = counts.join(bands, "band").select(
        "n_tokens",
        "docs",
        (F.col("docs_above") + F.sum("docs").over(within)).alias("docs_at_least"),
        (F.col("tokens_above") + F.sum("tokens").over(within)).alias("tokens_at_least"),
        "all_docs",
        "all_tokens",
    )
    kept = F.col("all_tokens") - F.col("tokens_at_least") + F.col("docs_at_least") * F.col("n_tokens")
    share = (F.col("all_docs") - F.col("docs_at_least") + F.col("docs")) / F.col("all_docs")
    return out.select("n_tokens", "docs", "docs_at_least", "tokens_at_least", kept.alias("truncated_tokens"), share.alias("quantile"))


def limit_report(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Truncated totals for any context limits, also ones that no document has exactly."""
    asked = histogram.sparkSession.createDataFrame([(x,) for x in limits], "context_limit long")
    cut = F.least("n_tokens", "context_limit") * F.col("docs")
    over = F.when(F.col("n_tokens") > F.col("context_limit"), F.col("docs")).otherwise(0)
    # A handful of limits stands beside each histogram row.
    each = histogram.select("n_tokens", "docs", F.explode(F.array(*map(F.lit, limits))).alias("context_limit"))
    sums = each.groupBy(F.col("context_limit").cast("long")).agg(F.sum(cut).alias("tokens_kept"), F.sum(over).alias("docs_cut"))
    return asked.join(sums, "context_limit", "left").fillna(0)
