"""Whole-block arithmetic on the UTF-8 bytes of many texts at once.

An Arrow string column holds its texts back to back in one buffer. The functions here
find words and lines and fingerprint them with array operations over that buffer, so no
Python code runs per word. A block holds about half a megabyte of text (a longer text is a
block of its own), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 19
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        steps = np.full(size + 1, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class TextBlock:
    """Texts of one block: ``data`` (bytes), and text i at ``data[bounds[i]:bounds[i + 1]]``.

    A null text has no bytes and ``valid[i]`` false.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[bounds[0] : bounds[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.bounds = bounds.astype(np.int64) - int(bounds[0])
        self.valid = np.asarray(texts.is_valid())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes where ``inside`` holds, never across texts.

        Returns starts, ends, and for each text the index of its first run (one more
        entry closes the last text).
        """
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.bounds[1:] > self.bounds[:-1]
        begins, ends = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[begins], last[ends] = inside[begins], inside[ends]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the byte strings ``data[start:end]``."""
        powers, inverses = _powers(max(BLOCK_BYTES * 2, 1 << int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * powers[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of per-byte values in each text."""
        totals = np.zeros(len(values) + 1, np.int64)
        np.cumsum(values, out=totals[1:])
        return totals[self.bounds[1:]] - totals[self.bounds[:-1]]


def fingerprint(word: bytes) -> np.uint64:
    """The fingerprint that ``TextBlock.fingerprints`` gives this byte string."""
    block = TextBlock(pa.array([word], pa.binary()))
    return block.fingerprints(np.array([0]), np.array([len(word)]))[0]


def split_batch(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes; a longer text comes alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch(batch, column, size)
        del batch
        pa.default_memory_pool().release_unused()  # a worker outlives its task


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of ``width`` consecutive words, one for each start that has them all."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9FB21C651E98DF25) + words[k : k + count]
    return mix(total + np.uint64(width))


def annotate(rows: DataFrame, inputs: dict[str, Column], outputs: str, work: Callable[[pa.RecordBatch], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """Add computed columns to every row, without a shuffle.

    ``work`` gets the ``inputs`` (one is called text) a block at a time and returns the
    columns that ``outputs`` declares. Other columns of the rows, or those in ``keep``, pass
    through; columns that are called like an output are replaced.
    """
    added = StructType.fromDDL(outputs)
    kept = [c for c in (rows.columns if keep is None else keep) if c not in added.names]
    given = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *(c.alias(name) for name, c in inputs.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("row"), *work(part)], ["row", *added.names])

    return given.mapInArrow(run, StructType([given.schema["row"], *added.fields])).select("row.*", *added.names)
