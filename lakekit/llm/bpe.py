"""Byte-level BPE for whole corpora by merge replay.

Instead of encoding text after text, a task gathers the distinct words of all its texts
and replays the merges on them together: an inverted index leads from each mergeable pair
to the places where it stands, merges are applied in rank order, and each merge updates
only the neighbours of the places it touched. Every text is then assembled from its
words' ids. A block of words of any size takes as many steps as there are merges in use.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text_blocks import text_slices

#: How texts are split before merging; merges never cross these pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Text per replay: large, since the steps are shared by all words of a block.
REPLAY_BYTES = 6 << 20


class MergeTable:
    """The vocabulary's tokens and the pairs of tokens that merge into another one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:i]] * self.size + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.byte_pairs = self.lookup(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or NONE."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NONE)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and each word's number of ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        n = len(data)
        ends = np.cumsum(lengths)
        ids = np.append(self.byte_ids[data], np.int32(0))
        after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
        after[ends[lengths > 0] - 1] = n  # n: no neighbour
        before[(ends - lengths)[lengths > 0]] = n
        rank = np.full(n + 1, NONE, np.int32)
        if n > 1:
            rank[: n - 1] = self.byte_pairs[data[:-1].astype(np.int32) * 256 + data[1:]]
        rank[after == n] = NONE
        alive = np.ones(n + 1, bool)
        alive[n] = False

        index: dict[int, list[np.ndarray]] = defaultdict(list)
        queue: list[int] = []

        def add(places: np.ndarray) -> None:
            found = rank[places]
            order = np.argsort(found, kind="stable")
            found, places = found[order], places[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            begins = [0, *cuts.tolist()]
            for r, a, b in zip(found[begins].tolist(), begins, [*begins[1:], len(places)]):
                if r not in index:
                    heapq.heappush(queue, r)
                index[r].append(places[a:b])

        if len(places := np.flatnonzero(rank != NONE)):
            add(places)
        while queue:
            r = heapq.heappop(queue)
            lists = index.pop(r)
            places = lists[0] if len(lists) == 1 else np.concatenate(lists)
            places = places[rank[places] == r]
            if not len(places):
                continue
            right = after[places]
            if (rank[right] == r).any():  # runs such as "aaaa": leftmost first
                taken, blocked = [], set()
                for p in np.unique(places).tolist():
                    if p not in blocked:
                        taken.append(p)
                        blocked.add(int(after[p]))
                places = np.array(taken, np.int64)
                right = after[places]
            far, left = after[right], before[places]
            ids[places] = r
            alive[right] = False
            rank[right] = NONE
            after[places] = far
            before[far] = places
            rank[places] = np.where(far < n, self.lookup(ids[places], ids[far]), NONE)
            left = left[left < n]
            left = left[alive[left]]
            rank[left] = self.lookup(ids[left], ids[after[left]])
            touched = np.concatenate([places, left])
            touched = touched[rank[touched] != NONE]
            if len(touched):
                add(touched)
        kept = np.zeros(n + 1, np.int64)
        np.cumsum(alive[:n], out=kept[1:])
        return ids[:n][alive[:n]], kept[ends] - kept[ends - lengths]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def parse_ranks(lines: list[str]) -> dict[bytes, int]:
    """A rank file's lines, each a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    """The merge table of a rank file, built once per process."""
    with open(path, encoding="ascii") as f:
        return MergeTable(parse_ranks(f.readlines()))


class Encoded:
    """Ids of the texts of one Arrow column; a null text is an empty one."""

    def __init__(self, texts: pa.Array, table: MergeTable, pattern: regex.Pattern):
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        number, parts = numbers.__getitem__, []
        for text in texts:
            pieces = pattern.findall(text.as_py() or "")
            parts.append(np.fromiter(map(number, pieces), np.int32, len(pieces)))
        ids, counts = table.replay([w.encode() for w in numbers])
        starts = np.cumsum(counts) - counts
        self.n_tokens = np.array([int(counts[p].sum()) for p in parts], np.int64)
        self._parts, self._ids, self._starts, self._counts = parts, ids, starts, counts

    def __iter__(self) -> Iterator[np.ndarray]:
        for part in self._parts:
            yield gather(self._ids, self._starts[part], self._counts[part])


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (over the ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` (over the bytes decoded from the ids) and,
    with ``keep_ids``, ``token_ids``. Null texts are encoded as empty ones; repeated rows stay.
    ``ranks_path`` is read by every executor process.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", token_ids array<int>" if keep_ids else ""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pattern = merge_table(ranks_path), regex.compile(SPLIT_PATTERN)
        for part in text_slices(batches, "text", REPLAY_BYTES):
            encoded = Encoded(part.column("text"), table, pattern)
            digests, decoded, lists = [], [], []
            for ids in encoded:
                digests.append(hashlib.sha256(ids.astype("<u4")).hexdigest())
                decoded.append(hashlib.sha256(table.decode(ids)).hexdigest())
                if keep_ids:
                    lists.append(ids)
            columns = [part.column("id"), pa.array(encoded.n_tokens), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            if keep_ids:
                columns.append(pa.array(lists, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][: len(columns)])

    return picked.mapInArrow(run, schema).withColumnRenamed("id", id_col)
