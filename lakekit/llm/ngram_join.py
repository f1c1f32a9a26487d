"""Near duplicates by the Jaccard similarity of word n-grams.

A text is the set of its distinct word n-grams. Texts meet in tiles: a tile holds texts
that agree in three minima of the set under random orders and whose sizes lie in
neighbouring bands. Within a tile, a hashed bitmap of either set bounds their overlap from
above by counting differing bits, and only pairs that the bound admits are decided, by
exact intersection of the sorted sets.

Two sets of similarity 0.8 share no tile with a chance of 5 in 10 billion (30 tiles each,
agreeing with 0.8 ** 3); more similar ones far less. Large groups of copies cost little:
equal sets are one node, texts are first compared with the most central text of each tile,
and then only texts that aren't connected yet are compared with each other. Tiles of many
texts are split into squares that several tasks share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.components import connected_components
from lakekit.llm.stored import stored
from lakekit.llm.text_blocks import SPACE, TextBlock, mix, text_slices, windows

WIDTH, PERCENT = 5, 80
TILES, MINIMA = 30, 3
BITMAP_WORDS = 16
#: Texts on either side of a square.
SIDE = 512
_ORDERS = mix(np.arange(1, TILES * MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def ngram_sets(texts: pa.Array, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct n-grams of each text as 64-bit fingerprints.

    A text with fewer words than ``width`` has its whole sequence as the only one; a text
    without words, or null, has none. Letters A-Z count as small ones.
    """
    block = TextBlock(texts, lower=True)
    starts, ends, first = block.spans(~SPACE[block.data])
    words = block.fingerprints(starts, ends)
    grams, out = windows(words, width), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        out.append(np.unique(grams[a : b - width + 1]) if b - a >= width else windows(words[a:b], b - a) if b > a else grams[:0])
    return out


def tile_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the keys of its tiles."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    short = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(sets), TILES), np.uint64)
    for tile in range(TILES):
        key = np.full(len(sets), tile + 1, np.uint64)
        for order in _ORDERS[tile * MINIMA : (tile + 1) * MINIMA]:
            key = mix(key + np.minimum.reduceat(short * order, starts))
        keys[:, tile] = key
    return keys


def bitmap(grams: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of n-grams falls on it. The bits in which two sets'
    bitmaps differ are never more than the n-grams in which the sets differ."""
    odd = np.bincount((grams % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        sets = ngram_sets(part.column("text"))
        full = [i for i, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        for i, row in zip(full, tile_keys([sets[i] for i in full]) if full else []):
            keys[i] = row.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array([bitmap(s) for s in sets], pa.list_(pa.int64())),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            ["id", "n", "sum_a", "sum_b", "bits", "keys"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets of the texts that their nodes stand for. Other texts may share the id."""
    for part in text_slices(batches, "text"):
        sets = ngram_sets(part.column("text"))
        own = pa.array([s.sum(dtype=np.uint64).astype(np.int64) == a.as_py() and mix(s).sum(dtype=np.uint64).astype(np.int64) == b.as_py() for s, a, b in zip(sets, part.column("sum_a"), part.column("sum_b"))], pa.bool_())
        yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "grams"]).filter(own)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()) if len(a) and len(b) else 0


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for one, two in zip(batch.column("grams_a"), batch.column("grams_b")):
            a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
            both = overlap(a, b)
            linked.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _may_link(a: str, b: str) -> F.Column:
    """Size and bitmap bounds: false only if two sets are surely less similar."""
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = F.aggregate(F.zip_with(f"{a}.bits", f"{b}.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    overlap_at_most = (n_a + n_b - differing) / 2
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & ((100 + PERCENT) * overlap_at_most >= PERCENT * (n_a + n_b))


def _square_pairs(square: np.ndarray, rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs to decide among the rows of one square.

    Pairs are taken whose parts differ, whose bounds admit a link and that share no earlier
    tile, so that no pair is taken twice. A square off the diagonal compares two sides.
    """
    parts, n, side = rows["part"][square], rows["n"][square], rows["side"][square]
    values, counts = np.unique(parts, return_counts=True)
    if len(values) < 2:
        return square[:0], square[:0]
    few = np.flatnonzero(parts != values[counts.argmax()])  # every pair of unequal parts has one of these
    bits, found = rows["bits"][square], []
    crossed = side.min() != side.max()
    for start in range(0, len(few), 64):
        a = few[start : start + 64]
        differing = np.bitwise_count(bits[a][:, None] ^ bits[None]).sum(axis=2, dtype=np.int64)
        total = n[a][:, None] + n
        able = (100 + PERCENT) * (total - differing) >= 2 * PERCENT * total
        able &= 100 * np.minimum(n[a][:, None], n) >= PERCENT * np.maximum(n[a][:, None], n)
        able &= parts[a][:, None] != parts
        if crossed:
            able &= side[a][:, None] != side
        x, y = np.nonzero(able)
        found.append(np.stack([a[x], y]))
    x, y = np.concatenate(found, axis=1)
    lone = parts != values[counts.argmax()]
    once = ~lone[y] | (x < y)  # pairs of two such rows appear in both orders
    x, y = square[x[once]], square[y[once]]
    first = (rows["keys"][x] == rows["keys"][y]).argmax(axis=1) == rows["tile"][x]
    return x[first], y[first]


def _tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to decide from rows that are sorted by square; squares may span batches."""
    waiting: list[pa.RecordBatch] = []

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        squares = table["square"].to_numpy()
        cuts = np.flatnonzero(squares[1:] != squares[:-1]) + 1
        done = len(squares) if last else int(cuts[-1]) if len(cuts) else 0
        waiting[:] = table.slice(done).to_batches()
        table = table.slice(0, done)
        if not done:
            return
        rows = {c: table[c].to_numpy() for c in ("part", "n", "side", "tile")}
        rows |= {c: np.stack(table[c].to_numpy()).view(np.uint64) for c in ("bits", "keys")}
        pairs = [_square_pairs(s, rows) for s in np.split(np.arange(done), cuts[cuts < done]) if len(s) > 1]
        if pairs:
            ids, (x, y) = table["id"].combine_chunks(), (np.concatenate(side) for side in zip(*pairs))
            a, b = ids.take(pa.array(x)), ids.take(pa.array(y))
            yield pa.RecordBatch.from_arrays([pc.min_element_wise(a, b), pc.max_element_wise(a, b)], ["a", "b"])

    for batch in batches:
        waiting.append(batch)
        yield from flush(last=False)
    if waiting:
        yield from flush(last=True)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents link if their sets have a similarity of ``PERCENT`` or more; a component's id is
    the smallest id reachable by links. Empty sets (null texts, texts without words) link with
    nothing. Ids are integers: rows without one link with nothing, and rows that share one are
    linked by their own texts only. Other columns are ignored.
    """
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "id long, n long, sum_a long, sum_b long, bits array<long>, keys array<long>"
    sketches = stored(picked.mapInArrow(_sketch, columns), "sketches")

    # Equal sets are one node with a number of its own, since different texts may share an id.
    same = ["n", "sum_a", "sum_b"]
    groups = sketches.filter("n > 0").groupBy(*same).agg(F.min("id").alias("least"))
    groups = stored(groups.withColumn("node", F.monotonically_increasing_id()), "groups")
    picks = groups.select(F.col("least").alias("id"), *same, "node")
    nodes = sketches.join(picks, ["id", *same]).dropDuplicates(["node"]).drop("id").withColumnRenamed("node", "id")
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / PERCENT))).cast("int")
    postings = nodes.select("id", "n", band.alias("band"), F.posexplode("keys").alias("tile", "key"))
    met = postings.groupBy("key").agg(F.count("*").alias("texts")).filter("texts > 1")
    tiles = stored(postings.join(met, "key"), "tiles")
    centrality = tiles.groupBy("id").agg(F.sum("texts").alias("weight"))
    met_nodes = stored(nodes.select("id", "n", "bits", "keys").join(centrality, "id"), "nodes")
    chosen = picks.join(met_nodes.select(F.col("id").alias("node")), "node", "left_semi").select("id", "node", "sum_a", "sum_b")
    sets = picked.join(chosen, "id").mapInArrow(_sets, "id long, grams binary")
    sets = stored(sets.dropDuplicates(["id"]), "ngram-sets")

    def decide(pairs: DataFrame) -> DataFrame:
        """The links among pairs (a, b), by exact intersection."""
        first = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a")), "a")
        whole = first.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b")), "b")
        return stored(whole.mapInArrow(_verify, "a long, b long, linked boolean").filter("linked").select("a", "b"), "links")

    # Each text and the most central one of its tiles, in its own or a neighbouring size band.
    weighed = tiles.join(met_nodes.select("id", "weight"), "id")
    leaders = weighed.groupBy("key", "band").agg(F.max(F.struct("weight", "id")).alias("l"))
    reach = F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band")
    led = tiles.join(leaders.select("key", reach, F.col("l.id").alias("other")), ["key", "band"]).filter("id <> other")
    led = led.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    able = led.join(met_nodes.alias("x"), F.col("a") == F.col("x.id")).join(met_nodes.alias("y"), F.col("b") == F.col("y.id")).filter(_may_link("x", "y"))
    links = decide(able.select("a", "b"))

    # All texts of a tile that are in different components still.
    parts = connected_components(links, "a", "b")
    placed = met_nodes.join(parts, "id", "left").select("id", "n", "bits", "keys", F.coalesce("component", "id").alias("part"))
    mixed = tiles.join(placed.select("id", "part"), "id").groupBy("key").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).filter("lo < hi")
    sides = F.ceil(F.col("texts") / SIDE).cast("int")
    own = F.pmod(F.xxhash64("id"), sides).cast("int")
    dealt = tiles.join(mixed, "key").select("id", "key", "tile", own.alias("side"), F.explode(F.sequence(F.lit(0), sides - 1)).alias("against"))
    square = F.xxhash64("key", F.least("side", "against"), F.greatest("side", "against"))
    rows = dealt.select("id", "tile", "side", square.alias("square")).join(placed, "id").repartition("square").sortWithinPartitions("square")
    links = links.union(decide(rows.mapInArrow(_tile_pairs, "a long, b long")))
    parts = connected_components(links, "a", "b")

    found = groups.join(parts.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    found = found.join(least, "component").select(*same, "component_id")
    out = sketches.select("id", *same).join(found, same, "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
