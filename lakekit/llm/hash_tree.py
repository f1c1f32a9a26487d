"""A manifest that proves what a dataset holds: a tree of SHA-256 digests over its rows.

Every row is a leaf. The rows of a group stand in the order of their key; runs of WIDTH
neighbours are hashed to one parent until one digest is left, and the groups' digests are
hashed to one root in the same way. A row's siblings on the way up are its proof: whoever
holds them and the root can check that row alone.

Neighbours come from ``lag`` and ``lead`` over one run at a time, so a group of any size is
spread over all tasks, and each level has a sixteenth of the rows of the one below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.stored import stored
from lakekit.operators.windows import sequence_rows

WIDTH = 16
#: Rows that look up their group's first place together.
SLICE = 1 << 14


def digest(*values: Column) -> Column:
    """SHA-256 of values, each with its length in bytes before it, so that no two rows of
    values give the same text. A null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run`` and the digests of a node's neighbours in it, ``left`` and ``right``."""
    slot = F.col("place") % WIDTH
    length = F.least(F.lit(WIDTH), F.col("size") - F.col("place") + slot)
    order = Window.partitionBy("tree", "run").orderBy("place")
    none = F.lit("")
    left = [F.when(slot >= k, F.lag("digest", k).over(order)).otherwise(none) for k in range(WIDTH - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(order)).otherwise(none) for k in range(1, WIDTH)]
    runs = nodes.withColumn("run", F.floor(F.col("place") / WIDTH))
    return runs.withColumns({"left": F.concat(*left), "right": F.concat(*right)})


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes (tree, place, size, digest) of every level; ``size`` counts a tree's nodes there."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1].filter("size > 1").select("tree", "place", "size", "digest")).filter(F.col("place") % WIDTH == 0)
        parent = F.sha2(F.concat("digest", "right"), 256).alias("digest")
        levels.append(stored(first.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"), parent), "hashes"))
        most = -(-most // WIDTH)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last digest of each tree, with the level that it stands on."""
    return reduce(DataFrame.union, [nodes.filter("size = 1").select("tree", "digest", F.lit(k).alias("level")) for k, nodes in enumerate(levels)])


def _proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Add ``path`` and ``tops`` to the lowest level's nodes.

    ``tops`` has tree, level, path and tops: what lies above each tree. Going down, every
    node puts its own siblings before its parent's path."""
    above = None
    for k in reversed(range(len(levels))):
        ends = tops.filter(F.col("level") == k).select("tree", F.lit(0).cast("long").alias("run"), "path", "tops")
        over = ends if above is None else above.select("tree", F.col("place").alias("run"), "path", "tops").union(ends)
        siblings = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast("array<struct<left:string,right:string>>"))
        above = _with_siblings(levels[k]).join(over, ["tree", "run"]).withColumn("path", F.concat(siblings, "path")).drop("run", "left", "right")
    return above


def manifest(rows: DataFrame, group: str = "source", key: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Add ``subroot`` (the group's digest), ``root`` and ``path`` (the row's proof) to every row.

    ``leaf`` holds the rows' digests. A group's rows are ordered by key, equal keys by digest;
    null keys and the null group come first. A repeated row is a leaf each time. An empty
    table gives no rows. Other columns pass through, but for those with the added names,
    which are replaced; select long texts away first, since the rows are sorted.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    given = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.struct(F.col(group).alias("value")).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("digest"))
    numbered = sequence_rows(given, ["group", "key", "digest"], "n", start=0).withColumn("slice", F.floor(F.col("n") / SLICE))
    # A tree is named by the number of its first row. Each slice learns it for its few groups.
    pieces = numbered.groupBy("slice", "group").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    pieces = pieces.select("slice", "group", F.min("first").over(whole).alias("tree"), F.sum("rows").over(whole).alias("size"))
    leaves = numbered.join(pieces, ["slice", "group"]).select("row", "tree", (F.col("n") - F.col("tree")).alias("place"), "size", "digest")
    levels = _levels(stored(leaves, "leaves"))

    subroots = stored(_tops(levels), "subroots")
    groups = sequence_rows(subroots, ["tree"], "place", start=0)
    upper = _levels(groups.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).alias("size"), "digest", F.struct(F.col("tree").alias("group"), "level").alias("of")))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    root = _tops(upper).select("tree", "level", nothing.alias("path"), F.array("digest").alias("tops"))
    over = _proofs(upper, root).select(F.col("of.group").alias("tree"), "of.level", "path", F.concat(F.array("digest"), "tops").alias("tops"))
    proved = _proofs(levels, stored(over, "group-proofs"))
    return proved.select("row.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(path, leaf, lambda below, at: F.sha2(F.concat(at.left, below, at.right), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at.left, at.right)), ""), 256)
