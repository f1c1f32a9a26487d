"""Conversations from reply trees, formatted as training text.

Messages name their parent. Root-to-leaf paths are found by self-joins that double the
distance of an ancestor link each time, so a chain of n replies takes log2(n) joins. All
work is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.stored import stored

#: One turn is OPEN role CLOSE text END. Texts and roles are escaped so that no "<" is left
#: in them, and with it none of these strings.
OPEN, CLOSE, END = "<turn>", "<says>", "<end>"


def escape(text: Column) -> Column:
    """Make a text free of ``<``: a backslash becomes ``\\b``, ``<`` becomes ``\\l``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, distance) for each message on the way from a leaf to its root.

    ``messages`` has tree, node and parent. A message whose parent is null or missing is a
    root. Replies that form a circle have no root and raise an error.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    links = stored(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")), "replies")
    leaves = nodes.select("tree", "node").join(links.select("tree", F.col("above").alias("node")), ["tree", "node"], "left_anti")
    jumps, most = [links], links.count().bit_length()
    while not jumps[-1].isEmpty():
        if len(jumps) > most:
            raise ValueError("replies form a circle")
        last = jumps[-1]
        further = last.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        jumps.append(stored(last.join(further, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")), "replies"))
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    for k in reversed(range(len(jumps) - 1)):
        here = F.struct("node", "distance")
        up = F.struct(F.col("above").alias("node"), (F.col("distance") + (1 << k)).alias("distance"))
        both = F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, up))
        paths = paths.join(jumps[k], ["tree", "node"], "left").select("tree", "leaf", F.explode(both).alias("p")).select("tree", "leaf", "p.*")
    return paths


def format_trees(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """Format the ``best`` branches of each reply tree (all with None), one per row.

    ``messages`` has tree, node (unique in its tree), parent, role, text and score. A
    branch's score is the mean of its messages' (null: 0), equal ones rank by leaf. Returns
    tree, leaf, ``branch_rank``, ``branch_score`` and ``formatted``. A null role or text
    counts as empty; other columns are ignored.
    """
    # Wrapped in a struct, a null tree joins like any other.
    messages = messages.withColumn("tree", F.struct(F.col("tree").alias("id")))
    told = messages.select(
        "tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    )
    paths = leaf_paths(messages)
    if best is not None:
        ranked = paths.join(told.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("branch_score"))
        order = Window.partitionBy("tree").orderBy(F.desc("branch_score"), "leaf")
        chosen = ranked.withColumn("branch_rank", F.row_number().over(order)).filter(F.col("branch_rank") <= best)
        paths = paths.join(chosen.select("tree", "leaf", "branch_rank"), ["tree", "leaf"])
    else:
        paths = paths.withColumn("branch_rank", F.lit(None).cast("int"))
    turn = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(CLOSE), escape(F.col("text")), F.lit(END))
    turns = paths.join(told, ["tree", "node"]).select("tree", "leaf", "branch_rank", "score", F.struct((-F.col("distance")).alias("place"), turn.alias("turn")).alias("t"))
    gathered = turns.groupBy("tree", "leaf", "branch_rank").agg(F.avg("score").alias("branch_score"), F.sort_array(F.collect_list("t")).alias("turns"))
    return gathered.select(F.col("tree.id").alias("tree"), "leaf", "branch_rank", "branch_score", F.array_join("turns.turn", "").alias("formatted"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    pieces = F.split(formatted, END)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def read(turn: Column) -> Column:
        role = F.substring_index(F.substring(turn, len(OPEN) + 1, 2**31 - 1), CLOSE, 1)
        text = F.substr(turn, F.length(role) + len(OPEN) + len(CLOSE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def turn_digests(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Read formatted conversations back: their turns, and the text that a model learns
    from (the ``learned_role``'s, each text once and in order)."""
    read = formatted.withColumn("read", parse_turns(F.col("formatted")))
    told = F.array_join(F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("read", lambda t: t.role == learned_role), lambda t: t.text), "")
    return read.withColumn("loss", loss).select(
        *formatted.columns,
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Conversations kept as numbered turns, as reply trees of one branch.

    ``conversations`` has conv_id, turn, role and text. Each row replies to the one before
    it; rows with equal turns (null first) follow in the order of role and text, so none is lost.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text")
    return rows.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(1.0))
