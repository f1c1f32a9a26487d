"""Cheapest repairs that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or has an optional system turn and then user and
assistant in turn, ending with the assistant. Turns may be kept, deleted, given the other
role or inserted empty. The cheapest repair is a shortest path through four states (what
came last), so one row is a 4 x 4 matrix in which costs add up along a path and the least
one wins. A run of rows with the same role and fault is a power of one matrix, made from
cached squares. Products of such matrices can be taken in any grouping: a long conversation
is cut into blocks, which tasks work on side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.hash_tree import digest
from lakekit.llm.stored import stored
from lakekit.llm.text_blocks import text_slices
from lakekit.operators.windows import sequence_rows

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows of a conversation that one call works on.
BLOCK = 1 << 12
SPACES = " \t\n\x0b\x0c\r"

Matrix = tuple[tuple[float, ...], ...]
NEVER = float("inf")
#: States: nothing yet, after system, after user, after assistant. A well-formed conversation ends in the first or last.
STATES = range(4)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None,) * 4}
#: Where an inserted or relabelled turn leads: there is one legal role in each state.
GIVEN = (2, 2, 3, 2)
#: Symbols of rows that must go; the symbols of truncated ones are capitals.
LOST = "x"


def times(matrix: Matrix, after: tuple) -> tuple:
    """The least cost from each state, if ``after`` has the costs of what follows."""
    return tuple(min(matrix[s][t] + after[t] for t in STATES) for s in STATES)


def _row(symbol: str) -> Matrix:
    """One row: any number of insertions, then the row itself."""
    costs = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:
            for _, cost, to in _edits(symbol, state):
                costs[start][to] = min(costs[start][to], spent + cost)
            state, spent = GIVEN[state], spent + INSERT
    return tuple(map(tuple, costs))


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done to a row: the edit, its cost and the state after it."""
    edits = [("D", DELETE, state)]
    if symbol != LOST:
        extra = TRUNCATED if symbol.isupper() else 0
        kept = KEPT[symbol.lower()][state]
        if kept is not None:
            edits.append(("K", extra, kept))
        edits.append(("r" if state == 2 else "R", RELABEL + extra, GIVEN[state]))
    return edits


@lru_cache(maxsize=None)  # nine symbols and the bits of a block's length
def power(symbol: str, k: int) -> Matrix:
    """The matrix of 2**k equal rows."""
    if k == 0:
        return _row(symbol)
    half = power(symbol, k - 1)
    columns = [times(half, tuple(half[s][t] for s in STATES)) for t in STATES]
    return tuple(zip(*columns))


#: Costs once all rows are done: insert until the conversation may end.
END = (0, 2 * INSERT, INSERT, 0)


def runs(symbols: str) -> list[tuple[str, int]]:
    """(symbol, k) for stretches of 2**k equal rows, in order."""
    found = []
    for symbol, group in groupby(symbols):
        length = sum(1 for _ in group)
        found += [(symbol, k) for k in reversed(range(length.bit_length())) if length >> k & 1]
    return found


@lru_cache(maxsize=1 << 16)
def _choose(symbol: str, state: int, after: tuple) -> tuple[str, int]:
    """The cheapest edits up to and including one row, those of equal cost in ASCII order."""
    best, done = times(power(symbol, 0), after), ""
    while True:
        edits = [("i" if state == 2 else "I", INSERT + best[GIVEN[state]], GIVEN[state])]
        edits += [(edit, cost + after[to], to) for edit, cost, to in _edits(symbol, state)]
        edit, _, to = min((e for e in edits if e[1] == best[state]), key=lambda e: e[0].upper())
        done, state = done + edit, to
        if edit not in "Ii":
            return done, state


def _walk(symbol: str, k: int, state: int, after: tuple, done: list[str]) -> int:
    """Unroll 2**k equal rows, halving the stretch until one row is left."""
    if k == 0:
        least = min(after)
        edits, state = _choose(symbol, state, tuple(a - least for a in after))
        done.append(edits)
        return state
    middle = times(power(symbol, k - 1), after)
    return _walk(symbol, k - 1, _walk(symbol, k - 1, state, middle, done), after, done)


def plan(symbols: str, after: tuple = END, states=STATES, last: bool = True) -> list[tuple[str, int, int]]:
    """For each state that a block may start in: its edits, the state it ends in and the least
    cost up to the conversation's end. Capital ``I`` and ``R`` give a user, small ones an assistant."""
    parts, costs = runs(symbols), [after]
    for symbol, k in reversed(parts):
        costs.append(times(power(symbol, k), costs[-1]))
    costs.reverse()
    found = []
    for start in states:
        state, done = start, []
        for (symbol, k), rest in zip(parts, costs[1:]):
            state = _walk(symbol, k, state, rest, done)
        while last and END[state]:
            done.append("i" if state == 2 else "I")
            state = GIVEN[state]
        found.append(("".join(done), state, int(costs[0][start])))
    return found


def _product(symbols: str) -> list[float]:
    columns = []
    for t in STATES:
        after = tuple(0 if s == t else NEVER for s in STATES)
        for symbol, k in reversed(runs(symbols)):
            after = times(power(symbol, k), after)
        columns.append(after)
    return [columns[t][s] for s in STATES for t in STATES]


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """From the last block back to the first: the costs of all that follows a block."""
    blocks, after, found = blocks.sort_values("first", ascending=False), END, []
    for matrix in blocks["matrix"]:
        found.append([float(a) for a in after])
        after = times(tuple(tuple(matrix[4 * s : 4 * s + 4]) for s in STATES), after)
    return pd.DataFrame({"first": blocks["first"], "after": found})


def _states_before(blocks: pd.DataFrame) -> pd.DataFrame:
    """From the first block on: the state that each one starts in."""
    blocks, state, found = blocks.sort_values("first"), 0, []
    for ends in blocks["ends"]:
        found.append(state)
        state = int(ends[state])
    return pd.DataFrame({"first": blocks["first"], "state": found})


def mark_faults(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number all turns by conversation, turn, role and text (nulls first), and name each one's first fault.

    Returns (n, role, text) and (conv, turn, n, initial, fault), so that texts needn't move again.

    A turn is blank (white space at most), a duplicate (role and text were there before) or
    truncated (it doesn't end with ``.``, ``!`` or ``?``). Null texts and roles count as empty.
    """
    empty = F.lit("")
    told = turns.select(F.struct(F.col("conv_id").alias("id")).alias("conv"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = sequence_rows(told, ["conv", "turn", "role", "text"], "n", start=0)
    firsts = rows.groupBy("conv", digest(F.col("role"), F.col("text"))).agg(F.min("n").alias("n")).select("n", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marks = rows.select("conv", "turn", "n", F.substring("role", 1, 1).alias("initial"), end.alias("end"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    marks = marks.join(firsts, "n", "left").select("conv", "turn", "n", "initial", fault.alias("fault"))
    return rows.select("n", "role", "text"), stored(marks, "marked-turns")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report on every conversation, and its repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The report has
    conv_id, gaps (turn numbers missing between the least and the greatest), the number of
    blank, duplicate, truncated and illegal (neighbouring roles that can't follow each other)
    turns, the cost of the cheapest repair and its edits in order (``audit``: Keep, Relabel,
    Delete, Insert by initial; of equal costs that first in ASCII order). The repaired turns
    have conv_id, place (an order within the conversation), edit, role and text. Null ids are
    one conversation. An empty table gives no rows.
    """
    texts, marks = mark_faults(turns)
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    row = F.struct("n", role.alias("role"), F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNull(), role).otherwise(LOST).alias("symbol"))
    block = marks.groupBy("conv", F.floor(F.col("n") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    whole = Window.partitionBy("conv")
    blocks = block.select(
        "conv",
        F.col("rows")[0]["n"].alias("first"),
        F.array_join("rows.role", "").alias("roles"),
        F.array_join("rows.symbol", "").alias("symbols"),
    ).withColumns({"thread": F.min("first").over(whole), "last": F.max("first").over(whole)})
    blocks = stored(blocks, "turn-blocks")

    @F.pandas_udf("array<double>")
    def product(symbols: pd.Series) -> pd.Series:
        return symbols.map(_product)

    @F.pandas_udf("array<struct<edits:string,state:int,cost:long>>")
    def plans(symbols: pd.Series, after: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(symbols, after, starts, ends)
        return pd.Series([[dict(zip(("edits", "state", "cost"), p)) for p in plan(s, END if a is None else tuple(a), STATES[:1] if b else STATES, e)] for s, a, b, e in rows], dtype=object)

    # Only conversations of several blocks need to pass costs back and states on.
    split = F.col("thread") < F.col("last")
    after = blocks.filter(split).select("thread", "first", product("symbols").alias("matrix")).groupBy("thread").applyInPandas(_costs_after, "first long, after array<double>")
    planned = blocks.join(after, "first", "left").withColumn("plans", plans("symbols", "after", F.col("first") == F.col("thread"), F.col("first") == F.col("last")))
    planned = stored(planned.drop("after", "symbols"), "turn-plans")
    states = planned.filter(split).select("thread", "first", F.col("plans.state").alias("ends")).groupBy("thread").applyInPandas(_states_before, "first long, state int")
    chosen = planned.join(states, "first", "left").withColumn("plan", F.col("plans")[F.coalesce("state", F.lit(0))]).drop("plans", "state")

    parts = F.sort_array(F.collect_list(F.struct("first", "roles", F.upper("plan.edits").alias("edits"), "plan.cost")))
    audits = chosen.groupBy("conv").agg(parts.alias("parts")).select("conv", F.array_join("parts.roles", "").alias("roles"), F.array_join("parts.edits", "").alias("audit"), F.col("parts")[0]["cost"].alias("cost"))
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marks.groupBy("conv").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    illegal = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    report = counts.join(audits, "conv").select("conv.id", "gaps", "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "cost", "audit").withColumnRenamed("id", "conv_id")

    # Each row takes the insertions before it along; those at the end have no row.
    steps = chosen.select("conv", "first", F.posexplode(F.regexp_extract_all("plan.edits", F.lit("[Ii]*[DKRr]|[Ii]+$"), F.lit(0))).alias("i", "edits"))
    steps = steps.select("conv", (F.col("first") + F.col("i")).alias("n"), "edits").join(texts, "n", "left")
    single = steps.select("conv", "n", "role", "text", F.posexplode(F.split("edits", "")).alias("i", "edit")).filter("edit not in ('', 'D')")
    given = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("i", "r"), "assistant").otherwise(F.col("role"))
    said = F.when(F.upper("edit") == "I", "").otherwise(F.col("text"))
    repaired = single.select(F.col("conv.id").alias("conv_id"), F.struct("n", "i").alias("place"), F.upper("edit").alias("edit"), given.alias("role"), said.alias("text"))
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``.

    A conversation passes through one task, as its digest demands, a few turns at a time."""
    lines = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("text"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashed = None, None
        for part in text_slices(batches, "text"):
            ids, digests = [], []
            for conv, line in zip(part.column("conv_id").to_pylist(), part.column("text").to_pylist()):
                if hashed is None or conv != now:
                    if hashed is not None:
                        ids.append(now)
                        digests.append(hashed.hexdigest())
                    now, hashed = conv, hashlib.sha256(line.encode())
                else:
                    hashed.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, part.column("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], part.column("conv_id").type), pa.array([hashed.hexdigest()])], ["conv_id", "sha256"])

    kind = dict(turns.dtypes)["conv_id"]
    return ordered.mapInArrow(run, f"conv_id {kind}, sha256 string")
