"""MERGE as a DataFrame computation: the new table state, with an action per row.

Parquet tables cannot be merged in place, so a merge computes the whole new state in
one plan (a full outer join with presence markers and one action column) and the
caller writes it as a new version. Several source rows for one target row are an
error; the check is part of the action expression, and the result is always filtered
on that column so the check cannot be pruned away.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "matched"
NOT_MATCHED = "not_matched"
NOT_MATCHED_BY_SOURCE = "not_matched_by_source"
ACTION = "_action"


@dataclass(frozen=True)
class Clause:
    """One WHEN clause. Conditions and assignments refer to ``t.<col>`` and ``s.<col>``."""

    when: str
    action: str
    condition: Column | None = None
    assignments: Mapping[str, Column] = field(default_factory=dict)


def _key_match(keys: Sequence[str]) -> Column:
    cond = None
    for i, _ in enumerate(keys):
        c = F.col(f"_tk{i}") == F.col(f"_sk{i}")
        cond = c if cond is None else cond & c
    return cond


def duplicate_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> Column:
    """Scalar subquery: number of target keys matched by more than one source row."""
    matched = source.join(target.select(*keys).distinct(), list(keys), "left_semi")
    return (
        matched.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.count(F.lit(1)))
        .scalar()
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[Clause],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ordered clauses; the first clause that holds decides each row.

    Matched rows no clause takes, and target-only rows no clause takes, stay as they
    are. Source-only rows no clause takes are skipped. NULL keys never match. The result
    has the output ``columns`` (default: the target's) plus ``_action`` in
    ``update``, ``insert``, ``delete``, ``keep``; deleted rows are kept in the result
    so they can be counted; use ``merged_rows`` for the new table.
    """
    keys = list(keys)
    columns = list(columns or target.columns)
    t = target.select(
        *[F.col(k).alias(f"_tk{i}") for i, k in enumerate(keys)],
        F.struct(*[F.col(c) for c in target.columns]).alias("t"),
        F.lit(True).alias("_in_t"),
    )
    s = source.select(
        *[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)],
        F.struct(*[F.col(c) for c in source.columns]).alias("s"),
        F.lit(True).alias("_in_s"),
    )
    j = t.join(s, _key_match(keys), "full_outer")
    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    presence = {MATCHED: in_t & in_s, NOT_MATCHED: in_s & ~in_t, NOT_MATCHED_BY_SOURCE: in_t & ~in_s}
    action = None
    for i, clause in enumerate(clauses):
        cond = presence[clause.when]
        if clause.condition is not None:
            cond = cond & F.coalesce(clause.condition, F.lit(False))
        tag = F.lit(f"{clause.action}:{i}")
        action = F.when(cond, tag) if action is None else action.when(cond, tag)
    default = F.when(in_t, F.lit("keep:-1")).otherwise(F.lit("skip:-1"))
    action = default if action is None else action.otherwise(default)
    dup = duplicate_matches(target, source, keys)
    guarded = F.when(
        dup > 0, F.raise_error(F.lit("MERGE failed: several source rows match one target row"))
    ).otherwise(action)
    j = j.withColumn("_tag", guarded).filter(F.col("_tag").isNotNull())
    kind = F.split(F.col("_tag"), ":")[0]
    idx = F.split(F.col("_tag"), ":")[1].cast("int")
    out = {}
    for c in columns:
        expr = F.col(f"t.{c}") if c in target.columns else F.lit(None)
        for i, clause in enumerate(clauses):
            if clause.action not in ("update", "insert"):
                continue
            if c in clause.assignments:
                value = clause.assignments[c]
            elif c in source.columns:
                value = F.col(f"s.{c}")
            else:
                value = F.col(f"t.{c}") if clause.action == "update" and c in target.columns else F.lit(None)
            expr = F.when(idx == i, value).otherwise(expr)
        out[c] = expr
    return j.filter(kind != "skip").select(
        *[out[c].alias(c) for c in columns], kind.alias(ACTION)
    )


def merged_rows(result: DataFrame) -> DataFrame:
    """The new table state of a ``merge`` result."""
    return result.filter(F.col(ACTION) != "delete").drop(ACTION)


def action_counts(result: DataFrame) -> dict[str, int]:
    """Rows per action of a ``merge`` result (a small aggregate brought to the driver)."""
    return {r[ACTION]: r["n"] for r in result.groupBy(ACTION).agg(F.count(F.lit(1)).alias("n")).collect()}


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched keys with all source values and insert the rest.

    The shortcut form: target rows whose key the source lacks, plus every source row.
    The source must hold one row per key; a duplicate key fails the query.
    """
    keys = list(keys)
    dup = (
        source.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.count(F.lit(1)))
        .scalar()
    )
    checked = source.withColumn(
        "_ok", F.when(dup > 0, F.raise_error(F.lit("upsert source holds a key twice"))).otherwise(F.lit(True))
    ).filter(F.col("_ok")).drop("_ok")
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(checked.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key the target lacks; existing rows never change."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def conflicts(source: DataFrame, keys: Sequence[str], count_col: str = "versions") -> DataFrame:
    """Keys with several different source rows (exact repeats count once)."""
    return (
        source.distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )
