"""Maintained aggregates: stored partial state refreshed incrementally.

The state holds mergeable partials only (row count, sum, minimum, maximum), never a
mean, so any split of the input folds to the same answer as one pass. Min and max
cannot be retracted: an append-only source is assumed, as for materialized views over
ingested data. Progress is tracked by what has arrived (landing files or single rows), so
what arrives late, or has older times, is folded in once like anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.sources.versioned import VersionedTable


def partials(rows: DataFrame, keys: Sequence, value: str) -> DataFrame:
    """Partial state per group: readings, sum, min, max of ``value``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(value).alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def fold(state: DataFrame, more: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine two partial states group by group."""
    return state.unionByName(more).groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def finalize(state: DataFrame, keys: Sequence[str], prefix: str = "temp") -> DataFrame:
    return state.select(
        *keys,
        F.col("readings").cast("bigint").alias("readings"),
        (F.col("total") / F.col("readings")).alias(f"avg_{prefix}"),
        F.col("min_value").alias(f"min_{prefix}"),
        F.col("max_value").alias(f"max_{prefix}"),
    )


def reaggregate(state: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Answer a coarser grouping from a finer stored state."""
    return state.groupBy(*keys).agg(
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def build(rows: DataFrame, keys: Sequence, value: str, since: Column | None = None, position: str | None = None) -> DataFrame:
    """Create the state from scratch; with ``since`` (no backfill) only later arrivals count."""
    if since is not None:
        rows = rows.filter(F.col(position) >= since)
    return partials(rows, keys, value)


class MaintainedAggregate:
    """A stored partial state plus the names of the arrivals that it holds.

    ``identity`` names the columns that tell arrivals apart: a landing file's name where files
    arrive whole, or a row's key. ``derive`` turns arrived rows into those to aggregate; it is
    applied only to what the state doesn't hold, so no old message is parsed again. The names
    of each refresh lie in a folder of their own, which the state's commit names, so state and
    progress change together.
    """

    def __init__(
        self, spark, root: str, keys: Sequence[str], value: str, position: str, identity: Sequence[str],
        derive: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/state")
        self.keys = list(keys)
        self.value = value
        self.position = position
        self.identity = list(identity)
        self.derive = derive

    def _folded_parts(self) -> list[str]:
        return [p for p in str(self.table.last_metrics().get("folded") or "").split(",") if p] if self.table.exists() else []

    def _arrivals(self, rows: DataFrame, upto: str | None = None) -> DataFrame:
        """Arrivals that the stored state doesn't hold, complete up to a position if one is given."""
        arrived = rows.groupBy(*self.identity).agg(F.max(self.position).alias("_arrived"))
        if upto is not None:
            arrived = arrived.filter(F.col("_arrived") <= F.lit(upto).cast("timestamp"))
        parts = self._folded_parts()
        if parts:
            held = self.spark.read.parquet(*(f"{self.root}/folded/{p}" for p in parts))
            arrived = arrived.join(held, self.identity, "left_anti")
        return arrived.select(*self.identity)

    def _partials(self, rows: DataFrame, arrivals: DataFrame) -> DataFrame:
        return partials(self.derive(rows.join(arrivals, self.identity, "left_semi")), self.keys, self.value)

    def _commit(self, rows: DataFrame, arrivals: DataFrame, base: DataFrame | None, operation: str, parts: list[str]) -> None:
        part = uuid.uuid4().hex[:12]
        arrivals.write.parquet(f"{self.root}/folded/{part}")
        delta = self._partials(rows, self.spark.read.parquet(f"{self.root}/folded/{part}"))
        self.table.commit(delta if base is None else fold(base, delta, self.keys), operation, {"folded": ",".join([*parts, part])})

    def rebuild(self, rows: DataFrame) -> None:
        """Create or rebuild from scratch over every row present now."""
        self._commit(rows, rows.select(*self.identity).distinct(), None, "rebuild", [])

    def refresh(self, rows: DataFrame, upto: str | None = None) -> int:
        """Fold in the arrivals that aren't held yet (those with no position after ``upto``)."""
        new = self._arrivals(rows, upto).checkpoint()
        if new.isEmpty():
            return 0
        self._commit(rows, new, self.table.read() if self.table.exists() else None, "refresh", self._folded_parts())
        return 1

    def state(self) -> DataFrame:
        return self.table.read()

    def read(self, rows: DataFrame) -> DataFrame:
        """The stored state plus what is not yet folded in (nothing is written)."""
        delta = self._partials(rows, self._arrivals(rows))
        return fold(self.state(), delta, self.keys) if self.table.exists() else delta
