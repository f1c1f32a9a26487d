"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.stored import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, component) for every id that has a link to a smaller one in its component.

    The component is its smallest id, which gets no row of its own. Links are rewired in
    alternation to the smallest neighbour of either end until only stars are left; this
    takes a number of rounds that grows with the logarithm of the longest chain. Each
    round is stored, so a lost executor costs one round at most.
    """
    now = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
    now = stored(now.filter("high <> low").distinct(), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.select("high", "low").union(now.select("low", "high")).toDF("at", "to")
        smallest = both.groupBy("at").agg(F.min("to").alias("m")).select("at", F.least("at", "m").alias("m"))
        wide = both.filter("to > at").join(smallest, "at").select(F.col("to").alias("at"), F.col("m").alias("to")).distinct()
        least = wide.groupBy("at").agg(F.min("to").alias("m"))
        near = wide.join(least, "at").filter("to <> m").select(F.col("to").alias("high"), F.col("m").alias("low"))
        now = stored(near.union(least).toDF("high", "low").distinct(), "links")
    return now.select(F.col("high").alias("id"), F.col("low").alias("component"))
