"""Intervals that grow together: sessions of events, ranges of numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(rows: DataFrame, keys: Sequence[str], start: str, end: str, reach: Column, totals: Sequence[Column] = ()) -> DataFrame:
    """Merge a key's intervals where one starts at or before an earlier one's ``end + reach``.

    ``totals`` are aggregates of the merged rows, named like their inputs. Merging merged
    intervals with new ones gives the same as merging all at once.
    """
    order = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col(start) <= before + reach, 0).otherwise(1)
    numbered = rows.withColumn("_opens", opens).withColumn("_interval", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "_interval").agg(F.min(start).alias(start), F.max(end).alias(end), *totals)
    return merged.drop("_interval")
