"""Tables that a stream keeps up to date bucket by bucket.

Parquet files can't be changed, and rewriting a whole table for each micro-batch costs as
much as the table is large. Here a micro-batch adds its own small part to the buckets that
it touches. A bucket with many parts is folded into one. A list per micro-batch names the
parts that count, so a reader opens a few files per bucket however long the stream has run,
and sees a micro-batch whole or not at all. A repeated micro-batch starts from the list
before it and replaces its own files. Nothing else is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import inline
from lakekit.streaming.runner import BATCH_COLUMN, batch_path, read_batches

BUCKET = "_bucket"


def key_bucket(key: str, buckets: int) -> Column:
    """Buckets by a hash of the key. Choose as many as the table has files of a good size."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


class FoldedTable:
    """A table of rows that ``fold`` combines, in any order and grouping, to the same result.

    ``bucket`` is a whole number that rows to be combined have in common.
    """

    def __init__(self, spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame], bucket: Column, max_parts: int = 8):
        self.spark, self.root, self.fold, self.bucket, self.max_parts = spark, root.rstrip("/"), fold, bucket, max_parts

    def parts(self, before: int | None = None) -> dict[int, list[str]]:
        """The folders that hold each bucket, after all micro-batches or those before one."""
        lists = read_batches(self.spark, f"{self.root}/lists", before=before)
        if lists is None:
            return {}
        newest = lists.agg(F.max(BATCH_COLUMN)).first()[0]
        return {r.bucket: list(r.parts) for r in lists.filter(F.col(BATCH_COLUMN) == F.lit(newest)).collect()}

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> str:
        # A fold may widen types (a sum of integers is a long); all parts have the folded ones.
        placed = rows.to(self._shape().schema).withColumn(BUCKET, self.bucket)
        # Adaptive execution gives a large bucket several tasks, and small ones share a task.
        placed.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(batch_path(f"{self.root}/{kind}", batch_id))
        return f"{kind}/{BATCH_COLUMN}={batch_id}"

    def _shape(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/shape")

    def stored(self, parts: dict[int, list[str]]) -> DataFrame:
        """The rows of some buckets as they are stored, not folded yet."""
        shape = self._shape()
        paths = [f"{self.root}/{part}/{BUCKET}={bucket}" for bucket, names in parts.items() for part in names]
        return self.spark.read.schema(shape.schema).parquet(*paths) if paths else shape

    def newest_batch(self) -> int | None:
        """The last micro-batch that the table holds."""
        lists = read_batches(self.spark, f"{self.root}/lists")
        return None if lists is None else lists.agg(F.max(BATCH_COLUMN)).first()[0]

    def update(self, rows: DataFrame, batch_id: int, closed: Callable[[], int | None] = lambda: None) -> list[int]:
        """Add a micro-batch's rows, and return the buckets that got some.

        Buckets below ``closed()`` are expected to get no more rows and are folded at once; it is
        asked after the rows are written. Rows that come for them all the same still count.
        """
        known = self.parts(before=batch_id)
        if not known:
            inline(self.spark, [], self.fold(rows).schema).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/shape")
        added = self._write(rows, "added", batch_id)
        files = self.spark.read.schema(f"{BUCKET} BIGINT").parquet(f"{self.root}/{added}").inputFiles()
        touched = {int(name.split(f"/{BUCKET}=")[1].split("/")[0]) for name in files}
        parts = known | {b: [*known.get(b, []), added] for b in touched}
        end = closed()
        full = {b: p for b, p in parts.items() if len(p) > self.max_parts or len(p) > 1 and end is not None and b < end}
        if full:
            folded = self._write(self.fold(self.stored(full)), "folded", batch_id)
            parts |= {b: [folded] for b in full}
        lists = inline(self.spark, list(parts.items()), "bucket BIGINT, parts ARRAY<STRING>")
        lists.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{self.root}/lists", batch_id))
        return sorted(touched)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The folded table after all micro-batches, or those before one. None if there never was one."""
        parts = self.parts(before)
        if not parts and read_batches(self.spark, f"{self.root}/shape") is None:
            return None
        return self.fold(self.stored(parts))
