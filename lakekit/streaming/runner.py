"""Running streams to completion or on an interval, with idempotent micro-batch sinks.

``foreachBatch`` is at-least-once: after a failure the last micro-batch may run again.
Every sink here writes a micro-batch into a folder named for its batch id with mode
``overwrite``, so a replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    fmt: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """A stream over files arriving anywhere under ``source``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType | str | None = None, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier micro-batches (all, or those before ``before``)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # damaged state must not pass for none
            raise
        return None
    if before is not None and BATCH_COLUMN in df.columns:
        df = df.filter(F.col(BATCH_COLUMN) < before)
    return df


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str = "available_now",
    interval: str = "1 minute",
):
    """Start a stream: ``available_now`` drains what is there and stops; ``interval``
    runs micro-batches on a processing-time schedule."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "interval":
        writer = writer.trigger(processingTime=interval)
    else:
        raise ValueError(f"unknown trigger {trigger!r}")
    return writer.start()


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = "available_now",
    interval: str = "1 minute",
    timeout_s: float | None = None,
):
    """Run ``handle(batch_df, batch_id)`` for each micro-batch; wait when draining."""
    query = start(stream.writeStream.foreachBatch(handle), checkpoint, trigger, interval)
    if trigger == "available_now":
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
    return query
