"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakekit.session import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Compute a table once, write it under ``spark.checkpoint.dir`` and read it from there.

    This cuts the plan as a checkpoint does: a lost executor loses nothing of it. Beyond
    that, the rows are computed once instead of twice, and later joins know the table's
    real size rather than an estimate that multiplies from join to join.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
