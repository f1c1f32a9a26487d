"""Tables that change by whole versions.

Parquet has no MERGE, UPDATE or DELETE, so a job that changes a table writes the new
state into a fresh, uniquely named version folder and only then appends a row (version
and folder) to the table's commit log. Readers take the newest committed version, so
they see the old state or the new one, never a mix. Nothing is deleted: a run that dies
before its commit leaves a folder no commit names, and the retry writes a new one.
One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.tables import inline

COMMIT_SCHEMA = (
    "version BIGINT, committed_at TIMESTAMP, operation STRING, metrics MAP<STRING, STRING>, location STRING"
)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a log, none before its first entry. A damaged log is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return inline(spark, [], schema)


class VersionedTable:
    """A table stored as ``<root>/v<version>-<token>`` folders plus a ``<root>/_commits`` log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"
        self._known: int | None = None
        self._last_metrics: dict | None = None
        self._locations: dict[int, str] = {}

    def version_path(self, version: int) -> str:
        """The folder holding committed ``version``."""
        if version not in self._locations:
            rows = self.history().filter(F.col("version") == version).select("location").collect()
            if not rows:
                raise FileNotFoundError(f"version {version} is not committed under {self.root}")
            self._locations[version] = rows[0].location
        return self._locations[version]

    def history(self) -> DataFrame:
        return read_log(self.spark, self.commits_path, COMMIT_SCHEMA)

    def current_version(self) -> int | None:
        """The newest committed version; looked up once, then tracked by this writer."""
        if self._known is None:
            row = self.history().agg(F.max("version").alias("v")).first()
            self._known = None if row is None or row.v is None else int(row.v)
        return self._known

    def last_metrics(self) -> dict:
        """Metrics recorded with the newest commit (tracked by this writer after a commit)."""
        if self._last_metrics is None:
            rows = self.history().orderBy(F.col("version").desc()).limit(1).collect()
            self._last_metrics = dict(rows[0].metrics or {}) if rows else {}
        return self._last_metrics

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(v))

    def commit(
        self,
        df: DataFrame,
        operation: str,
        metrics: dict[str, object] | Callable[[], dict[str, object]] | None = None,
        partition_by: list[str] | None = None,
    ) -> int:
        """Write ``df`` as the next version, then record it in the commit log.

        ``metrics`` may be a function, which is asked after the write.
        """
        current = self.current_version()
        version = 1 if current is None else current + 1
        location = f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        metrics = {k: str(v) for k, v in ((metrics() if callable(metrics) else metrics) or {}).items()}
        row = (
            version,
            dt.datetime.now(dt.timezone.utc),
            operation,
            metrics,
            location,
        )
        inline(self.spark, [row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )
        self._known = version
        self._last_metrics = metrics
        self._locations[version] = location
        return version
