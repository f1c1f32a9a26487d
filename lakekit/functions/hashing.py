"""Row fingerprints and coordination-free keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.functions.dates import micro_text


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def length_prefixed(cols) -> Column:
    """Concatenate ``len:value`` per field, ``-1:`` for NULL.

    The length prefix separates fields and marks NULL, so two different value lists never
    give the same text (``('ab', 'c')`` vs ``('a', 'bc')``, NULL vs empty text).
    """
    parts = []
    for c in cols:
        s = _c(c).cast("string")
        parts.append(
            F.when(s.isNull(), F.lit("-1:")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))
        )
    return F.concat(*parts)


def row_hash(cols) -> Column:
    """Lower-case hex SHA-256 of the length-prefixed fields."""
    return F.sha2(length_prefixed(cols), 256)


def version_key(key, start) -> Column:
    """SHA-256 of ``<key>|<start as yyyy-MM-dd HH:mm:ss.SSSSSS>``: a surrogate key per version."""
    return F.sha2(F.concat(_c(key).cast("string"), F.lit("|"), micro_text(start)), 256)
