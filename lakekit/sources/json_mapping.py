"""Typed extraction from message bodies: JSON by path, delimited text by position.

A JSON body is parsed once into a VARIANT; each mapped path is read from it. Paths are
case-sensitive, so a wrongly cased key reads as missing. A missing path or a JSON
null gives NULL. A message is rejected when its body is NULL, empty, not JSON or not
an object, or when a present, non-null value cannot be converted to the column's type
(text for a number, a fractional number for an integer, a time in an unknown form).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_KINDS = INTEGER_KINDS + ["FLOAT", "DOUBLE"]
# ISO-8601 date and time with a zone: 2025-01-01T07:53:30.630Z, 2025-01-01 07:53:30+02:00
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


@dataclass(frozen=True)
class Mapping:
    """One target column read from a JSON path and converted to ``type``.

    Text among ``null_texts`` reads as NULL, and a time may also be UTC text that has
    ``time_format`` and the same length as it.
    """

    column: str
    path: str
    type: str  # int, bigint, double, string, timestamp
    null_texts: tuple[str, ...] = ()
    time_format: str | None = None


def _convert(v: Column, m: Mapping) -> tuple[Column, Column]:
    """(value, failed) for one mapped path of the parsed body ``v``."""
    raw = F.call_function("variant_get", v, F.lit(m.path), F.lit("variant"))
    present = raw.isNotNull() & ~F.call_function("is_variant_null", raw)
    kind = F.call_function("schema_of_variant", raw)
    if m.null_texts:
        present = present & ~((kind == "STRING") & F.try_variant_get(v, m.path, "string").isin(list(m.null_texts)))
    is_int = kind.isin(INTEGER_KINDS)
    is_number = kind.isin(NUMBER_KINDS) | kind.startswith("DECIMAL")

    def get(t: str) -> Column:
        return F.try_variant_get(v, m.path, t)

    if m.type in ("int", "bigint"):
        integral = get("double") == F.floor(get("double"))
        value = F.when(is_int | (is_number & integral), get(m.type))
    elif m.type == "double":
        value = F.when(is_number, get("double"))
    elif m.type == "string":
        value = F.when(~kind.startswith("OBJECT") & ~kind.startswith("ARRAY"), get("string"))
    elif m.type == "timestamp":
        text = get("string")
        from_text = F.when(
            (kind == "STRING") & text.rlike(ISO_WITH_ZONE), text.try_cast("timestamp")
        )
        from_seconds = F.when(is_int, F.timestamp_seconds(get("bigint"))).when(
            is_number, F.timestamp_micros(F.round(get("double") * F.lit(1_000_000)).cast("bigint"))
        )
        value = F.coalesce(from_text, from_seconds)
        if m.time_format:
            whole = (kind == "STRING") & (F.length(text) == len(m.time_format))
            value = F.coalesce(value, F.when(whole, F.try_to_timestamp(text, F.lit(m.time_format))))
    else:
        raise ValueError(f"unsupported mapping type {m.type}")
    return value, present & value.isNull()


def map_json(df: DataFrame, body: str, mappings: Sequence[Mapping]) -> DataFrame:
    """Add the mapped columns and ``reject_reason`` (NULL for accepted rows)."""
    v = F.try_parse_json(F.col(body))
    staged = df.withColumn("_v", v)
    is_object = F.call_function("schema_of_variant", F.col("_v")).startswith("OBJECT")
    reason = F.when(F.col(body).isNull() | (F.col(body) == ""), F.lit("empty body")).when(
        F.col("_v").isNull(), F.lit("not JSON")
    ).when(~is_object, F.lit("not a JSON object"))
    values = {}
    for m in mappings:
        value, failed = _convert(F.col("_v"), m)
        values[m.column] = value
        reason = reason.when(failed, F.lit(f"cannot convert {m.path} to {m.type}"))
    return staged.withColumns(values).withColumn("reject_reason", reason).drop("_v")


def split_rejects(mapped: DataFrame, keep: Sequence[str], reject_keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with ``keep``, rejected rows with ``reject_keep`` and the reason)."""
    good = mapped.filter(F.col("reject_reason").isNull()).select(*keep)
    bad = mapped.filter(F.col("reject_reason").isNotNull()).select(*reject_keep, "reject_reason")
    return good, bad


@dataclass(frozen=True)
class Position:
    """One target column read from a field of a delimited record, counted from 0."""

    column: str
    index: int
    type: str


def split_record(record: str, sep: str = ",") -> Column:
    """The fields of one delimited record as an array.

    A field in double quotes may hold separators and line breaks, and a quote inside it is
    doubled. An empty field without quotes is NULL; ``""`` is empty text. NULL when the
    record as a whole does not have this form.
    """
    text = F.concat(F.lit(sep), F.col(record))
    s = re.escape(sep)
    field = f'{s}("(?:[^"]++|"")*+"|[^"{s}]*+)'
    parts = F.regexp_extract_all(text, F.lit(field), F.lit(1))
    whole = F.length(text) == F.aggregate(parts, F.lit(0), lambda n, x: n + F.length(x) + len(sep))
    unquoted = lambda x: F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(whole, F.transform(parts, lambda x: F.when(x.startswith('"'), unquoted(x)).when(x != "", x)))


def map_csv(df: DataFrame, record: str, mappings: Sequence[Position], sep: str = ",") -> DataFrame:
    """Typed columns from delimited text by field position, and ``reject_reason``.

    Positions past the end of a record give NULL. A record is rejected when its quotes are
    not closed or a mapped field does not convert to its type.
    """
    staged = df.withColumn("_f", split_record(record, sep))
    reason = F.when(F.col("_f").isNull(), F.lit("malformed record"))
    values = {}
    for m in mappings:
        field = F.get("_f", F.lit(m.index))
        values[m.column] = field.try_cast(m.type)
        reason = reason.when(field.isNotNull() & values[m.column].isNull(), F.lit(f"cannot convert field {m.index} to {m.type}"))
    return staged.withColumns({**values, "reject_reason": reason}).drop("_f")
