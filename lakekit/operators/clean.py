"""Deduplication, reduction to one row per key, NULL handling and type conversion.

Reductions use ``max_by``/``min_by`` over a struct of the ordering columns instead of a
``row_number`` window: the aggregate is combined map-side before the shuffle, so a key
that holds a third of the rows costs one partial row per input partition, not one task.
Struct ordering compares field by field with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _reduce(df: DataFrame, keys: Sequence[str], order: Sequence, cols, pick) -> DataFrame:
    keys = list(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    value = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[_c(o) for o in order])
    return df.groupBy(*keys).agg(pick(value, ordering).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, cols=None) -> DataFrame:
    """One row per key: the one greatest in ``order`` (NULL lowest); ``arg_max``."""
    return _reduce(df, keys, order, cols, F.max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, cols=None) -> DataFrame:
    """One row per key: the one least in ``order`` (NULL lowest); ``arg_min``."""
    return _reduce(df, keys, order, cols, F.min_by)


def first_delivery(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per message id, from its delivery with the least arrival time."""
    return earliest_per_key(df, [key], [arrival])


def exact_duplicates(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring more than once (NULL equal to NULL), with their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col)).filter(
        F.col(count_col) > 1
    )


def impute_mean(df: DataFrame, col: str, source: DataFrame | None = None) -> DataFrame:
    """Replace NULL in ``col`` by the mean of its non-NULL values.

    The mean is a scalar subquery over ``source`` (default ``df``), so it stays inside the
    plan and is computed once.
    """
    mean = (source if source is not None else df).select(F.avg(col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean))


def bands(col, thresholds: Sequence[tuple[float, str]], default: str, null_label: str) -> Column:
    """First strict ``col > threshold`` wins; NULL takes ``null_label``."""
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for threshold, label in thresholds:
        expr = expr.when(c > F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(default))


def fill(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """One constant per column for its NULLs."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in defaults.items()})


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    return df.dropna(subset=list(cols))


def replace_values(col, mapping: Mapping[object, object]) -> Column:
    """Replace values, NULL included as a value sought (``None`` key)."""
    c = _c(col)
    expr = None
    for old, new in mapping.items():
        cond = c.isNull() if old is None else c.eqNullSafe(F.lit(old))
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return c if expr is None else expr.otherwise(c)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE WHERE cond``: rows whose condition is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE SET ... WHERE cond`` as one projection: every right-hand side reads the old row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({k: F.when(hit, v).otherwise(F.col(k)) for k, v in assignments.items()})


def convert(
    df: DataFrame,
    conversions: Mapping[str, Column],
    keep: Sequence[str],
    constants: Mapping[str, tuple[object, DataType | str]] | None = None,
    reject_col: str = "failed_column",
) -> tuple[DataFrame, DataFrame]:
    """Coerce columns to a declared schema and split the rows that fail.

    ``conversions`` maps a column to an expression that gives NULL when the present value
    cannot be converted. A row is rejected when a non-NULL input becomes NULL; the first
    failing column is recorded. NULL inputs are not failures.
    Returns ``(accepted, rejected)``; ``accepted`` holds ``keep`` in order.
    """
    failed = None
    for name, expr in conversions.items():
        bad = F.col(name).isNotNull() & expr.isNull()
        failed = F.when(bad, F.lit(name)) if failed is None else failed.when(bad, F.lit(name))
    staged = df.withColumn(reject_col, failed).withColumns(
        {f"_conv_{k}": v for k, v in conversions.items()}
    )
    extra = {k: F.lit(v).cast(t) for k, (v, t) in (constants or {}).items()}
    accepted = (
        staged.filter(F.col(reject_col).isNull())
        .withColumns({k: F.col(f"_conv_{k}") for k in conversions})
        .withColumns(extra)
        .select(*keep)
    )
    rejected = staged.filter(F.col(reject_col).isNotNull()).drop(
        *[f"_conv_{k}" for k in conversions]
    )
    return accepted, rejected


def conform(df: DataFrame, schema: StructType | str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape rows to a declared table: its columns in its order and types.

    Columns the input lacks take their default (NULL when none is given); values are
    converted with ``try_cast``, so a value that does not fit becomes NULL.
    """
    target = df.sparkSession.createDataFrame([], schema).schema if isinstance(schema, str) else schema
    defaults = defaults or {}
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def manage_fields(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    remove: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add computed columns, drop columns and rename columns in one step."""
    out = df.withColumns(dict(add or {})) if add else df
    out = out.drop(*remove) if remove else out
    return out.withColumnsRenamed(dict(rename or {})) if rename else out
