"""Slowly changing dimensions: type 1, type 2 and type 3, applied batch by batch.

A staging batch may hold several rows per key. Within a batch, a key's rows are taken
in (updated_at, tie-break) order; rows older than the key's stored state are ignored.
After dropping those, the state after each row equals that row's values, so "does this
row change the state" is a comparison with the previous row (``lag``), the first row
being compared with the stored state. Per-key groups are bounded by one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.functions.dates import open_end
from lakekit.functions.hashing import row_hash
from lakekit.sources.tables import inline


def _same(a: str, b: str, cols: Sequence[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return out


def _ordered(batch: DataFrame, key: str, ts: str, tiebreak: Sequence[str]) -> Window:
    return Window.partitionBy(key).orderBy(F.col(ts), *[F.col(c).asc_nulls_first() for c in tiebreak])


def _changes(
    batch: DataFrame,
    stored: DataFrame,
    key: str,
    ts: str,
    compare: Sequence[str],
    tiebreak: Sequence[str],
    stored_ts: str,
) -> DataFrame:
    """Batch rows not older than the stored state, flagged when they change it.

    ``stored`` holds (key, ``cur`` struct of ``compare``, ``stored_ts``).
    """
    w = _ordered(batch, key, ts, tiebreak)
    rows = (
        batch.join(stored, key, "left")
        .filter(F.col(stored_ts).isNull() | (F.col(ts) >= F.col(stored_ts)))
        .withColumn("v", F.struct(*[F.col(c) for c in compare]))
        .withColumn("_prev", F.lag("v").over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
    )
    changed = F.when(
        F.col("_first"),
        F.col("cur").isNull() | ~_same("v", "cur", compare),
    ).otherwise(~_same("v", "_prev", compare))
    return rows.withColumn("_changed", changed)


def scd2_apply(
    dim: DataFrame,
    batch: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str = "updated_at",
    with_hash: bool = False,
    surrogate: str = "customer_key",
    last_key: int | None = None,
) -> DataFrame:
    """Apply one staging batch to a type-2 dimension.

    A key's rows count in order of ``ts``, those of one time in order of their tracked
    values. A row whose values differ from the key's current version (NULL-safe, case and
    spaces count) closes that version at the row's ``ts`` and opens a new one; at the very
    time the current version began it replaces that version's values instead, so no version
    is empty. Equal or older rows change nothing, so reruns are harmless. With ``with_hash``
    change is detected by comparing a stored length-prefixed SHA-256 fingerprint of the
    tracked values, kept on every version.

    Current versions and new rows are shuffled once, by key, and compared in order of time.
    Closed versions never change, so ``dim`` may leave them out; ``last_key`` then has the
    greatest surrogate key given so far.
    """
    stored = [*tracked, "row_hash"] if with_hash else list(tracked)
    rows = batch.withColumn("row_hash", row_hash(tracked)) if with_hash else batch
    values = F.struct(*[F.col(c) for c in stored]).alias("_values")
    current = dim.filter("is_current").select(key, F.col("valid_from").alias(ts), values, surrogate)
    entries = rows.select(key, ts, values, F.lit(None).cast("bigint").alias(surrogate)).union(current)
    known = F.col(surrogate).isNotNull()
    # Per key and time: the first and the last new row, and the stored version that began then.
    times = entries.repartition(key).groupBy(key, ts).agg(
        F.min(F.when(~known, F.col("_values"))).alias("_low"),
        F.max(F.when(~known, F.col("_values"))).alias("_last"),
        F.max(F.when(known, F.col("_values"))).alias("_stored"),
        F.max(surrogate).alias(surrogate),
    )
    in_time = Window.partitionBy(key).orderBy(ts)
    all_times = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    times = times.withColumn("_from", F.max(F.when(known, F.col(ts))).over(all_times))
    times = times.filter(F.col("_from").isNull() | (F.col(ts) >= F.col("_from")))
    times = times.withColumn("_holds", F.coalesce("_last", "_stored")).withColumn("_was", F.lag("_holds").over(in_time))
    # A version opens unless all rows of its time equal the values before.
    compare = ["row_hash"] if with_hash else tracked
    same = _same("_low", "_was", compare) & _same("_last", "_was", compare)
    until = F.lead(ts).over(in_time)
    versions = times.filter(known | F.col("_was").isNull() | ~same).withColumn("_until", until)
    start = F.lit(last_key) if last_key is not None else dim.select(F.coalesce(F.max(surrogate), F.lit(0))).scalar()
    versions = versions.select(
        # Unique without coordination, and above every key given before.
        F.coalesce(surrogate, start + 1 + F.monotonically_increasing_id()).alias(surrogate),
        key, "_holds.*", F.col(ts).alias("valid_from"),
        F.coalesce("_until", open_end()).alias("valid_to"),
        F.col("_until").isNull().alias("is_current"),
    )
    return dim.filter("not is_current").unionByName(versions.select(*dim.columns))


def empty_scd2(spark, key_type: str, tracked_types: Sequence[tuple[str, str]], key: str, with_hash: bool = False, surrogate: str = "customer_key") -> DataFrame:
    fields = [f"{surrogate} BIGINT", f"{key} {key_type}"] + [f"{c} {t}" for c, t in tracked_types]
    fields += ["valid_from TIMESTAMP", "valid_to TIMESTAMP", "is_current BOOLEAN"]
    if with_hash:
        fields.append("row_hash STRING")
    return inline(spark, [], ", ".join(fields))


def scd1_apply(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    ts: str = "updated_at",
    stamp: str = "extracted_at",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Apply one batch to a type-1 table: overwrite changed attributes and stamp them.

    A row overwrites all attributes, sets ``updated_at`` to its own and ``modified_at``
    to its batch stamp, when its values differ from the stored ones; an older row or an
    equal one changes nothing. New keys are inserted; keys missing from the batch stay.
    """
    stored = table.select(
        key, F.struct(*[F.col(c) for c in attributes]).alias("cur"), F.col("updated_at").alias("_stored_ts")
    )
    b = batch.select(key, ts, stamp, *attributes, *[c for c in tiebreak if c not in attributes])
    flagged = _changes(b, stored, key, ts, attributes, tiebreak, "_stored_ts")
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    applied = (
        flagged.filter(F.col("_changed"))
        .groupBy(key)
        .agg(F.max_by(F.struct(*attributes, F.col(ts).alias("updated_at"), F.col(stamp).alias("modified_at")), order).alias("_new"))
        .select(key, "_new.*")
    )
    kept = table.join(applied.select(key), key, "left_anti")
    return kept.unionByName(applied.select(*table.columns))


def scd3_apply(
    table: DataFrame,
    batch: DataFrame,
    key: str,
    attributes: Sequence[str],
    ts: str = "updated_at",
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Apply one batch to a type-3 table: current value, previous value and change date.

    Each attribute is tracked separately. A row older than the key's last applied row
    is ignored. An attribute's change (NULL-safe) moves the current value to
    ``previous_<a>`` and stamps ``<a>_change_date``; unchanged attributes keep both, so
    rerunning a batch changes nothing. New keys start with current values only.
    """
    stored = table.select(
        key,
        F.struct(*[F.col(f"current_{a}").alias(a) for a in attributes]).alias("cur"),
        F.col("last_applied").alias("_stored_ts"),
    )
    b = batch.select(key, ts, *attributes, *[c for c in tiebreak if c not in attributes])
    w = _ordered(b, key, ts, tiebreak)
    rows = (
        b.join(stored, key, "left")
        .filter(F.col("_stored_ts").isNull() | (F.col(ts) >= F.col("_stored_ts")))
        .withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_new_key", F.col("cur").isNull())
    )
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    aggs = [F.max_by(F.struct(*[F.col(a) for a in attributes]), order).alias("_last"), F.max(ts).alias("_applied"), F.max("_new_key").alias("_is_new")]
    for a in attributes:
        prev = F.when(F.col("_first"), F.col(f"cur.{a}")).otherwise(F.lag(a).over(w))
        rows = rows.withColumn(f"_prev_{a}", prev)
        changed = ~(F.col("_first") & F.col("_new_key")) & ~F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
        rows = rows.withColumn(f"_chg_{a}", changed)
        aggs.append(
            F.max_by(
                F.struct(F.col(f"_prev_{a}").alias("prev"), F.col(ts).alias("at")),
                F.when(F.col(f"_chg_{a}"), order),
            ).alias(f"_c_{a}")
        )
    per_key = rows.groupBy(key).agg(*aggs)
    old = table.select(key, *[F.struct(F.col(f"previous_{a}").alias("prev"), F.col(f"{a}_change_date").alias("at")).alias(f"_o_{a}") for a in attributes])
    merged = per_key.join(old, key, "left")
    out = [F.col(key)]
    for a in attributes:
        latest = F.coalesce(F.col(f"_c_{a}"), F.col(f"_o_{a}"))
        out += [
            F.col(f"_last.{a}").alias(f"current_{a}"),
            latest["prev"].alias(f"previous_{a}"),
            latest["at"].alias(f"{a}_change_date"),
        ]
    out.append(F.col("_applied").alias("last_applied"))
    updated = merged.select(*out)
    kept = table.join(per_key.select(key), key, "left_anti")
    return kept.unionByName(updated.select(*table.columns))


def versions_with_age(dim: DataFrame, key: str, now: str, min_versions: int = 2) -> DataFrame:
    """Versions of keys with at least ``min_versions`` versions and whole days active.

    The current version counts up to ``now``.
    """
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_versions)
    end = F.when(F.col("is_current"), F.lit(now).cast("timestamp")).otherwise(F.col("valid_to"))
    days = F.floor(
        (F.unix_micros(end) - F.unix_micros(F.col("valid_from"))) / F.lit(86_400_000_000.0)
    ).cast("bigint")
    return dim.join(counts.select(key), key, "left_semi").withColumn("days_active", days)


def valid_at(dim: DataFrame, at: str) -> DataFrame:
    """The version in force at ``at``: valid_from <= at < valid_to."""
    t = F.lit(at).cast("timestamp")
    return dim.filter((F.col("valid_from") <= t) & (t < F.col("valid_to")))
