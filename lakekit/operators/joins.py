"""Joins beyond a plain equi-join: salted, point-in-time, reconciliation, star.

Broadcasts are left to Spark's size check (``spark.sql.autoBroadcastJoinThreshold`` and
adaptive execution's runtime sizes), which falls back to a shuffled join when a side is
large. An explicit broadcast hint is used only for sides with a proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import shuffle_partitions


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and the join is left to a shuffle
    (and adaptive execution's runtime sizes).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of the rows (NULL excluded).

    At most ``1 / share`` keys can qualify, which bounds the result's size.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > total * F.lit(share)).select(key)


def _salted_sides(big: DataFrame, other: DataFrame, key: str, salts: int, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_salt``: rows of hot and NULL keys are dealt out by a hash of the whole
    row, and the matching ``other`` rows are copied once per salt. Other keys have salt 0."""
    chosen = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    b = big.join(chosen, key, "left").withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), salt).otherwise(0))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return b.drop("_hot"), other.join(chosen, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")


def salted_join(
    big: DataFrame,
    other: DataFrame,
    key: str,
    salts: int = 16,
    hot_share: float = 0.001,
    how: str = "inner",
    partitions: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner or left equi-join where a few keys hold much of ``big``.

    Both sides are shuffled by key and salt (see ``_salted_sides``). Some salt values share a
    partition there, so twice ``salts`` are used. NULL keys match nothing and are spread, too.
    ``hot`` gives the hot keys where a cheaper table than ``big`` tells them; the list is
    bounded by ``1 / hot_share`` keys and broadcast.
    """
    n = max(partitions or shuffle_partitions(big.sparkSession), salts)
    b, o = _salted_sides(big, other, key, 2 * salts, hot_keys(big, key, hot_share) if hot is None else hot)
    b = b.repartition(n, key, "_salt")
    o = o.repartition(n, key, "_salt").withColumnsRenamed({key: "_other_key", "_salt": "_other_salt"})
    matches = (F.col(key) == F.col("_other_key")) & (F.col("_salt") == F.col("_other_salt"))
    return b.join(o, matches, how).drop("_salt", "_other_key", "_other_salt")


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    how: str = "inner",
    hot: DataFrame | None = None,
    salts: int = 16,
    slice_s: int = 86_400,
) -> DataFrame:
    """Attach to each fact the version of its key in force at ``at``: from <= at < to.

    Versions and facts are merged in the order of time, and each fact takes the version that
    began last. So the cost grows with the rows of both sides, however many versions a key has.
    A key's time is cut into slices of ``slice_s`` seconds, which different tasks can merge; a
    slice starts with the version that was in force before it. Keys with many facts are also
    salted (``hot`` as in ``salted_join``). A key's versions must not overlap: where they do,
    only the one that began last is looked at. ``facts`` is read several times.
    """
    def time_slice(col: str) -> Column:
        return F.floor(F.unix_seconds(col) / slice_s)

    columns = [c for c in versions.columns if c != key]
    began = versions.filter(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        key, time_slice(valid_from).alias("_slice"), F.col(valid_from).alias("_time"), F.struct(*columns).alias("_version")
    )
    last = began.groupBy(key, "_slice").agg(F.max_by("_version", F.struct("_time", f"_version.{valid_to}")).alias("_version"))
    wanted = facts.select(key, time_slice(at).alias("_slice")).filter(F.col(key).isNotNull() & F.col("_slice").isNotNull()).distinct()
    earlier = Window.partitionBy(key).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    slices = wanted.withColumn("_wanted", F.lit(True)).unionByName(last, allowMissingColumns=True)
    carried = slices.withColumn("_version", F.when(F.col("_wanted"), F.last("_version", ignorenulls=True).over(earlier)))
    starts = carried.filter(F.col("_version").isNotNull()).select(key, "_slice", F.lit(None).cast("timestamp").alias("_time"), "_version")

    dealt, known = _salted_sides(facts, began.unionByName(starts), key, 2 * salts, hot_keys(facts, key, 0.001) if hot is None else hot)
    dealt = dealt.withColumns({"_fact": F.lit(True), "_slice": time_slice(at), "_time": F.col(at)})
    group = [key, "_slice", "_salt"]
    merged = dealt.unionByName(known, allowMissingColumns=True).repartition(max(shuffle_partitions(facts.sparkSession), salts), *group)
    # NULL sorts first: the carried version, then at each time versions before facts.
    order = Window.partitionBy(*group).orderBy("_time", "_fact", f"_version.{valid_to}").rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_version", F.last("_version", ignorenulls=True).over(order)).filter("_fact")
    found = found.withColumn("_version", F.when(F.col(at) < F.col(f"_version.{valid_to}"), F.col("_version")))
    if how == "inner":
        found = found.filter(F.col("_version").isNotNull())
    return found.select(*facts.columns, *[F.col(f"_version.{c}").alias(c) for c in columns])


def reconcile(
    source: DataFrame, target: DataFrame, keys: Sequence[str], compare: Sequence[str]
) -> DataFrame:
    """Label keys found in both, only in the source or only in the target.

    ``changed`` is NULL-safe inequality of ``compare`` for keys in both, NULL otherwise.
    """
    s = source.select(*keys, F.struct(*compare).alias("s"), F.lit(True).alias("_s"))
    t = target.select(*keys, F.struct(*compare).alias("t"), F.lit(True).alias("_t"))
    j = s.join(t, list(keys), "full_outer")
    both = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    side = (
        F.when(both, F.lit("both"))
        .when(F.col("_s").isNotNull(), F.lit("source_only"))
        .otherwise(F.lit("target_only"))
    )
    return j.select(*keys, side.alias("side"), F.when(both, differs("s", "t", compare)).alias("changed"))


def differs(left: str, right: str, cols: Sequence[str]) -> Column:
    """Any of ``cols`` differs between two struct columns, NULL-safely."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def same_values(left: str, right: str, cols: Sequence[str]) -> Column:
    return ~differs(left, right, cols)


def denormalize(fact: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Inner-join a fact table to each dimension on its key."""
    out = fact
    for dim, on in dims:
        out = out.join(dim, on if isinstance(on, str) else list(on), "inner")
    return out
