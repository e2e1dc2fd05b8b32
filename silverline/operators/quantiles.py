"""Exact quantiles per group without gathering a group into one task.

Spark's ``percentile`` aggregate keeps every distinct value of a group in
one buffer, so a large group lands whole in the task that finalises it.
Here a group is cut into buckets by a monotone key of the value (by default
``floor(value)``):

1. values are counted per (group, value), combined map-side;
2. those counts are summed per (group, bucket) and a running sum over the
   buckets places each bucket's first rank;
3. for every wanted rank only the bucket that holds it is opened, and a
   running sum over its distinct values finds the exact value.

A quantile at ``p`` of ``n`` values is the value at 0-based position
``p * (n - 1)`` of the sorted values, interpolated linearly between the two
neighbouring positions. Only the frame of per-bucket counts is windowed per
group, and its size is bounded by the number of buckets, not of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts_by(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., _v, _c): rows per distinct value of ``value`` within ``by``.

    Null values are counted too (``_v`` null), so callers can take null
    counts, minima, maxima and means from the same small frame.
    """
    return df.groupBy(*by, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def quantiles_from_counts(counts: DataFrame, by: Sequence[str], probs: Sequence[float],
                          names: Sequence[str], bucket: Column | None = None) -> DataFrame:
    """Exact quantiles per group from a ``value_counts_by`` frame.

    Returns one row per group with at least one non-null value: the ``by``
    columns and one double column per name in ``names`` (same order as
    ``probs``). ``bucket`` must be a non-decreasing function of ``_v``.
    Every branch reads ``counts`` through the same plan, so Spark computes
    it once and reuses the exchange.
    """
    by = list(by)
    present = F.col("_v").isNotNull()
    # Null values get a null bucket rather than being filtered out: a filter
    # here would be pushed below the counting and keep Spark from sharing
    # one counting stage among the branches that read ``counts``.
    vals = counts.withColumn("_b", F.when(present, bucket if bucket is not None else F.floor("_v")))
    per_bucket = vals.groupBy(*by, "_b").agg(F.sum(F.when(present, F.col("_c"))).alias("_bc"))
    in_group = Window.partitionBy(*by)
    earlier = in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_bucket.select(
        *by, "_b", "_bc",
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_bc").over(in_group).alias("_n"),
    )
    # Each wanted rank: the lower and upper neighbour of every position.
    wanted = F.array(*[
        F.struct(F.lit(i).alias("_q"), F.lit(side).alias("_side"),
                 rank_fn(F.lit(float(p)) * (F.col("_n") - 1)).cast("bigint").alias("_r"))
        for i, p in enumerate(probs)
        for side, rank_fn in (("lo", F.floor), ("hi", F.ceil))
    ])
    targets = (placed.select(*by, "_b", "_bc", "_start", "_n", F.explode(wanted).alias("_t"))
               .select(*by, "_b", "_start", "_n", "_t.*")
               .where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_bc"))))
    # At most two rows per quantile and group: the join only opens those buckets.
    opened = join_null_safe(vals, targets, [*by, "_b"])
    within = Window.partitionBy(*by, "_q", "_side").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, -1)
    hit = (opened.withColumn("_before", F.col("_start") + F.coalesce(F.sum("_c").over(within), F.lit(0)))
           .where((F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_before") + F.col("_c"))))
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.max("_n") - 1)
        lo = F.max(F.when((F.col("_q") == i) & (F.col("_side") == "lo"), F.col("_v"))).cast("double")
        hi = F.max(F.when((F.col("_q") == i) & (F.col("_side") == "hi"), F.col("_v"))).cast("double")
        low, high = F.floor(pos), F.ceil(pos)
        picks.append(F.when((low == high) | (lo == hi), lo)
                     .otherwise((high - pos) * lo + (pos - low) * hi).alias(names[i]))
    return hit.groupBy(*by).agg(*picks)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null (a null group is a group).

    Null-safe keys also stop the optimizer from inferring ``IS NOT NULL``
    filters that would make otherwise equal branches of a plan differ.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_rk{i}" for i in range(len(keys))])
