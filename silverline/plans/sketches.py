"""Approximate reports that stay cheap at cluster scale.

Sketches are mergeable aggregation buffers: each task summarises its rows
and only the small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.plans.common import attach_scalar

# HLL sketch size: 2^14 registers, about 0.8% relative standard error. Small
# sets are kept as exact coupon lists, so tiny counts come out exact.
HLL_LG_K = 14

# Rank accuracy of the quantile sketch: error about 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def distinct_users_approx(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct users and products per event_date (HLL sketches)."""
    return enriched.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_k)).alias("approx_products"),
    )


def quantiles_approx(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of amounts paid per category, in one pass."""
    paid = enriched.where((F.col("event_type") == "purchase") & F.col("price_paid").isNotNull())
    agg = paid.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("price_paid").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def heavy_hitters(enriched: DataFrame, key: str = "product_id", threshold: float = 0.0075) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with their counts.

    Per-key counts are combined map-side, so each task ships one row per
    key it saw and no row-level data; the counts are exact, which keeps
    every key above 1% of rows and none below 0.5% with the default
    threshold between the two. The row total is the sum of the counts, so
    the input is scanned once.
    """
    counts = enriched.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows").alias("_n"))
    return (attach_scalar(counts, total)
            .where(F.col("approx_rows") >= F.lit(threshold) * F.col("_n"))
            .select(key, "approx_rows"))
