"""Preview of a corrected re-send: what loading it would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _outcomes(tagged: DataFrame, side: str) -> DataFrame:
    """Outcome and revenue of each event on one side; lines without an event_id stand for themselves.

    The least line of an event stands for all its copies.
    """
    revenue = F.when(F.col("rejection_reason").isNull(), F.col("price_paid"))
    line = F.struct("source_file", "line_no", F.coalesce("rejection_reason", F.lit("accepted")).alias("outcome"), revenue.alias("revenue"))
    known = F.col("event_id").isNotNull()
    own = F.when(~known, F.struct(F.lit(side).alias("side"), F.col("source_file"), F.col("line_no")))
    units = tagged.groupBy("event_id", own.alias("own")).agg(F.min(line).alias("line"))
    return units.select("event_id", "own", F.col("line.outcome").alias(f"outcome_{side}"), F.col("line.revenue").alias(f"revenue_{side}"))


def redelivery_impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Events and revenue per pair of outcomes before and after a re-send.

    Both inputs are tagged lines of a silver build: those now loaded and those
    that would replace them. An outcome is ``accepted``, a rejection reason, or
    ``missing`` where a side lacks the event.
    """
    old, new = _outcomes(before, "before"), _outcomes(after, "after")
    known = F.col("event_id").isNotNull()
    shared = old.where(known).drop("own").join(new.where(known).drop("own"), "event_id", "full")
    alone = old.where(~known).unionByName(new.where(~known), allowMissingColumns=True).drop("own")
    units = shared.unionByName(alone)
    outcomes = [F.coalesce(c, F.lit("missing")).alias(c) for c in ("outcome_before", "outcome_after")]
    revenues = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(c) for c in ("revenue_before", "revenue_after")]
    return units.groupBy(*outcomes).agg(F.count("*").alias("units"), *revenues)
