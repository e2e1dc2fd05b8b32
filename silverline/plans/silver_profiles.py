"""Profiles of the silver outputs: distributions, skew, quality and balance.

Inputs are the enriched table (copies included) and, for the rejection and
reconciliation reports, the tagged build. Every report aggregates first and
only then looks across groups, so the cross-group steps (medians, shares,
cumulative sums) work on frames bounded by a column's cardinality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.json_fields import PLACEHOLDER_SESSION
from silverline.functions import json_fields as J
from silverline.operators.parse import non_blank, with_json
from silverline.operators.quantiles import join_null_safe, quantiles_from_counts, value_counts_by
from silverline.plans.common import CART, PURCHASE, VIEW, attach_scalar, median, share_of_all

VALUE_COUNT_COLUMNS = ["event_type", "device", "utm_source", "utm_campaign", "country",
                       "age_band", "category", "subcategory", "brand"]
PARTITION_CANDIDATES = ["event_date", "event_type", "category", "subcategory", "country",
                        "device", "age_band"]
NUMERIC_COLUMNS = ["price", "price_paid", "quantity", "dias_desde_signup"]
KNOWN_EVENT_TYPES = [VIEW, CART, PURCHASE]


def _long_format(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    """(column_name, value) rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def value_counts(enriched: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows and share of each value (null included) of categorical columns."""
    counts = (_long_format(enriched, cols or VALUE_COUNT_COLUMNS, "string")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return share_of_all(counts, "rows", "share", ["column_name"])


def partition_key_profile(enriched: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Cardinality and rows per value of candidate partition columns."""
    counts = (_long_format(enriched, cols or PARTITION_CANDIDATES, "string")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("n").alias("min_rows"),
        median("n").alias("median_rows"),
        F.max("n").alias("max_rows"),
    )


def numeric_profile(enriched: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact count, nulls, min, mean, quartiles and max per column and event type.

    Everything is read from one frame of counts per distinct value, so the
    enriched rows are scanned once and no group's values are gathered in a
    task; quartiles come from :func:`quantiles_from_counts`.
    """
    cols = cols or NUMERIC_COLUMNS
    by = ["column_name", "event_type"]
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    long = enriched.select("event_type", F.explode(F.array(*pairs)).alias("p")).select(
        "p.column_name", "event_type", "p.value")
    counts = value_counts_by(long, by, "value")
    present = F.col("_v").isNotNull()
    agg = counts.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(present, F.col("_c"))), F.lit(0)).alias("non_null"),
        F.coalesce(F.sum(F.when(~present, F.col("_c"))), F.lit(0)).alias("nulls"),
        F.min("_v").alias("min"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum(F.when(present, F.col("_c")))).alias("mean"),
        F.max("_v").alias("max"),
    )
    quartiles = quantiles_from_counts(counts, by, [0.25, 0.5, 0.75], ["p25", "median", "p75"])
    return join_null_safe(agg, quartiles, by, "left").select(
        *by, "non_null", "nulls", "min", "mean", "p25", "median", "p75", "max")


def anomaly_report(enriched: DataFrame) -> DataFrame:
    """One-row quality summary of the enriched table.

    Each row yields two keyed facts, its event_id with its flags and its
    session_id; one aggregation over (kind, key), combined map-side, gives
    copies per event id and the distinct session ids from a single scan.
    """
    misplaced = ((F.col("event_type") == VIEW) & F.col("quantity").isNotNull()) | (
        (F.col("event_type") != PURCHASE) & F.col("price_paid").isNotNull())
    flags = [
        (F.col("dias_desde_signup") < 0, "before"),
        (misplaced, "misplaced"),
        (~F.col("event_type").isin(*KNOWN_EVENT_TYPES), "unknown"),
        (F.col("session_id") == PLACEHOLDER_SESSION, "placeholder"),
    ]
    by_id = F.struct(F.lit("event_id").alias("kind"), F.col("event_id").alias("key"),
                     *[F.coalesce(c, F.lit(False)).cast("int").alias(n) for c, n in flags])
    by_session = F.struct(F.lit("session_id").alias("kind"), F.col("session_id").alias("key"),
                          *[F.lit(0).alias(n) for _, n in flags])
    facts = enriched.select(F.explode(F.array(by_id, by_session)).alias("f")).select("f.*")
    per_key = facts.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for _, n in flags])
    is_id = F.col("kind") == "event_id"

    def id_sum(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(is_id, c)), F.lit(0)).cast("bigint")

    return per_key.agg(
        F.count_if(is_id & (F.col("n") > 1)).alias("duplicate_event_ids"),
        id_sum(F.col("n") - 1).alias("extra_copies"),
        id_sum(F.col("before")).alias("events_before_signup"),
        id_sum(F.col("misplaced")).alias("misplaced_fields"),
        id_sum(F.col("unknown")).alias("unknown_event_types"),
        F.count_if(~is_id & F.col("key").isNotNull()).alias("distinct_session_ids"),
        id_sum(F.col("placeholder")).alias("placeholder_sessions"),
    )


def partition_balance(enriched: DataFrame, key: str = "product_id", n: int = 200) -> DataFrame:
    """Rows each of ``n`` hash partitions of ``key`` would get, against the median.

    Uses Spark's own ``hash`` (Murmur3, seed 42), the function its shuffle
    uses, so the report predicts real task sizes. Empty partitions count.
    """
    spark = enriched.sparkSession
    counts = enriched.groupBy(F.pmod(F.hash(key), F.lit(n)).cast("int").alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"))
    parts = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    full = parts.join(F.broadcast(counts), "partition", "left").select(
        "partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    # ``n`` rows only: the whole frame fits one window partition.
    med = F.percentile("rows", 0.5).over(Window.partitionBy())
    return full.withColumn("_m", med).select(
        "partition", "rows", F.when(F.col("_m") != 0, F.col("rows") / F.col("_m")).alias("ratio_to_median"))


def key_value_counts(df: DataFrame, keys=("product_id", "user_id")) -> DataFrame:
    """(key_name, key_value, rows) for several integer keys in one scan.

    Each row yields one (key_name, key_value) pair per key; the counts are
    combined map-side, so a hot key value costs one row per task.
    """
    pairs = [F.struct(F.lit(k).alias("key_name"), F.col(k).cast("bigint").alias("key_value")) for k in keys]
    return (df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
            .groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))


def key_concentration(enriched: DataFrame, keys=("product_id", "user_id"),
                      fractions=(0.01, 0.1)) -> DataFrame:
    """Share of rows held by the top ``ceil(fraction x keys)`` most frequent keys.

    Key counts are reduced to a histogram (frequency -> number of keys) per
    key name, whose size is bounded by the number of distinct frequencies;
    the cumulative sums over it run in small windows. All keys share one
    scan of the input.
    """
    hist = (key_value_counts(enriched, keys)
            .groupBy("key_name", F.col("rows").alias("f")).agg(F.count(F.lit(1)).alias("k")))
    per_key = Window.partitionBy("key_name")
    higher = per_key.orderBy(F.desc("f")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        "key_name", "f", "k",
        F.coalesce(F.sum("k").over(higher), F.lit(0)).alias("keys_before"),
        F.sum("k").over(per_key).alias("n_keys"),
        F.sum(F.col("f") * F.col("k")).over(per_key).alias("n_rows"),
    ).withColumn("fraction", F.explode(F.array(*[F.lit(float(x)) for x in fractions])))
    top = F.ceil(F.col("fraction") * F.col("n_keys")).cast("bigint")
    # The part of each frequency bucket that falls inside the top ``top`` keys.
    taken = F.least(F.col("k"), F.greatest(top - F.col("keys_before"), F.lit(0)))
    return hist.groupBy("key_name", "fraction").agg(
        F.max(top).alias("top_keys"),
        (F.sum(taken * F.col("f")) / F.max("n_rows")).alias("share"),
    )


def hot_keys(df: DataFrame, keys=("product_id", "user_id"), k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each key, ties by smaller value.

    All keys are counted in one scan. ``row_number() <= k`` per key name is
    cut to ``k`` rows per task before the shuffle (window group limit), and
    each key's row total is the sum of its value counts.
    """
    counts = key_value_counts(df, keys)
    totals = counts.groupBy("key_name").agg(F.sum("rows").alias("_all"))
    w = Window.partitionBy("key_name").orderBy(F.desc("rows"), F.asc("key_value"))
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return join_null_safe(top, totals, ["key_name"]).select(
        "key_name", "rank", "key_value", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def rejection_summary(tagged: DataFrame) -> DataFrame:
    """Rows and share of input per rejection reason; null for accepted rows."""
    counts = tagged.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("rows"))
    return share_of_all(counts, "rows", "share_of_input")


def reconcile_counts(lines: DataFrame, enriched: DataFrame, rejected: DataFrame) -> DataFrame:
    """Shows nothing was dropped or invented between raw lines and the written tables.

    ``enriched`` and ``rejected`` are the two tables as read back. Input ids
    come from the raw lines (one scan gives both the line count and the ids
    of JSON objects); all sides meet in one aggregation keyed by event_id.
    """
    obj = F.col("_obj")
    inputs = with_json(non_blank(lines)).select(
        J.string_or_null(obj, "$.event_id").alias("event_id"),
        obj.isNotNull().cast("int").alias("i"), F.lit(0).alias("e"), F.lit(0).alias("r"),
        F.lit(1).alias("line"))
    allrows = inputs
    for table, e, r in ((enriched, 1, 0), (rejected, 0, 1)):
        allrows = allrows.unionByName(table.select(
            "event_id", F.lit(0).alias("i"), F.lit(e).alias("e"), F.lit(r).alias("r"), F.lit(0).alias("line")))
    per_id = allrows.groupBy("event_id").agg(
        F.sum("i").alias("i"), F.sum("e").alias("e"), F.sum("r").alias("r"), F.sum("line").alias("line"))
    known = F.col("event_id").isNotNull()
    return per_id.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
          for c, name in (("line", "input_lines"), ("e", "enriched_rows"), ("r", "rejected_rows"))],
        F.coalesce(F.sum(F.when(known, F.greatest(F.col("i") - F.col("e") - F.col("r"), F.lit(0)))),
                   F.lit(0)).cast("bigint").alias("lost_ids"),
        F.coalesce(F.sum(F.when(known, F.greatest(F.col("e") + F.col("r") - F.col("i"), F.lit(0)))),
                   F.lit(0)).cast("bigint").alias("invented_ids"),
        F.count_if(known & (F.col("e") > 0) & (F.col("r") > 0)).alias("ids_on_both_sides"),
    )


# The same reports stated as DuckDB SQL over the relation ``enriched``
# (silver_enriched rows, copies included; see ``silver.over_enriched``) or
# ``tagged`` (every non-blank line with its reason; ``silver.over_tagged``).
# Tests hold the Spark plans above to them.

def _names(cols: list[str]) -> str:
    return ", ".join(f"'{c}'" for c in cols)


def _as_text(cols: list[str]) -> str:
    return ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)


VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS rows, count(*) / (SELECT count(*) FROM enriched) AS share
FROM (SELECT unnest([{_names(VALUE_COUNT_COLUMNS)}]) AS column_name,
             unnest([{_as_text(VALUE_COUNT_COLUMNS)}]) AS value
      FROM enriched)
GROUP BY column_name, value
"""

PARTITION_KEY_PROFILE_SQL = f"""
SELECT column_name, count(*) AS distinct_values, min(n) AS min_rows,
       CAST(quantile_cont(n, 0.5) AS DOUBLE) AS median_rows, max(n) AS max_rows
FROM (SELECT column_name, value, count(*) AS n
      FROM (SELECT unnest([{_names(PARTITION_CANDIDATES)}]) AS column_name,
                   unnest([{_as_text(PARTITION_CANDIDATES)}]) AS value
            FROM enriched)
      GROUP BY column_name, value)
GROUP BY column_name
"""

NUMERIC_PROFILE_SQL = f"""
SELECT column_name, event_type, count(value) AS non_null, count(*) - count(value) AS nulls,
       min(value) AS min, avg(value) AS mean, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT event_type, unnest([{_names(NUMERIC_COLUMNS)}]) AS column_name,
             unnest([{", ".join(f"CAST({c} AS DOUBLE)" for c in NUMERIC_COLUMNS)}]) AS value
      FROM enriched)
GROUP BY column_name, event_type
"""

ANOMALY_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT event_id FROM enriched GROUP BY event_id HAVING count(*) > 1))
           AS duplicate_event_ids,
       count(*) - count(DISTINCT event_id) AS extra_copies,
       count(*) FILTER (WHERE dias_desde_signup < 0) AS events_before_signup,
       count(*) FILTER (WHERE (event_type = 'view' AND quantity IS NOT NULL)
                           OR (event_type <> 'purchase' AND price_paid IS NOT NULL)) AS misplaced_fields,
       count(*) FILTER (WHERE event_type NOT IN ({_names(KNOWN_EVENT_TYPES)})) AS unknown_event_types,
       count(DISTINCT session_id) AS distinct_session_ids,
       count(*) FILTER (WHERE session_id = '{PLACEHOLDER_SESSION}') AS placeholder_sessions
FROM enriched
"""

_KEY_COUNTS_SQL = """
SELECT 'product_id' AS key_name, product_id AS key_value, count(*) AS rows FROM enriched GROUP BY product_id
UNION ALL
SELECT 'user_id', user_id, count(*) FROM enriched GROUP BY user_id
"""

HOT_KEYS_SQL = f"""
SELECT key_name, CAST(rank AS INTEGER) AS rank, key_value, rows, rows / total AS share
FROM (SELECT key_name, key_value, rows,
             row_number() OVER (PARTITION BY key_name ORDER BY rows DESC, key_value ASC NULLS FIRST) AS rank,
             sum(rows) OVER (PARTITION BY key_name) AS total
      FROM ({_KEY_COUNTS_SQL}))
WHERE rank <= 10
"""

KEY_CONCENTRATION_SQL = f"""
WITH ranked AS (SELECT key_name, rows,
                       row_number() OVER (PARTITION BY key_name ORDER BY rows DESC) AS pos,
                       count(*) OVER (PARTITION BY key_name) AS n_keys,
                       sum(rows) OVER (PARTITION BY key_name) AS n_rows
                FROM ({_KEY_COUNTS_SQL})),
     fractions AS (SELECT unnest([0.01, 0.1]) AS fraction)
SELECT key_name, CAST(fraction AS DOUBLE) AS fraction,
       CAST(ceil(fraction * max(n_keys)) AS BIGINT) AS top_keys,
       sum(rows) FILTER (WHERE pos <= ceil(fraction * n_keys)) / max(n_rows) AS share
FROM ranked, fractions
GROUP BY key_name, fraction
"""

REJECTION_SUMMARY_SQL = """
SELECT rejection_reason, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share_of_input
FROM tagged GROUP BY rejection_reason
"""
