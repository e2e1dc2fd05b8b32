"""Joins of events to the product catalog and the user register.

Both dimensions are snapshots keyed by a unique id, so each join is a
many-to-one left join that keeps every event. A dimension is broadcast
only after its rows and bytes prove small; beyond the bound the join is
a shuffle join whose hot keys adaptive execution (or ``skew_join``) splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes, that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 100 << 20


def has_at_most(df: DataFrame, n: int) -> bool:
    """True when ``df`` has no more than ``n`` rows; reads at most n + 1."""
    return df.limit(n + 1).count() <= n


def row_bytes(df: DataFrame) -> Column:
    """Size of a row: its texts' bytes, and eight for each column."""
    sizes = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return sum(sizes, F.lit(8 * len(df.columns)).cast("bigint"))


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has neither more rows nor more bytes than that; reads at most one row more."""
    sizes = df.select(row_bytes(df).alias("size")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def key_problems(dim: DataFrame, key: str) -> DataFrame:
    """Null keys and repeated keys of a dimension, one row per problem key."""
    return (
        dim.groupBy(key).count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
    )


def require_unique_keys(dim: DataFrame, key: str, name: str) -> None:
    """Fails when a key is null or repeated: a repeat would multiply events."""
    bad = key_problems(dim, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} x{r['count']}" for r in bad)
        raise ValueError(f"{name}: key {key} must be unique and non-null; found {shown}")


def dimension_stats(dims: dict[str, tuple[DataFrame, str]]) -> dict[str, tuple[int, int, int]]:
    """(rows, problem keys, bytes) per named dimension, in one job.

    ``dims`` maps a name to (frame, key column). A problem key is null or
    repeated. The per-key counts are combined map-side; only one row per
    dimension reaches the driver.
    """
    keyed = None
    for name, (df, key) in dims.items():
        part = df.select(F.lit(name).alias("_dim"), F.col(key).cast("bigint").alias("_key"), row_bytes(df).alias("_size"))
        keyed = part if keyed is None else keyed.unionByName(part)
    per_key = keyed.groupBy("_dim", "_key").agg(F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size"))
    rows = per_key.groupBy("_dim").agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("_key").isNull() | (F.col("n") > 1)).alias("bad"),
        F.sum("size").alias("size"),
    ).collect()
    found = {r["_dim"]: (int(r["rows"]), int(r["bad"]), int(r["size"])) for r in rows}
    return {name: found.get(name, (0, 0, 0)) for name in dims}


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    marker: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left join on ``key`` adding the dimension's columns and a match marker.

    ``marker`` is true when a dimension row matched, null otherwise; the
    marker (not a null attribute) tells an orphan from a row whose
    attributes are null. ``broadcast=None`` decides by rows and bytes.
    """
    side = dim.withColumn(marker, F.lit(True))
    if broadcast is None:
        broadcast = fits_broadcast(dim, max_broadcast_rows)
    if broadcast:
        side = F.broadcast(side)
    return facts.join(side, on=key, how="left")
