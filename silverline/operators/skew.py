"""A left join that spreads hot keys over many tasks.

For dimensions too big to broadcast, a plain shuffle join sends every
event of a hot key to one task. ``salted_left_join`` gives each hot-key
event a salt from a hash of its own identity and replicates the matching
dimension rows once per salt, so a hot key's events spread over
``n_salts`` tasks while the join result stays exactly that of the plain
left join. Cold keys keep salt 0 and are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_key_values(df: DataFrame, key: str, k: int) -> list:
    """The ``k`` most frequent non-null values of ``key`` (ties by value).

    Returns at most ``k`` values to the driver.
    """
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc(key)).limit(k).collect())
    return [r[key] for r in rows]


def salted_left_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    hot: Sequence,
    n_salts: int,
    spread_by: Sequence[str],
    marker: str = "matched",
) -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``key`` with hot keys salted.

    ``spread_by`` names fact columns whose hash picks a hot event's salt.
    The dimension side is hinted as a shuffled hash build, never broadcast,
    so the plan does not depend on the dimension's size. ``marker`` is
    true for matched rows and false otherwise.
    """
    hot = list(hot)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    # Null keys match nothing, so they may go to any salt and are spread too.
    salted_facts = facts.withColumn(
        "_salt",
        F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(*spread_by), F.lit(n_salts))).otherwise(F.lit(0)).cast("int"),
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(F.array(F.lit(0)))
    salted_dim = dim.withColumn(marker, F.lit(True)).withColumn("_salt", F.explode(salts))
    joined = salted_facts.join(salted_dim.hint("shuffle_hash"), [key, "_salt"], "left")
    return joined.drop("_salt").withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
