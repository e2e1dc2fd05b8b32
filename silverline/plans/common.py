"""Small building blocks shared by the report plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.schemas import MONEY_SUM

VIEW, CART, PURCHASE = "view", "add_to_cart", "purchase"


def money_sum(col: str) -> Column:
    """Sum of non-null amounts as decimal(22,2); 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


def count_type(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == event_type)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def share_of_all(df: DataFrame, count_col: str, name: str, by: list[str] | None = None) -> DataFrame:
    """Adds ``name`` = count_col / sum(count_col) within ``by`` (or overall).

    Used on already aggregated frames whose size is bounded by a column's
    cardinality, so the window holds few rows.
    """
    w = Window.partitionBy(*(by or []))
    return df.withColumn(name, F.col(count_col).cast("double") / F.sum(count_col).over(w))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast by an equi-join on a constant, so ``df``
    is neither shuffled nor gathered in one task.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def median(col: str) -> Column:
    """Exact median: the mean of the two middle values for an even count."""
    return F.percentile(col, 0.5)
