"""Writer and reader of a single table with the enriched columns.

The table is partitioned by ``event_date``, as its readers ask for date
ranges. Writes go through a rebalance on that column, which adaptive
execution splits into partitions of the advisory size: each day gets a few
large files instead of one file per task and day, and no day is forced
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.schemas import ENRICHED_COLUMNS, ENRICHED_SCHEMA, partition_last


def write_enriched(df: DataFrame, path: str) -> None:
    """Writes ``df`` as the table at ``path``, replacing it whole."""
    df.select(*ENRICHED_COLUMNS).hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)


def read_enriched(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The rows with event_date in [start, end], columns in order.

    The date filter is on the partition column, so only that range's
    folders are listed and read.
    """
    df = spark.read.schema(partition_last(ENRICHED_SCHEMA, "event_date")).parquet(path)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(end).cast("date"))
    return df.select(*ENRICHED_COLUMNS)
