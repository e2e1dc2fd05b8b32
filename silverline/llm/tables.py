"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverline.runtime import work_dir

# Has Spark delete a statement's shuffle files when it ends; a lost one is made again.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: later steps survive the loss of any executor and
    never repeat the work behind ``df``.
    """
    return stored_at(df, work_dir(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, a new folder that the caller made up with ``work_dir``, and read back.

    The shuffle files behind ``df`` go as soon as it is written, so the disk
    that a job needs is that of its largest step, not of all steps together.
    """
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP) if before is None else spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a table that the same job stored and no longer reads. Never call it with a path from elsewhere."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
