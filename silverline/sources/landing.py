"""Readers of the raw inputs: landed event lines and the two dimensions.

Event lines come either from the landing zone itself (JSON Lines files in
``dt=YYYY-MM-DD`` folders) or from a table that already holds one row per
physical line. Both shapes end up as the same frame::

    source_file string, line_no int, dt date, landed_at timestamp_ntz, value string
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silverline.schemas import EVENT_LINES_SCHEMA

# Landed files up to this size are read whole, by one task each.
WHOLE_FILE_BYTES = 64 * 1024 * 1024
# Rows of about 200 bytes, one for each split of a large file, that may be broadcast.
MOST_BROADCAST_SPLITS = 1_000_000


def table_path(base_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_event_lines_table(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Landed lines stored as a table, optionally limited to folder days.

    ``start``/``end`` (inclusive dates) filter on ``dt`` so the predicate
    reaches the Parquet scan.
    """
    df = spark.read.schema(EVENT_LINES_SCHEMA).parquet(path)
    return _day_range(df, "dt", start, end)


def _source_file() -> Column:
    return F.regexp_extract("path", r"(dt=[^/]+/[^/]+)$", 1)


def _folder_day() -> Column:
    return F.regexp_extract("path", r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1).cast("date")


def split_landed_files(files: DataFrame) -> DataFrame:
    """One row per physical line of whole landed files.

    ``files`` has ``path``, ``mtime`` and ``content`` (a file's full text).
    ``source_file`` is the path from the ``dt=`` folder on, ``dt`` the folder
    day, ``line_no`` the 1-based line number and ``landed_at`` the file's
    modification time. Only a line feed ends a line, and a final one does not
    start another. Works
    unchanged on a streaming frame: it is a stateless per-row explode.
    """
    parts = F.split(F.col("content"), "\n")
    exploded = files.select(
        _source_file().alias("source_file"),
        _folder_day().alias("dt"),
        F.col("mtime").cast("timestamp_ntz").alias("landed_at"),
        F.size(parts).alias("_n"),
        F.col("content").endswith("\n").alias("_eol"),
        F.posexplode(parts).alias("_pos", "value"),
    )
    return exploded.where(~(F.col("_eol") & (F.col("_pos") == F.col("_n") - 1))).select(
        "source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "dt", "landed_at", "value")


def _whole_files(reader, path: str, most_bytes: int | None = None) -> DataFrame:
    files = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(path)
    if most_bytes is not None:
        files = files.where(F.col("_metadata.file_size") <= most_bytes)
    return files.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("mtime"),
                        F.col("value").alias("content"))


def _split_files(spark: SparkSession, path: str, over_bytes: int) -> DataFrame:
    """One row per line of the files larger than ``over_bytes``, each read by as many tasks as it has splits.

    A task sees the lines of a split in order but not how many precede them.
    So the lines of each split are counted first, and a running sum over the
    splits of a file gives the number its first line has.
    """
    lines = (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(path)
             .where(F.col("_metadata.file_size") > over_bytes)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"),
                     F.col("_metadata.file_modification_time").alias("mtime"), "value",
                     # Consecutive within a split, as a task reads it in one piece.
                     F.monotonically_increasing_id().alias("row_id")))
    splits = lines.groupBy("path", "split_start").agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("path", "split_start", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first_id")).alias("shift"))
    # A file of this size has at most three splits for each full one, so the task count bounds the table's size.
    if 3 * lines.rdd.getNumPartitions() <= MOST_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return lines.join(splits, ["path", "split_start"]).select(
        _source_file().alias("source_file"), (F.col("row_id") + F.col("shift")).cast("int").alias("line_no"),
        _folder_day().alias("dt"), F.col("mtime").cast("timestamp_ntz").alias("landed_at"), "value")


def read_landed_files(spark: SparkSession, path: str, start=None, end=None, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Landed JSON Lines files under ``dt=`` folders, one row per line.

    No schema inference pass: files are read as text and parsed later. Files
    of up to ``whole_file_bytes``, as micro-batches leave them, are read
    whole, so their line numbers need no second look. Larger ones are read in
    splits, twice: once to count lines, once for the lines. Rows and numbers
    are the same either way.
    """
    small = split_landed_files(_whole_files(spark.read, path, whole_file_bytes))
    return _day_range(small.unionByName(_split_files(spark, path, whole_file_bytes)), "dt", start, end)


def stream_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing zone as a stream of lines; each file arrives whole.

    Files are taken in modification-time order, ``max_files_per_trigger``
    per micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_landed_files(_whole_files(reader, path))


def stream_event_lines_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines stored as a table, as a stream of the table's own files.

    ``path`` is the table's folder, or a pattern where the table is a single file.
    """
    reader = spark.readStream.schema(EVENT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _day_range(df: DataFrame, col: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end).cast("date"))
    return df


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog with consistent types.

    Works for a single file or a folder partitioned by ``subcategory``
    (partition discovery restores the column). Text columns are kept as
    they are; ``price`` becomes decimal(12,2), rounded half up to the cent.
    """
    df = spark.read.parquet(path)
    return df.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("category").cast("string").alias("category"),
        F.col("subcategory").cast("string").alias("subcategory"),
        F.col("brand").cast("string").alias("brand"),
        F.col("price").try_cast("decimal(12,2)").alias("price"),
    )


_NANOS_PER_DAY = 86_400 * 1_000_000_000


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """The user register with ``signup_date`` as a calendar date.

    ``signup_date`` is stored as a zoneless midnight timestamp. Writers that
    store it in nanoseconds produce a Parquet type Spark refuses to read as
    a timestamp; in that case the column is read as its raw int64 and turned
    into days since the epoch. The calendar date never depends on the
    session time zone.
    """
    try:
        df = spark.read.parquet(path)
        ts_type = df.schema["signup_date"].dataType
    except AnalysisException as err:
        if "PARQUET_TYPE_ILLEGAL" not in str(err) and "NANOS" not in str(err):
            raise
        df, ts_type = None, None
    if df is None:
        raw = spark.read.schema(
            "user_id bigint, country string, signup_date bigint, age_band string"
        ).parquet(path)
        signup = F.date_from_unix_date(
            F.floor(F.col("signup_date") / F.lit(_NANOS_PER_DAY)).cast("int")
        )
        df = raw
    elif isinstance(ts_type, T.TimestampType):
        # An instant: take its UTC calendar day, independent of the session zone.
        signup = F.date_from_unix_date(
            F.floor(F.unix_micros("signup_date") / F.lit(86_400_000_000)).cast("int")
        )
    else:
        signup = F.col("signup_date").cast("date")
    return df.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("country").cast("string").alias("country"),
        signup.alias("signup_date"),
        F.col("age_band").cast("string").alias("age_band"),
    )
