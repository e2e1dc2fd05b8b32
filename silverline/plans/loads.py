"""Jobs that write tables: full build, reloads, replays, compaction, export, catalog.

Each job takes its input frames and its output as arguments. Writes use
Spark's own overwrite modes; nothing here deletes files by itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.functions import json_fields as J
from silverline.operators.parse import MAX_LAG_DAYS, json_objects
from silverline.operators.silver import build_silver
from silverline.schemas import REJECTED_SCHEMA
from silverline.sources.silver_pair import EVENT_DAY, FOLDER_DAY, SilverPair, as_date

DEFAULT_FILES_PER_DAY = 4


def run_silver(lines: DataFrame, products: DataFrame, users: DataFrame, tables: SilverPair, **build_options) -> None:
    """The flagship job: builds both tables from landed lines, replacing them.

    Refuses dimensions with null or repeated keys before writing anything.
    The lines are read and parsed once for both tables; the dimensions are
    broadcast when provably small, so the only shuffle is the rebalance
    before the write.
    """
    tables.write(build_silver(lines, products, users, **build_options).tagged)


def _days(part_col: str, start: dt.date, end: dt.date) -> list[tuple[str, dt.date]]:
    return [(part_col, start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]


def reload_days(lines: DataFrame, products: DataFrame, users: DataFrame, tables: SilverPair, start, end, **build_options) -> None:
    """Rebuilds folder days ``start..end`` in both tables, idempotently.

    A line of folder day d can hold an event of day d or d - 1, so the
    range reaches enriched partitions ``start - 1 .. end``; rebuilding
    partition x needs folder days x and x + 1, so lines are read for
    ``start - 1 .. end + 1``. Exactly those enriched partitions and the
    rejected partitions ``start .. end`` are replaced; any of them left
    without rows is emptied. Other partitions keep their files. Both tables
    switch to the new days in one step. Running it twice gives the same
    tables as once.
    """
    start, end = as_date(start), as_date(end)
    lag = dt.timedelta(days=build_options.get("max_lag_days", MAX_LAG_DAYS))
    window = lines.where(F.col("dt").between(F.lit(start - lag), F.lit(end + lag)))
    accepted = F.col("rejection_reason").isNull()
    reached = F.when(accepted, F.col("event_date").between(F.lit(start - lag), F.lit(end))).otherwise(F.col("dt").between(F.lit(start), F.lit(end)))
    tagged = build_silver(window, products, users, **build_options).tagged.where(reached)
    tables.write(tagged, replaces=_days(EVENT_DAY, start - lag, end) + _days(FOLDER_DAY, start, end))


def run_day(lines: DataFrame, products: DataFrame, users: DataFrame, tables: SilverPair, day, **build_options) -> None:
    """Adds one newly landed folder day to both tables (a one-day reload).

    Touches only the enriched partitions the day's lines can reach (the day
    and the day before) and the day's rejected partition; rerunning the
    same day changes nothing.
    """
    reload_days(lines, products, users, tables, day, day, **build_options)


def replay_quarantine(products: DataFrame, users: DataFrame, tables: SilverPair, **build_options) -> DataFrame:
    """Moves rejected lines that are acceptable by now to the enriched table.

    Run it when catalog or register rows arrived late. Each rejected line is
    judged again from its stored text; the landed files are not read. Lines
    that are accepted now join their event day; the others stay, with the
    reasons that hold now. Only folder days where a line moved or changed its
    reasons are rewritten, and a second run changes nothing. Both tables
    switch in one step.

    Returns the moved events with their ``source_file`` and ``line_no``.
    """
    held = tables.rejected().select("source_file", "line_no", "dt", F.col("raw_line").alias("value"), F.col("rejection_reason").alias("old_reason"))
    changed = ~F.col("rejection_reason").eqNullSafe(F.col("old_reason"))
    judged = build_silver(held, products, users, **build_options).tagged
    days = [r["dt"] for r in judged.where(changed).select("dt").distinct().collect()]
    if not days:
        return tables.enriched_by(None)
    run = tables.write(judged.where(F.col("dt").isin(days)), replaces=[(FOLDER_DAY, day) for day in days], adds_events=True)
    return tables.enriched_by(run)


def add_experiments(lines: DataFrame, tables: SilverPair) -> list[dt.date]:
    """Fills the ``experiments`` column of an existing enriched table from the landed lines.

    ``tables`` names the column as an added one; see :class:`SilverPair`. Each
    row takes the list from its own line, found by source file and line number.
    Only days where a value changes are rewritten, all in one step, so days from
    before clients sent the field keep their files and a second run changes
    nothing. Returns the rewritten days.
    """
    obj, value = F.col("_obj"), F.col("value")
    # Other lines can't have the key, which is written as it is or with \u escapes, and need no parsing.
    named = lines.where(value.contains("experiments") | value.contains("\\u"))
    sent = json_objects(named).select("source_file", "line_no", J.strings_or_null(obj, "$.experiments").alias("sent")).where("sent is not null")
    origin = ["source_file", "line_no"]
    held = tables.enriched(origin=True)
    differs = ~F.col("experiments").eqNullSafe(F.col("sent"))
    days = [r["event_date"] for r in held.select(*origin, "event_date", "experiments").join(sent, origin).where(differs)
            .select("event_date").distinct().collect()]
    if days:
        rows = held.where(F.col("event_date").isin(days)).join(sent, origin, "left").withColumn("experiments", F.col("sent"))
        tables.write(rows.withColumns({c: F.lit(None).cast(REJECTED_SCHEMA[c].dataType) for c in ("rejection_reason", "raw_line", "dt")}),
                     replaces=[(EVENT_DAY, day) for day in days])
    return sorted(days)


def compact_lines(lines: DataFrame, dst: str, files_per_day: int = DEFAULT_FILES_PER_DAY) -> None:
    """Rewrites landed lines into at most ``files_per_day`` text files per day.

    Every line, blank or broken, is kept byte for byte. A hash of the
    line's origin picks one of ``files_per_day`` buckets; each (day, bucket)
    goes to exactly one task, so a day is written by at most that many
    tasks. Size ``files_per_day`` to the day's volume at large scale.
    """
    bucket = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(files_per_day))
    (lines.select("dt", "value", bucket.alias("_b"))
     .repartition("dt", "_b").drop("_b")
     .write.mode("overwrite").partitionBy("dt").option("lineSep", "\n").text(dst))


def compact_lines_with_origin(lines: DataFrame, dst: str, files_per_day: int = DEFAULT_FILES_PER_DAY) -> None:
    """Rewrites landed lines into at most ``files_per_day`` Parquet files per day.

    Unlike text files these keep each line's source file, number and landing
    time, and any character in it, so the silver build can read them with
    :func:`silverline.sources.landing.read_event_lines_table`.
    """
    bucket = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(files_per_day))
    (lines.withColumn("_b", bucket).repartition("dt", "_b").drop("_b")
     .write.mode("overwrite").partitionBy("dt").parquet(dst))


def read_text_days(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``dt=`` folders as (dt, value) rows; only a line feed ends a line."""
    return (spark.read.schema("value string, dt date").option("lineSep", "\n").format("text").load(path)
            .select("dt", "value"))


def event_json(enriched: DataFrame) -> F.Column:
    """The nested JSON line of an enriched event.

    ``marketing`` is JSON null when both UTM fields are null; ``quantity``
    and ``price_paid`` are omitted when null; the timestamp carries a
    fraction only when it is not zero.
    """
    # As text a zoneless timestamp never passes through the session's time zone.
    text = F.translate(F.col("event_timestamp").cast("string"), " ", "T")
    ts_text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    marketing = F.when(
        F.col("utm_source").isNotNull() | F.col("utm_campaign").isNotNull(),
        F.struct("utm_source", "utm_campaign"),
    )
    head = [
        F.col("event_id"), ts_text.alias("event_timestamp"), F.col("event_type"),
        F.col("user_id"), F.col("product_id"), F.col("session_id"),
        F.struct("device").alias("context"), marketing.alias("marketing"),
    ]
    opts = {"ignoreNullFields": "false"}
    q, p = F.col("quantity"), F.col("price_paid")
    return (
        F.when(q.isNotNull() & p.isNotNull(), F.to_json(F.struct(*head, q, p), opts))
        .when(q.isNotNull(), F.to_json(F.struct(*head, q), opts))
        .when(p.isNotNull(), F.to_json(F.struct(*head, p), opts))
        .otherwise(F.to_json(F.struct(*head), opts))
    )


def export_event_json(enriched: DataFrame, dst: str) -> None:
    """Writes enriched events back as nested JSON Lines under ``dt=`` folders.

    The rebalance gives each day as many files of the advisory size as its
    volume needs.
    """
    lines = enriched.select(F.col("event_date").alias("dt"), event_json(enriched).alias("value"))
    lines.hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").option("lineSep", "\n").text(dst)


def rewrite_catalog(products: DataFrame, dst: str) -> None:
    """Overwrites the catalog as one unpartitioned table in few, large files.

    A rebalance with no key lets adaptive execution size the files; the
    tiny per-subcategory folders of the landed layout disappear.
    """
    products.hint("rebalance").write.mode("overwrite").parquet(dst)
