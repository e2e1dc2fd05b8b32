"""What dashboards may show: days that pass a check, and when a day counts as complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.parse import non_blank
from silverline.plans.common import median, money_sum, ratio
from silverline.schemas import REJECTED_COLUMNS, REJECTED_SCHEMA
from silverline.sources.silver_pair import EVENT_DAY, SilverPair

# A day is held if more of its lines were rejected, or if it has a smaller part of its usual rows.
MAX_REJECTED_SHARE = 0.012
MIN_VOLUME = 0.5
USUAL_DAYS = 7


def checked_days(tables: SilverPair, lines: DataFrame, max_rejected_share: float = MAX_REJECTED_SHARE, min_volume: float = MIN_VOLUME) -> DataFrame:
    """``(event_date, rows, usual_rows, rejected_share, published)`` of every day with accepted events.

    ``usual_rows`` is the median of the seven days before, null for the first.
    ``rejected_share`` covers the two folder days whose lines can hold events
    of the day. ``published`` tells whether the day passes both limits.
    """
    # One row per calendar day, so the window and the joins below hold few rows.
    days = tables.enriched().groupBy(EVENT_DAY).agg(F.count("*").alias("rows"))
    before = Window.orderBy(EVENT_DAY).rowsBetween(-USUAL_DAYS, -1)
    days = days.withColumn("usual_rows", median("rows").over(before))

    landed = non_blank(lines).groupBy("dt").agg(F.count("*").alias("landed"))
    refused = tables.rejected().groupBy("dt").agg(F.count("*").alias("refused"))
    reached = landed.join(refused, "dt", "left").select(F.explode(F.array("dt", F.date_sub("dt", 1))).alias(EVENT_DAY), "landed", "refused")
    shares = reached.groupBy(EVENT_DAY).agg(ratio(F.coalesce(F.sum("refused"), F.lit(0)), F.sum("landed")).alias("rejected_share"))

    usual = F.col("usual_rows").isNull() | (F.col("rows") >= min_volume * F.col("usual_rows"))
    clean = F.coalesce(F.col("rejected_share") <= max_rejected_share, F.lit(False))
    return days.join(shares, EVENT_DAY, "left").select(EVENT_DAY, "rows", "usual_rows", "rejected_share", (clean & usual).alias("published"))


def publish_checked_days(tables: SilverPair, lines: DataFrame, published: SilverPair, **limits) -> DataFrame:
    """Checks every day and publishes those that pass; returns :func:`checked_days`.

    The published table is replaced in one step, so readers find each day
    whole or not at all. ``tables`` is only read.
    """
    report = checked_days(tables, lines, **limits)
    rows = report.collect()  # one for each calendar day
    passed = [r[EVENT_DAY] for r in rows if r["published"]]
    accepted = tables.enriched(origin=True).where(F.col(EVENT_DAY).isin(passed))
    unused = [c for c in REJECTED_COLUMNS if c not in accepted.columns]
    published.write(accepted.select("*", *(F.lit(None).cast(REJECTED_SCHEMA[c].dataType).alias(c) for c in unused)))
    return tables.spark.createDataFrame(rows, report.schema)


def day_completeness(accepted: DataFrame) -> DataFrame:
    """How much of each day's events and revenue was known one, two or more days later.

    ``accepted`` holds accepted lines with their origin and ``landed_at``. An
    event is known once its first copy has landed; its least line gives its
    values. ``days_after`` counts the midnights that passed since the end of the
    day, 0 for events known by then.
    """
    line = F.struct("source_file", "line_no", EVENT_DAY, "price_paid")
    events = accepted.groupBy("event_id").agg(F.min(line).alias("line"), F.min("landed_at").alias("known_at"))
    known_day = F.to_date("known_at")
    at_midnight = (F.col("known_at") == known_day.cast("timestamp_ntz")).cast("int")
    late = F.greatest(F.datediff(known_day, F.col("line.event_date")) - at_midnight, F.lit(0))
    by_delay = events.groupBy(F.col("line.event_date").alias(EVENT_DAY), late.alias("days_after")).agg(
        F.count("*").alias("new_events"), money_sum("line.price_paid").alias("new_revenue"))

    day = Window.partitionBy(EVENT_DAY)  # a few rows each
    so_far = day.orderBy("days_after").rowsBetween(Window.unboundedPreceding, 0)
    known, revenue = F.sum("new_events").over(so_far), F.sum("new_revenue").over(so_far).cast("decimal(22,2)")
    return by_delay.select(
        EVENT_DAY, "days_after", "new_events", known.alias("events_known"), ratio(known, F.sum("new_events").over(day)).alias("events_share"),
        revenue.alias("revenue_known"), ratio(revenue, F.sum("new_revenue").over(day)).alias("revenue_share"))
