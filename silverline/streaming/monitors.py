"""Stateful streaming monitors: half-hour sessions and rejection counts.

Both write through ``foreachBatch`` keyed by the micro-batch id, so a
batch replayed after a restart overwrites what its first attempt wrote
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.operators.silver import over_tagged
from silverline.plans.common import CART, PURCHASE, VIEW, count_type, money_sum

SESSION_DELAY = "49 hours"
_ARRIVAL = ["landed_at", "source_file", "line_no"]
_ARRIVALS_SCHEMA = ("event_id string, user_id bigint, event_timestamp timestamp_ntz, event_type string, price_paid decimal(12,2), "
                    "landed_at timestamp_ntz, source_file string, line_no int, batch_id bigint")
_MARKS_SCHEMA = "landed_at timestamp_ntz, greatest timestamp_ntz, batch_id bigint"

# The session stream's rule as one DuckDB statement over the relations
# event_lines and tagged. The first copy of an event to arrive stands for it.
# It is late when its half-hour window ended 49 hours or more before the
# greatest accepted event time among files that landed strictly earlier.
STREAM_SESSIONS_SQL = over_tagged("""
WITH accepted AS (SELECT t.*, l.landed_at, time_bucket(INTERVAL 30 MINUTE, t.event_timestamp) AS window_start
                  FROM tagged t JOIN event_lines l USING (source_file, line_no) WHERE t.rejection_reason IS NULL),
     landings AS (SELECT landed_at, max(event_timestamp) AS greatest FROM accepted GROUP BY landed_at),
     marks AS (SELECT landed_at, max(greatest) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
               FROM landings),
     first_copies AS (SELECT * FROM accepted
                      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, source_file, line_no) = 1),
     kept AS (SELECT c.* FROM first_copies c JOIN marks m USING (landed_at)
              WHERE m.w IS NULL OR c.window_start + INTERVAL 30 MINUTE > m.w - INTERVAL 49 HOUR)
SELECT user_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS amount_paid
FROM kept GROUP BY user_id, window_start
""")


def late_marks(landings: DataFrame) -> DataFrame:
    """``(landed_at, mark)``: the greatest event time among files that landed strictly earlier, null for the first.

    ``landings`` has one or more rows ``(landed_at, greatest)`` per landing time.
    """
    each = landings.groupBy("landed_at").agg(F.max("greatest").alias("greatest"))
    # One row per landing time, so the single ordered partition stays small.
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return each.select("landed_at", F.max("greatest").over(earlier).alias("mark"))


def session_counts(events: DataFrame) -> DataFrame:
    """Events per user and half hour, with counts by type and the amount paid."""
    window = F.window("event_timestamp", "30 minutes")
    return events.groupBy("user_id", window.alias("window")).agg(
        F.count(F.lit(1)).alias("events"), count_type(VIEW).alias("views"), count_type(CART).alias("carts"),
        count_type(PURCHASE).alias("purchases"), money_sum("price_paid").alias("amount_paid"),
    ).select("user_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "events", "views", "carts", "purchases", "amount_paid")


def _count_batch(path: str, delay: str, remember: str | None):
    """Adds one micro-batch to the tables under ``path``; doing it again with the same batch changes nothing."""
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def part(table: str) -> str:
            return f"{path}/{table}/batch_id={batch_id}"

        batch.select("event_id", "user_id", "event_timestamp", "event_type", "price_paid", *_ARRIVAL).write.mode("overwrite").parquet(part("arrivals"))
        arrivals = spark.read.schema(_ARRIVALS_SCHEMA).parquet(f"{path}/arrivals")
        now = arrivals.where(F.col("batch_id") == batch_id)
        now.groupBy("landed_at").agg(F.max("event_timestamp").alias("greatest")).write.mode("overwrite").parquet(part("landings"))
        landings = spark.read.schema(_MARKS_SCHEMA).parquet(f"{path}/landings").where(F.col("batch_id") <= batch_id)
        start = landings.where(F.col("batch_id") == batch_id).agg(F.min("landed_at")).first()[0]
        if start is None:
            return
        # All that landed before this batch counts as one earlier landing.
        before = F.lit(start) - F.expr("INTERVAL 1 MICROSECOND")
        marks = late_marks(landings.withColumn("landed_at", F.greatest("landed_at", before)))

        copy = F.row_number().over(Window.partitionBy("event_id").orderBy(*_ARRIVAL))
        first = now.withColumn("copy", copy).where("copy = 1")
        known = arrivals.where(F.col("batch_id") < batch_id)
        if remember:
            known = known.where(F.col("landed_at") >= F.lit(start) - F.expr(f"INTERVAL {remember}"))
        first = first.join(known.select("event_id"), "event_id", "left_anti").join(marks, "landed_at")
        window_end = F.window("event_timestamp", "30 minutes")["end"]
        in_time = F.col("mark").isNull() | (window_end > F.col("mark") - F.expr(f"INTERVAL {delay}"))
        session_counts(first.where(in_time)).write.mode("overwrite").parquet(part("sessions"))
    return count


def start_session_stream(accepted: DataFrame, path: str, checkpoint_dir: str, delay: str = SESSION_DELAY,
                         remember: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Counts half-hour sessions over a stream of accepted events, whatever files a micro-batch holds.

    Files must arrive in the order of ``landed_at``. Each file is judged by a
    mark of its own: the greatest event time among files that landed strictly
    earlier. An event whose window ended ``delay`` or more before that mark is
    late and not counted. Spark's watermark can't say this, as it is one mark
    for all files of a micro-batch.

    The first copy of an event to arrive stands for it. Later copies are
    looked up among all earlier arrivals, or only among those that landed at
    most ``remember`` (such as ``"7 days"``) before, which bounds that search.

    Each micro-batch keeps its arrivals, landing marks and counts in
    partitions of its own under ``path``, so one that is repeated after a
    restart replaces what its first attempt wrote.
    """
    writer = accepted.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_count_batch(path, delay, remember))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Current sessions of a session stream: the counts of all its micro-batches, summed."""
    schema = ("user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, events bigint, views bigint, carts bigint, "
              "purchases bigint, amount_paid decimal(22,2)")
    counts = ("events", "views", "carts", "purchases")
    return spark.read.schema(schema).parquet(f"{path}/sessions").groupBy("user_id", "window_start", "window_end").agg(
        *(F.sum(c).alias(c) for c in counts), F.sum("amount_paid").cast("decimal(22,2)").alias("amount_paid"))


# The monitor's rows over the relation tagged: days and reasons with their line counts.
REJECTION_MONITOR_SQL = """
SELECT dt, rejection_reason, count(*) AS rejected, any_value(n) AS input_lines
FROM tagged JOIN (SELECT dt, count(*) AS n FROM tagged GROUP BY dt) USING (dt)
WHERE rejection_reason IS NOT NULL GROUP BY dt, rejection_reason
"""


def rejection_counts(tagged: DataFrame) -> DataFrame:
    """Running line counts per (dt, rejection_reason); null reason = accepted."""
    return tagged.groupBy("dt", "rejection_reason").agg(F.count(F.lit(1)).alias("n"))


def _write_monitor(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        per_day = Window.partitionBy("dt")
        out = (batch.withColumn("input_lines", F.sum("n").over(per_day))
               .where(F.col("rejection_reason").isNotNull())
               .select("dt", "rejection_reason", F.col("n").alias("rejected"), "input_lines"))
        out.write.mode("overwrite").parquet(path)
    return write


def start_rejection_monitor(tagged: DataFrame, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keeps rejected and input line counts per folder day and reason.

    Complete mode: state is one row per (day, reason), small, and never
    dropped for lateness; each batch rewrites the whole, small table.
    """
    writer = (rejection_counts(tagged).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(_write_monitor(out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
