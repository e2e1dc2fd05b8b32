"""Open carts, kept current over the event stream for reminders.

Events arrive late, twice and out of order, so a cart can't be kept by adding
and removing products as they come. Instead the latest event of each user and
product decides, whenever it arrives: every product keeps one value that only
grows, and the greatest one says whether it is in the cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from silverline.operators.silver import over_enriched
from silverline.plans.common import CART, PURCHASE

REMOVAL = "remove_from_cart"

# The open carts as one DuckDB statement over accepted events.
OPEN_CARTS_SQL = over_enriched(f"""
WITH moves AS (SELECT * FROM enriched WHERE event_type IN ('{CART}', '{PURCHASE}', '{REMOVAL}')),
     latest AS (SELECT * FROM moves
                QUALIFY event_timestamp = max(event_timestamp) OVER (PARTITION BY user_id, product_id))
SELECT user_id, product_id, any_value(event_timestamp) AS added_at, max(quantity) AS quantity
FROM latest GROUP BY user_id, product_id HAVING bool_and(event_type = '{CART}')
""")

_CHANGES_SCHEMA = ("user_id bigint, product_id bigint, "
                   "last struct<at: timestamp_ntz, taken_out: boolean, quantity: int>, batch_id bigint")


def last_moves(events: DataFrame) -> DataFrame:
    """``(user_id, product_id, last)``: what happened last to each product in a user's cart.

    Among events of the same time a purchase or removal outweighs an addition,
    and then the greatest quantity counts, as structs compare field by field.
    """
    taken_out = F.col("event_type") != CART
    last = F.struct(F.col("event_timestamp").alias("at"), taken_out.alias("taken_out"), "quantity")
    moves = events.where(F.col("event_type").isin(CART, PURCHASE, REMOVAL))
    return moves.groupBy("user_id", "product_id").agg(F.max(last).alias("last"))


def start_cart_stream(accepted: DataFrame, path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follows a stream of accepted events and stores each change of a cart under ``path``.

    The state holds one small value per user and product and is never dropped
    for lateness. A micro-batch writes the products it changed into a partition
    of its own, which a repeat after a restart replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = last_moves(accepted).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_open_carts(spark: SparkSession, path: str) -> DataFrame:
    """The products in each user's cart now, with the time and quantity of their latest addition."""
    last = spark.read.schema(_CHANGES_SCHEMA).parquet(path).groupBy("user_id", "product_id").agg(F.max("last").alias("last"))
    return last.where(~F.col("last.taken_out")).select(
        "user_id", "product_id", F.col("last.at").alias("added_at"), F.col("last.quantity").alias("quantity"))
