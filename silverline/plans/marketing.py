"""Marketing tables over accepted events, one row per event_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.json_fields import PLACEHOLDER_SESSION

LOOKBACK_DAYS = 7
SESSION_SECONDS = 1800
# The build number that ends a user agent.
BUILD_NUMBER = r"(?i) build/[0-9]+\z"


def purchase_attribution(events: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Credits each purchase to its buyer's latest tagged event.

    A touch is any event with a ``utm_source``, the purchase itself included,
    at most ``lookback_days`` times 24 hours old; of touches at one time the
    greatest event_id wins. Purchases without a touch keep nulls. Events of
    users who never buy are left out before the shuffle's sort, so a crawler
    that only looks costs nothing.
    """
    is_purchase = F.col("event_type") == "purchase"
    buyers = events.where(is_purchase).select("user_id").distinct()
    relevant = events.where(is_purchase | F.col("utm_source").isNotNull()).join(buyers, "user_id", "left_semi")
    touch = F.struct(F.col("event_timestamp").alias("at"), F.col("event_id").alias("id"), "utm_source", "utm_campaign")
    so_far = Window.partitionBy("user_id").orderBy("event_timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = relevant.withColumn("_touch", F.max(F.when(F.col("utm_source").isNotNull(), touch)).over(so_far)).where(is_purchase)
    recent = F.col("_touch.at") >= F.col("event_timestamp") - F.expr(f"INTERVAL {24 * lookback_days} HOURS")
    return latest.withColumn("_touch", F.when(recent, F.col("_touch"))).select(
        "event_id", "event_timestamp", "user_id", "price_paid",
        F.col("_touch.id").alias("touch_event_id"), F.col("_touch.at").alias("touch_timestamp"),
        F.col("_touch.utm_source").alias("utm_source"), F.col("_touch.utm_campaign").alias("utm_campaign"),
    )


def products_bought_together(events: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with how much more often than chance.

    A basket is what one user bought on one day. ``lift`` is the pair's number
    of baskets over what independent purchases would give.
    """
    bought = events.where(F.col("event_type") == "purchase").select("user_id", "event_date", "product_id").distinct()
    baskets = bought.groupBy("user_id", "event_date").agg(F.sort_array(F.collect_list("product_id")).alias("items"))
    later = F.expr("slice(items, place + 2, size(items))")
    pairs = (
        baskets.where(F.size("items") > 1)
        .select("items", F.posexplode("items").alias("place", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together"))
    )
    sizes = bought.groupBy("product_id").agg(F.count("*").alias("n"))
    total = bought.select("user_id", "event_date").distinct().agg(F.count("*").alias("total"))
    return (
        pairs.join(sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(total))  # one row
        .select(
            "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
            (F.col("baskets_together") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
        )
    )


def session_key_quality(events: DataFrame) -> DataFrame:
    """Placeholder, reused and missing session ids per client version.

    ``events`` carry ``user_agent``; a client version is that without its
    build number. A session id is reused when several users share it or when
    it spans more than half an hour. Events are counted per id and version
    first, so the placeholder's many events are never gathered in one task.
    """
    version = F.regexp_replace("user_agent", BUILD_NUMBER, "").alias("client_version")
    ids = events.groupBy("session_id", version).agg(
        F.count("*").alias("n"),
        F.min("user_id").alias("low"), F.max("user_id").alias("high"),
        F.min("event_timestamp").alias("start"), F.max("event_timestamp").alias("stop"),
    )
    real = ids.where(F.col("session_id") != PLACEHOLDER_SESSION)
    spans = real.groupBy("session_id").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    long_ = F.col("stop") > F.col("start") + F.expr(f"INTERVAL {SESSION_SECONDS} SECONDS")
    reused = spans.where((F.col("low") != F.col("high")) | long_).select("session_id", F.lit(True).alias("reused"))

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    table = ids.join(reused, "session_id", "left").groupBy("client_version").agg(
        F.sum("n").alias("events"),
        count(F.col("session_id") == PLACEHOLDER_SESSION).alias("placeholder_events"),
        count(F.col("reused")).alias("reused_events"),
        count(F.col("session_id").isNull()).alias("missing_events"),
    )
    share = [(F.col(f"{c}_events") / F.col("events")).alias(f"{c}_share") for c in ("placeholder", "reused")]
    return table.select("*", *share)
