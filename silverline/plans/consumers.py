"""Consumer tables over accepted events (one row per event_id).

All take the deduplicated events of :meth:`SilverBuild.events` and return
small aggregated frames for dashboards and models. Aggregations use
built-in aggregates so Spark combines them map-side before shuffling; the
funnel steps are computed with aggregations and joins instead of
collecting a unit's events, so a hot unit (a crawler) never has to fit in
one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.quantiles import join_null_safe, quantiles_from_counts, value_counts_by
from silverline.plans.common import CART, PURCHASE, VIEW, count_type, money_sum, ratio

SESSION_SECONDS = 1800


def daily_revenue(events: DataFrame) -> DataFrame:
    """Purchases, units and revenue per (event_date, category, country)."""
    return (
        events.where(F.col("event_type") == PURCHASE)
        .groupBy("event_date", "category", "country")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            money_sum("price_paid").alias("revenue"),
        )
    )


def session_slot(ts: str = "event_timestamp") -> F.Column:
    """Half-hour slot of the day (0..47) of a zoneless timestamp."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.floor(seconds / SESSION_SECONDS).cast("int")


def sessions(events: DataFrame) -> DataFrame:
    """One row per (user_id, event_date, half-hour slot) session."""
    return (
        events.withColumn("slot", session_slot())
        .groupBy("user_id", "event_date", "slot")
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.max("event_timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            count_type(VIEW).alias("views"),
            count_type(CART).alias("carts"),
            count_type(PURCHASE).alias("purchases"),
            money_sum("price_paid").alias("amount_paid"),
        )
    )


def funnel_times(events: DataFrame, unit: list[str]) -> DataFrame:
    """Per unit present in ``events``: view_ts, cart_ts and purchase_ts.

    A unit reaches view at its earliest view, cart at its earliest cart
    strictly after that, purchase at its earliest purchase strictly after
    that cart. Each step is an aggregation (combined map-side) followed by
    a join of the next step's events to the previous step's times on the
    unit; null unit values form their own unit (null-safe join keys).
    """
    ev = events.select(*unit, "event_type", "event_timestamp")
    # Every unit present gets a row; view_ts is null for a unit with no view.
    views = ev.groupBy(*unit).agg(
        F.min(F.when(F.col("event_type") == VIEW, F.col("event_timestamp"))).alias("view_ts"))

    def next_step(prev: DataFrame, prev_ts: str, step_type: str, out_ts: str) -> DataFrame:
        step = ev.where(F.col("event_type") == step_type).alias("s")
        p = prev.where(F.col(prev_ts).isNotNull()).select(*unit, prev_ts).alias("p")
        cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in unit]
        return (
            step.join(p, cond)
            .where(F.col("s.event_timestamp") > F.col(f"p.{prev_ts}"))
            .groupBy(*[F.col(f"p.{c}").alias(c) for c in unit])
            .agg(F.min("s.event_timestamp").alias(out_ts))
        )

    carts = next_step(views, "view_ts", CART, "cart_ts")
    buys = next_step(carts, "cart_ts", PURCHASE, "purchase_ts")
    on = [views[c].eqNullSafe(carts[c]) for c in unit]
    out = views.join(carts, on, "left").select(*[views[c] for c in unit], "view_ts", "cart_ts")
    on2 = [out[c].eqNullSafe(buys[c]) for c in unit]
    return out.join(buys, on2, "left").select(*[out[c] for c in unit], "view_ts", "cart_ts", "purchase_ts")


def _funnel_counts(times: DataFrame, by: list[str]) -> DataFrame:
    agg = times.groupBy(*by).agg(
        F.count("view_ts").alias("units_view"),
        F.count("cart_ts").alias("units_cart"),
        F.count("purchase_ts").alias("units_purchase"),
    )
    return agg.select(
        *by, "units_view", "units_cart", "units_purchase",
        ratio(F.col("units_cart"), F.col("units_view")).alias("view_to_cart"),
        ratio(F.col("units_purchase"), F.col("units_cart")).alias("cart_to_purchase"),
        ratio(F.col("units_purchase"), F.col("units_view")).alias("view_to_purchase"),
    )


def conversion_funnel(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Units (user-days, split by ``by``) reaching view, cart and purchase."""
    by = list(by or [])
    times = funnel_times(events, list(dict.fromkeys(["user_id", "event_date", *by])))
    return _funnel_counts(times, by)


def churn_features(events: DataFrame, cutoff, horizon_days: int = 7) -> DataFrame:
    """Per user seen by ``cutoff``: activity features and the churn label.

    Features use only events on or before the cutoff; ``churned`` is true
    when the user makes no purchase in the ``horizon_days`` after it.
    """
    cut = F.lit(cutoff).cast("date")
    before = F.col("event_date") <= cut
    horizon = (F.col("event_date") > cut) & (F.col("event_date") <= F.date_add(cut, horizon_days))
    agg = (
        events.where(F.col("event_date") <= F.date_add(cut, horizon_days))
        .groupBy("user_id")
        .agg(
            F.max(F.when(before, F.col("event_date"))).alias("last_event_date"),
            F.count_distinct(F.when(before, F.col("event_date"))).alias("active_days"),
            F.count_if(before).alias("events"),
            F.count_if(before & (F.col("event_type") == PURCHASE)).alias("purchases"),
            F.coalesce(F.sum(F.when(before, F.col("price_paid"))), F.lit(0)).cast("decimal(22,2)").alias("spend"),
            F.count_if(horizon & (F.col("event_type") == PURCHASE)).alias("_later_buys"),
        )
    )
    return agg.where(F.col("events") > 0).select(
        "user_id", "last_event_date",
        F.datediff(cut, F.col("last_event_date")).cast("int").alias("recency_days"),
        "active_days", "events", "purchases", "spend",
        (F.col("_later_buys") == 0).alias("churned"),
    )


def campaign_performance(events: DataFrame) -> DataFrame:
    """Traffic, conversions and revenue per (utm_source, utm_campaign)."""
    return events.groupBy("utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("events"),
        count_type(VIEW).alias("views"),
        count_type(CART).alias("carts"),
        count_type(PURCHASE).alias("purchases"),
        F.count_distinct("user_id").alias("users"),
        money_sum("price_paid").alias("revenue"),
    )


def product_daily_metrics(events: DataFrame) -> DataFrame:
    """Views, carts, purchases, units, revenue and users per product and day."""
    purchase = F.col("event_type") == PURCHASE
    return events.groupBy("product_id", "event_date").agg(
        F.max("category").alias("category"),
        count_type(VIEW).alias("views"),
        count_type(CART).alias("carts"),
        count_type(PURCHASE).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
        money_sum("price_paid").alias("revenue"),
        F.count_distinct("user_id").alias("users"),
    ).select("product_id", "event_date", "category", "views", "carts", "purchases",
             "units", "revenue", "users")


def product_conversion(events: DataFrame) -> DataFrame:
    """Per viewed product: viewers, buyers, viewers who bought, conversion."""
    per_user = events.groupBy("product_id", "user_id").agg(
        F.max((F.col("event_type") == VIEW).cast("int")).alias("v"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("b"),
    )
    agg = per_user.groupBy("product_id").agg(
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("b").cast("bigint").alias("buyers"),
        F.sum(F.col("v") * F.col("b")).cast("bigint").alias("viewer_buyers"),
    )
    return agg.where(F.col("viewers") > 0).withColumn(
        "conversion", ratio(F.col("viewer_buyers"), F.col("viewers")))


def top_products_by_category(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each category.

    The rank filter lets Spark keep only the top ``k`` per category in each
    task before the shuffle on category.
    """
    per_product = (
        events.where(F.col("event_type") == PURCHASE)
        .groupBy("category", "product_id")
        .agg(money_sum("price_paid").alias("revenue"), F.count(F.lit(1)).alias("purchases"))
    )
    w = Window.partitionBy("category").orderBy(
        F.desc("revenue"), F.desc("purchases"), F.asc("product_id"))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int"), "product_id", "revenue", "purchases")
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Active users, buyers and events per (event_date, country)."""
    return events.groupBy("event_date", "country").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("event_type") == PURCHASE, F.col("user_id"))).alias("buyers"),
        F.count(F.lit(1)).alias("events"),
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Events and users per hour of day (as written), event type and device."""
    return (
        events.withColumn("hour", F.hour("event_timestamp").cast("int"))
        .groupBy("hour", "event_type", "device")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def daily_event_mix(events: DataFrame) -> DataFrame:
    """Events per (event_date, event_type, device) and their share of the day."""
    agg = events.groupBy("event_date", "event_type", "device").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("event_date")
    return agg.withColumn("day_share", F.col("events") / F.sum("events").over(w))


def weekly_cohort_activity(events: DataFrame) -> DataFrame:
    """Retention: users by first-seen week and their activity in later weeks."""
    user_weeks = (
        events.select("user_id", F.date_trunc("week", "event_date").cast("date").alias("week"))
        .distinct()
    )
    cohorts = user_weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = user_weeks.join(cohorts, "user_id").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
    grid = active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return grid.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_users", "active_users",
        ratio(F.col("active_users"), F.col("cohort_users")).alias("retention"),
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Per day: user-days with a cart and those with no purchase after it.

    A unit abandons when its latest purchase is not strictly after its
    earliest cart, so one map-side-combined aggregation decides it.
    """
    units = events.groupBy("user_id", "event_date").agg(
        F.min(F.when(F.col("event_type") == CART, F.col("event_timestamp"))).alias("cart_ts"),
        F.max(F.when(F.col("event_type") == PURCHASE, F.col("event_timestamp"))).alias("last_buy"),
    ).where(F.col("cart_ts").isNotNull())
    abandoned = F.col("last_buy").isNull() | (F.col("last_buy") <= F.col("cart_ts"))
    agg = units.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("cart_units"),
        F.count_if(abandoned).alias("abandoned_units"),
    )
    return agg.withColumn("abandonment_rate", ratio(F.col("abandoned_units"), F.col("cart_units")))


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Per country: buyers, buyers on two or more days, rates."""
    per_user = (
        events.where(F.col("event_type") == PURCHASE)
        .groupBy("country", "user_id")
        .agg(F.count_distinct("event_date").alias("days"), F.count(F.lit(1)).alias("n"))
    )
    agg = per_user.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("days") >= 2).alias("repeat_buyers"),
        F.sum("n").alias("_purchases"),
    )
    return agg.select(
        "country", "buyers", "repeat_buyers",
        ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"),
        ratio(F.col("_purchases"), F.col("buyers")).alias("mean_purchases"),
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Per day: converting user-days and seconds from first view to purchase.

    A unit's view and purchase fall on its own day, so seconds lie in
    [0, 86400): the exact median opens one whole-second bucket of a day's
    values instead of gathering all of them.
    """
    times = funnel_times(events, ["user_id", "event_date"]).where(F.col("purchase_ts").isNotNull())
    # Zoneless difference: no session time zone is involved.
    secs = F.expr("timestampdiff(MICROSECOND, view_ts, purchase_ts)") / F.lit(1_000_000.0)
    counts = value_counts_by(times.withColumn("seconds", secs), ["event_date"], "seconds")
    agg = counts.groupBy("event_date").agg(
        F.sum("_c").alias("converted_units"),
        F.min("_v").alias("min_seconds"),
        F.max("_v").alias("max_seconds"),
    )
    med = quantiles_from_counts(counts, ["event_date"], [0.5], ["median_seconds"])
    return join_null_safe(agg, med, ["event_date"], "left").select(
        "event_date", "converted_units", "min_seconds", "median_seconds", "max_seconds")


# The consumer tables stated as DuckDB SQL over ``events`` (accepted events,
# one per event_id; see ``silver.over_events``). Tests hold the Spark plans
# above to them.

DAILY_REVENUE_SQL = """
SELECT event_date, category, country, count(*) AS purchases,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS revenue
FROM events WHERE event_type = 'purchase'
GROUP BY event_date, category, country
"""

CAMPAIGN_PERFORMANCE_SQL = """
SELECT utm_source, utm_campaign, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS revenue
FROM events GROUP BY utm_source, utm_campaign
"""

PRODUCT_DAILY_METRICS_SQL = """
SELECT product_id, event_date, max(category) AS category,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(quantity) FILTER (WHERE event_type = 'purchase'), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS revenue,
       count(DISTINCT user_id) AS users
FROM events GROUP BY product_id, event_date
"""

PRODUCT_CONVERSION_SQL = """
WITH viewers AS (SELECT DISTINCT product_id, user_id FROM events WHERE event_type = 'view'),
     buyers AS (SELECT DISTINCT product_id, user_id FROM events WHERE event_type = 'purchase')
SELECT v.product_id, count(*) AS viewers,
       (SELECT count(*) FROM buyers b WHERE b.product_id = v.product_id) AS buyers,
       count(b.user_id) AS viewer_buyers,
       count(b.user_id) / count(*) AS conversion
FROM viewers v LEFT JOIN buyers b ON b.product_id = v.product_id AND b.user_id = v.user_id
GROUP BY v.product_id
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, revenue, purchases FROM (
    SELECT *, row_number() OVER (PARTITION BY category
                                 ORDER BY revenue DESC, purchases DESC, product_id) AS rank
    FROM (SELECT category, product_id,
                 CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS revenue,
                 count(*) AS purchases
          FROM events WHERE event_type = 'purchase' GROUP BY category, product_id))
WHERE rank <= 5
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, country, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       count(*) AS events
FROM events GROUP BY event_date, country
"""

HOURLY_TRAFFIC_SQL = """
SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, event_type, device,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM events GROUP BY ALL
"""

DAILY_EVENT_MIX_SQL = """
SELECT event_date, event_type, device, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
FROM events GROUP BY event_date, event_type, device
"""

REPEAT_BUYERS_SQL = """
SELECT country, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate,
       sum(n) / count(*) AS mean_purchases
FROM (SELECT country, user_id, count(DISTINCT event_date) AS days, count(*) AS n
      FROM events WHERE event_type = 'purchase' GROUP BY country, user_id)
GROUP BY country
"""

SESSION_SUMMARY_SQL = """
SELECT user_id, event_date,
       CAST(floor((hour(event_timestamp) * 3600 + minute(event_timestamp) * 60
                   + second(event_timestamp)) / 1800) AS INTEGER) AS slot,
       min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price_paid), 0) AS DECIMAL(22, 2)) AS amount_paid
FROM events GROUP BY ALL
"""

CART_ABANDONMENT_SQL = """
SELECT event_date, count(*) AS cart_units,
       count(*) FILTER (WHERE last_buy IS NULL OR last_buy <= cart_ts) AS abandoned_units,
       count(*) FILTER (WHERE last_buy IS NULL OR last_buy <= cart_ts) / count(*) AS abandonment_rate
FROM (SELECT user_id, event_date,
             min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS cart_ts,
             max(event_timestamp) FILTER (WHERE event_type = 'purchase') AS last_buy
      FROM events GROUP BY user_id, event_date)
WHERE cart_ts IS NOT NULL
GROUP BY event_date
"""

CHURN_FEATURES_SQL = """
SELECT user_id, max(event_date) FILTER (WHERE event_date <= DATE '2026-04-23') AS last_event_date,
       CAST(DATE '2026-04-23' - max(event_date) FILTER (WHERE event_date <= DATE '2026-04-23')
            AS INTEGER) AS recency_days,
       count(DISTINCT event_date) FILTER (WHERE event_date <= DATE '2026-04-23') AS active_days,
       count(*) FILTER (WHERE event_date <= DATE '2026-04-23') AS events,
       count(*) FILTER (WHERE event_date <= DATE '2026-04-23' AND event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(price_paid) FILTER (WHERE event_date <= DATE '2026-04-23'), 0)
            AS DECIMAL(22, 2)) AS spend,
       count(*) FILTER (WHERE event_date > DATE '2026-04-23' AND event_date <= DATE '2026-04-30'
                        AND event_type = 'purchase') = 0 AS churned
FROM events GROUP BY user_id
HAVING count(*) FILTER (WHERE event_date <= DATE '2026-04-23') > 0
"""

WEEKLY_COHORT_ACTIVITY_SQL = """
WITH user_weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week
                    FROM events),
     cohorts AS (SELECT user_id, min(week) AS cohort_week FROM user_weeks GROUP BY user_id),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       s.cohort_users, count(*) AS active_users, count(*) / s.cohort_users AS retention
FROM user_weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_users
"""

# Funnel step times per unit (user_id, event_date and the split columns
# named by {by}); each step must be strictly later than the one before.
FUNNEL_TIMES_SQL = """
WITH views AS (SELECT user_id, event_date{by},
                      min(event_timestamp) FILTER (WHERE event_type = 'view') AS view_ts
               FROM events GROUP BY ALL),
     carts AS (SELECT v.*, (SELECT min(e.event_timestamp) FROM events e
                            WHERE e.event_type = 'add_to_cart' AND e.user_id = v.user_id
                              AND e.event_date = v.event_date{join_e_v}
                              AND e.event_timestamp > v.view_ts) AS cart_ts
               FROM views v)
SELECT c.*, (SELECT min(e.event_timestamp) FROM events e
             WHERE e.event_type = 'purchase' AND e.user_id = c.user_id
               AND e.event_date = c.event_date{join_e_c}
               AND e.event_timestamp > c.cart_ts) AS purchase_ts
FROM carts c
"""


def funnel_times_sql(by: list[str] | None = None) -> str:
    """FUNNEL_TIMES_SQL for units split by ``by`` (null values form a unit)."""
    by = list(by or [])
    return FUNNEL_TIMES_SQL.format(
        by="".join(f", {c}" for c in by),
        join_e_v="".join(f" AND e.{c} IS NOT DISTINCT FROM v.{c}" for c in by),
        join_e_c="".join(f" AND e.{c} IS NOT DISTINCT FROM c.{c}" for c in by),
    )


def conversion_funnel_sql(by: list[str] | None = None) -> str:
    """Funnel counts and step rates, one row per value of ``by``."""
    by = list(by or [])
    cols = "".join(f"{c}, " for c in by)
    group = f" GROUP BY {', '.join(by)}" if by else ""
    return f"""
WITH times AS ({funnel_times_sql(by)})
SELECT {cols}count(view_ts) AS units_view, count(cart_ts) AS units_cart,
       count(purchase_ts) AS units_purchase,
       count(cart_ts) / nullif(count(view_ts), 0) AS view_to_cart,
       count(purchase_ts) / nullif(count(cart_ts), 0) AS cart_to_purchase,
       count(purchase_ts) / nullif(count(view_ts), 0) AS view_to_purchase
FROM times{group}
"""


TIME_TO_PURCHASE_SQL = f"""
WITH times AS ({funnel_times_sql()})
SELECT event_date, count(*) AS converted_units,
       min(seconds) AS min_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM (SELECT event_date, (epoch_us(purchase_ts) - epoch_us(view_ts)) / 1e6 AS seconds
      FROM times WHERE purchase_ts IS NOT NULL)
GROUP BY event_date
"""
