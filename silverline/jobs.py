"""Runnable jobs over a folder of landed tables.

Each function takes a SparkSession and a folder holding the landed tables
(``event_lines``, ``products``, ``users`` as Parquet) and returns the job's
result as a DataFrame. Jobs that write tables write them into a fresh
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from silverline.operators.parse import json_objects
from silverline.operators.silver import SilverBuild, build_silver
from silverline.operators.skew import hot_key_values, salted_left_join
from silverline.functions import json_fields as J
from silverline.plans import catalog, consumers, marketing, raw_profiles, redelivery, release, silver_profiles, sketches
from silverline.plans.churn_model import fit_churn_model, score_churn
from silverline.plans.loads import (
    compact_lines, compact_lines_with_origin, export_event_json as export_json, read_text_days, rewrite_catalog as rewrite,
    run_silver,
)
from silverline.runtime import work_dir
from silverline.sources.landing import (
    read_event_lines_table, read_products, read_users, stream_event_lines_table, table_path,
)
from silverline.sources.silver_pair import SilverPair
from silverline.sources.silver_tables import read_enriched, write_enriched
from silverline.streaming.carts import read_open_carts, start_cart_stream
from silverline.streaming.monitors import read_sessions, start_rejection_monitor, start_session_stream
from silverline.streaming.silver_stream import read_stream_output, stream_silver, tagged_stream

from pyspark.sql import functions as F

# Scheduled parameters of the recurring reports.
CHURN_CUTOFF = "2026-04-23"
CHURN_TRAIN_CUTOFF = "2026-04-16"
CHURN_HORIZON_DAYS = 7
REDELIVERED_START, REDELIVERED_END = "2026-04-10", "2026-04-12"
RANGE_START, RANGE_END = "2026-04-08", "2026-04-14"
HOT_KEYS = 10
SALTS = 16


def lines_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_event_lines_table(spark, table_path(base_dir, "event_lines"))


def products_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_products(spark, table_path(base_dir, "products"))


def users_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_users(spark, table_path(base_dir, "users"))


def silver_of(spark: SparkSession, base_dir: str) -> SilverBuild:
    return build_silver(lines_of(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir))


def events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events, one per event_id."""
    return silver_of(spark, base_dir).events()


def enriched_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted events, copies included."""
    return silver_of(spark, base_dir).enriched()


# --- the flagship job and its outputs -------------------------------------

def _built_tables(spark: SparkSession, base_dir: str) -> SilverPair:
    tables = SilverPair(spark, work_dir(spark, "silver"))
    run_silver(lines_of(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir), tables)
    return tables


def silver_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the flagship job and returns the enriched table it wrote."""
    return _built_tables(spark, base_dir).enriched()


def silver_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the flagship job and returns the quarantine table it wrote."""
    return _built_tables(spark, base_dir).rejected()


def publish_consumer_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes accepted events without re-sent copies as the table consumers start from.

    The table has the enriched table's columns and layout and replaces the
    one before it; every function of ``plans.consumers`` accepts it.
    """
    path = os.path.join(work_dir(spark, "consumer-events"), "events")
    write_enriched(events_of(spark, base_dir), path)
    return read_enriched(spark, path)


def read_enriched_range(spark: SparkSession, base_dir: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """Consumer read of a date range of the written enriched table."""
    return _built_tables(spark, base_dir).enriched(start, end)


def daily_revenue_by_category_country(spark: SparkSession, base_dir: str) -> DataFrame:
    return consumers.daily_revenue(events_of(spark, base_dir))


def silver_from_compacted(spark: SparkSession, base_dir: str, files_per_day: int = 4) -> DataFrame:
    """Builds both tables from compacted files; returns each line's outcome.

    The lines are first rewritten into at most ``files_per_day`` files per
    folder day that keep every line's origin, and only those are read.
    """
    out = work_dir(spark, "from-compacted")
    compact_lines_with_origin(lines_of(spark, base_dir), os.path.join(out, "lines"), files_per_day)
    lines = read_event_lines_table(spark, os.path.join(out, "lines"))
    build = build_silver(lines, products_of(spark, base_dir), users_of(spark, base_dir))
    SilverPair(spark, os.path.join(out, "silver")).write(build.tagged)
    outcome = F.coalesce("rejection_reason", F.lit("accepted")).alias("outcome")
    return build.tagged.select("source_file", "line_no", "dt", "event_id", outcome)


def publish_checked_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the days that pass the release check; returns the verdict on each day."""
    published = SilverPair(spark, work_dir(spark, "published"))
    return release.publish_checked_days(_built_tables(spark, base_dir), lines_of(spark, base_dir), published)


def day_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each day's events and revenue were some days later."""
    return release.day_completeness(silver_of(spark, base_dir).accepted())


# --- consumer tables --------------------------------------------------------

def purchase_attribution(spark, base_dir):
    """Each purchase with the marketing touch that last brought its buyer."""
    return marketing.purchase_attribution(events_of(spark, base_dir))


def products_bought_together(spark, base_dir):
    """Pairs of products bought by one user on one day, with their lift."""
    return marketing.products_bought_together(events_of(spark, base_dir))


def session_key_quality(spark, base_dir):
    """Placeholder and reused session ids per client version."""
    return marketing.session_key_quality(silver_of(spark, base_dir).events("user_agent"))


def redelivery_impact(spark, base_dir, start=REDELIVERED_START, end=REDELIVERED_END):
    """What loading the corrected re-send of a range of days would change."""
    before = read_event_lines_table(spark, table_path(base_dir, "event_lines"), start, end)
    after = read_event_lines_table(spark, table_path(base_dir, "redelivered_lines"))
    products, users = products_of(spark, base_dir), users_of(spark, base_dir)
    return redelivery.redelivery_impact(*(build_silver(x, products, users).tagged for x in (before, after)))


def session_summary(spark, base_dir):
    return consumers.sessions(events_of(spark, base_dir))


def conversion_funnel(spark, base_dir):
    return consumers.conversion_funnel(events_of(spark, base_dir))


def funnel_by_device(spark, base_dir):
    return consumers.conversion_funnel(events_of(spark, base_dir), ["device"])


def funnel_by_source(spark, base_dir):
    return consumers.conversion_funnel(events_of(spark, base_dir), ["utm_source"])


def churn_features(spark, base_dir):
    return consumers.churn_features(events_of(spark, base_dir), CHURN_CUTOFF, CHURN_HORIZON_DAYS)


def churn_model_scores(spark, base_dir):
    """Fits on features at the earlier cutoff, scores users at the later one."""
    events = publish_consumer_events(spark, base_dir)
    train = consumers.churn_features(events, CHURN_TRAIN_CUTOFF, CHURN_HORIZON_DAYS)
    model = fit_churn_model(train)
    score_on = consumers.churn_features(
        events.where(F.col("event_date") <= F.lit(CHURN_CUTOFF).cast("date")),
        CHURN_CUTOFF, CHURN_HORIZON_DAYS)
    return score_churn(model, score_on)


def campaign_performance(spark, base_dir):
    return consumers.campaign_performance(events_of(spark, base_dir))


def product_daily_metrics(spark, base_dir):
    return consumers.product_daily_metrics(events_of(spark, base_dir))


def product_conversion(spark, base_dir):
    return consumers.product_conversion(events_of(spark, base_dir))


def top_products_by_category(spark, base_dir):
    return consumers.top_products_by_category(events_of(spark, base_dir))


def daily_active_users(spark, base_dir):
    return consumers.daily_active_users(events_of(spark, base_dir))


def hourly_traffic(spark, base_dir):
    return consumers.hourly_traffic(events_of(spark, base_dir))


def daily_event_mix(spark, base_dir):
    return consumers.daily_event_mix(events_of(spark, base_dir))


def weekly_cohort_activity(spark, base_dir):
    return consumers.weekly_cohort_activity(events_of(spark, base_dir))


def cart_abandonment(spark, base_dir):
    return consumers.cart_abandonment(events_of(spark, base_dir))


def repeat_buyers(spark, base_dir):
    return consumers.repeat_buyers(events_of(spark, base_dir))


def time_to_purchase(spark, base_dir):
    return consumers.time_to_purchase(events_of(spark, base_dir))


# --- profiles of the silver outputs -----------------------------------------

def value_counts(spark, base_dir):
    return silver_profiles.value_counts(enriched_of(spark, base_dir))


def partition_key_profile(spark, base_dir):
    return silver_profiles.partition_key_profile(enriched_of(spark, base_dir))


def numeric_profile(spark, base_dir):
    return silver_profiles.numeric_profile(enriched_of(spark, base_dir))


def anomaly_report(spark, base_dir):
    return silver_profiles.anomaly_report(enriched_of(spark, base_dir))


def partition_balance(spark, base_dir):
    return silver_profiles.partition_balance(enriched_of(spark, base_dir))


def key_concentration(spark, base_dir):
    return silver_profiles.key_concentration(enriched_of(spark, base_dir))


def hot_keys(spark, base_dir):
    return silver_profiles.hot_keys(enriched_of(spark, base_dir))


def rejection_summary(spark, base_dir):
    return silver_profiles.rejection_summary(silver_of(spark, base_dir).tagged)


def reconcile_counts(spark, base_dir):
    """Raw lines against both tables as written and read back."""
    tables = _built_tables(spark, base_dir)
    return silver_profiles.reconcile_counts(lines_of(spark, base_dir), tables.enriched(), tables.rejected())


def distinct_users_approx(spark, base_dir):
    return sketches.distinct_users_approx(enriched_of(spark, base_dir))


def quantiles_approx(spark, base_dir):
    return sketches.quantiles_approx(enriched_of(spark, base_dir))


def heavy_hitters_approx(spark, base_dir):
    return sketches.heavy_hitters(enriched_of(spark, base_dir))


# --- exploration of raw lines -------------------------------------------------

def daily_volume(spark, base_dir):
    return raw_profiles.daily_volume(lines_of(spark, base_dir))


def file_inventory(spark, base_dir):
    return raw_profiles.file_inventory(lines_of(spark, base_dir))


def field_presence(spark, base_dir):
    return raw_profiles.field_presence(lines_of(spark, base_dir))


def type_drift(spark, base_dir):
    return raw_profiles.type_drift(lines_of(spark, base_dir))


def key_skew(spark, base_dir):
    return raw_profiles.key_skew(lines_of(spark, base_dir))


def orphan_keys(spark, base_dir):
    return raw_profiles.orphan_keys(lines_of(spark, base_dir), products_of(spark, base_dir),
                                    users_of(spark, base_dir))


def duplicate_event_report(spark, base_dir):
    return raw_profiles.duplicate_event_report(lines_of(spark, base_dir))


def late_arrival_report(spark, base_dir):
    return raw_profiles.late_arrival_report(lines_of(spark, base_dir))


def skew_join_products(spark, base_dir, hot: int = HOT_KEYS, salts: int = SALTS):
    """Raw JSON-object lines joined to the catalog with hot products salted."""
    obj = F.col("_obj")
    facts = json_objects(lines_of(spark, base_dir)).select(
        "source_file", "line_no",
        J.string_or_null(obj, "$.event_id").alias("event_id"),
        J.integer_or_null(obj, "$.product_id").alias("product_id"),
    )
    hot_values = hot_key_values(facts, "product_id", hot)
    joined = salted_left_join(facts, products_of(spark, base_dir), "product_id", hot_values, salts,
                              ["source_file", "line_no"])
    return joined.select("source_file", "line_no", "event_id", "product_id", "category",
                         "subcategory", "brand", "price", "matched")


# --- dimensions -----------------------------------------------------------------

def _raw_products(spark, base_dir):
    return spark.read.parquet(table_path(base_dir, "products"))


def dimension_key_check(spark, base_dir):
    return catalog.dimension_key_check(_raw_products(spark, base_dir),
                                       spark.read.parquet(table_path(base_dir, "users")))


def subcategory_conflicts(spark, base_dir):
    return catalog.subcategory_conflicts(_raw_products(spark, base_dir))


def catalog_profile(spark, base_dir):
    return catalog.catalog_profile(_raw_products(spark, base_dir))


def read_users_typed(spark, base_dir):
    return users_of(spark, base_dir)


def rewrite_catalog(spark, base_dir):
    """Rewrites the catalog with typed prices in few files; returns it read back."""
    dst = work_dir(spark, "catalog")
    rewrite(products_of(spark, base_dir), dst)
    return spark.read.parquet(dst).select("product_id", "category", "subcategory", "brand", "price")


# --- layout of the landing zone and exports ---------------------------------------

def compact_event_files(spark, base_dir, files_per_day: int = 4):
    """Compacts landed lines into a few files per day; returns the lines read back."""
    dst = work_dir(spark, "compacted")
    compact_lines(lines_of(spark, base_dir), dst, files_per_day)
    return read_text_days(spark, dst)


def export_event_json(spark, base_dir):
    """Exports accepted events as JSON Lines by day; returns the lines read back."""
    dst = work_dir(spark, "export")
    export_json(enriched_of(spark, base_dir), dst)
    return read_text_days(spark, dst)


# --- streams ------------------------------------------------------------------

def _line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    # A pattern, as a file stream takes a table that is a single file only that way.
    return stream_event_lines_table(spark, table_path(base_dir, "event_lines") + "*")


def silver_stream(spark, base_dir):
    """The flagship job as a stream over all that has landed; returns the enriched side."""
    out = work_dir(spark, "stream")
    for query in stream_silver(spark, _line_stream(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir),
                               os.path.join(out, "enriched"), os.path.join(out, "rejected"), os.path.join(out, "checkpoints")):
        query.awaitTermination()
    return read_stream_output(spark, os.path.join(out, "enriched"), "enriched")


def stream_sessions(spark, base_dir):
    """Half-hour sessions counted over the event stream, late events left out."""
    out = work_dir(spark, "sessions")
    build = tagged_stream(spark, _line_stream(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir))
    start_session_stream(build.accepted(), os.path.join(out, "state"), os.path.join(out, "checkpoint")).awaitTermination()
    return read_sessions(spark, os.path.join(out, "state"))


def stream_open_carts(spark, base_dir):
    """Products left in each user's cart, kept current over the event stream."""
    out = work_dir(spark, "carts")
    build = tagged_stream(spark, _line_stream(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir))
    start_cart_stream(build.accepted(), os.path.join(out, "changes"), os.path.join(out, "checkpoint")).awaitTermination()
    return read_open_carts(spark, os.path.join(out, "changes"))


def stream_rejection_monitor(spark, base_dir):
    """Rejected lines per folder day and reason, counted over the event stream."""
    out = work_dir(spark, "monitor")
    build = tagged_stream(spark, _line_stream(spark, base_dir), products_of(spark, base_dir), users_of(spark, base_dir))
    start_rejection_monitor(build.tagged, os.path.join(out, "table"), os.path.join(out, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(out, "table"))
