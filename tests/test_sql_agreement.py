"""Each job against the same result stated as DuckDB SQL over the landed tables.

The SQL is an independent statement of the rules (JSON typing, rounding,
deduplication, funnel steps); rows are compared as multisets with values
normalised (decimals and doubles to 9 places, dates as ISO text).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import types as T

from silverline import jobs
from silverline.operators.silver import ENRICHED_SQL, REJECTED_SQL, over_enriched, over_events, over_tagged
from silverline.plans import catalog, consumers, raw_profiles, silver_profiles
from silverline.plans.raw_profiles import over_objects
from silverline.streaming import carts, monitors

from tests.conftest import data_dir

CASES = {
    "silver_enriched": (jobs.silver_enriched, ENRICHED_SQL),
    "silver_rejected": (jobs.silver_rejected, REJECTED_SQL),
    "daily_revenue_by_category_country": (jobs.daily_revenue_by_category_country,
                                          over_events(consumers.DAILY_REVENUE_SQL)),
    "session_summary": (jobs.session_summary, over_events(consumers.SESSION_SUMMARY_SQL)),
    "conversion_funnel": (jobs.conversion_funnel, over_events(consumers.conversion_funnel_sql())),
    "funnel_by_device": (jobs.funnel_by_device, over_events(consumers.conversion_funnel_sql(["device"]))),
    "funnel_by_source": (jobs.funnel_by_source,
                         over_events(consumers.conversion_funnel_sql(["utm_source"]))),
    "churn_features": (jobs.churn_features, over_events(consumers.CHURN_FEATURES_SQL)),
    "campaign_performance": (jobs.campaign_performance, over_events(consumers.CAMPAIGN_PERFORMANCE_SQL)),
    "product_daily_metrics": (jobs.product_daily_metrics,
                              over_events(consumers.PRODUCT_DAILY_METRICS_SQL)),
    "product_conversion": (jobs.product_conversion, over_events(consumers.PRODUCT_CONVERSION_SQL)),
    "top_products_by_category": (jobs.top_products_by_category,
                                 over_events(consumers.TOP_PRODUCTS_BY_CATEGORY_SQL)),
    "daily_active_users": (jobs.daily_active_users, over_events(consumers.DAILY_ACTIVE_USERS_SQL)),
    "hourly_traffic": (jobs.hourly_traffic, over_events(consumers.HOURLY_TRAFFIC_SQL)),
    "daily_event_mix": (jobs.daily_event_mix, over_events(consumers.DAILY_EVENT_MIX_SQL)),
    "weekly_cohort_activity": (jobs.weekly_cohort_activity,
                               over_events(consumers.WEEKLY_COHORT_ACTIVITY_SQL)),
    "cart_abandonment": (jobs.cart_abandonment, over_events(consumers.CART_ABANDONMENT_SQL)),
    "repeat_buyers": (jobs.repeat_buyers, over_events(consumers.REPEAT_BUYERS_SQL)),
    "time_to_purchase": (jobs.time_to_purchase, over_events(consumers.TIME_TO_PURCHASE_SQL)),
    "dimension_key_check": (jobs.dimension_key_check, catalog.DIMENSION_KEY_CHECK_SQL),
    "subcategory_conflicts": (jobs.subcategory_conflicts, catalog.SUBCATEGORY_CONFLICTS_SQL),
    "catalog_profile": (jobs.catalog_profile, catalog.CATALOG_PROFILE_SQL),
    "read_users_typed": (jobs.read_users_typed, catalog.READ_USERS_TYPED_SQL),
    "daily_volume": (jobs.daily_volume, over_objects(raw_profiles.DAILY_VOLUME_SQL)),
    "file_inventory": (jobs.file_inventory, raw_profiles.FILE_INVENTORY_SQL),
    "field_presence": (jobs.field_presence, over_objects(raw_profiles.FIELD_PRESENCE_SQL)),
    "type_drift": (jobs.type_drift, over_objects(raw_profiles.TYPE_DRIFT_SQL)),
    "key_skew": (jobs.key_skew, over_objects(raw_profiles.KEY_SKEW_SQL)),
    "orphan_keys": (jobs.orphan_keys, over_objects(raw_profiles.ORPHAN_KEYS_SQL)),
    "duplicate_event_report": (jobs.duplicate_event_report,
                               over_objects(raw_profiles.DUPLICATE_EVENT_REPORT_SQL)),
    "late_arrival_report": (jobs.late_arrival_report, over_objects(raw_profiles.LATE_ARRIVAL_REPORT_SQL)),
    "value_counts": (jobs.value_counts, over_enriched(silver_profiles.VALUE_COUNTS_SQL)),
    "partition_key_profile": (jobs.partition_key_profile,
                              over_enriched(silver_profiles.PARTITION_KEY_PROFILE_SQL)),
    "numeric_profile": (jobs.numeric_profile, over_enriched(silver_profiles.NUMERIC_PROFILE_SQL)),
    "anomaly_report": (jobs.anomaly_report, over_enriched(silver_profiles.ANOMALY_REPORT_SQL)),
    "hot_keys": (jobs.hot_keys, over_enriched(silver_profiles.HOT_KEYS_SQL)),
    "key_concentration": (jobs.key_concentration, over_enriched(silver_profiles.KEY_CONCENTRATION_SQL)),
    "rejection_summary": (jobs.rejection_summary, over_tagged(silver_profiles.REJECTION_SUMMARY_SQL)),
    "silver_stream": (jobs.silver_stream, ENRICHED_SQL),
    "stream_sessions": (jobs.stream_sessions, monitors.STREAM_SESSIONS_SQL),
    "stream_open_carts": (jobs.stream_open_carts, carts.OPEN_CARTS_SQL),
    "stream_rejection_monitor": (jobs.stream_rejection_monitor, over_tagged(monitors.REJECTION_MONITOR_SQL)),
}

FOLDERS = ["odd", "sf0.001"]


def _norm(value, is_date: bool):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if is_date else value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, False) for v in value)
    return value


def _duck_rows(sql: str, folder: str, columns: list[str]):
    con = duckdb.connect()
    for name in ("event_lines", "products", "users"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    got = job(spark, base)
    columns = got.columns
    dates = [isinstance(f.dataType, T.DateType) for f in got.schema.fields]
    ours = [tuple(_norm(v, d) for v, d in zip(row, dates)) for row in got.collect()]
    theirs = [tuple(_norm(v, d) for v, d in zip(row, dates)) for row in _duck_rows(sql, base, columns)]
    assert len(ours) == len(theirs)
    assert _sorted(ours) == _sorted(theirs)
