"""Output schemas of the silver tables, in contract column order."""

from pyspark.sql import types as T

# Columns of the enriched table, in the order consumers expect them.
ENRICHED_COLUMNS = [
    "event_id", "event_timestamp", "event_type", "event_date",
    "user_id", "country", "age_band", "dias_desde_signup",
    "product_id", "category", "subcategory", "brand", "price",
    "device", "utm_source", "utm_campaign",
    "quantity", "price_paid", "session_id",
]

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("dias_desde_signup", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("device", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_paid", MONEY),
    T.StructField("session_id", T.StringType()),
])

# Sent by newer clients; a column that an enriched table can get later on.
EXPERIMENTS = T.StructField("experiments", T.ArrayType(T.StringType()))

REJECTED_COLUMNS = [
    "event_id", "event_timestamp", "event_type", "user_id", "product_id",
    "rejection_reason", "raw_line", "source_file", "line_no", "dt",
]

REJECTED_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("rejection_reason", T.StringType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("dt", T.DateType()),
])

# Raw landed lines: one row per physical line of a JSON Lines file.
EVENT_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("dt", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
])

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("age_band", T.StringType()),
])


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema minus the named fields (used for partition columns on read)."""
    return T.StructType([f for f in schema.fields if f.name not in names])


def partition_last(schema: T.StructType, part_col: str) -> T.StructType:
    """The schema with the partition column moved last, as Spark reads it."""
    return T.StructType([f for f in schema.fields if f.name != part_col] + [schema[part_col]])
