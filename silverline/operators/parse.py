"""Parse landed lines into typed event fields plus validation flags.

One parser serves the batch job, the streaming job and every report that
looks at raw lines, so they all agree on what a valid event is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import json_fields as J

# Lag, in days, allowed between an event's own date and the folder day it
# landed in: 0 (same day) or 1 (arrived after midnight).
MAX_LAG_DAYS = 1


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines that hold something other than white space."""
    return lines.where(~J.is_blank(F.col("value")))


def with_json(lines: DataFrame) -> DataFrame:
    """Adds ``_obj``: the line parsed as a VARIANT when it is a JSON object.

    Each line is parsed once. As a plain column the parser's call would be copied
    into every filter and expression that uses the object, and run again in each;
    Spark never copies what an unfolded list brings.
    """
    value = F.col("value")
    marked = lines.select("*", F.explode(F.array(J.parse_marked(value))).alias("_marked"))
    return marked.select("*", F.explode(F.array(J.parse_object(value, F.col("_marked")))).alias("_obj")).drop("_marked")


def json_objects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that parse as a JSON object, with ``_obj`` attached."""
    return with_json(non_blank(lines)).where(F.col("_obj").isNotNull())


def parse_events(lines: DataFrame, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """Typed event fields and validation flags for every non-blank line.

    Input columns: ``source_file, line_no, dt, value`` (others pass through).
    Adds the event fields of the enriched table that come from the line, and
    the flags ``_malformed``, ``_invalid`` and ``_date_mismatch``.
    """
    obj = F.col("_obj")
    quantity, quantity_bad = J.lenient_int(obj, "$.quantity")
    price_paid, price_bad = J.lenient_money(obj, "$.price_paid")
    ts = J.valid_timestamp(J.string_or_null(obj, "$.event_timestamp"))
    parsed = with_json(non_blank(lines)).select(
        "*",
        (obj.isNull()).alias("_malformed"),
        J.string_or_null(obj, "$.event_id").alias("event_id"),
        ts.alias("event_timestamp"),
        J.string_or_null(obj, "$.event_type").alias("event_type"),
        F.to_date(ts).alias("event_date"),
        J.integer_or_null(obj, "$.user_id").alias("user_id"),
        J.integer_or_null(obj, "$.product_id").alias("product_id"),
        J.text_of(obj, "$.context.device").alias("device"),
        J.text_of(obj, "$.marketing.utm_source").alias("utm_source"),
        J.text_of(obj, "$.marketing.utm_campaign").alias("utm_campaign"),
        quantity.alias("quantity"),
        price_paid.alias("price_paid"),
        J.text_of(obj, "$.session_id").alias("session_id"),
        J.string_or_null(obj, "$.context.user_agent").alias("user_agent"),
        J.strings_or_null(obj, "$.experiments").alias("experiments"),
        (quantity_bad | price_bad).alias("_bad_number"),
    )
    lag = F.datediff(F.col("dt"), F.col("event_date"))
    return parsed.select(
        *[c for c in parsed.columns if c not in ("_obj", "_bad_number")],
        (
            F.col("event_id").isNull()
            | F.col("event_type").isNull()
            | F.col("event_timestamp").isNull()
            | F.col("_bad_number")
        ).alias("_invalid"),
        (F.col("event_timestamp").isNotNull() & ~lag.between(0, max_lag_days)).alias("_date_mismatch"),
    )
