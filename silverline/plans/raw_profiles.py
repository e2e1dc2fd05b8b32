"""Exploration of the raw landed lines, before any validation.

These reports read the lines themselves, so they show the landing zone as
it is: volume per folder day, small files, optional fields, type drift,
key skew, orphans, duplicates and late arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.functions import json_fields as J
from silverline.operators.enrich import has_at_most, MAX_BROADCAST_ROWS
from silverline.operators.parse import json_objects, non_blank, with_json
from silverline.plans.common import median

SMALL_FILE_BYTES = 1 << 20

# Fields whose presence the field report tracks, as JSON paths.
PRESENCE_FIELDS = [
    "session_id", "context", "context.device", "marketing", "marketing.utm_source",
    "marketing.utm_campaign", "quantity", "price_paid", "experiments", "debug_trace",
]


def daily_volume(lines: DataFrame) -> DataFrame:
    """Per folder day: lines, JSON objects, distinct keys and time span."""
    obj = F.col("_obj")
    ts = J.valid_timestamp(J.string_or_null(obj, "$.event_timestamp"))
    df = with_json(non_blank(lines)).select(
        "dt",
        obj.isNotNull().alias("is_obj"),
        J.integer_or_null(obj, "$.user_id").alias("uid"),
        J.integer_or_null(obj, "$.product_id").alias("pid"),
        ts.alias("ts"),
    )
    counted = df.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_obj").alias("json_objects"),
        F.count_distinct("uid").alias("distinct_users"),
        F.count_distinct("pid").alias("distinct_products"),
        F.min("ts").alias("first_event_ts"),
        F.max("ts").alias("last_event_ts"),
    )
    # Days whose lines are all blank still appear, with zero counts.
    days = lines.select("dt").distinct()
    return days.join(counted, "dt", "left").select(
        "dt",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("json_objects", F.lit(0)).alias("json_objects"),
        F.coalesce("distinct_users", F.lit(0)).alias("distinct_users"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
        "first_event_ts", "last_event_ts",
    )


def file_inventory(lines: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Per folder day: files, total and mean bytes, and small files.

    A file's size is its lines' UTF-8 bytes plus one newline between lines.
    """
    files = lines.groupBy("dt", "source_file").agg(
        (F.sum(F.octet_length("value")) + F.count(F.lit(1)) - 1).alias("bytes"))
    return files.groupBy("dt").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.avg("bytes").alias("mean_bytes"),
        F.count_if(F.col("bytes") < small_bytes).alias("small_files"),
    )


def field_presence(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Absent / JSON null / set counts of optional fields per event type."""
    fields = fields or PRESENCE_FIELDS
    obj = F.col("_obj")
    states = [
        F.struct(
            F.lit(f).alias("field"),
            F.when(J.field(obj, f"$.{f}").isNull(), "absent")
            .when(F.is_variant_null(J.field(obj, f"$.{f}")), "null")
            .otherwise("set").alias("state"),
        )
        for f in fields
    ]
    df = json_objects(lines).select(
        J.string_or_null(obj, "$.event_type").alias("event_type"),
        F.explode(F.array(*states)).alias("s"),
    )
    return df.groupBy("event_type", F.col("s.field").alias("field")).agg(
        F.count_if(F.col("s.state") == "absent").alias("absent"),
        F.count_if(F.col("s.state") == "null").alias("null_values"),
        F.count_if(F.col("s.state") == "set").alias("set_values"),
    )


def _type_name(schema: F.Column) -> F.Column:
    return (
        F.when(schema == "VOID", "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def type_drift(lines: DataFrame, nested: tuple[str, ...] = ("context", "marketing")) -> DataFrame:
    """Lines per (field, JSON type) over top-level keys and nested ``parent.key``."""
    obj = F.col("_obj")

    def entries(m: F.Column, prefix: str) -> F.Column:
        return F.transform(
            F.coalesce(F.map_entries(m), F.array()),
            lambda e: F.struct(
                F.concat(F.lit(prefix), e["key"]).alias("field"),
                _type_name(F.schema_of_variant(e["value"])).alias("json_type"),
            ),
        )

    top = F.try_variant_get(obj, "$", "map<string,variant>")
    parts = [entries(top, "")]
    for parent in nested:
        parts.append(entries(F.try_variant_get(obj, f"$.{parent}", "map<string,variant>"), f"{parent}."))
    df = json_objects(lines).select(F.explode(F.concat(*parts)).alias("e"))
    return df.groupBy(F.col("e.field").alias("field"), F.col("e.json_type").alias("json_type")).agg(
        F.count(F.lit(1)).alias("lines"))


def _key_values(lines: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(key_name, key_value) per JSON object and key; value null unless an integer."""
    obj = F.col("_obj")
    pairs = [F.struct(F.lit(k).alias("key_name"), J.integer_or_null(obj, f"$.{k}").alias("key_value"))
             for k in keys]
    return json_objects(lines).select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def key_skew(lines: DataFrame, keys: tuple[str, ...] = ("product_id", "user_id")) -> DataFrame:
    """How unevenly lines spread over integer key values, per key."""
    per_key = (_key_values(lines, keys).where(F.col("key_value").isNotNull())
               .groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("n")))
    agg = per_key.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("n").alias("rows"),
        median("n").alias("median_rows"),
        F.max("n").alias("max_rows"),
    )
    return agg.select(
        "key_name", "keys", "rows", "median_rows", "max_rows",
        (F.col("max_rows") / F.col("median_rows")).alias("max_to_median"),
        (F.col("max_rows") / F.col("rows")).alias("top_key_share"),
    )


def orphan_keys(lines: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Key values of JSON objects missing from their dimension, with line counts.

    Lines are first reduced to one row per key value (combined map-side),
    so the anti-join only sees distinct keys; both dimensions' keys form
    one (key_name, key_value) side, so the lines are scanned once. A
    missing, null or non-integer key is counted under key_value null.
    """
    counted = (_key_values(lines, ("product_id", "user_id"))
               .groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("lines")))
    known = (products.select(F.lit("product_id").alias("key_name"), F.col("product_id").alias("key_value"))
             .unionByName(users.select(F.lit("user_id").alias("key_name"),
                                       F.col("user_id").alias("key_value"))))
    side = F.broadcast(known) if has_at_most(known, MAX_BROADCAST_ROWS) else known
    return counted.join(side, ["key_name", "key_value"], "left_anti").select("key_name", "key_value", "lines")


def duplicate_event_report(lines: DataFrame) -> DataFrame:
    """event_ids on two or more JSON-object lines: copies, texts, files, days.

    One scan. Texts are told apart by a hash, so no line text is shuffled, and
    lines of one event, text and file are counted before the shuffle.
    """
    obj = F.col("_obj")
    ids = json_objects(lines).select(
        J.string_or_null(obj, "$.event_id").alias("event_id"), F.sha2("value", 256).alias("text_hash"), "source_file", "dt",
    ).where(F.col("event_id").isNotNull())
    per_event = ids.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("text_hash").alias("distinct_texts"),
        F.count_distinct("source_file").alias("files"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return per_event.where(F.col("copies") >= 2)


def late_arrival_report(lines: DataFrame, late_file_hours: int = 30) -> DataFrame:
    """Per folder day: lag of valid events, and files that landed late."""
    obj = F.col("_obj")
    ts = J.valid_timestamp(J.string_or_null(obj, "$.event_timestamp"))
    lag = F.datediff(F.col("dt"), F.to_date(ts))
    # Null, and so not counted, where the line is no object or its timestamp is not valid.
    lags = with_json(non_blank(lines)).select("dt", lag.alias("lag")).groupBy("dt").agg(
        F.count("lag").alias("valid_lines"),
        F.count_if(F.col("lag") == 0).alias("same_day"),
        F.count_if(F.col("lag") == 1).alias("next_day"),
        F.count_if(F.col("lag") >= 2).alias("older"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
    )
    late = F.col("landed_at") > F.col("dt").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_file_hours} HOURS")
    files = lines.groupBy("dt").agg(
        F.count_distinct(F.when(late, F.col("source_file"))).alias("late_files"))
    zero = F.lit(0).cast("bigint")
    return files.join(lags, "dt", "left").select(
        "dt",
        *[F.coalesce(c, zero).alias(c) for c in ("valid_lines", "same_day", "next_day", "older", "ahead")],
        "late_files",
    )


# The same reports stated as DuckDB SQL over the landed relations
# (event_lines, products, users); tests hold the Spark plans above to them.

# Non-blank lines that parse as one JSON object, copies included.
JSON_OBJECTS_SQL = """
SELECT source_file, line_no, dt, landed_at, value FROM event_lines
WHERE NOT regexp_full_match(value, '[\\s\\x{0B}\\x{85}\\p{Z}]*')
  AND regexp_matches(value, '^[ \\t\\n\\x0B\\f\\r]*\\{') AND json_valid(value)
  AND json_type(value) = 'OBJECT'
"""


def over_objects(sql: str) -> str:
    """A statement over the relation ``objects`` made whole over event_lines."""
    return f"WITH objects AS ({JSON_OBJECTS_SQL})\nSELECT * FROM (\n{sql}\n)"


# A valid event_timestamp of a JSON object, else null.
_VALID_TS = """CASE WHEN json_type(value, '$.event_timestamp') = 'VARCHAR'
    AND regexp_matches(json_extract_string(value, '$.event_timestamp'),
        '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?$')
    THEN try_cast(json_extract_string(value, '$.event_timestamp') AS TIMESTAMP) END"""


def _integer_key(key: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract_string(value, '$.{key}') AS BIGINT) END")


DAILY_VOLUME_SQL = f"""
WITH o AS (SELECT dt, {_integer_key('user_id')} AS user_id, {_integer_key('product_id')} AS product_id,
                  {_VALID_TS} AS ts FROM objects),
     per_day_objects AS (SELECT dt, count(*) AS json_objects, count(DISTINCT user_id) AS distinct_users,
                                count(DISTINCT product_id) AS distinct_products,
                                min(ts) AS first_event_ts, max(ts) AS last_event_ts
                         FROM o GROUP BY dt),
     days AS (SELECT dt, count(*) FILTER (
                  WHERE NOT regexp_full_match(value, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]*')) AS lines
              FROM event_lines GROUP BY dt)
SELECT d.dt, d.lines, coalesce(p.json_objects, 0) AS json_objects,
       coalesce(p.distinct_users, 0) AS distinct_users,
       coalesce(p.distinct_products, 0) AS distinct_products, p.first_event_ts, p.last_event_ts
FROM days d LEFT JOIN per_day_objects p USING (dt)
"""

FILE_INVENTORY_SQL = """
SELECT dt, count(*) AS files, sum(size) AS total_bytes, sum(size) / count(*) AS mean_bytes,
       count(*) FILTER (WHERE size < 1048576) AS small_files
FROM (SELECT dt, source_file, CAST(sum(octet_length(encode(value))) + count(*) - 1 AS BIGINT) AS size
      FROM event_lines GROUP BY dt, source_file)
GROUP BY dt
"""

FIELD_PRESENCE_SQL = """
SELECT event_type, field,
       count(*) FILTER (WHERE t IS NULL) AS absent,
       count(*) FILTER (WHERE t = 'NULL') AS null_values,
       count(*) FILTER (WHERE t <> 'NULL') AS set_values
FROM (SELECT CASE WHEN json_type(value, '$.event_type') = 'VARCHAR'
                  THEN json_extract_string(value, '$.event_type') END AS event_type,
             f.field, json_type(value, '$.' || f.field) AS t
      FROM objects,
           (SELECT unnest(['session_id', 'context', 'context.device', 'marketing',
                           'marketing.utm_source', 'marketing.utm_campaign', 'quantity',
                           'price_paid', 'experiments', 'debug_trace']) AS field) f)
GROUP BY event_type, field
"""

TYPE_DRIFT_SQL = """
WITH top AS (SELECT j.key AS field, j.type, j.value AS inner_value
             FROM objects, json_each(objects.value) j),
     nested AS (SELECT t.field || '.' || j.key AS field, j.type
                FROM top t, json_each(t.inner_value) j
                WHERE t.field IN ('context', 'marketing') AND t.type = 'OBJECT')
SELECT field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS lines
FROM (SELECT field, type FROM top UNION ALL SELECT field, type FROM nested)
GROUP BY ALL
"""

KEY_SKEW_SQL = f"""
WITH k AS (SELECT 'product_id' AS key_name, {_integer_key('product_id')} AS key_value,
                  json_type(value, '$.product_id') AS t FROM objects
           UNION ALL
           SELECT 'user_id', {_integer_key('user_id')}, json_type(value, '$.user_id') FROM objects),
     per_key AS (SELECT key_name, key_value, count(*) AS n FROM k
                 WHERE t IN ('BIGINT', 'UBIGINT') GROUP BY key_name, key_value)
SELECT key_name, count(*) AS keys, sum(n) AS rows, quantile_cont(n, 0.5) AS median_rows,
       max(n) AS max_rows, max(n) / quantile_cont(n, 0.5) AS max_to_median,
       max(n) / sum(n) AS top_key_share
FROM per_key GROUP BY key_name
"""

ORPHAN_KEYS_SQL = f"""
WITH k AS (SELECT 'product_id' AS key_name, {_integer_key('product_id')} AS key_value FROM objects
           UNION ALL
           SELECT 'user_id', {_integer_key('user_id')} FROM objects)
SELECT key_name, key_value, count(*) AS lines FROM k
WHERE key_value IS NULL
   OR (key_name = 'product_id' AND key_value NOT IN (SELECT product_id FROM products
                                                     WHERE product_id IS NOT NULL))
   OR (key_name = 'user_id' AND key_value NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL))
GROUP BY key_name, key_value
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT value) AS distinct_texts,
       count(DISTINCT source_file) AS files, min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT json_extract_string(value, '$.event_id') AS event_id, value, source_file, dt
      FROM objects WHERE json_type(value, '$.event_id') = 'VARCHAR')
GROUP BY event_id HAVING count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH v AS (SELECT dt, dt - CAST({_VALID_TS} AS DATE) AS lag FROM objects),
     lags AS (SELECT dt, count(lag) AS valid_lines, count(*) FILTER (WHERE lag = 0) AS same_day,
                     count(*) FILTER (WHERE lag = 1) AS next_day,
                     count(*) FILTER (WHERE lag >= 2) AS older,
                     count(*) FILTER (WHERE lag < 0) AS ahead
              FROM v GROUP BY dt),
     files AS (SELECT dt, count(DISTINCT source_file) FILTER (
                   WHERE landed_at > CAST(dt AS TIMESTAMP) + INTERVAL 30 HOUR) AS late_files
               FROM event_lines GROUP BY dt)
SELECT f.dt, coalesce(l.valid_lines, 0) AS valid_lines, coalesce(l.same_day, 0) AS same_day,
       coalesce(l.next_day, 0) AS next_day, coalesce(l.older, 0) AS older,
       coalesce(l.ahead, 0) AS ahead, f.late_files
FROM files f LEFT JOIN lags l USING (dt)
"""
