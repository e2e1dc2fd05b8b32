-- Every non-blank landed line with the columns of both silver tables and
-- its rejection reasons (null when accepted), over the relations
-- event_lines, products and users. Written for DuckDB, as an independent
-- statement of the rules the Spark build applies.
WITH lines AS (
    SELECT source_file, line_no, dt, value,
           CASE WHEN regexp_matches(value, '^[ \t\n\x0B\f\r]*\{') AND json_valid(value)
                     AND json_type(value) = 'OBJECT'
                THEN value END AS obj
    FROM event_lines
    WHERE NOT regexp_full_match(value, '[\s\x{0B}\x{85}\p{Z}]*')
),
fields AS (
    SELECT source_file, line_no, dt, value, obj IS NULL AS malformed,
           CASE WHEN json_type(obj, '$.event_id') = 'VARCHAR'
                THEN json_extract_string(obj, '$.event_id') END AS event_id,
           CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR'
                THEN json_extract_string(obj, '$.event_type') END AS event_type,
           CASE WHEN json_type(obj, '$.event_timestamp') = 'VARCHAR'
                     AND regexp_matches(json_extract_string(obj, '$.event_timestamp'),
                                        '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$')
                THEN try_cast(json_extract_string(obj, '$.event_timestamp') AS TIMESTAMP) END
               AS event_timestamp,
           CASE WHEN json_type(obj, '$.user_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(obj, '$.user_id') AS BIGINT) END AS user_id,
           CASE WHEN json_type(obj, '$.product_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(obj, '$.product_id') AS BIGINT) END AS product_id,
           json_extract_string(obj, '$.context.device') AS device,
           json_extract_string(obj, '$.marketing.utm_source') AS utm_source,
           json_extract_string(obj, '$.marketing.utm_campaign') AS utm_campaign,
           json_extract_string(obj, '$.session_id') AS session_id,
           json_type(obj, '$.quantity') AS quantity_type,
           json_extract_string(obj, '$.quantity') AS quantity_text,
           json_type(obj, '$.price_paid') AS price_type,
           json_extract_string(obj, '$.price_paid') AS price_text
    FROM lines
),
typed AS (
    SELECT *,
           CAST(event_timestamp AS DATE) AS event_date,
           CASE WHEN quantity_type IN ('BIGINT', 'UBIGINT') THEN try_cast(quantity_text AS INTEGER)
                WHEN quantity_type = 'VARCHAR' AND regexp_matches(quantity_text, '^[0-9]+$')
                THEN try_cast(quantity_text AS INTEGER) END AS quantity,
           CASE WHEN price_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(price_text AS DECIMAL(12, 2))
                WHEN price_type = 'VARCHAR' AND regexp_matches(price_text, '^-?[0-9]+(\.[0-9]+)?$')
                THEN try_cast(price_text AS DECIMAL(12, 2)) END AS price_paid
    FROM fields
),
flagged AS (
    SELECT *,
           event_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL
             OR (quantity_type IS NOT NULL AND quantity_type <> 'NULL' AND quantity IS NULL)
             OR (price_type IS NOT NULL AND price_type <> 'NULL' AND price_paid IS NULL) AS invalid,
           event_timestamp IS NOT NULL AND (dt - event_date) NOT BETWEEN 0 AND 1 AS date_mismatch
    FROM typed
),
dim_products AS (
    SELECT product_id, category, subcategory, brand,
           try_cast(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS price, true AS found
    FROM products
),
dim_users AS (
    SELECT user_id, country, age_band, CAST(signup_date AS DATE) AS signup_date, true AS found
    FROM users
),
joined AS (
    SELECT f.*, p.category, p.subcategory, p.brand, p.price, p.found AS product_found,
           u.country, u.age_band, u.signup_date, u.found AS user_found
    FROM flagged f
    LEFT JOIN dim_products p ON f.product_id = p.product_id
    LEFT JOIN dim_users u ON f.user_id = u.user_id
)
SELECT event_id, event_timestamp, event_type, event_date, user_id, country, age_band,
       CAST(event_date - signup_date AS INTEGER) AS dias_desde_signup,
       product_id, category, subcategory, brand, price, device, utm_source, utm_campaign,
       quantity, price_paid, session_id,
       CASE WHEN malformed THEN 'malformed_json'
            ELSE nullif(concat_ws(',',
                    CASE WHEN invalid THEN 'invalid_field' END,
                    CASE WHEN date_mismatch THEN 'date_mismatch' END,
                    CASE WHEN product_found IS NULL THEN 'unknown_product' END,
                    CASE WHEN user_found IS NULL THEN 'unknown_user' END), '') END
           AS rejection_reason,
       value AS raw_line, source_file, line_no, dt
FROM joined
