"""Reports on the two dimensions: key gate, catalog profile, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.plans.common import median


def dimension_key_check(products: DataFrame, users: DataFrame) -> DataFrame:
    """Rows, distinct, null and repeated keys per dimension, and an ok flag."""
    def check(name: str, df: DataFrame, key: str) -> DataFrame:
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(
            F.lit(name).alias("dimension"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(key).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") >= 2)).alias("repeated_keys"),
        )
    out = check("products", products, "product_id").unionByName(check("users", users, "user_id"))
    return out.withColumn("ok", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def subcategory_conflicts(products: DataFrame) -> DataFrame:
    """Subcategories found under two or more categories."""
    agg = products.groupBy("subcategory").agg(
        F.count_distinct("category").alias("categories"),
        F.sort_array(F.collect_set("category")).alias("category_list"),
        F.count(F.lit(1)).alias("products"),
    )
    return agg.where(F.col("categories") >= 2)


def catalog_profile(products: DataFrame) -> DataFrame:
    """Per category: size, distinct subcategories and brands, gaps, price spread.

    ``products`` carries the catalog's stored double price.
    """
    price = F.col("price")
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_distinct("subcategory").alias("subcategories"),
        F.count_distinct("brand").alias("brands"),
        F.count_if(F.col("brand").isNull()).alias("null_brands"),
        F.count_if(price.isNull()).alias("null_prices"),
        F.count_if(price == 0).alias("zero_prices"),
        F.min(price).alias("min_price"),
        median("price").alias("median_price"),
        F.max(price).alias("max_price"),
    )


# The same reports stated as DuckDB SQL over the landed relations products
# and users; tests hold the Spark plans above to them.

DIMENSION_KEY_CHECK_SQL = """
SELECT dimension, rows, distinct_keys, null_keys, repeated_keys,
       null_keys = 0 AND repeated_keys = 0 AS ok
FROM (
    SELECT 'products' AS dimension, count(*) AS rows, count(DISTINCT product_id) AS distinct_keys,
           count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
           (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL
                                  GROUP BY product_id HAVING count(*) >= 2)) AS repeated_keys
    FROM products
    UNION ALL
    SELECT 'users', count(*), count(DISTINCT user_id),
           count(*) FILTER (WHERE user_id IS NULL),
           (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL
                                  GROUP BY user_id HAVING count(*) >= 2))
    FROM users)
"""

SUBCATEGORY_CONFLICTS_SQL = """
SELECT subcategory, count(DISTINCT category) AS categories,
       list_sort(list(DISTINCT category)) AS category_list, count(*) AS products
FROM products GROUP BY subcategory HAVING count(DISTINCT category) >= 2
"""

CATALOG_PROFILE_SQL = """
SELECT category, count(*) AS products, count(DISTINCT subcategory) AS subcategories,
       count(DISTINCT brand) AS brands, count(*) FILTER (WHERE brand IS NULL) AS null_brands,
       count(*) FILTER (WHERE price IS NULL) AS null_prices,
       count(*) FILTER (WHERE price = 0) AS zero_prices,
       min(price) AS min_price, quantile_cont(price, 0.5) AS median_price, max(price) AS max_price
FROM products GROUP BY category
"""

READ_USERS_TYPED_SQL = """
SELECT user_id, country, CAST(signup_date AS DATE) AS signup_date, age_band FROM users
"""
