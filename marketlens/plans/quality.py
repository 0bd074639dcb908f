"""Profiles of the cleaning steps and data-quality reports over raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from marketlens.functions.geo import in_box
from marketlens.functions.missing import is_missing
from marketlens.operators.aggregates import non_null_counts
from marketlens.plans.cleaning import LIFECYCLE_TIMESTAMPS, drop_unavailable, translate_products
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import load_tables

# Child column -> parent table, checked by the integrity report. The parent
# column is the parent's first column.
RELATIONSHIPS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def _two_stages(grouped: DataFrame, keys: list[str], stages: list[tuple[str, str, list[str]]]) -> DataFrame:
    """Split a one-pass aggregate into one row per (stage, group).

    ``stages`` lists (stage label, column holding the stage's row count,
    the stage's value columns in output order); a group is listed for a
    stage only when the stage has rows in it.
    """
    entries = [
        F.struct(
            F.lit(label).alias("stage"),
            F.col(n_col).alias("_n"),
            *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)],
        )
        for label, n_col, cols in stages
    ]
    width = len(stages[0][2])
    return (
        grouped.select(*keys, F.explode(F.array(*entries)).alias("_s"))
        .filter(F.col("_s._n") > 0)
        .select("_s.stage", *keys, *[F.col(f"_s._v{i}") for i in range(width)])
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status, raw and after dropping unavailable orders, in one pass."""
    kept = F.col("order_status").isNotNull() & (F.col("order_status") != F.lit("unavailable"))
    grouped = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("_raw"), F.count_if(kept).alias("_kept")
    )
    return _two_stages(
        grouped,
        ["order_status"],
        [("raw", "_raw", ["_raw"]), ("after_unavailable_filter", "_kept", ["_kept"])],
    ).withColumnRenamed("_v0", "count")


def order_null_timestamps_by_status(orders: DataFrame) -> DataFrame:
    """Missing lifecycle timestamps per status, before and after the delivered
    rule, in one pass over the orders."""
    first = drop_unavailable(orders)
    status = F.col("order_status")
    dropped = (status == F.lit("delivered")) & reduce(
        lambda a, b: a & b, [F.col(c).isNull() for c in LIFECYCLE_TIMESTAMPS]
    )
    kept = ~dropped
    aggs = [F.count(F.lit(1)).alias("_n1"), F.count_if(kept).alias("_n2")]
    for i, c in enumerate(LIFECYCLE_TIMESTAMPS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_a{i}"))
        aggs.append(F.count_if(F.col(c).isNull() & kept).alias(f"_b{i}"))
    grouped = first.groupBy("order_status").agg(*aggs)
    n = len(LIFECYCLE_TIMESTAMPS)
    out = _two_stages(
        grouped,
        ["order_status"],
        [
            ("after_unavailable_filter", "_n1", [f"_a{i}" for i in range(n)]),
            ("after_delivered_filter", "_n2", [f"_b{i}" for i in range(n)]),
        ],
    )
    return out.select(
        "stage", "order_status", *[F.col(f"_v{i}").alias(f"{c}_null_count") for i, c in enumerate(LIFECYCLE_TIMESTAMPS)]
    )


def product_missing_profile(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Missing values per translated product column, before and after the
    non-null category filter, in one pass."""
    translated = translate_products(products, translation)
    types = {f.name: f.dataType for f in translated.schema.fields}
    named = F.col("product_category_name").isNotNull()
    aggs = []
    for c in translated.columns:
        aggs.append(F.count_if(is_missing(c, types[c])).alias(f"_a_{c}"))
        aggs.append(F.count_if(is_missing(c, types[c]) & named).alias(f"_b_{c}"))
    profile = translated.agg(*aggs)
    return profile.select(
        F.explode(
            F.array(
                F.struct(F.lit("before_category_filter").alias("stage"), *[F.col(f"_a_{c}").alias(c) for c in translated.columns]),
                F.struct(F.lit("after_category_filter").alias("stage"), *[F.col(f"_b_{c}").alias(c) for c in translated.columns]),
            )
        ).alias("_s")
    ).select("_s.*")


def product_cleaning_row_counts(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product rows left after each cleaning step."""
    translated = translate_products(products, translation)
    return translated.agg(
        F.count(F.lit(1)).alias("translated"),
        F.count("product_category_name").alias("category_not_null"),
        F.count(
            F.when(F.col("product_category_name").isNotNull() & F.col("product_weight_g").isNotNull(), 1)
        ).alias("weight_not_null"),
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(step).alias("step"), F.col(step).alias("row_count"))
                    for step in ("translated", "category_not_null", "weight_not_null")
                ]
            )
        ).alias("s")
    ).select("s.step", "s.row_count")


def category_product_counts(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products per English category, null weights included."""
    return (
        translate_products(products, translation)
        .filter(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .count()
    )


def zip_sample_counts(geolocation: DataFrame) -> DataFrame:
    """Geolocation rows per zip prefix; a null prefix's group counts 0."""
    return non_null_counts(
        geolocation, ["geolocation_zip_code_prefix"], "geolocation_zip_code_prefix", "sample_count"
    )


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Local category names without an exact translation, with product counts."""
    return (
        products.filter(F.col("product_category_name").isNotNull())
        .join(translation.select("product_category_name"), "product_category_name", "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def table_missing_profile(tables: Mapping[str, DataFrame], names=RAW_TABLES) -> DataFrame:
    """Row, null and NaN counts for every column of every table (long form)."""
    parts = []
    for name in names:
        df = tables[name]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
            if isinstance(field.dataType, (DoubleType, FloatType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"_f{i}"))
                nan = F.col(f"_f{i}")
            else:
                nan = F.lit(0).cast("long")
            entries.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"_n{i}").alias("null_count"),
                    nan.alias("nan_count"),
                )
            )
        parts.append(
            df.agg(*aggs)
            .select(F.col("_rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
            .select(
                F.lit(name).alias("table_name"),
                "e.column_name",
                "row_count",
                "e.null_count",
                "e.nan_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(tables: Mapping[str, DataFrame], names=RAW_TABLES) -> DataFrame:
    """Per table: rows, distinct rows, repeats and distinct first-column values.

    Rows are grouped over all columns (nulls and NaN equal to themselves);
    partial aggregation collapses copies before the shuffle.
    """
    parts = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            groups.agg(
                F.sum("_copies").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_row_count"),
                F.count_distinct(F.col(first)).alias("distinct_first_column"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("row_count", F.lit(0)).alias("row_count"),
                "distinct_row_count",
                (F.coalesce("row_count", F.lit(0)) - F.col("distinct_row_count")).alias(
                    "repeated_row_count"
                ),
                "distinct_first_column",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def integrity_report(tables: Mapping[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Child rows, null references and orphan references per relationship."""
    parts = []
    for child, col, parent, parent_col in relationships:
        keys = tables[parent].select(F.col(parent_col).alias("_key")).distinct().withColumn(
            "_found", F.lit(True)
        )
        ref = tables[child].select(F.col(col).alias("_ref"))
        joined = ref.join(keys, ref["_ref"] == keys["_key"], "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count_if(F.col("_ref").isNull()).alias("null_rows"),
                F.count_if(F.col("_ref").isNotNull() & F.col("_found").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(f"{child}.{col}->{parent}").alias("relationship"),
                "child_rows",
                "null_rows",
                "orphan_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def geolocation_outliers(geolocation: DataFrame) -> DataFrame:
    """Samples with a missing coordinate or outside the country's box, with the reason."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    missing = lat.isNull() | lng.isNull() | F.isnan(lat) | F.isnan(lng)
    reason = F.when(missing, F.lit("missing")).when(~in_box(lat, lng), F.lit("outside"))
    return geolocation.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def centroids_without_outliers(geolocation: DataFrame) -> DataFrame:
    """Centroids over distinct in-country (prefix, lat, lng) samples only."""
    samples = (
        geolocation.filter(in_box("geolocation_lat", "geolocation_lng"))
        .select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
        .distinct()
    )
    return samples.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("geolocation_lat"),
        F.avg("geolocation_lng").alias("geolocation_lng"),
        F.count(F.lit(1)).alias("sample_count"),
    )


# Runs over a folder of raw tables ------------------------------------------


def run_order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_status_counts(load_tables(spark, base_dir)["shop_orders"])


def run_order_null_timestamps_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_null_timestamps_by_status(load_tables(spark, base_dir)["shop_orders"])


def run_product_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return product_missing_profile(t["products"], t["category_translation"])


def run_product_cleaning_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return product_cleaning_row_counts(t["products"], t["category_translation"])


def run_category_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return category_product_counts(t["products"], t["category_translation"])


def run_zip_sample_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_sample_counts(load_tables(spark, base_dir)["geolocation"])


def run_untranslated_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return untranslated_categories(t["products"], t["category_translation"])


def run_table_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_missing_profile(load_tables(spark, base_dir))


def run_duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rows_report(load_tables(spark, base_dir))


def run_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity_report(load_tables(spark, base_dir))


def run_geolocation_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return geolocation_outliers(load_tables(spark, base_dir)["geolocation"])


def run_centroids_without_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return centroids_without_outliers(load_tables(spark, base_dir)["geolocation"])


# DuckDB SQL stating what the profiles and quality reports return (test oracles).

ORDER_STATUS_COUNTS_SQL = """
SELECT 'raw' AS stage, order_status, count(*) AS count FROM shop_orders GROUP BY order_status
UNION ALL
SELECT 'after_unavailable_filter', order_status, count(*) FROM shop_orders
WHERE order_status IS NOT NULL AND order_status <> 'unavailable' GROUP BY order_status
"""

ORDER_NULL_TIMESTAMPS_BY_STATUS_SQL = """
WITH first AS (
  SELECT * FROM shop_orders WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
), second AS (
  SELECT * FROM first
  WHERE NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
)
SELECT 'after_unavailable_filter' AS stage, order_status,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS order_approved_at_null_count,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS order_delivered_carrier_date_null_count,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS order_delivered_customer_date_null_count
FROM first GROUP BY order_status
UNION ALL
SELECT 'after_delivered_filter', order_status,
       count(*) FILTER (WHERE order_approved_at IS NULL),
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL),
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL)
FROM second GROUP BY order_status
"""

PRODUCT_MISSING_PROFILE_SQL = """
WITH t AS (
  SELECT p.product_id, p.product_weight_g, p.product_length_cm, p.product_height_cm,
         p.product_width_cm, c.product_category_name_english AS product_category_name
  FROM products p LEFT JOIN category_translation c ON p.product_category_name = c.product_category_name
), staged AS (
  SELECT 'before_category_filter' AS stage, * FROM t
  UNION ALL
  SELECT 'after_category_filter', * FROM t WHERE product_category_name IS NOT NULL
)
SELECT stage,
       count(*) FILTER (WHERE product_id IS NULL) AS product_id,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS product_weight_g,
       count(*) FILTER (WHERE product_length_cm IS NULL) AS product_length_cm,
       count(*) FILTER (WHERE product_height_cm IS NULL) AS product_height_cm,
       count(*) FILTER (WHERE product_width_cm IS NULL) AS product_width_cm,
       count(*) FILTER (WHERE product_category_name IS NULL) AS product_category_name
FROM staged GROUP BY stage
"""

PRODUCT_CLEANING_ROW_COUNTS_SQL = """
WITH t AS (
  SELECT p.product_weight_g, c.product_category_name_english AS english
  FROM products p LEFT JOIN category_translation c ON p.product_category_name = c.product_category_name
)
SELECT 'translated' AS step, count(*) AS row_count FROM t
UNION ALL SELECT 'category_not_null', count(*) FROM t WHERE english IS NOT NULL
UNION ALL SELECT 'weight_not_null', count(*) FROM t WHERE english IS NOT NULL AND product_weight_g IS NOT NULL
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.product_category_name_english AS product_category_name, count(*) AS count
FROM products p JOIN category_translation c ON p.product_category_name = c.product_category_name
GROUP BY 1
"""

ZIP_SAMPLE_COUNTS_SQL = """
SELECT geolocation_zip_code_prefix, count(geolocation_zip_code_prefix) AS sample_count
FROM geolocation GROUP BY 1
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS product_count FROM products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1
"""

INTEGRITY_REPORT_SQL = """
SELECT 'shop_orders.customer_id->customers' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_rows,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM shop_orders
UNION ALL
SELECT 'order_items.order_id->shop_orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
FROM order_items
UNION ALL
SELECT 'order_items.product_id->products', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM order_items
UNION ALL
SELECT 'order_items.seller_id->sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL),
       count(*) FILTER (WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL))
FROM order_items
UNION ALL
SELECT 'payments.order_id->shop_orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
FROM payments
UNION ALL
SELECT 'reviews.order_id->shop_orders', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
FROM reviews
UNION ALL
SELECT 'customers.customer_zip_code_prefix->geolocation', count(*), count(*) FILTER (WHERE customer_zip_code_prefix IS NULL),
       count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN
         (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))
FROM customers
UNION ALL
SELECT 'sellers.seller_zip_code_prefix->geolocation', count(*), count(*) FILTER (WHERE seller_zip_code_prefix IS NULL),
       count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN
         (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL))
FROM sellers
"""

GEOLOCATION_OUTLIERS_SQL = """
SELECT *, CASE WHEN geolocation_lat IS NULL OR geolocation_lng IS NULL
                 OR isnan(geolocation_lat) OR isnan(geolocation_lng) THEN 'missing'
               ELSE 'outside' END AS reason
FROM geolocation
WHERE geolocation_lat IS NULL OR geolocation_lng IS NULL OR isnan(geolocation_lat) OR isnan(geolocation_lng)
   OR NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
"""

CENTROIDS_WITHOUT_OUTLIERS_SQL = """
WITH s AS (
  SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation
  WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
    AND geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
)
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng, count(*) AS sample_count
FROM s GROUP BY 1
"""


def _missing_profile_sql() -> str:
    from marketlens.sources.schemas import RAW_SCHEMAS

    parts = []
    for name, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            floating = isinstance(field.dataType, (DoubleType, FloatType))
            nan = f"count(*) FILTER (WHERE isnan({field.name}))" if floating else "0"
            parts.append(
                f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {field.name} IS NULL) AS null_count, {nan} AS nan_count "
                f"FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicate_rows_sql() -> str:
    from marketlens.sources.schemas import RAW_SCHEMAS

    parts = []
    for name, schema in RAW_SCHEMAS.items():
        first = schema.fields[0].name
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_row_count, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) "
            f"AS repeated_row_count, (SELECT count(DISTINCT {first}) FROM {name}) AS distinct_first_column"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_MISSING_PROFILE_SQL = _missing_profile_sql()

DUPLICATE_ROWS_REPORT_SQL = _duplicate_rows_sql()
