"""Cleaning of raw sellers, orders, products and geolocation.

These are the staged inputs of every distance and revenue report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import collapse_whitespace, strip_whitespace
from marketlens.operators.aggregates import group_means
from marketlens.operators.basic import (
    exclude_value,
    map_string_columns,
    require_any_when,
    require_not_null,
)
from marketlens.operators.joins import lookup_translate
from marketlens.operators.ordering import preview
from marketlens.session import work_root
from marketlens.sources.sorted_table import SortedTable
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables

LIFECYCLE_TIMESTAMPS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)

CLEAN_PRODUCT_COLUMNS = (
    "product_id",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_category_name",
)


def clean_sellers(sellers: DataFrame, trim: bool = False) -> DataFrame:
    """Collapse each whitespace run to one space in every text column.

    Outer whitespace collapses to a single space and stays, unless ``trim``
    also strips it. Case and accents are kept and no row is dropped, so
    cleaning twice changes nothing.
    """
    fn = strip_whitespace if trim else collapse_whitespace
    return map_string_columns(sellers, fn)


def drop_unavailable(orders: DataFrame) -> DataFrame:
    """Orders with a status other than exactly 'unavailable'."""
    return exclude_value(orders, "order_status", "unavailable")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop unavailable and status-less orders, and delivered orders with no
    approval, carrier or delivery timestamp at all."""
    return require_any_when(
        drop_unavailable(orders),
        F.col("order_status") == F.lit("delivered"),
        LIFECYCLE_TIMESTAMPS,
    )


def translate_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category as ``product_category_name`` and
    without the text-metric columns; untranslated categories become null.

    The lookup is matched on exact text. Spark broadcasts it when its size,
    as the planner measures it, is under the broadcast threshold.
    """
    translated = lookup_translate(
        products, translation, "product_category_name", "product_category_name_english"
    )
    return translated.select(*CLEAN_PRODUCT_COLUMNS)


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translated products that have an English category and a weight."""
    return require_not_null(
        translate_products(products, translation), ["product_category_name", "product_weight_g"]
    )


def distinct_items(items: DataFrame, *columns: str) -> DataFrame:
    """Order items with repeated rows counted once: their key and ``columns``.

    Rows with one key are copies, so the columns named are all that is read
    and shuffled.
    """
    return items.select("order_id", "order_item_id", *columns).dropDuplicates()


def distinct_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Payments with repeated rows counted once: their key and ``columns``."""
    return payments.select("order_id", "payment_sequential", *columns).dropDuplicates()


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One mean point per zip prefix over all samples, repeats and outliers
    included; each axis skips its own nulls."""
    return group_means(
        geolocation, ["geolocation_zip_code_prefix"], ["geolocation_lat", "geolocation_lng"]
    )


def zip_centroids_preview(geolocation: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` centroids with the smallest prefixes, in ascending order."""
    return preview(zip_centroids(geolocation), n, ["geolocation_zip_code_prefix"])


def sorted_centroids(store: TableStore) -> SortedTable:
    """The stored centroids in ascending order of their prefix."""
    return SortedTable(store, "zip_centroids_sorted", "geolocation_zip_code_prefix")


# Runs over a folder of raw tables ------------------------------------------


def run_clean_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sellers(load_tables(spark, base_dir)["sellers"])


def run_clean_sellers_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_sellers(load_tables(spark, base_dir)["sellers"], trim=True)


def run_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_orders(load_tables(spark, base_dir)["shop_orders"])


def run_clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return clean_products(t["products"], t["category_translation"])


def run_zip_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_centroids(load_tables(spark, base_dir)["geolocation"])


def run_zip_centroids_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_centroids_preview(load_tables(spark, base_dir)["geolocation"])


def run_zip_centroids_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all centroids in prefix order and return them as read back."""
    table = sorted_centroids(TableStore(spark, f"{work_root(spark)}/centroids"))
    table.write(zip_centroids(load_tables(spark, base_dir)["geolocation"]))
    return table.read()


# DuckDB SQL stating what the cleaning steps return, used as test oracles ----

CLEAN_SELLERS_SQL = r"""
SELECT regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_id,
       seller_zip_code_prefix,
       regexp_replace(seller_city, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_city,
       regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_state
FROM sellers
"""

CLEAN_SELLERS_TRIMMED_SQL = r"""
SELECT trim(regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS seller_id,
       seller_zip_code_prefix,
       trim(regexp_replace(seller_city, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS seller_city,
       trim(regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS seller_state
FROM sellers
"""

CLEAN_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
  AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
           AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
"""

CLEAN_PRODUCTS_SQL = """
SELECT p.product_id, p.product_weight_g, p.product_length_cm, p.product_height_cm,
       p.product_width_cm, t.product_category_name_english AS product_category_name
FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE p.product_weight_g IS NOT NULL
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geolocation GROUP BY geolocation_zip_code_prefix
"""

ZIP_CENTROIDS_PREVIEW_SQL = ZIP_CENTROIDS_SQL + " ORDER BY 1 LIMIT 20"

ZIP_CENTROIDS_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY geolocation_zip_code_prefix NULLS FIRST) AS position, * FROM ({ZIP_CENTROIDS_SQL})
"""
