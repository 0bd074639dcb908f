"""Product recommendations from what people bought."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.companions import top_companions
from marketlens.plans.cleaning import clean_orders
from marketlens.sources.tables import load_tables


def purchases(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(customer_unique_id, product_id)`` of items in clean orders, for
    products that exist. Items bought again are there again."""
    orders = clean_orders(tables["shop_orders"]).select("order_id", "customer_id")
    people = orders.join(tables["customers"].select("customer_id", "customer_unique_id"), "customer_id")
    items = tables["order_items"].select("order_id", "product_id").join(people.drop("customer_id"), "order_id")
    return items.join(tables["products"].select("product_id"), "product_id", "left_semi").select(
        "customer_unique_id", "product_id"
    )


def product_recommendations(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought,
    in the same order or in another one."""
    found = top_companions(purchases(tables), "customer_unique_id", "product_id", k)
    return found.select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("other").alias("recommended_product_id"),
        F.col("shared").alias("shared_buyers"),
    )


def run_product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_recommendations(load_tables(spark, base_dir))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH clean_orders AS (
  SELECT order_id, customer_id FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM order_items i JOIN clean_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  WHERE i.product_id IN (SELECT product_id FROM products)
), pairs AS (
  SELECT a.product_id, b.product_id AS recommended_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.person = b.person AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT product_id, rank, recommended_product_id, shared_buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_buyers DESC, recommended_product_id) AS rank FROM pairs
) WHERE rank <= 5
"""
