"""Dashboards of sales: a scorecard for each seller, and totals of every view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_standing
from marketlens.plans.cleaning import clean_orders, clean_products, clean_sellers, distinct_items
from marketlens.plans.reviews import review_latest_per_order
from marketlens.plans.sales import month_of
from marketlens.sources.tables import load_tables


def seller_scorecard(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sales, cancellations, late deliveries, reviews and standing per seller.

    Sellers without sales have counts of 0 and no shares. An order with several
    sellers counts fully for each. ``state_rank`` compares sales in whole cents
    among the sellers of a state.
    """
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    orders = clean_orders(tables["shop_orders"]).select(
        "order_id", (F.col("order_status") == "canceled").alias("_canceled"), F.when(delivered, late).alias("_late")
    )
    scores = review_latest_per_order(tables["reviews"]).select("order_id", "review_score")
    # An order's items of one seller meet first; each order then counts once.
    sold = distinct_items(tables["order_items"], "seller_id", "price").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price")
    )
    sold = sold.join(orders.dropDuplicates(["order_id"]), "order_id").join(scores, "order_id", "left")
    totals = sold.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_items").alias("item_count"),
        F.sum("_price").alias("price_total"),
        F.avg(F.col("_canceled").cast("double")).alias("canceled_share"),
        F.avg(F.col("_late").cast("double")).alias("late_share"),
        F.avg("review_score").alias("avg_score"),
    )
    sellers = clean_sellers(tables["sellers"]).select("seller_id", "seller_state").dropDuplicates()
    cards = sellers.join(totals, "seller_id", "left").fillna(0, ["order_count", "item_count", "price_total"])
    cards = cards.withColumn("_cents", F.round(F.col("price_total") * 100).cast("long"))
    return with_standing(cards, "seller_state", "_cents", "state_rank").drop("_cents")


def sales_cube(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sales for every combination of month, seller state and category; null
    stands for all values of a column.

    Items need a clean order, seller and product. Orders and people count once
    in each row, however many of its cells they are found in.
    """
    items = distinct_items(tables["order_items"], "product_id", "seller_id", "price", "freight_value")
    orders = clean_orders(tables["shop_orders"]).select("order_id", "customer_id", month_of().alias("purchase_month"))
    people = tables["customers"].select("customer_id", "customer_unique_id")
    products = clean_products(tables["products"], tables["category_translation"])
    sellers = clean_sellers(tables["sellers"]).select("seller_id", "seller_state")
    view = ["purchase_month", "seller_state", "product_category_name"]
    # What an order adds to one cell is a single row before the cells multiply.
    cells = (
        items.join(orders.join(people, "customer_id", "left"), "order_id")
        .join(sellers, "seller_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy(*view, "order_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight"))
    )
    return cells.cube(*view).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_unique_id").alias("person_count"),
        F.sum("_items").alias("item_count"),
        F.sum("_price").alias("price_total"),
        F.sum("_freight").alias("freight_total"),
    )


# Runs over a folder of raw tables ------------------------------------------


def run_seller_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_scorecard(load_tables(spark, base_dir))


def run_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_cube(load_tables(spark, base_dir))


# DuckDB SQL stating what the dashboards return.

_CTES_SQL = r"""
WITH clean_orders AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), clean_sellers AS (
  SELECT DISTINCT regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_id,
         regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_state
  FROM sellers
), items AS (SELECT i.* FROM (SELECT DISTINCT * FROM order_items) i)
"""

SELLER_SCORECARD_SQL = _CTES_SQL + """
, latest AS (
  SELECT order_id, review_score FROM reviews
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC, review_creation_date DESC,
                             review_id DESC, review_score DESC) = 1
), per_order AS (
  SELECT i.seller_id, i.order_id, count(*) AS n, sum(i.price) AS price, any_value(o.order_status) = 'canceled' AS canceled,
         any_value(CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
                        THEN o.order_delivered_customer_date > o.order_estimated_delivery_date END) AS late
  FROM items i JOIN clean_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), totals AS (
  SELECT seller_id, count(*) AS order_count, sum(n) AS item_count, sum(price) AS price_total,
         avg(canceled::INT) AS canceled_share, avg(late::INT) AS late_share, avg(review_score) AS avg_score
  FROM per_order LEFT JOIN latest USING (order_id) GROUP BY 1
)
SELECT seller_id, seller_state, coalesce(order_count, 0) AS order_count, coalesce(item_count, 0)::BIGINT AS item_count,
       coalesce(price_total, 0) AS price_total, canceled_share, late_share, avg_score,
       rank() OVER (PARTITION BY seller_state ORDER BY round(coalesce(price_total, 0), 2) DESC) AS state_rank
FROM clean_sellers LEFT JOIN totals USING (seller_id)
"""

SALES_CUBE_SQL = _CTES_SQL + """
, cells AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, s.seller_state,
         t.product_category_name_english AS product_category_name, i.order_id, c.customer_unique_id, i.price, i.freight_value
  FROM items i JOIN clean_orders o ON i.order_id = o.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN products p ON i.product_id = p.product_id AND p.product_weight_g IS NOT NULL
  JOIN category_translation t ON p.product_category_name = t.product_category_name
)
SELECT purchase_month, seller_state, product_category_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS person_count, count(*) AS item_count,
       sum(price) AS price_total, sum(freight_value) AS freight_total
FROM cells GROUP BY CUBE (purchase_month, seller_state, product_category_name)
"""
