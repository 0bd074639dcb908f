"""One wide row per order, for analysts and models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import clean_orders, clean_products, distinct_items
from marketlens.plans.customers import SECONDS_PER_DAY, paid_per_order, seconds_between
from marketlens.plans.facts import FACT_CTES_SQL, facts_from_raw, seller_customer_distance
from marketlens.plans.reviews import review_latest_per_order
from marketlens.sources.tables import load_tables


def main_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order the category with the greatest sum of prices, to the cent;
    of equal ones the first by name."""
    spent = (
        items.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(F.round(F.coalesce(F.sum("price"), F.lit(0.0)), 2).alias("_spent"))
    )
    best = F.min(F.struct(-F.col("_spent"), "product_category_name"))
    return spent.groupBy("order_id").agg(best["product_category_name"].alias("main_category"))


def order_master_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Clean orders with their buyer, items, payments, review, delivery and distance.

    Every order has one row, also without items, payments or review: counts and
    sums are then 0, the rest null. Each side is reduced to one row for each
    order before it is joined, so repeated raw rows change nothing and no join
    multiplies rows.
    """
    orders = clean_orders(tables["shop_orders"]).dropDuplicates(["order_id"])
    customers = tables["customers"].select("customer_id", "customer_unique_id", "customer_state")
    products = clean_products(tables["products"], tables["category_translation"]).dropDuplicates(["product_id"])
    items = distinct_items(tables["order_items"], "product_id", "seller_id", "price", "freight_value")
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    )
    km = F.col("distance_km")
    farthest = (
        seller_customer_distance(facts_from_raw(tables, distinct=True))
        .filter(km.isNotNull() & ~F.isnan(km))
        .groupBy("order_id")
        .agg(F.max(km).alias("max_distance_km"))
    )
    wide = orders.join(customers.dropDuplicates(["customer_id"]), "customer_id", "left")
    for side in (
        baskets,
        main_categories(items, products),
        paid_per_order(tables["payments"]),
        review_latest_per_order(tables["reviews"]).select("order_id", "review_score"),
        farthest,
    ):
        wide = wide.join(side, "order_id", "left")
    return wide.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("item_count", "seller_count")),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("price_total", "freight_total")),
        "main_category",
        F.coalesce("_paid", F.lit(0.0)).alias("paid_total"),
        "review_score",
        (seconds_between("order_purchase_timestamp", "order_delivered_customer_date") / SECONDS_PER_DAY).alias(
            "delivery_days"
        ),
        (seconds_between("order_estimated_delivery_date", "order_delivered_customer_date") / SECONDS_PER_DAY).alias(
            "late_days"
        ),
        "max_distance_km",
    )


def run_order_master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_master_table(load_tables(spark, base_dir))


# DuckDB SQL stating what the order table returns (test oracle).

ORDER_MASTER_TABLE_SQL = FACT_CTES_SQL + """
, o AS (SELECT DISTINCT * FROM clean_orders),
c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers),
i AS (SELECT DISTINCT * FROM order_items),
basket AS (
  SELECT order_id, count(*) AS n, count(DISTINCT seller_id) AS s, sum(price) AS p, sum(freight_value) AS f
  FROM i GROUP BY 1
), cat AS (
  SELECT order_id, t.product_category_name_english AS category,
         row_number() OVER (PARTITION BY order_id
                            ORDER BY round(coalesce(sum(price), 0), 2) DESC, t.product_category_name_english) AS rn
  FROM i JOIN (SELECT DISTINCT * FROM products) p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL GROUP BY 1, 2
), paid AS (
  SELECT order_id, sum(payment_value) AS v FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
), rev AS (
  SELECT order_id, review_score,
         row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC,
                            review_creation_date DESC, review_id DESC, review_score DESC) AS rn
  FROM reviews
), far AS (
  SELECT order_id, max(distance_km) AS km FROM dist
  WHERE distance_km IS NOT NULL AND NOT isnan(distance_km) GROUP BY 1
)
SELECT o.order_id, c.customer_unique_id, c.customer_state, o.order_status, o.order_purchase_timestamp,
       coalesce(basket.n, 0), coalesce(basket.s, 0), coalesce(basket.p, 0.0), coalesce(basket.f, 0.0),
       cat.category, coalesce(paid.v, 0.0), rev.review_score,
       epoch(o.order_delivered_customer_date - o.order_purchase_timestamp) / 86400.0,
       epoch(o.order_delivered_customer_date - o.order_estimated_delivery_date) / 86400.0, far.km
FROM o LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN basket ON o.order_id = basket.order_id
LEFT JOIN cat ON o.order_id = cat.order_id AND cat.rn = 1
LEFT JOIN paid ON o.order_id = paid.order_id
LEFT JOIN rev ON o.order_id = rev.order_id AND rev.rn = 1
LEFT JOIN far ON o.order_id = far.order_id
"""
