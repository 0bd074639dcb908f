"""Revenue by seller state and English product category.

The published revenue pairs every payment of an order with every fact row
of that order, so an order with n fact rows counts each payment n times and
item prices are not used. Rather than materialise those pairs, payments are
summed per order first (a null value counting 0) and the per-order total is
attached to each fact row: the totals are the same and the join produces one
row per fact instead of payments x facts. Orders without any payment row
add nothing, as in the pairing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import top_k_per_group
from marketlens.operators.reshape import fill_numeric, partition_total, percent_of, pivot_wide, storable
from marketlens.plans.cleaning import clean_orders, clean_products, clean_sellers, distinct_items
from marketlens.plans.facts import FACT_CTES_SQL, facts_from_raw
from marketlens.session import checkpoint_dir
from marketlens.sources.tables import load_tables


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Sum of payment values per order, null values counting 0."""
    return payments.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("payment_value"), F.lit(0.0))).alias("order_paid")
    )


def revenue_from_paid_facts(paid_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Group fact rows carrying ``order_paid`` by seller state and category."""
    return (
        paid_facts.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("seller_state", "product_category_name")
        .agg(F.sum("order_paid").alias("total_revenue"))
    )


def revenue_by_state_category(
    facts: DataFrame, payments: DataFrame, products: DataFrame
) -> DataFrame:
    """Revenue per (seller state, English category) from ready-made facts.

    ``products`` is the clean product table (English category names).
    """
    paid = facts.join(payments_per_order(payments), "order_id")
    return revenue_from_paid_facts(paid, products)


def revenue_from_raw(tables: Mapping[str, DataFrame], distinct: bool = False) -> DataFrame:
    """Revenue straight from raw tables.

    With ``distinct`` each fact counts once (see ``shipment_facts``); payments themselves are never de-duplicated.
    """
    products = clean_products(tables["products"], tables["category_translation"])
    paid_orders = payments_per_order(tables["payments"])
    # The per-order total joins while the items are still partitioned by order.
    paid = facts_from_raw(tables, order_extra=paid_orders, distinct=distinct)
    return revenue_from_paid_facts(paid, products)


def revenue_pivot(revenue: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Category rows, one column per seller state, empty cells 0."""
    return fill_numeric(
        pivot_wide(revenue, "product_category_name", "seller_state", "total_revenue", states), 0
    )


def revenue_share_long(revenue: DataFrame) -> DataFrame:
    """Revenue, the seller state's total and the category's percentage of it.

    The window runs over the aggregated revenue (one row per state and
    category), so even a state holding most sales is a small partition.
    """
    with_total = partition_total(
        revenue, ["seller_state"], "total_revenue", "total_revenue_category_state"
    )
    return with_total.withColumn(
        "percentage_of_revenue", percent_of("total_revenue", "total_revenue_category_state")
    )


def revenue_share_pivot(revenue: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """State rows, one column per category holding its percentage, empty cells 0."""
    return fill_numeric(
        pivot_wide(
            revenue_share_long(revenue),
            "seller_state",
            "product_category_name",
            "percentage_of_revenue",
            categories,
        ),
        0,
    )


def state_revenue_totals(revenue: DataFrame) -> DataFrame:
    """Revenue per seller state, its share of all revenue and its category count."""
    per_state = revenue.groupBy("seller_state").agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("category_count"),
    )
    grand = F.sum("total_revenue").over(Window.partitionBy())
    return per_state.select(
        "seller_state",
        "total_revenue",
        "category_count",
        percent_of(F.col("total_revenue"), grand).alias("share_of_all"),
    )


def item_revenue_by_state_category(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Price and freight totals per seller state and category, each item once.

    Items need a clean order, a clean seller and a clean product; centroids
    are not required.
    """
    items = distinct_items(tables["order_items"], "product_id", "seller_id", "price", "freight_value")
    orders = clean_orders(tables["shop_orders"]).select("order_id")
    sellers = clean_sellers(tables["sellers"]).select("seller_id", "seller_state")
    products = clean_products(tables["products"], tables["category_translation"]).select(
        "product_id", "product_category_name"
    )
    return (
        items.join(orders, "order_id", "left_semi")
        .join(sellers, "seller_id")
        .join(products, "product_id")
        .groupBy("seller_state", "product_category_name")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.sum("price").alias("price_total"),
            F.sum("freight_value").alias("freight_total"),
        )
    )


def top_categories_per_state(item_revenue: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with the highest price total in each seller state."""
    ranked = top_k_per_group(
        item_revenue,
        ["seller_state"],
        [F.col("price_total").desc(), F.col("product_category_name").asc()],
        k,
    )
    return ranked.select("seller_state", "rank", "product_category_name", "price_total")


# Runs over a folder of raw tables ------------------------------------------


def run_revenue_by_state_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_from_raw(load_tables(spark, base_dir))


def run_revenue_by_state_category_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_from_raw(load_tables(spark, base_dir), distinct=True)


def run_revenue_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pivot under the names of the published table, so that it can be written."""
    return storable(revenue_pivot(_materialised_revenue(spark, base_dir)))


def run_revenue_share_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pivot under the names of the published table, so that it can be written."""
    return storable(revenue_share_pivot(_materialised_revenue(spark, base_dir)))


def _materialised_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue written to the shared checkpoint folder.

    A pivot without given values first reads its input to find them, then
    again to pivot; the revenue (one row per state and category) is
    computed once and both reads take the checkpoint.
    """
    checkpoint_dir(spark)
    return revenue_from_raw(load_tables(spark, base_dir)).checkpoint()


def run_revenue_share_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_share_long(revenue_from_raw(load_tables(spark, base_dir)))


def run_state_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return state_revenue_totals(revenue_from_raw(load_tables(spark, base_dir)))


def run_item_revenue_by_state_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_revenue_by_state_category(load_tables(spark, base_dir))


def run_top_categories_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_categories_per_state(item_revenue_by_state_category(load_tables(spark, base_dir)))



# DuckDB SQL stating what the revenue reports return (test oracles). The
# pairing is spelled out literally: each payment row meets each fact row.

REVENUE_CTES_SQL = FACT_CTES_SQL + """
, clean_products AS (
  SELECT p.product_id, t.product_category_name_english AS product_category_name
  FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
), revenue AS (
  SELECT f.seller_state, cp.product_category_name, sum(coalesce(pay.payment_value, 0)) AS total_revenue
  FROM payments pay
  JOIN facts f ON pay.order_id = f.order_id
  JOIN clean_products cp ON f.product_id = cp.product_id
  GROUP BY 1, 2
)
"""

REVENUE_BY_STATE_CATEGORY_SQL = REVENUE_CTES_SQL + "SELECT * FROM revenue"

REVENUE_BY_STATE_CATEGORY_DISTINCT_SQL = FACT_CTES_SQL + """
, clean_products AS (
  SELECT p.product_id, t.product_category_name_english AS product_category_name
  FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
), dfacts AS (
  SELECT DISTINCT order_id, product_id, customer_id, customer_zip_code_prefix, geolocation_lat_cust,
         geolocation_lng_cust, seller_id, seller_zip_code_prefix, seller_state,
         geolocation_lat_sell, geolocation_lng_sell
  FROM facts
)
SELECT f.seller_state, cp.product_category_name, sum(coalesce(pay.payment_value, 0)) AS total_revenue
FROM payments pay
JOIN dfacts f ON pay.order_id = f.order_id
JOIN clean_products cp ON f.product_id = cp.product_id
GROUP BY 1, 2
"""

REVENUE_SHARE_LONG_SQL = REVENUE_CTES_SQL + """
SELECT seller_state, product_category_name, total_revenue,
       sum(total_revenue) OVER (PARTITION BY seller_state) AS total_revenue_category_state,
       100.0 * total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY seller_state), 0)
         AS percentage_of_revenue
FROM revenue
"""

STATE_REVENUE_TOTALS_SQL = REVENUE_CTES_SQL + """
, per_state AS (
  SELECT seller_state, sum(total_revenue) AS total_revenue, count(*) AS category_count
  FROM revenue GROUP BY 1
)
SELECT seller_state, total_revenue, category_count,
       100.0 * total_revenue / nullif(sum(total_revenue) OVER (), 0) AS share_of_all
FROM per_state
"""

_ITEM_REVENUE_SQL = r"""
WITH clean_orders AS (
  SELECT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), clean_sellers AS (
  SELECT regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_id,
         regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_state
  FROM sellers
), clean_products AS (
  SELECT p.product_id, t.product_category_name_english AS product_category_name
  FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
), items AS (
  SELECT DISTINCT * FROM order_items
), item_revenue AS (
  SELECT s.seller_state, cp.product_category_name, count(*) AS item_count,
         sum(i.price) AS price_total, sum(i.freight_value) AS freight_total
  FROM items i
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN clean_products cp ON i.product_id = cp.product_id
  WHERE i.order_id IN (SELECT order_id FROM clean_orders)
  GROUP BY 1, 2
)
"""

ITEM_REVENUE_BY_STATE_CATEGORY_SQL = _ITEM_REVENUE_SQL + "SELECT * FROM item_revenue"

TOP_CATEGORIES_PER_STATE_SQL = _ITEM_REVENUE_SQL + """
SELECT seller_state, rank, product_category_name, price_total FROM (
  SELECT seller_state, product_category_name, price_total,
         row_number() OVER (PARTITION BY seller_state
                            ORDER BY price_total DESC, product_category_name ASC) AS rank
  FROM item_revenue
) WHERE rank <= 3
"""
