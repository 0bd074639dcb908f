"""Sales reports over clean orders and their distinct items.

Items are the distinct ``order_items`` rows (exact repeats count once) whose
order survives cleaning; each carries its order's purchase timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.tasks import pair_counts
from marketlens.operators.ordering import preview
from marketlens.plans.cleaning import clean_orders, clean_products, clean_sellers, distinct_items, distinct_payments
from marketlens.sources.tables import load_tables


def month_of(ts: str = "order_purchase_timestamp"):
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.col(ts).cast("date"), "month")


def order_items_of_clean_orders(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Distinct item rows of clean orders: key, ``columns`` and the order's
    purchase timestamp."""
    orders = clean_orders(tables["shop_orders"]).select("order_id", "order_purchase_timestamp")
    return distinct_items(tables["order_items"], *columns).join(orders, "order_id")


def monthly_gmv(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders, items, item value and freight per purchase month.

    Items are summed per order first, then joined one-to-one to the orders,
    so orders without items still count and no row is multiplied.
    """
    orders = clean_orders(tables["shop_orders"]).select("order_id", "order_purchase_timestamp")
    per_order = (
        distinct_items(tables["order_items"], "price", "freight_value")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum("price").alias("_price"),
            F.sum("freight_value").alias("_freight"),
        )
    )
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy(month_of().alias("purchase_month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.coalesce(F.sum("_items"), F.lit(0)).alias("item_count"),
            F.coalesce(F.sum("_price"), F.lit(0.0)).alias("price_total"),
            F.coalesce(F.sum("_freight"), F.lit(0.0)).alias("freight_total"),
        )
    )


def running_revenue_by_state(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly item price per seller state with its running total."""
    sellers = clean_sellers(tables["sellers"]).select("seller_id", "seller_state")
    monthly = (
        order_items_of_clean_orders(tables, "seller_id", "price")
        .join(sellers, "seller_id")
        .groupBy("seller_state", month_of().alias("purchase_month"))
        .agg(F.sum("price").alias("month_price"))
    )
    w = Window.partitionBy("seller_state").orderBy("purchase_month").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return monthly.withColumn("cumulative_price", F.sum("month_price").over(w))


def category_month_over_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly item price per English category and its change from the
    previous calendar month (null when that month has no sales)."""
    products = clean_products(tables["products"], tables["category_translation"]).select(
        "product_id", "product_category_name"
    )
    monthly = (
        order_items_of_clean_orders(tables, "product_id", "price")
        .join(products, "product_id")
        .groupBy("product_category_name", month_of().alias("purchase_month"))
        .agg(F.sum("price").alias("price_total"))
    )
    w = Window.partitionBy("product_category_name").orderBy("purchase_month")
    prev_month = F.lag("purchase_month").over(w)
    prev = F.when(prev_month == F.add_months("purchase_month", -1), F.lag("price_total").over(w))
    out = monthly.withColumn("prev_price_total", prev)
    p = F.col("prev_price_total")
    return out.withColumn(
        "growth_pct",
        F.when(p != 0, F.lit(100.0) * (F.col("price_total") - p) / p),
    )


def top_sellers_by_gmv(tables: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest item price total, ranked.

    The global ordering is a top-n: each task keeps its best ``k`` sellers,
    so the final ranking window sees at most ``k`` rows per task.
    """
    per_seller = (
        order_items_of_clean_orders(tables, "seller_id", "price")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("price_total"), F.count_distinct("order_id").alias("order_count"))
    )
    top = preview(per_seller, k, [F.col("price_total").desc(), F.col("seller_id").asc()])
    w = Window.orderBy(F.col("price_total").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "seller_id", "price_total", "order_count")


def seller_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """First and last sale, orders, items and active months per seller."""
    orders = clean_orders(tables["shop_orders"]).select("order_id", "order_purchase_timestamp")
    per_order = (
        distinct_items(tables["order_items"], "seller_id")
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("_items"))
    )
    return (
        per_order.join(orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("_items").alias("item_count"),
            F.size(F.collect_set(month_of())).cast("long").alias("active_months"),
        )
    )


def freight_by_weight_band(tables: Mapping[str, DataFrame], band_g: int = 500) -> DataFrame:
    """Mean freight and price, and freight's share, per product weight band."""
    products = clean_products(tables["products"], tables["category_translation"]).select(
        "product_id", "product_weight_g"
    )
    band = (F.floor(F.col("product_weight_g") / band_g) * band_g).cast("int")
    return (
        order_items_of_clean_orders(tables, "product_id", "price", "freight_value")
        .join(products, "product_id")
        .groupBy(band.alias("band_start_g"))
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.avg("freight_value").alias("avg_freight"),
            F.avg("price").alias("avg_price"),
            F.sum("freight_value").alias("_f"),
            F.sum("price").alias("_p"),
        )
        .select(
            "band_start_g",
            "item_count",
            "avg_freight",
            "avg_price",
            F.try_divide(F.col("_f"), F.when(F.col("_p") + F.col("_f") != 0, F.col("_p") + F.col("_f"))).alias(
                "freight_share"
            ),
        )
    )


def basket_size_distribution(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders by number of distinct items and of distinct sellers."""
    orders = clean_orders(tables["shop_orders"]).select("order_id")
    per_order = (
        tables["order_items"]
        .join(orders, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.size(F.collect_set("order_item_id")).cast("long").alias("item_count"),
            F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        )
    )
    return per_order.groupBy("item_count", "seller_count").agg(
        F.count(F.lit(1)).alias("order_count")
    )


def order_payment_reconciliation(tables: Mapping[str, DataFrame], tolerance: float = 0.05) -> DataFrame:
    """Item value against payments per order, with a status flag.

    Items and payments are each de-duplicated and summed per order before a
    full outer join, so the join meets one row per order on each side.
    """
    items = (
        distinct_items(tables["order_items"], "price", "freight_value")
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    )
    paid = (
        distinct_payments(tables["payments"], "payment_value")
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("paid_total"))
    )
    both = items.join(paid, "order_id", "full")
    it, pt = F.col("items_total"), F.col("paid_total")
    status = (
        F.when(it.isNull(), F.lit("no_items"))
        .when(pt.isNull(), F.lit("no_payment"))
        .when(F.abs(pt - it) <= tolerance, F.lit("match"))
        .when(pt < it, F.lit("underpaid"))
        .otherwise(F.lit("overpaid"))
    )
    return both.select("order_id", "items_total", "paid_total", status.alias("status"))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Counts, orders, value and mean installments per payment type."""
    return (
        distinct_payments(payments, "payment_type", "payment_value", "payment_installments")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("value_total"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )


def category_pair_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orders containing both categories, for each pair bought together.

    Each order is reduced to its set of distinct categories (bounded by the
    number of categories). Tasks turn their orders' sets into partial
    co-occurrence counts with one matrix product, and a grouped sum merges
    the partials, so per-order pairs are never materialised as rows.
    """
    orders = clean_orders(tables["shop_orders"]).select("order_id")
    products = clean_products(tables["products"], tables["category_translation"]).select(
        "product_id", "product_category_name"
    )
    sets = (
        tables["order_items"]
        .join(orders, "order_id", "left_semi")
        .join(products, "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category_name")).alias("categories"))
        .filter(F.size("categories") >= 2)
        .select("categories")
    )
    partial = sets.mapInPandas(pair_counts, "category_a string, category_b string, order_count long")
    return partial.groupBy("category_a", "category_b").agg(
        F.sum("order_count").alias("order_count")
    )


def installment_receivables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Parts due and their sum per calendar month and payment type.

    A payment falls due in equal monthly parts, the first in the month of
    purchase. Payments are summed by first month, type and number of parts
    before they are spread over the months, so only those few sums multiply.
    """
    orders = clean_orders(tables["shop_orders"]).select("order_id", month_of().alias("_first"))
    payments = distinct_payments(tables["payments"], "payment_type", "payment_installments", "payment_value")
    parts = F.greatest("payment_installments", F.lit(1))
    plans = (
        payments.filter("payment_value is not null")
        .join(orders, "order_id")
        .groupBy("_first", "payment_type", parts.alias("_parts"))
        .agg(F.count(F.lit(1)).alias("_payments"), F.sum("payment_value").alias("_value"))
    )
    due = plans.withColumn("_later", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return due.groupBy(F.add_months("_first", F.col("_later")).alias("due_month"), "payment_type").agg(
        F.sum("_payments").alias("part_count"), F.sum(F.col("_value") / F.col("_parts")).alias("amount_due")
    )


# Runs over a folder of raw tables ------------------------------------------


def run_installment_receivables(spark: SparkSession, base_dir: str) -> DataFrame:
    return installment_receivables(load_tables(spark, base_dir))


def run_monthly_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_gmv(load_tables(spark, base_dir))


def run_running_revenue_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return running_revenue_by_state(load_tables(spark, base_dir))


def run_category_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_month_over_month(load_tables(spark, base_dir))


def run_top_sellers_by_gmv(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_sellers_by_gmv(load_tables(spark, base_dir))


def run_seller_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_activity(load_tables(spark, base_dir))


def run_freight_by_weight_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return freight_by_weight_band(load_tables(spark, base_dir))


def run_basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_size_distribution(load_tables(spark, base_dir))


def run_order_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_payment_reconciliation(load_tables(spark, base_dir))


def run_payment_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_type_summary(load_tables(spark, base_dir)["payments"])


def run_category_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_pair_counts(load_tables(spark, base_dir))


# DuckDB SQL stating what the sales reports return (test oracles).

_SALES_CTES_SQL = r"""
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
  SELECT p.product_id, p.product_weight_g, t.product_category_name_english AS product_category_name
  FROM products p JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
), items AS (
  SELECT i.*, o.order_purchase_timestamp,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month
  FROM (SELECT DISTINCT * FROM order_items) i JOIN clean_orders o ON i.order_id = o.order_id
)
"""

MONTHLY_GMV_SQL = _SALES_CTES_SQL + """
, per_month_orders AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS order_count
  FROM clean_orders GROUP BY 1
), per_month_items AS (
  SELECT purchase_month, count(*) AS item_count, sum(price) AS price_total, sum(freight_value) AS freight_total
  FROM items GROUP BY 1
)
SELECT o.purchase_month, o.order_count, coalesce(i.item_count, 0) AS item_count,
       coalesce(i.price_total, 0) AS price_total, coalesce(i.freight_total, 0) AS freight_total
FROM per_month_orders o LEFT JOIN per_month_items i ON o.purchase_month = i.purchase_month
"""

RUNNING_REVENUE_BY_STATE_SQL = _SALES_CTES_SQL + """
, m AS (
  SELECT s.seller_state, i.purchase_month, sum(i.price) AS month_price
  FROM items i JOIN clean_sellers s ON i.seller_id = s.seller_id GROUP BY 1, 2
)
SELECT seller_state, purchase_month, month_price,
       sum(month_price) OVER (PARTITION BY seller_state ORDER BY purchase_month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_price
FROM m
"""

CATEGORY_MONTH_OVER_MONTH_SQL = _SALES_CTES_SQL + """
, m AS (
  SELECT p.product_category_name, i.purchase_month, sum(i.price) AS price_total
  FROM items i JOIN clean_products p ON i.product_id = p.product_id GROUP BY 1, 2
)
SELECT a.product_category_name, a.purchase_month, a.price_total, b.price_total AS prev_price_total,
       CASE WHEN b.price_total <> 0 THEN 100.0 * (a.price_total - b.price_total) / b.price_total END AS growth_pct
FROM m a LEFT JOIN m b ON a.product_category_name = b.product_category_name
  AND b.purchase_month = CAST(a.purchase_month - INTERVAL 1 MONTH AS DATE)
"""

TOP_SELLERS_BY_GMV_SQL = _SALES_CTES_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(price) DESC, seller_id ASC) AS rank, seller_id,
         sum(price) AS price_total, count(DISTINCT order_id) AS order_count
  FROM items GROUP BY seller_id
) WHERE rank <= 10
"""

SELLER_ACTIVITY_SQL = _SALES_CTES_SQL + """
SELECT seller_id, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count,
       count(DISTINCT purchase_month) AS active_months
FROM items GROUP BY seller_id
"""

FREIGHT_BY_WEIGHT_BAND_SQL = _SALES_CTES_SQL + """
SELECT CAST(500 * floor(p.product_weight_g / 500) AS INTEGER) AS band_start_g, count(*) AS item_count,
       avg(i.freight_value) AS avg_freight, avg(i.price) AS avg_price,
       sum(i.freight_value) / nullif(sum(i.price) + sum(i.freight_value), 0) AS freight_share
FROM items i JOIN clean_products p ON i.product_id = p.product_id GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = _SALES_CTES_SQL + """
, per_order AS (
  SELECT order_id, count(DISTINCT order_item_id) AS item_count, count(DISTINCT seller_id) AS seller_count
  FROM order_items WHERE order_id IN (SELECT order_id FROM clean_orders) GROUP BY order_id
)
SELECT item_count, seller_count, count(*) AS order_count FROM per_order GROUP BY 1, 2
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (
  SELECT order_id, sum(price + freight_value) AS items_total FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
), p AS (
  SELECT order_id, coalesce(sum(payment_value), 0) AS paid_total FROM (SELECT DISTINCT * FROM payments) GROUP BY 1
)
SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.paid_total,
       CASE WHEN i.items_total IS NULL THEN 'no_items'
            WHEN p.paid_total IS NULL THEN 'no_payment'
            WHEN abs(p.paid_total - i.items_total) <= 0.05 THEN 'match'
            WHEN p.paid_total < i.items_total THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
"""

PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(payment_value), 0) AS value_total, avg(payment_installments) AS avg_installments
FROM (SELECT DISTINCT * FROM payments) GROUP BY payment_type
"""

CATEGORY_PAIR_COUNTS_SQL = _SALES_CTES_SQL + """
, oc AS (
  SELECT DISTINCT i.order_id, p.product_category_name AS c
  FROM order_items i JOIN clean_products p ON i.product_id = p.product_id
  WHERE i.order_id IN (SELECT order_id FROM clean_orders)
)
SELECT a.c AS category_a, b.c AS category_b, count(*) AS order_count
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c
GROUP BY 1, 2
"""

INSTALLMENT_RECEIVABLES_SQL = """
WITH clean_orders AS (
  SELECT DISTINCT order_id, order_purchase_timestamp FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), p AS (
  SELECT payment_type, payment_value, greatest(payment_installments, 1) AS n,
         date_trunc('month', order_purchase_timestamp) AS first
  FROM (SELECT DISTINCT * FROM payments) x JOIN clean_orders o ON x.order_id = o.order_id
  WHERE payment_value IS NOT NULL
), parts AS (SELECT *, unnest(range(n)) AS k FROM p)
SELECT CAST(first + to_months(CAST(k AS INTEGER)) AS DATE) AS due_month, payment_type,
       count(*) AS part_count, sum(payment_value / n) AS amount_due
FROM parts GROUP BY 1, 2
"""
