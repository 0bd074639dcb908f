"""Marketplace reach: estimated audiences, heavy-hitter sellers and the
seller-person purchase graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.components import bipartite_components
from marketlens.operators.sketches import heavy_hitters
from marketlens.plans.cleaning import clean_orders
from marketlens.sources.tables import load_tables


def approx_distinct_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per state, with exact row counts.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    a 5% error more than four standard deviations away.
    """
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("persons_estimate"),
        F.count(F.lit(1)).alias("customer_rows"),
    )


def approx_top_sellers(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Sellers holding more than ``support`` of item rows, from a one-pass sketch.

    Every seller above 1% is found and none at or below 0.75% is reported.
    """
    return heavy_hitters(items, "seller_id", support).select(
        "seller_id", F.col("estimate").alias("est_rows")
    )


def seller_person_edges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(seller, person) pairs linked by an item of a clean order."""
    orders = clean_orders(tables["shop_orders"]).select("order_id", "customer_id")
    people = tables["customers"].select("customer_id", "customer_unique_id")
    return (
        tables["order_items"].select("order_id", "seller_id")
        .join(orders, "order_id")
        .join(people, "customer_id")
        .select("seller_id", "customer_unique_id")
        .dropDuplicates()
    )


def seller_person_components(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Connected groups of sellers and people, named by their smallest seller id."""
    sellers, persons = bipartite_components(
        seller_person_edges(tables), "seller_id", "customer_unique_id"
    )
    seller_counts = sellers.groupBy("label").agg(F.count(F.lit(1)).alias("seller_count"))
    person_counts = persons.groupBy("label").agg(F.count(F.lit(1)).alias("person_count"))
    return seller_counts.join(person_counts, "label").select(
        F.col("label").alias("component_id"), "seller_count", "person_count"
    )


def run_approx_distinct_persons_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_persons_by_state(load_tables(spark, base_dir)["customers"])


def run_approx_top_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_sellers(load_tables(spark, base_dir)["order_items"])


def run_seller_person_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_person_components(load_tables(spark, base_dir))


# DuckDB SQL stating the exact figures the estimates approximate (test oracles).

EXACT_DISTINCT_PERSONS_BY_STATE_SQL = """
SELECT customer_state, count(DISTINCT customer_unique_id) AS persons, count(*) AS customer_rows
FROM customers GROUP BY 1
"""

EXACT_SELLER_ROWS_SQL = """
SELECT seller_id, count(*) AS n, (SELECT count(*) FROM order_items) AS total FROM order_items GROUP BY 1
"""
