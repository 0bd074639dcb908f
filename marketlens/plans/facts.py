"""Shipment facts and the seller-to-customer distance reports built on them.

A shipment fact is one order item joined to its clean order, the order's
customer, the item's clean seller and both parties' zip centroids. A missing
link drops the item, so orphan ids and prefixes without samples vanish.

Join plan: orders first meet their customer and its centroid, so the items,
the largest side, are shuffled only for ``order_id`` and for ``seller_id``;
sellers with their centroid, a small dimension, come last. No side is forced
to broadcast: Spark broadcasts a side only when its measured size is under
the threshold and falls back to a sort-merge join otherwise, splitting skewed
partitions (a seller holding a large share of items) at run time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.geo import great_circle_km
from marketlens.functions.missing import truncate_to_int
from marketlens.operators.basic import filter_all, role_projection
from marketlens.operators.quantiles import exact_percentiles
from marketlens.plans.cleaning import clean_orders, clean_sellers, zip_centroids
from marketlens.sources.tables import load_tables

FACT_COLUMNS = (
    "order_id",
    "product_id",
    "customer_id",
    "customer_zip_code_prefix",
    "geolocation_lat_cust",
    "geolocation_lng_cust",
    "seller_id",
    "seller_zip_code_prefix",
    "seller_state",
    "geolocation_lat_sell",
    "geolocation_lng_sell",
)
DISTANCE_COLUMNS = ("order_id", "product_id", "customer_id", "seller_id", "distance_km")


def party_points(
    customers: DataFrame, sellers: DataFrame, centroids: DataFrame, customer_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Customers and clean sellers, each with the centroid of their prefix."""
    # The centroid table plays two roles; suffixed copies keep them apart.
    cust = role_projection(centroids, "_cust")
    sell = role_projection(centroids, "_sell")
    cust_geo = customers.select(
        "customer_id", "customer_zip_code_prefix", *customer_cols
    ).join(cust, F.col("customer_zip_code_prefix") == F.col("geolocation_zip_code_prefix_cust"))
    sell_geo = sellers.select("seller_id", "seller_zip_code_prefix", "seller_state").join(
        sell, F.col("seller_zip_code_prefix") == F.col("geolocation_zip_code_prefix_sell")
    )
    return cust_geo, sell_geo


def fact_dimensions(
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    customer_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """The two sides items are joined to: clean orders with their customer's
    centroid, and clean sellers with theirs."""
    cust_geo, sell_geo = party_points(customers, sellers, centroids, customer_cols)
    return orders.select("order_id", "customer_id").join(cust_geo, "customer_id"), sell_geo


def paid_facts(
    items: DataFrame,
    orders: DataFrame,
    order_paid: DataFrame,
    points: tuple[DataFrame, DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Shipment facts with ``order_paid``, what was paid for the fact's order
    (null without a payment).

    Everything that belongs to an order meets first, so tables stored in
    buckets by ``order_id`` are joined where they lie. ``order_paid`` has one
    row for each order, ``points`` comes from ``party_points``; ``distinct``
    is that of ``shipment_facts``.
    """
    customers, sellers = points
    items = items.select("order_id", "product_id", "seller_id")
    if distinct:
        items = items.dropDuplicates()
    by_order = items.join(orders.select("order_id", "customer_id"), "order_id").join(order_paid, "order_id", "left")
    return by_order.join(customers, "customer_id").join(sellers, "seller_id").select(*FACT_COLUMNS, "order_paid")


def facts_from_dimensions(
    items: DataFrame,
    dimensions: tuple[DataFrame, DataFrame],
    *,
    item_cols: Sequence[str] = (),
    order_extra: DataFrame | None = None,
    customer_cols: Sequence[str] = (),
) -> DataFrame:
    """Shipment facts of ``items`` against ready-made ``fact_dimensions``."""
    orders, sell_geo = dimensions
    base = items.select("order_id", "product_id", "seller_id", *item_cols).join(orders, "order_id")
    extra_cols: list[str] = []
    if order_extra is not None:
        extra_cols = [c for c in order_extra.columns if c != "order_id"]
        base = base.join(order_extra, "order_id")
    joined = base.join(sell_geo, "seller_id")
    return joined.select(*FACT_COLUMNS, *item_cols, *customer_cols, *extra_cols)


def shipment_facts(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centroids: DataFrame,
    *,
    item_cols: Sequence[str] = (),
    order_extra: DataFrame | None = None,
    customer_cols: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """One row per linked order item; repeated item rows stay repeated.

    ``orders`` and ``sellers`` are expected clean. ``item_cols`` and
    ``customer_cols`` carry extra columns through, and ``order_extra``
    (keyed by ``order_id``) is inner-joined while the data is still
    partitioned by order, so per-order figures cost no extra shuffle.

    With ``distinct`` every fact is there once. Orders, customers and sellers
    hold each id once, so an item's order, product and seller (and
    ``item_cols``) decide all of its fact; repeats go before the joins, which
    leaves the joins free to split a seller with very many items.
    """
    if distinct:
        items = items.select("order_id", "product_id", "seller_id", *item_cols).dropDuplicates()
    dims = fact_dimensions(orders, customers, sellers, centroids, customer_cols)
    return facts_from_dimensions(
        items, dims, item_cols=item_cols, order_extra=order_extra, customer_cols=customer_cols
    )


def facts_from_raw(
    tables: Mapping[str, DataFrame],
    *,
    item_cols: Sequence[str] = (),
    order_extra: DataFrame | None = None,
    customer_cols: Sequence[str] = (),
    items: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Shipment facts straight from raw tables, cleaning on the way."""
    return shipment_facts(
        items if items is not None else tables["order_items"],
        clean_orders(tables["shop_orders"]),
        tables["customers"],
        clean_sellers(tables["sellers"]),
        zip_centroids(tables["geolocation"]),
        item_cols=item_cols,
        order_extra=order_extra,
        customer_cols=customer_cols,
        distinct=distinct,
    )


def with_distance(facts: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the customer's and the seller's centroid."""
    return facts.withColumn(
        "distance_km",
        great_circle_km(
            "geolocation_lat_cust",
            "geolocation_lng_cust",
            "geolocation_lat_sell",
            "geolocation_lng_sell",
        ),
    )


def seller_customer_distance(facts: DataFrame) -> DataFrame:
    """Distance per fact row, repeats kept."""
    return with_distance(facts).select(*DISTANCE_COLUMNS)


def fallback_distance(facts: DataFrame, state: str = "SP") -> DataFrame:
    """Mean truncated positive distance of one state's sellers (one row).

    Distances are truncated to whole km after the ``> 0`` filter, so 0.4 km
    counts as 0; a NaN distance passes the filter and counts as 0. Null when
    no row qualifies.
    """
    d = F.col("distance_km")
    qualifying = filter_all(with_distance(facts), [F.col("seller_state") == F.lit(state), d.isNotNull(), d > 0])
    return qualifying.agg(F.avg(truncate_to_int(d)).alias("avg_distance_km"))


def distance_totals(facts: DataFrame, fallback_state: str = "SP") -> DataFrame:
    """Sums and counts per seller state that ``mean_distances`` needs. Totals of
    separate facts add up to the totals of all."""
    d = F.col("distance_km")
    fb = (F.col("seller_state") == F.lit(fallback_state)) & d.isNotNull() & (d > 0)
    return (
        with_distance(facts)
        .groupBy("seller_state")
        .agg(
            F.sum(d).alias("distance_sum"),
            F.count(d).alias("distance_count"),
            F.count("product_id").alias("product_count"),
            F.sum(F.when(fb, truncate_to_int(d))).alias("fallback_sum"),
            F.count(F.when(fb, F.lit(1))).alias("fallback_count"),
        )
    )


def mean_distances(totals: DataFrame, *keys: str) -> DataFrame:
    """Mean distance and fact-row count per state from ``distance_totals``; a
    state whose mean is null or NaN takes the fallback figure. With ``keys``
    the totals are several sets, each with its own fallback."""
    every_state = Window.partitionBy(*keys)
    fb_n = F.sum("fallback_count").over(every_state)
    fallback = F.when(fb_n > 0, F.sum("fallback_sum").over(every_state).cast("double") / fb_n)
    m = F.when(F.col("distance_count") > 0, F.col("distance_sum") / F.col("distance_count"))
    return totals.select(
        *keys,
        "seller_state",
        F.when(m.isNull() | F.isnan(m), fallback).otherwise(m).alias("avg_distance_km"),
        "product_count",
    )


def seller_average_distance(facts: DataFrame, fallback_state: str = "SP") -> DataFrame:
    """Mean distance and fact-row count per seller state.

    A state whose mean is null or NaN takes the fallback figure of
    ``fallback_state``. The per-state aggregate also sums that state's
    truncated positive distances, and the fallback is read off the
    aggregated rows with a window over them (one row per seller state), so
    the facts are joined and scanned once.
    """
    return mean_distances(distance_totals(facts, fallback_state))


def distance_percentiles_by_state(facts: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and maximum, per state.

    Distances are counted once per (state, distance), and that one
    aggregate feeds the totals and both percentile passes, so the facts are
    joined once and repeated distances collapse before any ordering. Null
    and NaN distances take weight 0 rather than being filtered out, which
    keeps the states that have only such distances.
    """
    d = F.col("distance_km")
    counted = (
        with_distance(facts)
        .groupBy("seller_state", "distance_km")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_w", F.when(d.isNotNull() & ~F.isnan(d), F.col("_c")).otherwise(F.lit(0)))
    )
    return exact_percentiles(
        counted,
        ["seller_state"],
        "distance_km",
        {"p50_km": 0.5, "p90_km": 0.9},
        weight="_w",
        count_col="distance_count",
        max_col="max_km",
    ).select("seller_state", "distance_count", "p50_km", "p90_km", "max_km")


def approx_distance_quantiles_by_state(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per state, rank error ~1/accuracy."""
    d = F.col("distance_km")
    valid = F.when(d.isNotNull() & ~F.isnan(d), d)
    q = F.percentile_approx(valid, [0.5, 0.9], accuracy)
    return (
        with_distance(facts)
        .groupBy("seller_state")
        .agg(F.count(valid).alias("distance_count"), q.alias("_q"))
        .select(
            "seller_state",
            "distance_count",
            F.col("_q")[0].alias("p50_km"),
            F.col("_q")[1].alias("p90_km"),
        )
    )


def distance_histogram_by_state(facts: DataFrame, band_km: int = 250) -> DataFrame:
    """Items per seller state in fixed-width distance bands."""
    d = F.col("distance_km")
    return (
        with_distance(facts)
        .filter(d.isNotNull() & ~F.isnan(d))
        .groupBy(
            "seller_state",
            (F.floor(d / band_km) * band_km).cast("int").alias("band_start_km"),
        )
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def state_flow_matrix(facts_with_customer_state: DataFrame) -> DataFrame:
    """Item count and mean distance per (seller state, customer state)."""
    return (
        with_distance(facts_with_customer_state)
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.avg("distance_km").alias("avg_distance_km"),
        )
    )


def sampled_rows(stored: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of a stored Parquet table, each kept with probability ``fraction``.

    A seeded hash of the row's file name and place in the file decides, so the
    sample is the same however the scan is split, and repeated rows are drawn
    independently.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return stored.filter(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))


# Runs over a folder of raw tables ------------------------------------------


def run_shipment_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts_from_raw(load_tables(spark, base_dir))


def run_shipment_facts_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts_from_raw(load_tables(spark, base_dir), distinct=True)


def run_seller_customer_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_customer_distance(facts_from_raw(load_tables(spark, base_dir)))


def run_fallback_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return fallback_distance(facts_from_raw(load_tables(spark, base_dir)))


def run_seller_average_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_average_distance(facts_from_raw(load_tables(spark, base_dir)))


def run_seller_average_distance_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_average_distance(facts_from_raw(load_tables(spark, base_dir), distinct=True))


def run_distance_percentiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return distance_percentiles_by_state(facts_from_raw(load_tables(spark, base_dir)))


def run_approx_distance_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distance_quantiles_by_state(facts_from_raw(load_tables(spark, base_dir)))


def run_distance_histogram_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return distance_histogram_by_state(facts_from_raw(load_tables(spark, base_dir)))


def run_state_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = facts_from_raw(load_tables(spark, base_dir), customer_cols=["customer_state"])
    return state_flow_matrix(facts)


def run_sampled_shipment_facts(
    spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Random sample of shipment facts, drawn on the item scan.

    Each fact comes from exactly one item row, so sampling items before the
    joins keeps every fact independently with the same probability and joins
    only the sampled rows (see ``sampled_rows``).
    """
    t = load_tables(spark, base_dir)
    return facts_from_raw(t, items=sampled_rows(t["order_items"], fraction, seed))


# DuckDB SQL stating what the fact and distance reports return (test oracles).

FACT_CTES_SQL = r"""
WITH clean_orders AS (
  SELECT * FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
), clean_sellers AS (
  SELECT regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_id, seller_zip_code_prefix,
         regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_state
  FROM sellers
), centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM geolocation GROUP BY 1
), facts AS (
  SELECT i.order_id, i.product_id, c.customer_id, c.customer_zip_code_prefix,
         gc.lat AS geolocation_lat_cust, gc.lng AS geolocation_lng_cust,
         i.seller_id, s.seller_zip_code_prefix, s.seller_state,
         gs.lat AS geolocation_lat_sell, gs.lng AS geolocation_lng_sell, c.customer_state, i.freight_value
  FROM order_items i
  JOIN clean_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN centroids gc ON c.customer_zip_code_prefix = gc.zip
  JOIN clean_sellers s ON i.seller_id = s.seller_id
  JOIN centroids gs ON s.seller_zip_code_prefix = gs.zip
), cosines AS (
  SELECT *, sin(radians(geolocation_lat_cust)) * sin(radians(geolocation_lat_sell))
            + cos(radians(geolocation_lat_cust)) * cos(radians(geolocation_lat_sell))
              * cos(radians(geolocation_lng_sell) - radians(geolocation_lng_cust)) AS x
  FROM facts
), dist AS (
  SELECT *, CASE
      WHEN geolocation_lat_cust IS NULL OR geolocation_lng_cust IS NULL
        OR geolocation_lat_sell IS NULL OR geolocation_lng_sell IS NULL THEN NULL
      WHEN isnan(geolocation_lat_cust) OR isnan(geolocation_lng_cust)
        OR isnan(geolocation_lat_sell) OR isnan(geolocation_lng_sell) THEN 'NaN'::DOUBLE
      WHEN geolocation_lat_cust = geolocation_lat_sell AND geolocation_lng_cust = geolocation_lng_sell THEN 0.0
      ELSE 6371.0 * acos(CASE WHEN x > 1 THEN 1.0 WHEN x < -1 THEN -1.0 ELSE x END)
    END AS distance_km
  FROM cosines
)
"""

SHIPMENT_FACTS_SQL = FACT_CTES_SQL + """
SELECT order_id, product_id, customer_id, customer_zip_code_prefix, geolocation_lat_cust,
       geolocation_lng_cust, seller_id, seller_zip_code_prefix, seller_state,
       geolocation_lat_sell, geolocation_lng_sell
FROM facts
"""

SHIPMENT_FACTS_DISTINCT_SQL = FACT_CTES_SQL + """
SELECT DISTINCT order_id, product_id, customer_id, customer_zip_code_prefix, geolocation_lat_cust,
       geolocation_lng_cust, seller_id, seller_zip_code_prefix, seller_state,
       geolocation_lat_sell, geolocation_lng_sell
FROM facts
"""

SELLER_CUSTOMER_DISTANCE_SQL = FACT_CTES_SQL + """
SELECT order_id, product_id, customer_id, seller_id, distance_km FROM dist
"""

FALLBACK_DISTANCE_SQL = FACT_CTES_SQL + """
SELECT avg(CASE WHEN isnan(distance_km) THEN 0 ELSE trunc(distance_km) END) AS avg_distance_km
FROM dist WHERE seller_state = 'SP' AND distance_km IS NOT NULL AND distance_km > 0
"""

SELLER_AVERAGE_DISTANCE_SQL = FACT_CTES_SQL + """
, fb AS (
  SELECT avg(CASE WHEN isnan(distance_km) THEN 0 ELSE trunc(distance_km) END) AS v
  FROM dist WHERE seller_state = 'SP' AND distance_km IS NOT NULL AND distance_km > 0
), per_state AS (
  SELECT seller_state, avg(distance_km) AS m, count(product_id) AS product_count
  FROM dist GROUP BY seller_state
)
SELECT seller_state,
       CASE WHEN m IS NULL OR isnan(m) THEN (SELECT v FROM fb) ELSE m END AS avg_distance_km,
       product_count
FROM per_state
"""

SELLER_AVERAGE_DISTANCE_DISTINCT_SQL = FACT_CTES_SQL + """
, ddist AS (
  SELECT DISTINCT order_id, product_id, customer_id, customer_zip_code_prefix, geolocation_lat_cust,
         geolocation_lng_cust, seller_id, seller_zip_code_prefix, seller_state,
         geolocation_lat_sell, geolocation_lng_sell, distance_km
  FROM dist
), fb AS (
  SELECT avg(CASE WHEN isnan(distance_km) THEN 0 ELSE trunc(distance_km) END) AS v
  FROM ddist WHERE seller_state = 'SP' AND distance_km IS NOT NULL AND distance_km > 0
), per_state AS (
  SELECT seller_state, avg(distance_km) AS m, count(product_id) AS product_count
  FROM ddist GROUP BY seller_state
)
SELECT seller_state,
       CASE WHEN m IS NULL OR isnan(m) THEN (SELECT v FROM fb) ELSE m END AS avg_distance_km,
       product_count
FROM per_state
"""

DISTANCE_PERCENTILES_BY_STATE_SQL = FACT_CTES_SQL + """
, valid AS (
  SELECT seller_state, distance_km,
         row_number() OVER (PARTITION BY seller_state ORDER BY distance_km) AS pos,
         count(*) OVER (PARTITION BY seller_state) AS n
  FROM dist WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)
), states AS (SELECT DISTINCT seller_state FROM dist)
SELECT s.seller_state,
       count(v.distance_km) AS distance_count,
       max(CASE WHEN v.pos = ceil(0.5 * v.n) THEN v.distance_km END) AS p50_km,
       max(CASE WHEN v.pos = ceil(0.9 * v.n) THEN v.distance_km END) AS p90_km,
       max(v.distance_km) AS max_km
FROM states s LEFT JOIN valid v ON s.seller_state = v.seller_state
GROUP BY s.seller_state
"""

DISTANCE_HISTOGRAM_BY_STATE_SQL = FACT_CTES_SQL + """
SELECT seller_state, CAST(250 * floor(distance_km / 250) AS INTEGER) AS band_start_km, count(*) AS item_count
FROM dist WHERE distance_km IS NOT NULL AND NOT isnan(distance_km)
GROUP BY 1, 2
"""

STATE_FLOW_MATRIX_SQL = FACT_CTES_SQL + """
SELECT seller_state, customer_state, count(*) AS item_count, avg(distance_km) AS avg_distance_km
FROM dist GROUP BY 1, 2
"""
