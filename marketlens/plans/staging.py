"""The batch job: stage clean tables, then publish the four result tables.

Staging writes seven tables (three raw, four cleaned) and the analysis reads
them back, so the results are computed from exactly what was staged. Every
table is written as a new committed version (see ``TableStore``): a stopped
run leaves no partial table behind, and a rerun replaces every table.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlens import __version__
from marketlens.operators.reshape import storable
from marketlens.plans.cleaning import clean_orders, clean_products, clean_sellers, zip_centroids
from marketlens.plans.facts import paid_facts, party_points, seller_average_distance, seller_customer_distance
from marketlens.plans.revenue import (
    REVENUE_CTES_SQL,
    payments_per_order,
    revenue_by_state_category,
    revenue_from_paid_facts,
    revenue_pivot,
    revenue_share_pivot,
)
from marketlens.session import work_root
from marketlens.sources.store import TableStore, path_fingerprints
from marketlens.sources.tables import csv_path, load_tables, table_path

# Staged table -> raw tables it is computed from.
STAGED_INPUTS = {
    "customer_df": ("customers",),
    "order_item_df": ("order_items",),
    "order_payment_df": ("payments",),
    "seller_df": ("sellers",),
    "orders_df": ("shop_orders",),
    "product_df": ("products", "category_translation"),
    "geolocation_df": ("geolocation",),
}

#: Staged tables that are joined by order, and stored in buckets for it.
BY_ORDER = ("order_item_df", "order_payment_df", "orders_df")

PUBLISHED_TABLES = (
    "seller_customer_distance",
    "seller_average_distance",
    "Question_2_pivot_1",
    "Question_2_pivot_2",
)


def staged_frames(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven staged tables as plans over the raw tables."""
    return {
        "customer_df": tables["customers"],
        "order_item_df": tables["order_items"],
        "order_payment_df": tables["payments"],
        "seller_df": clean_sellers(tables["sellers"]),
        "orders_df": clean_orders(tables["shop_orders"]),
        "product_df": clean_products(tables["products"], tables["category_translation"]),
        "geolocation_df": zip_centroids(tables["geolocation"]),
    }


def stage_clean_tables(
    spark: SparkSession, base_dir: str, store: TableStore, reuse: bool = False
) -> dict[str, str]:
    """Write the seven staged tables; return each committed version's path.

    Raw tables are read with their declared schemas, so a missing column or
    a column of another type fails before anything is written. ``store`` is
    a ``TableStore`` (Parquet versions) or a ``JdbcStore`` (a database).
    """
    frames = staged_frames(load_tables(spark, base_dir))
    inputs = {name: [path(base_dir, t) for t in STAGED_INPUTS[name] for path in (table_path, csv_path)] for name in frames}
    fingerprints = path_fingerprints(spark, inputs, salt=__version__)
    # The seven writes are independent jobs; submitting them together keeps
    # the executors busy while the small tables' single tasks run.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {
            name: pool.submit(
                store.write, name, frame, fingerprints[name], reuse, bucket_by="order_id" if name in BY_ORDER else None
            )
            for name, frame in frames.items()
        }
        return {name: future.result() for name, future in futures.items()}


def read_staged(store: TableStore, versions: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    names = STAGED_INPUTS.keys()
    if versions is None:
        return {n: store.read(n) for n in names}
    return {n: store.read_version(versions[n]) for n in names}


def analysis_results(
    staged: Mapping[str, DataFrame],
    store: TableStore,
    fingerprint: str = "none",
    reuse: bool = False,
    distinct: bool = False,
) -> dict[str, DataFrame]:
    """Result plans over staged tables.

    The facts feed every result and the revenue feeds both pivots, so both are
    committed to ``store`` first: the joins run once, and a lost executor loses
    none of their rows. Items, orders and payments lie in buckets by order, so
    what belongs to an order is joined without a shuffle.
    """
    facts = paid_facts(
        staged["order_item_df"],
        staged["orders_df"],
        payments_per_order(staged["order_payment_df"]),
        party_points(staged["customer_df"], staged["seller_df"], staged["geolocation_df"]),
        distinct,
    )
    facts = store.read_version(store.write("shipment_facts", facts, fingerprint=fingerprint, reuse=reuse))
    revenue = revenue_from_paid_facts(facts.filter("order_paid is not null"), staged["product_df"])
    revenue = store.read_version(store.write("revenue", revenue, fingerprint=fingerprint, reuse=reuse))
    results = {
        "seller_customer_distance": seller_customer_distance(facts),
        "seller_average_distance": seller_average_distance(facts),
        "Question_2_pivot_1": revenue_pivot(revenue),
        "Question_2_pivot_2": revenue_share_pivot(revenue),
    }
    if distinct:
        del results["seller_customer_distance"]
    return results


def publish(
    store: TableStore,
    results: Mapping[str, DataFrame],
    fingerprint: str,
    reuse: bool = False,
) -> dict[str, str]:
    """Write the results as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(len(results), 1)) as pool:
        futures = {
            name: pool.submit(store.write, name, storable(df), fingerprint=f"{fingerprint}{i}", reuse=reuse)
            for i, (name, df) in enumerate(results.items())
        }
        return {name: future.result() for name, future in futures.items()}


def _published_fingerprint(staged_versions: Mapping[str, str], distinct: bool) -> str:
    import hashlib

    key = "|".join(f"{k}={v.rsplit('/', 1)[-1]}" for k, v in sorted(staged_versions.items()))
    return hashlib.sha256(f"{__version__}:{distinct}:{key}".encode()).hexdigest()[:15]


def row_counts(spark: SparkSession, versions: Mapping[str, str], store=None) -> DataFrame:
    """(table_name, row_count) of written tables, counted as read back.

    ``versions`` maps table names to what the store's ``write`` returned;
    without a store they are Parquet paths. The counts are one job: an
    ungrouped count per table, unioned.
    """
    read = store.read_version if store is not None else spark.read.parquet
    parts = [
        read(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, path in versions.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def number_totals(versions: Mapping[str, str], store) -> DataFrame:
    """``(table_name, row_count, number_total)`` of written tables: the total
    is the sum of all numeric cells that are neither null nor NaN."""
    parts = []
    for name, version in versions.items():
        table = store.read_version(version)
        # Columns go by place, as pivoted ones may have any name.
        places = [f"c{i}" for i in range(len(table.columns))]
        numbers = [c for c, f in zip(places, table.schema.fields) if isinstance(f.dataType, NumericType)]
        sums = [F.coalesce(F.sum(F.nanvl(F.col(c).cast("double"), F.lit(0.0))), F.lit(0.0)) for c in numbers]
        parts.append(
            table.toDF(*places)
            .agg(F.count(F.lit(1)).alias("row_count"), F.array(*sums).alias("_sums"))
            .select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.aggregate("_sums", F.lit(0.0), lambda total, s: total + s).alias("number_total"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def marketplace_report(
    spark: SparkSession,
    base_dir: str,
    store: TableStore,
    reuse: bool = False,
    distinct: bool = False,
    reuse_staged: bool | None = None,
) -> dict[str, str]:
    """Stage the clean tables, then publish the results computed from them;
    return the published versions.

    ``reuse_staged`` keeps committed staged tables whose raw inputs are
    unchanged (staging only what is absent or stale); ``reuse`` does the
    same for published tables too, so a restarted run redoes only what a
    stopped run did not commit. ``distinct`` publishes the de-duplicated
    analysis (no per-item distance table).
    """
    staged_versions = stage_clean_tables(
        spark, base_dir, store, reuse=reuse if reuse_staged is None else reuse_staged
    )
    fingerprint = _published_fingerprint(staged_versions, distinct)
    results = analysis_results(read_staged(store, staged_versions), store, fingerprint, reuse, distinct)
    return publish(store, results, fingerprint, reuse=reuse)


def publish_results_jdbc(spark: SparkSession, base_dir: str, conn) -> DataFrame:
    """Write the four published results to a database and count them read back.

    ``conn`` is a ``marketlens.sources.jdbc.JdbcConnection`` built by the
    caller, credentials included.
    """
    from marketlens.plans.facts import facts_from_raw
    from marketlens.sources.jdbc import publish_tables

    tables = load_tables(spark, base_dir)
    facts = facts_from_raw(tables).persist(StorageLevel.MEMORY_AND_DISK)
    products = clean_products(tables["products"], tables["category_translation"])
    revenue = revenue_by_state_category(facts, tables["payments"], products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return publish_tables(
            spark,
            conn,
            {
                "seller_customer_distance": seller_customer_distance(facts),
                "seller_average_distance": seller_average_distance(facts),
                "Question_2_pivot_1": revenue_pivot(revenue),
                "Question_2_pivot_2": revenue_share_pivot(revenue),
            },
        )
    finally:
        facts.unpersist()
        revenue.unpersist()


# Runs over a folder of raw tables ------------------------------------------
# Each writes under its own folder of the session's work root (see
# ``marketlens.session.work_root``).


def run_stage_clean_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, f"{work_root(spark)}/stage_clean_tables")
    return row_counts(spark, stage_clean_tables(spark, base_dir, store))


def run_marketplace_report(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, f"{work_root(spark)}/marketplace_report")
    return row_counts(spark, marketplace_report(spark, base_dir, store))


def run_marketplace_report_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, f"{work_root(spark)}/marketplace_report")
    return row_counts(
        spark, marketplace_report(spark, base_dir, store, distinct=True, reuse_staged=True)
    )


def run_report_restart_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, f"{work_root(spark)}/marketplace_report")
    return row_counts(spark, marketplace_report(spark, base_dir, store, reuse=True))


# DuckDB SQL stating the row counts the jobs report (test oracles).

STAGE_CLEAN_TABLES_SQL = r"""
SELECT 'customer_df' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'order_item_df', count(*) FROM order_items
UNION ALL SELECT 'order_payment_df', count(*) FROM payments
UNION ALL SELECT 'seller_df', count(*) FROM sellers
UNION ALL SELECT 'orders_df', count(*) FROM shop_orders
  WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
    AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
UNION ALL SELECT 'product_df', count(*) FROM products p
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_weight_g IS NOT NULL
UNION ALL SELECT 'geolocation_df', count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation)
"""

MARKETPLACE_REPORT_SQL = REVENUE_CTES_SQL + """
SELECT 'seller_customer_distance' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'seller_average_distance', count(*) FROM (SELECT DISTINCT seller_state FROM facts)
UNION ALL SELECT 'Question_2_pivot_1', count(*) FROM (SELECT DISTINCT product_category_name FROM revenue)
UNION ALL SELECT 'Question_2_pivot_2', count(*) FROM (SELECT DISTINCT seller_state FROM revenue)
"""

MARKETPLACE_REPORT_DEDUP_SQL = MARKETPLACE_REPORT_SQL.replace(
    "SELECT 'seller_customer_distance' AS table_name, count(*) AS row_count FROM facts\nUNION ALL ", ""
)
