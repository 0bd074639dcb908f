"""The published report, kept current load by load.

A load brings new order items. Only these are joined; their facts are stored,
and what they add to the distance and revenue totals is kept as a few rows for
each load. All totals together give the published averages and pivots, so the
items of earlier loads are never read again.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.operators.reshape import storable
from marketlens.plans.cleaning import clean_orders, clean_products, clean_sellers, zip_centroids
from marketlens.plans.facts import (
    distance_totals,
    mean_distances,
    paid_facts,
    party_points,
    seller_customer_distance,
)
from marketlens.plans.revenue import (
    REVENUE_CTES_SQL,
    payments_per_order,
    revenue_from_paid_facts,
    revenue_pivot,
    revenue_share_pivot,
)
from marketlens.session import work_root
from marketlens.sources.store import TableStore, job_folder, path_fingerprint
from marketlens.sources.tables import csv_path, load_tables, table_path

#: What a load leaves behind. A load counts once all of them are committed.
LOAD_TABLES = ("facts", "distance_totals", "revenue")


class ReportRefresh:
    """The report in ``store`` as of the loads applied so far.

    ``tables`` holds the raw ``customers``, ``sellers``, ``geolocation``,
    ``products`` and ``category_translation``, complete from the start. They
    are cleaned and stored once, customers and sellers with their coordinates,
    under ``fingerprint``: a later run with the same one uses what is there.
    """

    def __init__(self, store: TableStore, tables: Mapping[str, DataFrame], fingerprint: str):
        self.store = store
        customers, sellers = party_points(
            tables["customers"], clean_sellers(tables["sellers"]), zip_centroids(tables["geolocation"])
        )
        products = clean_products(tables["products"], tables["category_translation"])
        kept = {"customer_points": (customers, "customer_id"), "seller_points": (sellers, None), "products": (products, None)}
        with ThreadPoolExecutor(len(kept)) as pool:
            jobs = [pool.submit(store.write, name, df, fingerprint, True, bucket_by=key) for name, (df, key) in kept.items()]
            self.customers, self.sellers, self.products = (store.read_version(job.result()) for job in jobs)
        self.applied: dict[str, dict[str, str]] = {}
        for table in store.tables(LOAD_TABLES[-1]):
            load = table.rsplit("/", 1)[-1]
            versions = {name: store.latest(f"{name}/{load}") for name in LOAD_TABLES}
            if all(versions.values()):
                self.applied[load] = versions
        self._schemas: dict[str, StructType] = {}

    def apply(self, load: str, items: DataFrame, orders: DataFrame, payments: DataFrame) -> bool:
        """Add the ``items`` of a load to the report, and publish it.

        ``orders`` (raw) and ``payments`` must hold all rows of the items'
        orders; they may hold more. ``load`` is a name of letters, digits and
        dashes. A load applied before changes nothing and
        gives False. A load that was stopped half-way starts again.
        """
        if load in self.applied:
            return False
        points = (self.customers, self.sellers)
        facts = paid_facts(items, clean_orders(orders), payments_per_order(payments), points)
        versions = {"facts": self.store.write(f"facts/{load}", facts)}
        facts = self.store.spark.read.schema(facts.schema).parquet(versions["facts"])
        revenue = revenue_from_paid_facts(facts.filter("order_paid is not null"), self.products)
        versions |= self._write(f"{{}}/{load}", {"distance_totals": distance_totals(facts), "revenue": revenue})
        self.applied[load] = versions
        self.publish()
        return True

    def publish(self) -> None:
        """Replace the aggregated tables by those of all loads. The distances of
        items need no rewriting: each load has added its own."""
        by_cell = ["seller_state", "product_category_name"]
        revenue = _summed(self._all("revenue"), *by_cell)
        states, categories = revenue.select(*(F.sort_array(F.collect_set(c)) for c in by_cell)).first()
        self._write("published/{}", {
            "seller_average_distance": mean_distances(_summed(self._all("distance_totals"), "seller_state")),
            "Question_2_pivot_1": storable(revenue_pivot(revenue, states)),
            "Question_2_pivot_2": storable(revenue_share_pivot(revenue, categories)),
        })

    def history(self) -> DataFrame:
        """How averages and revenue per state stood after each load, in order of
        the loads' names: ``load``, ``seller_state``, ``avg_distance_km``,
        ``product_count`` and ``total_revenue``."""
        loads = F.array(*(F.lit(load) for load in sorted(self.applied)))
        own = F.element_at(F.split(F.input_file_name(), "/"), -3)

        def standing(name: str) -> DataFrame:
            # A load's totals count in every later state of the report.
            since = self._all(name).withColumn("own", own).withColumn("load", F.explode(F.filter(loads, lambda x: x >= F.col("own"))))
            return _summed(since.drop("own", "product_category_name"), "load", "seller_state")

        means = mean_distances(standing("distance_totals"), "load")
        return means.join(standing("revenue"), ["load", "seller_state"], "left").fillna(0.0, "total_revenue")

    def _write(self, path: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write small tables at the same time; return their versions."""
        with ThreadPoolExecutor(len(tables)) as pool:
            return dict(zip(tables, pool.map(lambda name: self.store.write(path.format(name), tables[name]), tables)))

    def read(self, name: str) -> DataFrame:
        """A published table."""
        if name == "seller_customer_distance":
            return seller_customer_distance(self._all("facts"))
        return self.store.read(f"published/{name}")

    def _all(self, name: str) -> DataFrame:
        """What all loads have left in ``name``."""
        paths = [versions[name] for versions in self.applied.values()]
        if name not in self._schemas:
            self._schemas[name] = self.store.read_version(paths[0]).schema
        return self.store.spark.read.schema(self._schemas[name]).parquet(*paths)


def _summed(totals: DataFrame, *keys: str) -> DataFrame:
    """All other columns added up by ``keys``."""
    return totals.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in totals.columns if c not in keys))


def split_by_month(tables: Mapping[str, DataFrame], store: TableStore, done: set[str]) -> dict[str, dict[str, DataFrame]]:
    """Cut an extract into loads by purchase month, leaving out months in ``done``.

    Returns the ``items``, ``orders`` and ``payments`` of each month, named
    ``yyyy-MM``, in order. The extract is read once, whatever the number of
    months; each load then reads its own folder only.
    """
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("load")
    orders = tables["shop_orders"].select("*", month).filter(~F.col("load").isin(*done))
    months = orders.select("order_id", "load").distinct()
    parts = {
        "items": tables["order_items"].select("order_id", "product_id", "seller_id").join(months, "order_id"),
        "orders": orders,
        "payments": tables["payments"].select("order_id", "payment_value").join(months, "order_id"),
    }
    with ThreadPoolExecutor(len(parts)) as pool:
        split = dict(zip(parts, pool.map(
            lambda name: store.write(f"loads/{name}", parts[name].repartition("load"), partition_by=["load"]), parts
        )))
    loads = sorted(r["load"] for r in orders.select("load").distinct().collect())

    def read(name: str, load: str) -> DataFrame:
        schema = parts[name].schema
        rows = store.spark.read.schema(schema).parquet(split[name])
        return rows.filter(F.col("load") == load).drop("load")

    return {load: {name: read(name, load) for name in parts} for load in loads}


def _fixed_paths(base_dir: str) -> list[str]:
    """Where the tables lie that are complete from the start."""
    fixed = ("customers", "sellers", "geolocation", "products", "category_translation")
    return [path(base_dir, table) for table in fixed for path in (table_path, csv_path)]


def refresh_by_month(spark: SparkSession, base_dir: str, store: TableStore) -> DataFrame:
    """Apply every month of the extract that the report in ``store`` lacks.

    Returns how the report stood after each month: ``load_month``,
    ``seller_state``, ``avg_distance_km``, ``product_count`` and
    ``total_revenue``, for states with a fact by then. A month without an order
    has no load, and an order without a purchase time is in none.
    """
    tables = load_tables(spark, base_dir)
    fingerprint = path_fingerprint(spark, _fixed_paths(base_dir))
    report = ReportRefresh(store, tables, fingerprint)
    loads = split_by_month(tables, store, set(report.applied))
    for load, rows in loads.items():
        report.apply(load, **rows)
    if not loads:
        report.publish()  # an earlier run may have stopped right before this
    month = F.concat("load", F.lit("-01")).cast("date").alias("load_month")
    return report.history().select(month, "seller_state", "avg_distance_km", "product_count", "total_revenue")


def run_report_monthly_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the report stood after each month of orders. Folders of orders, items
    and payments may gain files: the next call applies the new months only."""
    root = job_folder(
        spark, work_root(spark), "report_monthly_refresh", table_path(base_dir, "shop_orders"), _fixed_paths(base_dir)
    )
    for table in ("order_items", "payments"):
        root = job_folder(spark, root, table, table_path(base_dir, table))
    return refresh_by_month(spark, base_dir, TableStore(spark, root))


REPORT_MONTHLY_REFRESH_SQL = REVENUE_CTES_SQL.rsplit(", revenue AS", 1)[0] + """
, loads AS (
  SELECT DISTINCT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS load_month FROM shop_orders
), months AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM clean_orders
), moved AS (
  SELECT month, seller_state, distance_km, d.product_id, d.order_id FROM dist d JOIN months USING (order_id)
), per_state AS (
  SELECT load_month, seller_state, avg(distance_km) AS m, count(product_id) AS product_count,
         avg(CASE WHEN seller_state = 'SP' AND distance_km > 0 THEN CASE WHEN isnan(distance_km) THEN 0 ELSE trunc(distance_km) END END) AS fb
  FROM loads JOIN moved ON month <= load_month GROUP BY 1, 2
), paid AS (
  SELECT order_id, sum(coalesce(payment_value, 0)) AS v FROM payments GROUP BY 1
), earned AS (
  SELECT load_month, seller_state, sum(v) AS total_revenue
  FROM loads JOIN moved ON month <= load_month JOIN paid USING (order_id) JOIN clean_products USING (product_id)
  GROUP BY 1, 2
)
SELECT load_month, seller_state,
       CASE WHEN m IS NULL OR isnan(m) THEN max(fb) OVER (PARTITION BY load_month) ELSE m END AS avg_distance_km,
       product_count, coalesce(total_revenue, 0) AS total_revenue
FROM per_state LEFT JOIN earned USING (load_month, seller_state)
"""
