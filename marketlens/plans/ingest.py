"""Ingestion jobs: validated loads with quarantine, monthly upserts of
orders, and a CSV export that round-trips every raw table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import clean_orders
from marketlens.session import work_root
from marketlens.sources.csv import read_csv, write_csv
from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources.store import TableStore, job_folder, path_fingerprint
from marketlens.sources.tables import load_tables, table_path

# Child table -> (column, parent table, parent column) references it must resolve.
PARENT_REFERENCES = {
    "shop_orders": (("customer_id", "customers", "customer_id"),),
    "order_items": (
        ("order_id", "shop_orders", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ),
    "payments": (("order_id", "shop_orders", "order_id"),),
    "reviews": (("order_id", "shop_orders", "order_id"),),
}

VALID = "valid"
COUNT_SCHEMA = "table_name string, rows_read long, rows_valid long, rows_quarantined long"


def with_reason(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The table with a ``reason`` column: 'null_key', 'missing_parent' or 'valid'.

    Each reference is resolved by a left join to the parent's distinct keys
    (exact text), so the child keeps every row, repeats included.
    """
    df = tables[name]
    first = df.columns[0]
    found: list[Column] = []
    for i, (col, parent, parent_col) in enumerate(PARENT_REFERENCES.get(name, ())):
        flag = f"_found{i}"
        keys = tables[parent].select(F.col(parent_col).alias(f"_key{i}")).distinct().withColumn(flag, F.lit(True))
        df = df.join(keys, df[col] == keys[f"_key{i}"], "left").drop(f"_key{i}")
        found.append(F.col(flag).isNotNull())
    resolved = reduce(lambda a, b: a & b, found, F.lit(True))
    reason = (
        F.when(F.col(first).isNull(), F.lit("null_key"))
        .when(~resolved, F.lit("missing_parent"))
        .otherwise(F.lit(VALID))
    )
    return df.select(*tables[name].columns, F.lit(name).alias("table_name"), reason.alias("reason"))


def ingest_with_quarantine(
    spark: SparkSession, base_dir: str, store: TableStore
) -> DataFrame:
    """Load every raw table, writing valid rows and quarantined rows apart.

    Each table is written once, with its table name and partitioned by
    ``reason``: the ``valid`` partition holds the rows (read back unchanged
    by ``valid_rows``), the others hold the quarantined rows with their table
    name and reason. Counts are read back from what was written.
    """
    tables = load_tables(spark, base_dir)
    rows = []
    for name in RAW_TABLES:
        version = store.write(f"ingested/{name}", with_reason(tables, name), partition_by=["reason"])
        counts = {r["reason"]: r["count"] for r in spark.read.parquet(version).groupBy("reason").count().collect()}
        total = sum(counts.values())
        valid = counts.get(VALID, 0)
        rows.append((name, total, valid, total - valid))
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def quarantined_rows(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    """Quarantined rows of one ingested table with table name and reason."""
    return store.read(f"ingested/{name}").filter(F.col("reason") != VALID)


def valid_rows(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    df = store.read(f"ingested/{name}")
    return df.filter(F.col("reason") == VALID).select(*RAW_SCHEMAS[name].fieldNames())


# Monthly upserts ---------------------------------------------------------


def month_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")


def merge_batch(
    current: DataFrame | None, rows: DataFrame, key: str, replacing: DataFrame | None = None
) -> DataFrame:
    """Upsert: rows of ``current`` whose key is not in ``replacing``, plus
    ``rows``. ``replacing`` is the whole batch when ``rows`` are only its part
    for one partition, so a row that moved to another partition goes too."""
    if current is None:
        return rows
    keys = (rows if replacing is None else replacing).select(key)
    return current.join(keys, key, "left_anti").unionByName(rows)


def orders_incremental_merge(
    spark: SparkSession,
    base_dir: str,
    store: TableStore,
    table: str = "orders_merged",
) -> DataFrame:
    """Apply shop_orders month by month, each month cleaned and upserted by order_id.

    The raw rows are first split once into a table partitioned by purchase
    month, so each batch reads only its own partition. The staged table is
    one versioned table per month. A batch rewrites the months it touches:
    its own, plus any month where one of its order ids also occurs (found
    for all batches at once by one grouped pass over the ids). Its own month
    is written last and tagged with the batch, which marks the batch as
    applied: a restarted run resumes with the next untagged month, and
    re-applying a batch leaves the same rows.
    """
    columns = RAW_SCHEMAS["shop_orders"].fieldNames()
    orders = load_tables(spark, base_dir)["shop_orders"]
    stamped = orders.withColumn("_month", month_key(F.col("order_purchase_timestamp")))
    fingerprint = path_fingerprint(spark, [table_path(base_dir, "shop_orders")])
    incoming = store.write(f"{table}/_incoming", stamped, fingerprint=fingerprint, reuse=True, partition_by=["_month"])
    split = spark.read.parquet(incoming)
    batches = clean_orders(split)
    months = [r["_month"] for r in split.select("_month").distinct().orderBy("_month").collect()]
    latest = {m: store.latest(f"{table}/month={m}") for m in months}

    # Months sharing an order id with another month, staged or incoming.
    occurrences = batches.select("order_id", "_month")
    staged = [p for p in latest.values() if p is not None]
    if staged:
        occurrences = occurrences.unionByName(
            spark.read.parquet(*staged).select(
                "order_id", month_key(F.col("order_purchase_timestamp")).alias("_month")
            )
        )
    shared = (
        occurrences.distinct()
        .groupBy("order_id")
        .agg(F.collect_set("_month").alias("_ms"))
        .filter(F.size("_ms") > 1)
        .select(F.explode("_ms").alias("_a"), "_ms")
        .select("_a", F.explode("_ms").alias("_b"))
        .filter(F.col("_a") != F.col("_b"))
        .distinct()
        .collect()
    )
    also_touches: dict[str, set[str]] = {}
    for r in shared:
        also_touches.setdefault(r["_a"], set()).add(r["_b"])

    for index, month in enumerate(months):
        tag = f"{fingerprint}m{index:05d}"
        if _applied(latest.get(month), fingerprint, index):
            continue
        batch = batches.filter(F.col("_month") == month).drop("_month")
        for m in sorted(also_touches.get(month, set()) - {month}) + [month]:
            part = f"{table}/month={m}"
            current = store.read_version(latest[m]).select(*columns) if latest.get(m) else None
            incoming_rows = batch.filter(month_key(F.col("order_purchase_timestamp")) == m)
            merged = merge_batch(current, incoming_rows, "order_id", batch).select(*columns)
            latest[m] = store.write(part, merged, fingerprint=tag if m == month else f"{fingerprint}o{index:05d}")
    return read_merged(spark, [latest[m] for m in months if latest.get(m)])


def _applied(version: str | None, fingerprint: str, index: int) -> bool:
    """A month's batch is applied when its partition's latest version was
    written by that batch or a later one over the same input."""
    if version is None:
        return False
    tag = TableStore.fingerprint_of(version) or ""
    if not tag.startswith(fingerprint) or len(tag) <= len(fingerprint) + 1:
        return False
    kind, number = tag[len(fingerprint)], tag[len(fingerprint) + 1:]
    return kind in "mo" and number.isdigit() and int(number) >= index


def read_merged(spark: SparkSession, paths) -> DataFrame:
    schema = RAW_SCHEMAS["shop_orders"]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# CSV round trip ------------------------------------------------------------


def raw_tables_csv_roundtrip(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Export every raw table to headed CSV, re-read it with its declared
    schema, and count rows written, read and differing.

    ``rows_differing`` counts read-back rows not matched one-for-one by an
    equal original row (a multiset difference, nulls equal to nulls).
    """
    tables = load_tables(spark, base_dir)
    parts = []
    for name in RAW_TABLES:
        original = tables[name]
        path = f"{root.rstrip('/')}/{name}"
        write_csv(original, path)
        back = read_csv(spark, path, RAW_SCHEMAS[name])
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                original.agg(F.count(F.lit(1))).scalar().alias("rows_written"),
                back.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
                back.exceptAll(original).agg(F.count(F.lit(1))).scalar().alias("rows_differing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Runs over a folder of raw tables ------------------------------------------


def _run_folder(spark: SparkSession, job: str) -> str:
    import uuid

    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def run_ingest_with_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_with_quarantine(spark, base_dir, TableStore(spark, _run_folder(spark, "ingest")))


def run_orders_incremental_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge in a folder of its own for each input: a second call goes on
    after the last month that a stopped call applied."""
    folder = job_folder(spark, work_root(spark), "orders_merge", table_path(base_dir, "shop_orders"))
    return orders_incremental_merge(spark, base_dir, TableStore(spark, folder))


def run_raw_tables_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_tables_csv_roundtrip(spark, base_dir, _run_folder(spark, "csv_roundtrip"))


# DuckDB SQL stating what the ingest jobs report (test oracles).

INGEST_WITH_QUARANTINE_SQL = """
WITH checked AS (
  SELECT 'customers' AS t, customer_id IS NULL AS null_key, false AS orphan FROM customers
  UNION ALL SELECT 'order_items', order_id IS NULL,
    order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
    OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
    OR seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
  FROM order_items
  UNION ALL SELECT 'payments', order_id IS NULL,
    order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM payments
  UNION ALL SELECT 'sellers', seller_id IS NULL, false FROM sellers
  UNION ALL SELECT 'shop_orders', order_id IS NULL,
    customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  FROM shop_orders
  UNION ALL SELECT 'products', product_id IS NULL, false FROM products
  UNION ALL SELECT 'category_translation', product_category_name IS NULL, false FROM category_translation
  UNION ALL SELECT 'geolocation', geolocation_zip_code_prefix IS NULL, false FROM geolocation
  UNION ALL SELECT 'reviews', review_id IS NULL,
    order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) FROM reviews
)
SELECT t AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT null_key AND NOT coalesce(orphan, true)) AS rows_valid,
       count(*) FILTER (WHERE null_key OR coalesce(orphan, true)) AS rows_quarantined
FROM checked GROUP BY t
"""

ORDERS_INCREMENTAL_MERGE_SQL = """
SELECT * FROM shop_orders
WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
  AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
           AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
"""
