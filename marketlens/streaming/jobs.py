"""Streaming versions of the order, item, payment and geolocation reports.

Each ``*_stream`` function turns a streaming frame (any source) into the
streaming result; each ``run_*`` function streams a stored table through it,
writes the result with exactly-once sinks and returns the final table. Called
again, it continues from its checkpoint and reads only files that are new,
unless files it has read or tables it joins have changed; then it starts afresh.
``files_per_trigger`` sets the size of a micro-batch. Aggregates are upserted by key per micro-batch (``update``
output mode, so only changed groups are written); appends use the file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.time import instant_to_ntz, ntz_to_instant
from marketlens.plans.cleaning import clean_orders, clean_sellers, zip_centroids
from marketlens.plans.facts import (
    SELLER_CUSTOMER_DISTANCE_SQL,
    fact_dimensions,
    facts_from_dimensions,
    seller_customer_distance,
)
from marketlens.session import checkpoint_dir, work_root
from marketlens.sources.schemas import ORDER_ITEMS, RAW_SCHEMAS
from marketlens.sources.store import TableStore, job_folder
from marketlens.sources.tables import load_tables, table_path
from marketlens.streaming.sinks import run_available, stream_table, upsert_batch

# Lateness the order stream is known to respect: rows arrive up to 40 days
# behind newer rows; one more day of margin keeps the boundary inside.
ORDER_LATENESS = "41 days"


def order_status_counts_stream(orders: DataFrame) -> DataFrame:
    """Running order count per status; a null status is its own group."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))


def hourly_order_counts_stream(orders: DataFrame, lateness: str | None = None) -> DataFrame:
    """Orders per tumbling purchase hour, every late row included.

    The state is one count per hour (under 9,000 a year, whatever the order
    volume), so by default no watermark is set and no row is ever too late.
    Passing ``lateness`` (for example ``ORDER_LATENESS``) sets a watermark so
    hours older than that are finalised and their state dropped; rows later
    than that are then ignored.
    """
    events = orders.filter(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "_event", ntz_to_instant(F.col("order_purchase_timestamp"))
    )
    if lateness is not None:
        events = events.withWatermark("_event", lateness)
    return (
        events.groupBy(F.window("_event", "1 hour"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .select(instant_to_ntz(F.col("window.start")).alias("window_start"), "order_count")
    )


def item_revenue_by_state_stream(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Running item count and price per seller state, items joined to clean
    sellers (cleaning an already clean table changes nothing)."""
    dim = clean_sellers(sellers).select("seller_id", "seller_state")
    return (
        items.join(dim, "seller_id")
        .groupBy("seller_state")
        .agg(F.count(F.lit(1)).alias("item_count"), F.sum("price").alias("price_total"))
    )


def dedup_order_items_stream(items: DataFrame) -> DataFrame:
    """Each (order_id, order_item_id) once: the first row seen; later copies dropped.

    The state holds every item key seen; for very long streams use the
    RocksDB state store so it lives on local disk rather than in memory.
    """
    return items.dropDuplicates(["order_id", "order_item_id"])


def zip_centroids_stream(geolocation: DataFrame) -> DataFrame:
    """Running mean latitude and longitude per zip prefix."""
    return zip_centroids(geolocation)


def daily_payments_stream(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows and value per purchase day, payments matched to orders."""
    days = orders.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
    return (
        payments.join(days, "order_id")
        .groupBy("purchase_date")
        .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("payment_value").alias("value_total"))
    )


def item_distance_dimensions(tables) -> tuple[DataFrame, DataFrame]:
    """The fixed sides of the item-distance stream, computed once.

    A stream-static join re-reads its static side in every micro-batch;
    checkpointing the clean orders and sellers with their centroids to
    the shared checkpoint folder means each batch reads those small tables
    instead of re-aggregating the geolocation samples.
    """
    dims = fact_dimensions(
        clean_orders(tables["shop_orders"]),
        tables["customers"],
        clean_sellers(tables["sellers"]),
        zip_centroids(tables["geolocation"]),
    )
    return tuple(d.checkpoint() for d in dims)


def item_distances_stream(items: DataFrame, dimensions) -> DataFrame:
    """Distance of each arriving item, enriched from fixed dimensions
    (see ``item_distance_dimensions``)."""
    return seller_customer_distance(facts_from_dimensions(items, dimensions))


#: Consecutive rows of a file whose running maximum one task takes.
ARRIVAL_RANGE = 100_000


def with_arrival(stream: DataFrame) -> DataFrame:
    """Add each row's place in the order of arrival: its file (``_file``, older
    files first) and its row in that file (``_row``)."""
    file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return stream.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))


def late_order_alert_batch(store: TableStore, threshold_hours: float):
    """A ``foreachBatch`` function flagging orders stamped more than
    ``threshold_hours`` before the newest order that arrived before them.

    Rows carry their arrival (see ``with_arrival``). The newest timestamp of
    earlier batches is the only state: a one-row table versioned per batch.
    Within a batch, files are cut into ranges of rows, so a running maximum
    is taken in many tasks. Alerts of a batch are written before its state, and
    a batch whose state is already committed is skipped, so a replayed batch
    neither loses nor repeats alerts.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        state_name = "newest_seen"
        latest = store.latest(state_name)
        tag = TableStore.fingerprint_of(latest) if latest else None
        if tag and tag[1:].isdigit() and int(tag[1:]) >= batch_id:
            return
        previous = store.read_version(latest).first()["newest"] if latest else None
        ts = F.col("order_purchase_timestamp")
        rows = batch.withColumn("_range", F.struct("_file", F.floor(F.col("_row") / ARRIVAL_RANGE)))
        before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = rows.groupBy("_range").agg(F.max(ts).alias("_newest"))
        ranges = ranges.select("_range", F.max("_newest").over(before).alias("_before"))
        within = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        seen = rows.withColumn("_within", F.max(ts).over(within)).join(ranges, "_range")
        carried = F.lit(None if previous is None else previous.isoformat(sep=" ")).cast("timestamp_ntz")
        seen = seen.withColumn("newest_seen_timestamp", F.greatest(carried, "_before", "_within"))
        lag = F.timestamp_diff("MICROSECOND", ts, F.col("newest_seen_timestamp")) / F.lit(3.6e9)
        alerts = seen.filter(lag > threshold_hours).select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            "newest_seen_timestamp",
            lag.alias("lag_hours"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        store.write(f"late_alerts/batch={batch_id:010d}", alerts)
        newest = batch.agg(F.max(ts).alias("newest")).first()["newest"]
        if previous is not None and (newest is None or newest < previous):
            newest = previous
        state = batch.sparkSession.createDataFrame([(newest,)], "newest timestamp_ntz")
        store.write(state_name, state, fingerprint=f"b{batch_id:010d}")

    return apply


# Runs over a folder of raw tables ------------------------------------------


def _open(spark: SparkSession, base_dir: str, job: str, table: str, files_per_trigger: int | None, joined=()):
    """The stored table as a stream, and the folder of the job over it and the
    tables ``joined`` to it."""
    path = table_path(base_dir, table)
    stream = stream_table(spark, path, RAW_SCHEMAS[table], max_files_per_trigger=files_per_trigger)
    return stream, job_folder(spark, f"{work_root(spark)}/streams", job, path, [table_path(base_dir, t) for t in joined])


def _upsert_run(spark, stream: DataFrame, run_dir: str, name: str, keys) -> DataFrame:
    store = TableStore(spark, f"{run_dir}/tables", keep=2)
    run_available(stream, f"{run_dir}/checkpoint", foreach_batch=upsert_batch(store, name, keys))
    return store.read(name)


def run_stream_order_status_counts(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "order_status_counts", "shop_orders", files_per_trigger)
    return _upsert_run(spark, order_status_counts_stream(stream), run_dir, "counts", ["order_status"])


def run_stream_hourly_order_counts(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "hourly_order_counts", "shop_orders", files_per_trigger)
    return _upsert_run(spark, hourly_order_counts_stream(stream), run_dir, "hourly", ["window_start"])


def run_stream_item_revenue_by_state(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "item_revenue_by_state", "order_items", files_per_trigger, ["sellers"])
    # The static side is cleaned once per run, not in every micro-batch.
    checkpoint_dir(spark)
    sellers = clean_sellers(load_tables(spark, base_dir)["sellers"]).checkpoint()
    return _upsert_run(spark, item_revenue_by_state_stream(stream, sellers), run_dir, "revenue", ["seller_state"])


def run_stream_zip_centroids(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "zip_centroids", "geolocation", files_per_trigger)
    return _upsert_run(
        spark, zip_centroids_stream(stream), run_dir, "centroids", ["geolocation_zip_code_prefix"]
    )


def run_stream_daily_payments(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "daily_payments", "payments", files_per_trigger, ["shop_orders"])
    # Only the two columns the join needs, written once per run.
    checkpoint_dir(spark)
    orders = load_tables(spark, base_dir)["shop_orders"].select("order_id", "order_purchase_timestamp").checkpoint()
    out = _upsert_run(spark, daily_payments_stream(stream, orders), run_dir, "daily", ["purchase_date"])
    return out.withColumn("value_total", F.coalesce("value_total", F.lit(0.0)))


def run_stream_dedup_order_items(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "dedup_order_items", "order_items", files_per_trigger)
    run_available(dedup_order_items_stream(stream), f"{run_dir}/checkpoint", output_mode="append", path=f"{run_dir}/out")
    return spark.read.schema(ORDER_ITEMS).parquet(f"{run_dir}/out")


def run_stream_item_distances(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    joined = ["shop_orders", "customers", "sellers", "geolocation"]
    stream, run_dir = _open(spark, base_dir, "item_distances", "order_items", files_per_trigger, joined)
    checkpoint_dir(spark)
    dims = item_distance_dimensions(load_tables(spark, base_dir))
    run_available(
        item_distances_stream(stream, dims), f"{run_dir}/checkpoint", output_mode="append", path=f"{run_dir}/out"
    )
    return spark.read.parquet(f"{run_dir}/out")


def run_stream_late_order_alerts(
    spark: SparkSession, base_dir: str, threshold_hours: float = 24.0, files_per_trigger: int | None = None
) -> DataFrame:
    stream, run_dir = _open(spark, base_dir, "late_order_alerts", "shop_orders", files_per_trigger)
    store = TableStore(spark, f"{run_dir}/tables", keep=2)
    run_available(with_arrival(stream), f"{run_dir}/checkpoint", foreach_batch=late_order_alert_batch(store, threshold_hours))
    return read_alerts(spark, store)


ALERT_SCHEMA = (
    "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "newest_seen_timestamp timestamp_ntz, lag_hours double, batch_id long"
)


def read_alerts(spark: SparkSession, store: TableStore) -> DataFrame:
    paths = [p for p in (store.latest(n) for n in store.tables("late_alerts")) if p]
    if not paths:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(*paths)



# DuckDB SQL stating each stream's final result after all rows (test oracles).

STREAM_ORDER_STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS count FROM shop_orders GROUP BY 1"

STREAM_HOURLY_ORDER_COUNTS_SQL = """
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start, count(*) AS order_count
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_ITEM_REVENUE_BY_STATE_SQL = r"""
SELECT s.seller_state, count(*) AS item_count, sum(i.price) AS price_total
FROM order_items i JOIN (
  SELECT regexp_replace(seller_id, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_id,
         regexp_replace(seller_state, '[ \t\n\x0B\f\r]+', ' ', 'g') AS seller_state FROM sellers
) s ON i.seller_id = s.seller_id
GROUP BY 1
"""

STREAM_DEDUP_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

STREAM_ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM geolocation GROUP BY 1
"""

STREAM_DAILY_PAYMENTS_SQL = """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, count(*) AS payment_count,
       coalesce(sum(p.payment_value), 0) AS value_total
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id GROUP BY 1
"""

STREAM_ITEM_DISTANCES_SQL = SELLER_CUSTOMER_DISTANCE_SQL
