import datetime as dt

import pyarrow.parquet as pq
import os
import shutil

import pytest

from marketlens.sources.schemas import GEOLOCATION, ORDER_ITEMS, ORDERS, PAYMENTS
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables, table_path
from marketlens.streaming import jobs
from marketlens.streaming.sinks import run_available, stream_table, upsert_batch
from tests.helpers import assert_matches_sql, assert_same_rows, duckdb_rows
from tests.replay import replay_files, replay_source

CASES = [
    (jobs.run_stream_order_status_counts, jobs.STREAM_ORDER_STATUS_COUNTS_SQL),
    (jobs.run_stream_hourly_order_counts, jobs.STREAM_HOURLY_ORDER_COUNTS_SQL),
    (jobs.run_stream_item_revenue_by_state, jobs.STREAM_ITEM_REVENUE_BY_STATE_SQL),
    (jobs.run_stream_dedup_order_items, jobs.STREAM_DEDUP_ORDER_ITEMS_SQL),
    (jobs.run_stream_zip_centroids, jobs.STREAM_ZIP_CENTROIDS_SQL),
    (jobs.run_stream_daily_payments, jobs.STREAM_DAILY_PAYMENTS_SQL),
    (jobs.run_stream_item_distances, jobs.STREAM_ITEM_DISTANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-9)


def _stop_and_resume(spark, base, scratch, table, schema, build, keys, sql):
    """Stream the first half of the slices, stop, let the rest arrive, resume."""
    staged = os.path.join(scratch, "all")
    replay_files(spark, table_path(base, table), staged, 6)
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    store = TableStore(spark, os.path.join(scratch, "tables"))
    checkpoint = os.path.join(scratch, "checkpoint")

    def run():
        stream = stream_table(spark, replay_source(live), schema, max_files_per_trigger=1)
        run_available(build(stream), checkpoint, foreach_batch=upsert_batch(store, "out", keys))

    for i in range(3):
        shutil.copytree(os.path.join(staged, f"part-{i:05d}"), os.path.join(live, f"part-{i:05d}"))
    run()
    for i in range(3, 6):
        shutil.copytree(os.path.join(staged, f"part-{i:05d}"), os.path.join(live, f"part-{i:05d}"))
    run()
    run()
    assert_same_rows(store.read("out").collect(), duckdb_rows(base, sql), rel=1e-9)


def test_status_counts_resume_without_loss_or_double_count(spark, sf001, scratch):
    _stop_and_resume(spark, sf001, scratch, "shop_orders", ORDERS, jobs.order_status_counts_stream,
                     ["order_status"], jobs.STREAM_ORDER_STATUS_COUNTS_SQL)


def test_hourly_counts_resume_with_late_rows(spark, sf001, scratch):
    _stop_and_resume(spark, sf001, scratch, "shop_orders", ORDERS, jobs.hourly_order_counts_stream,
                     ["window_start"], jobs.STREAM_HOURLY_ORDER_COUNTS_SQL)


def test_centroids_resume(spark, sf001, scratch):
    _stop_and_resume(spark, sf001, scratch, "geolocation", GEOLOCATION, jobs.zip_centroids_stream,
                     ["geolocation_zip_code_prefix"], jobs.STREAM_ZIP_CENTROIDS_SQL)


def test_daily_payments_resume(spark, sf001, scratch):
    orders = load_tables(spark, sf001)["shop_orders"]
    _stop_and_resume(spark, sf001, scratch, "payments", PAYMENTS,
                     lambda s: jobs.daily_payments_stream(s, orders).fillna(0.0, ["value_total"]),
                     ["purchase_date"], jobs.STREAM_DAILY_PAYMENTS_SQL)


def test_dedup_append_resume_emits_each_item_once(spark, odd_dir, scratch):
    staged = os.path.join(scratch, "all")
    replay_files(spark, table_path(odd_dir, "order_items"), staged, 4)
    live = os.path.join(scratch, "live")
    out = os.path.join(scratch, "out")
    checkpoint = os.path.join(scratch, "checkpoint")
    for i in range(4):
        shutil.copytree(os.path.join(staged, f"part-{i:05d}"), os.path.join(live, f"part-{i:05d}"))
        stream = stream_table(spark, replay_source(live), ORDER_ITEMS, max_files_per_trigger=1)
        run_available(jobs.dedup_order_items_stream(stream), checkpoint, output_mode="append", path=out)
    got = spark.read.schema(ORDER_ITEMS).parquet(out)
    assert_same_rows(got.collect(), duckdb_rows(odd_dir, jobs.STREAM_DEDUP_ORDER_ITEMS_SQL))


def test_late_order_alerts_flag_only_late_rows(spark, sf001):
    alerts = jobs.run_stream_late_order_alerts(spark, sf001).collect()
    # The table is one file, so its row order is the order of arrival.
    orders = pq.read_table(f"{sf001}/shop_orders.parquet", columns=["order_id", "order_purchase_timestamp"]).to_pylist()
    newest, late = None, []
    for o in orders:
        at = o["order_purchase_timestamp"]
        if newest and at and newest - at > dt.timedelta(hours=24):
            late.append(o["order_id"])
        newest = max(filter(None, (newest, at)), default=None)
    assert late and sorted(a.order_id for a in alerts) == sorted(late)
    for a in alerts:
        assert a.lag_hours > 24
        assert a.order_purchase_timestamp < a.newest_seen_timestamp


def test_second_call_reads_only_new_files(spark, sf001, scratch):
    base = os.path.join(scratch, "live")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    table = f"{base}/shop_orders.parquet"
    orders.limit(100).coalesce(1).write.parquet(table)
    assert sum(r["count"] for r in jobs.run_stream_order_status_counts(spark, base).collect()) == 100
    orders.limit(50).coalesce(1).write.mode("append").parquet(table)
    assert sum(r["count"] for r in jobs.run_stream_order_status_counts(spark, base).collect()) == 150
    folder = os.path.join(jobs.job_folder(spark, f"{jobs.work_root(spark)}/streams", "order_status_counts", table), "checkpoint", "commits")
    assert {"0", "1"} <= set(os.listdir(folder.removeprefix("file:")))


def test_store_keeps_the_last_versions_it_wrote(spark, scratch):
    store = TableStore(spark, scratch, keep=2)
    TableStore(spark, scratch).write("t", spark.range(1))
    for n in (2, 3, 4):
        store.write("t", spark.range(n))
    assert [store.read_version(v).count() for v in store.versions("t")] == [1, 3, 4]


def test_changed_joined_table_starts_afresh(spark, sf0001, scratch):
    base = os.path.join(scratch, "tables")
    os.mkdir(base)
    for name in os.listdir(sf0001):
        shutil.copyfile(os.path.join(sf0001, name), os.path.join(base, name))
    before = jobs.run_stream_item_revenue_by_state(spark, base).collect()
    sellers = pq.read_table(os.path.join(sf0001, "sellers.parquet"))
    at = sellers.column_names.index("seller_state")
    pq.write_table(sellers.set_column(at, "seller_state", [["XX"] * len(sellers)]), os.path.join(base, "sellers.parquet"))
    after = jobs.run_stream_item_revenue_by_state(spark, base).collect()
    assert [r.seller_state for r in after] == ["XX"]
    assert after[0].item_count == sum(r.item_count for r in before)


def test_rewritten_folder_starts_afresh(spark, sf0001, scratch):
    table = os.path.join(scratch, "shop_orders.parquet")
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    for n in (30, 20, 10):
        orders.limit(n).write.mode("overwrite").parquet(table)
        for _ in range(2):
            assert sum(r["count"] for r in jobs.run_stream_order_status_counts(spark, scratch).collect()) == n
