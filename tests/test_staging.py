import os

import pytest

from marketlens.plans import facts, revenue, staging
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables
from tests.helpers import assert_same_rows, duckdb_rows


def _same(a, b):
    """Same rows; floating aggregates may differ in the last bits between runs."""
    assert sorted(a.columns) == sorted(b.columns)
    assert_same_rows(a.collect(), b.select(*a.columns).collect(), rel=1e-12, abs_=1e-9)


def _tables(store, names):
    return {n: store.read(n) for n in names}


def test_stage_counts_and_read_back(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    versions = staging.stage_clean_tables(spark, sf0001, store)
    counts = staging.row_counts(spark, versions).collect()
    assert_same_rows(counts, duckdb_rows(sf0001, staging.STAGE_CLEAN_TABLES_SQL))
    plans = staging.staged_frames(load_tables(spark, sf0001))
    for name, plan in plans.items():
        back = store.read(name)
        assert back.schema == plan.schema
        _same(back, plan)


def test_report_publishes_query_results(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    versions = staging.marketplace_report(spark, sf0001, store)
    assert list(versions) == list(staging.PUBLISHED_TABLES)
    assert_same_rows(staging.row_counts(spark, versions).collect(), duckdb_rows(sf0001, staging.MARKETPLACE_REPORT_SQL))
    _same(store.read("seller_customer_distance"), facts.run_seller_customer_distance(spark, sf0001))
    _same(store.read("seller_average_distance"), facts.run_seller_average_distance(spark, sf0001))
    _same(store.read("Question_2_pivot_1"), revenue.run_revenue_pivot(spark, sf0001))
    _same(store.read("Question_2_pivot_2"), revenue.run_revenue_share_pivot(spark, sf0001))


def test_restart_after_stop_replaces_partial_and_stale_tables(spark, data_root, scratch):
    small, target = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    names = list(staging.STAGED_INPUTS) + list(staging.PUBLISHED_TABLES)

    clean_root = os.path.join(scratch, "clean")
    staging.marketplace_report(spark, target, TableStore(spark, clean_root))
    expected = _tables(TableStore(spark, clean_root), names)

    # A stopped run: complete tables of another input, plus partial folders
    # that never committed.
    root = os.path.join(scratch, "stopped")
    store = TableStore(spark, root)
    staging.marketplace_report(spark, small, store)
    for name in ("orders_df", "Question_2_pivot_2"):
        partial = os.path.join(root, name, "v=9999999999999-00-partial")
        os.makedirs(partial)
        with open(os.path.join(partial, "part-00000.parquet"), "wb") as fh:
            fh.write(b"not a finished file")

    first = staging.marketplace_report(spark, target, store, reuse=True)
    got = _tables(store, names)
    for name in names:
        _same(got[name], expected[name])

    second = staging.marketplace_report(spark, target, store, reuse=True)
    assert second == first
    third = staging.marketplace_report(spark, target, store)
    for name in names:
        _same(store.read(name), expected[name])
    assert set(third) == set(first)


def test_staging_fails_on_declared_schema_mismatch(spark, sf0001, scratch):
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    for name in ("customers", "order_items", "payments", "shop_orders", "products", "category_translation", "geolocation", "reviews"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(bad, f"{name}.parquet"))
    sellers = spark.read.parquet(os.path.join(sf0001, "sellers.parquet"))
    sellers.withColumn("seller_zip_code_prefix", sellers.seller_zip_code_prefix.cast("string")).write.parquet(
        os.path.join(bad, "sellers.parquet")
    )
    with pytest.raises(ValueError, match="seller_zip_code_prefix"):
        staging.stage_clean_tables(spark, bad, TableStore(spark, os.path.join(scratch, "out")))


def test_what_belongs_to_an_order_is_joined_without_a_shuffle(spark, sf0001, scratch, capsys):
    store = TableStore(spark, scratch)
    staging.stage_clean_tables(spark, sf0001, store)
    # A later session knows the buckets from the stored versions alone.
    staged = staging.read_staged(TableStore(spark.newSession(), scratch))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for session in (spark, staged["orders_df"].sparkSession):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        points = facts.party_points(staged["customer_df"], staged["seller_df"], staged["geolocation_df"])
        paid = revenue.payments_per_order(staged["order_payment_df"])
        joined = facts.paid_facts(staged["order_item_df"], staged["orders_df"], paid, points)
        joined.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Bucketed: true") == 3 and "hashpartitioning(customer_id" in plan
    assert "hashpartitioning(order_id" not in plan
    _same(joined.drop("order_paid"), facts.run_shipment_facts(spark, sf0001))
