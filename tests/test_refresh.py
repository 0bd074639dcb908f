"""The report kept current by loads: equal to a full run after each of them."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import facts, refresh, revenue, staging
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables
from tests.helpers import assert_matches_sql, assert_same_rows


def test_every_month_matches_sql(spark, odd_dir, monkeypatch):
    first = refresh.run_report_monthly_refresh(spark, odd_dir)
    assert_matches_sql(first, odd_dir, refresh.REPORT_MONTHLY_REFRESH_SQL)
    with monkeypatch.context() as idle:
        idle.setattr(refresh, "paid_facts", None)  # nothing is joined again
        again = refresh.run_report_monthly_refresh(spark, odd_dir)
    assert_same_rows(again.collect(), first.collect())


def _assert_published(report, tables):
    full = facts.facts_from_raw(tables)
    earned = revenue.revenue_from_raw(tables)
    expected = {
        "seller_customer_distance": facts.seller_customer_distance(full),
        "seller_average_distance": facts.seller_average_distance(full),
        "Question_2_pivot_1": staging.storable(revenue.revenue_pivot(earned)),
        "Question_2_pivot_2": staging.storable(revenue.revenue_share_pivot(earned)),
    }
    assert set(expected) == set(staging.PUBLISHED_TABLES)
    for name, table in expected.items():
        got = report.read(name)
        assert sorted(got.columns) == sorted(table.columns)
        assert_same_rows(got.select(*table.columns).collect(), table.collect(), rel=1e-9, abs_=1e-6)


def test_a_new_file_of_items_is_all_that_is_joined(spark, sf001, scratch):
    tables = load_tables(spark, sf001)
    items = tables["order_items"]
    # The last sixteenth of items by order arrives late, for orders already there.
    late = F.substring("order_id", 1, 1) == "f"
    store = TableStore(spark, scratch)
    report = refresh.ReportRefresh(store, tables, "one")
    context = {"orders": tables["shop_orders"], "payments": tables["payments"]}
    assert report.apply("first", items.filter(~late), **context)
    _assert_published(report, {**tables, "order_items": items.filter(~late)})

    # A later run goes on from what is stored.
    report = refresh.ReportRefresh(TableStore(spark, scratch), tables, "one")
    assert report.apply("second", items.filter(late), **context)
    _assert_published(report, tables)
    new = store.read("facts/second")
    assert 0 < new.count() == facts.facts_from_raw(tables).filter(late).count()

    versions = {name: store.versions(f"published/{name}") for name in staging.PUBLISHED_TABLES}
    assert not report.apply("second", items, **context)
    assert versions == {name: store.versions(f"published/{name}") for name in staging.PUBLISHED_TABLES}


def test_a_stopped_load_starts_again(spark, sf0001, scratch, monkeypatch):
    tables = load_tables(spark, sf0001)
    context = {"orders": tables["shop_orders"], "payments": tables["payments"]}
    report = refresh.ReportRefresh(TableStore(spark, scratch), tables, "one")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "revenue_from_paid_facts", stop)
        with pytest.raises(RuntimeError):
            report.apply("only", tables["order_items"], **context)
    report = refresh.ReportRefresh(TableStore(spark, scratch), tables, "one")
    assert not report.applied and report.apply("only", tables["order_items"], **context)
    _assert_published(report, tables)
