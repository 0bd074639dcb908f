"""Hot keys: one seller and one group of copies each hold a third of the rows."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import facts, revenue
from marketlens.sources import schemas


@pytest.fixture()
def skewed_tables(spark, sf001):
    from marketlens.sources.tables import load_tables

    t = load_tables(spark, sf001)
    base = t["order_items"]
    n = base.count()
    hot_seller = base.limit(1).select("seller_id").first()[0]
    # Made-up rows: the first item re-sent n/2 times (one group of copies),
    # and n/2 more items of one seller spread over existing orders.
    copies = base.limit(1).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("_k")
    hot = base.withColumn("seller_id", F.lit(hot_seller)).withColumn("order_item_id", F.col("order_item_id") + 1000)
    hot = hot.unionByName(hot.withColumn("order_item_id", F.col("order_item_id") + 1000)).limit(n // 2)
    items = base.unionByName(copies).unionByName(hot)
    tables = dict(t)
    tables["order_items"] = items.select(*schemas.ORDER_ITEMS.fieldNames())
    return tables, hot_seller


def test_hot_seller_join_is_split_and_results_stay_exact(spark, skewed_tables):
    tables, hot_seller = skewed_tables
    expected = {
        (r[0], r[1]): (r[2], r[3])
        for r in revenue.item_revenue_by_state_category(tables).select(
            "seller_state", "product_category_name", "item_count", "price_total"
        ).collect()
    }
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = revenue.item_revenue_by_state_category(tables).select(
            "seller_state", "product_category_name", "item_count", "price_total"
        )
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    got = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert got.keys() == expected.keys()
    for key, (count, price) in got.items():
        assert count == expected[key][0]
        assert abs(price - expected[key][1]) <= 1e-6 * max(1.0, abs(price))


def test_distinct_facts_split_a_hot_seller(spark, skewed_tables):
    tables, _ = skewed_tables
    expected = facts.facts_from_raw(tables).dropDuplicates()
    rows = sorted(r[:2] + (r["seller_id"],) for r in expected.collect())
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = facts.facts_from_raw(tables, distinct=True)
        found = sorted(r[:2] + (r["seller_id"],) for r in got.collect())
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
    assert found == rows
