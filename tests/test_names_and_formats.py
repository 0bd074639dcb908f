"""Marketplace data as exports really hold it: timestamp styles, empty text,
names that differ only in case, and missing beside invalid coordinates."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.geo import great_circle_km
from marketlens.operators.reshape import storable
from marketlens.plans import revenue as revenue_plans
from marketlens.plans.revenue import revenue_pivot, revenue_share_pivot
from marketlens.sources.jdbc import JdbcConnection, bounds_query, part_conditions, quantile_cuts, split_options
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.store import path_fingerprints
from marketlens.sources.tables import load_tables


def test_tables_from_csv_exports(spark, scratch):
    # Made-up export rows.
    fields = RAW_SCHEMAS["shop_orders"].fieldNames()
    with open(os.path.join(scratch, "shop_orders.csv"), "w") as f:
        f.write(",".join(fields) + "\n")
        f.write('o1,c1,"",2017-10-02 10:56:33,2017-10-02T11:07:15,,,2017-10-18 00:00:00\n')
    row = load_tables(spark, scratch)["shop_orders"].first()
    assert str(row.order_purchase_timestamp) == "2017-10-02 10:56:33"
    assert row.order_status == "" and row.order_delivered_carrier_date is None


def test_pivots_take_any_state_and_category(spark, scratch):
    rows = [("SP", "a.b", 3.0), ("sp", "a.b", 1.0), ("SP ", "toys", 2.0), ("SP", "toys", 1.0)]
    revenue = spark.createDataFrame(rows, "seller_state string, product_category_name string, total_revenue double")
    wide = revenue_pivot(revenue)
    cells = {r[0]: dict(zip(wide.columns[1:], r[1:])) for r in wide.collect()}
    assert cells == {"a.b": {"SP": 3.0, "SP ": 0.0, "sp": 1.0}, "toys": {"SP": 1.0, "SP ": 2.0, "sp": 0.0}}
    shares = revenue_share_pivot(revenue)
    cells = {r[0]: dict(zip(shares.columns[1:], r[1:])) for r in shares.collect()}
    assert cells["SP"] == {"a.b": 75.0, "toys": 25.0} and cells["sp"] == {"a.b": 100.0, "toys": 0.0}
    path = os.path.join(scratch, "pivot")
    storable(wide).write.parquet(path)
    assert spark.read.parquet(path).count() == 2


def test_pivots_over_a_folder_can_be_written(spark, scratch, monkeypatch):
    rows = [("MG", "toys", 3.0), ("mg", "Toys", 1.0), ("mg_2", "toys", 2.0)]
    revenue = spark.createDataFrame(rows, "seller_state string, product_category_name string, total_revenue double")
    monkeypatch.setattr(revenue_plans, "_materialised_revenue", lambda *_: revenue)
    for run in (revenue_plans.run_revenue_pivot, revenue_plans.run_revenue_share_pivot):
        run(spark, scratch).write.parquet(f"{scratch}/{run.__name__}")
    wide = spark.read.parquet(f"{scratch}/run_revenue_pivot")
    assert wide.columns == ["product_category_name", "MG", "mg_3", "mg_2"]
    assert sorted(map(tuple, wide.collect())) == [("Toys", 0.0, 1.0, 0.0), ("toys", 3.0, 0.0, 2.0)]


def test_null_coordinate_beside_nan_gives_null(spark):
    df = spark.createDataFrame([(None, float("nan")), (1.0, float("nan"))], "a double, b double")
    got = [r[0] for r in df.select(great_circle_km("a", "b", F.lit(0.0), F.lit(0.0))).collect()]
    assert got[0] is None and got[1] != got[1]


@pytest.mark.parametrize("lo, hi, bounds", [(12.5, 99.2, ("12", "100")), (-3, 7, ("-3", "7")), (4, 4, None), (None, None, None)])
def test_jdbc_bounds_are_whole_numbers(lo, hi, bounds):
    options = split_options("price", lo, hi, 8)
    assert options == {} if bounds is None else (options["lowerBound"], options["upperBound"]) == bounds
    assert bounds_query(JdbcConnection("jdbc:x"), "t", "price") == 'SELECT MIN("price") AS lo, MAX("price") AS hi FROM "t"'


def test_parts_of_a_read_are_even_and_miss_no_row(spark):
    # Most values lie close together, a few far out, and some are null.
    rows = spark.range(20_000).selectExpr("CASE WHEN id % 1000 <> 7 THEN exp(id / 2000.0) END AS price", "id")
    parts = part_conditions("price", quantile_cuts(rows, "price", 8))
    found = [{r.id for r in rows.filter(part).select("id").collect()} for part in parts]
    assert len(parts) == 8 and sum(map(len, found)) == 20_000 == len(set().union(*found))
    assert max(map(len, found)) < 2 * min(map(len, found))


@pytest.mark.parametrize("value,parts", [("NULL", 1), ("5", 2), ("id % 2", 3)])
def test_parts_of_few_values(spark, value, parts):
    rows = spark.range(100).selectExpr(f"CAST({value} AS INT) AS price")
    conditions = part_conditions("price", quantile_cuts(rows, "price", 4))
    assert len(conditions) <= parts and sum(rows.filter(c).count() for c in conditions) == 100


def test_fingerprints_follow_the_files(spark, scratch):
    inputs = {"a": [f"{scratch}/a b+c", f"{scratch}/none"], "b": [f"{scratch}/none"]}
    before = path_fingerprints(spark, inputs)
    spark.range(3).write.parquet(f"{scratch}/a b+c")
    written = path_fingerprints(spark, inputs)
    assert written["a"] != before["a"] and written["b"] == before["b"] and written == path_fingerprints(spark, inputs)
    spark.range(3).write.mode("append").parquet(f"{scratch}/a b+c")
    assert path_fingerprints(spark, inputs)["a"] != written["a"]
