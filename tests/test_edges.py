"""Edge cases, properties and plan shape of the core operators."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.geo import great_circle_km
from marketlens.operators.aggregates import missing_profile
from marketlens.operators.reshape import pivot_wide
from marketlens.plans import cleaning, facts, quality, revenue
from marketlens.sources.tables import load_tables

NAN = float("nan")


def _distance_rows(spark, rows, clamp=True):
    df = spark.createDataFrame(rows, "a1 double, b1 double, a2 double, b2 double")
    return [r[0] for r in df.select(great_circle_km("a1", "b1", "a2", "b2", clamp=clamp)).collect()]


def _reference_km(a1, b1, a2, b2):
    if a1 == a2 and b1 == b2:
        return 0.0
    r1, r2 = math.radians(a1), math.radians(a2)
    x = math.sin(r1) * math.sin(r2) + math.cos(r1) * math.cos(r2) * math.cos(math.radians(b2) - math.radians(b1))
    return 6371.0 * math.acos(max(-1.0, min(1.0, x)))


def test_distance_special_values(spark):
    got = _distance_rows(
        spark,
        [(1.0, 2.0, 1.0, 2.0), (None, 2.0, 1.0, 2.0), (NAN, 2.0, 1.0, 2.0), (NAN, NAN, NAN, NAN),
         (0.0, 0.0, 0.0, 180.0), (-23.5, -46.6, -23.5, -46.6)],
    )
    assert got[0] == 0.0
    assert got[1] is None
    assert math.isnan(got[2]) and math.isnan(got[3])
    assert math.isclose(got[4], 6371.0 * math.pi, rel_tol=1e-12)
    assert got[5] == 0.0


def test_unclamped_distance_is_the_raw_formula(spark):
    got = _distance_rows(spark, [(-23.5, -46.6, -23.5, -46.6), (1.0, 2.0, 3.0, 4.0)], clamp=False)
    assert got[0] == 0.0 or math.isnan(got[0]) or got[0] < 1e-3
    assert math.isclose(got[1], _reference_km(1.0, 2.0, 3.0, 4.0), rel_tol=1e-9)


coords = st.tuples(
    st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False),
    st.floats(-90, 90, allow_nan=False), st.floats(-180, 180, allow_nan=False),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(coords, min_size=1, max_size=60))
def test_distance_is_symmetric_bounded_and_exact(spark, points):
    forward = _distance_rows(spark, points)
    backward = _distance_rows(spark, [(a2, b2, a1, b1) for a1, b1, a2, b2 in points])
    for (a1, b1, a2, b2), f, b in zip(points, forward, backward):
        assert f == b
        assert 0.0 <= f <= 6371.0 * math.pi + 1e-9
        want = _reference_km(a1, b1, a2, b2)
        assert math.isclose(f, want, rel_tol=1e-6) or abs(f - want) < 1e-3


def test_text_nan_is_not_missing(spark):
    # Made-up rows: a string that reads "NaN" next to a real NaN.
    df = spark.createDataFrame([("NaN", NAN), (None, 1.0), ("x", None)], "s string, d double")
    row = missing_profile(df).first()
    assert row.s == 1 and row.d == 2


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    for once, twice in [
        (cleaning.clean_sellers(t["sellers"]), cleaning.clean_sellers(cleaning.clean_sellers(t["sellers"]))),
        (cleaning.clean_sellers(t["sellers"], trim=True),
         cleaning.clean_sellers(cleaning.clean_sellers(t["sellers"], trim=True), trim=True)),
        (cleaning.clean_orders(t["shop_orders"]), cleaning.clean_orders(cleaning.clean_orders(t["shop_orders"]))),
    ]:
        assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_whitespace_rules(spark):
    # Made-up seller rows with tabs, runs of spaces and outer blanks.
    df = spark.createDataFrame([("s1", 1, "  a \t b ", "SP "), ("s2", 2, " \t\r\n ", "sp")],
                               "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string")
    kept = {r.seller_id: (r.seller_city, r.seller_state) for r in cleaning.clean_sellers(df).collect()}
    trimmed = {r.seller_id: (r.seller_city, r.seller_state) for r in cleaning.clean_sellers(df, trim=True).collect()}
    assert kept == {"s1": (" a b ", "SP "), "s2": (" ", "sp")}
    assert trimmed == {"s1": ("a b", "SP"), "s2": ("", "sp")}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_core_results_do_not_depend_on_ansi(spark, odd_dir, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        t = load_tables(spark, odd_dir)
        f = facts.facts_from_raw(t)
        means = sorted(facts.seller_average_distance(f).collect(), key=lambda r: r[0])
        share = revenue.revenue_share_long(revenue.revenue_from_raw(t)).collect()
        profile = quality.product_missing_profile(t["products"], t["category_translation"]).collect()
        fallback = facts.fallback_distance(f).first()[0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert len(means) > 0 and len(share) > 0 and len(profile) == 2
    assert fallback is None or fallback >= 0
    for r in share:
        assert r.percentage_of_revenue is None or 0 <= r.percentage_of_revenue <= 100 + 1e-9


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [facts.run_seller_customer_distance, facts.run_seller_average_distance, revenue.run_revenue_by_state_category,
     cleaning.run_clean_sellers, cleaning.run_clean_products, quality.run_table_missing_profile],
)
def test_core_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _physical_plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_pivot_with_given_values_builds_without_a_job(spark, sf0001):
    t = load_tables(spark, sf0001)
    rev = revenue.revenue_from_raw(t)
    sc = spark.sparkContext
    sc.setJobGroup("plan-only", "building a pivot with given values")
    try:
        revenue.revenue_pivot(rev, states=["SP", "RJ", "MG"])
        pivot_wide(rev, "seller_state", "product_category_name", "total_revenue", ["a", "b"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup("plan-only") == []


def test_filters_reach_the_scan(spark, sf0001):
    df = facts.run_fallback_distance(spark, sf0001)
    plan = _physical_plan(df)
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,unavailable))" in plan
    assert "ReadSchema: struct<seller_id:string,seller_zip_code_prefix:int,seller_state:string>" in plan


def test_revenue_pivot_cells_sum_to_revenue_total(spark, sf001):
    t = load_tables(spark, sf001)
    rev = revenue.revenue_from_raw(t)
    total = rev.agg(F.sum("total_revenue")).first()[0]
    wide = revenue.revenue_pivot(rev)
    cells = sum(sum(v for v in row[1:]) for row in wide.collect())
    assert math.isclose(cells, total, rel_tol=1e-9)
