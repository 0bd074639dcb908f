"""Scorecards and the sales cube against SQL; ranks of very uneven groups."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_standing
from marketlens.plans import scorecards
from tests.helpers import assert_matches_sql

CASES = [
    (scorecards.run_seller_scorecard, scorecards.SELLER_SCORECARD_SQL),
    (scorecards.run_sales_cube, scorecards.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql, rel=1e-9)


@pytest.mark.parametrize("parts", [1, 2, 7, 256])
def test_standing_equals_counting_greater_rows(spark, parts):
    rows = [("big", i * i % 97) for i in range(500)] + [("big", 0)] * 300 + [("small", 5), (None, 3), (None, 4), (None, 4)]
    ranked = with_standing(spark.createDataFrame(rows, "state string, total long"), "state", "total", "place", parts)
    expected = sorted(((s, t, 1 + sum(a == s and b > t for a, b in rows)) for s, t in rows), key=str)
    assert sorted(map(tuple, ranked.collect()), key=str) == expected


def test_subtotals_add_up(spark, sf0001):
    cube = scorecards.run_sales_cube(spark, sf0001).cache()
    total = cube.filter("purchase_month IS NULL AND seller_state IS NULL AND product_category_name IS NULL").first()
    months = cube.filter("purchase_month IS NOT NULL AND seller_state IS NULL AND product_category_name IS NULL")
    added = months.agg(F.sum("order_count"), F.sum("item_count"), F.sum("person_count")).first()
    assert added[0] == total.order_count and added[1] == total.item_count and added[2] >= total.person_count
