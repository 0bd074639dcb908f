"""Companions of products: against SQL, and with owners of very many items."""

from collections import Counter

import numpy as np
import pytest

from marketlens.operators.companions import top_companions
from marketlens.plans import recommendations
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(
        recommendations.run_product_recommendations(spark, base), base, recommendations.PRODUCT_RECOMMENDATIONS_SQL
    )


def _expected(rows, k):
    held = {}
    for owner, item in set(rows):
        if owner is not None and item is not None:
            held.setdefault(owner, []).append(item)
    shared = Counter((a, b) for items in held.values() for a in items for b in items if a != b)
    best = {}
    for (a, b), n in shared.items():
        best.setdefault(a, []).append((-n, b))
    return sorted((a, i + 1, b, -n) for a, found in best.items() for i, (n, b) in enumerate(sorted(found)[:k]))


@pytest.mark.parametrize("few", [1, 4, 12, 1000])
def test_large_owners_change_the_work_not_the_result(spark, few):
    rng = np.random.default_rng(few)
    rows = [(f"o{o}", f"i{i:03}") for o in range(60) for i in rng.choice(90, int(rng.integers(1, 20)), replace=False)]
    rows += [(f"big{o}", f"i{i:03}") for o in range(4) for i in range(o * 15, 60 + o * 15)]
    rows += rows[:40] + [(None, "i001"), ("o1", None)]
    got = top_companions(spark.createDataFrame(rows, "person string, thing string"), "person", "thing", 3, few)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 3)


def test_an_owner_of_fifty_thousand_items(spark):
    rows = spark.range(50_000).selectExpr("'shop' AS person", "id AS thing")
    more = spark.createDataFrame([("a", 7), ("a", 49_999), ("b", 50_000), ("b", 9)], "person string, thing long")
    got = top_companions(rows.union(more), "person", "thing", 2).cache()
    assert got.count() == 2 * 50_000 + 1
    picked = got.filter("item in (0, 1, 7, 9, 500, 50000)").select("item", "other", "shared").collect()
    assert sorted(map(tuple, picked)) == [
        (0, 1, 1), (0, 2, 1), (1, 0, 1), (1, 2, 1), (7, 0, 1), (7, 49_999, 2),
        (9, 0, 1), (9, 1, 1), (500, 0, 1), (500, 1, 1), (50_000, 9, 1),
    ]
