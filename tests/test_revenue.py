import math

import pytest

from marketlens.plans import revenue
from marketlens.sources.tables import load_tables
from tests.helpers import assert_matches_sql

CASES = [
    (revenue.run_revenue_by_state_category, revenue.REVENUE_BY_STATE_CATEGORY_SQL),
    (revenue.run_revenue_by_state_category_distinct, revenue.REVENUE_BY_STATE_CATEGORY_DISTINCT_SQL),
    (revenue.run_revenue_share_long, revenue.REVENUE_SHARE_LONG_SQL),
    (revenue.run_state_revenue_totals, revenue.STATE_REVENUE_TOTALS_SQL),
    (revenue.run_item_revenue_by_state_category, revenue.ITEM_REVENUE_BY_STATE_CATEGORY_SQL),
    (revenue.run_top_categories_per_state, revenue.TOP_CATEGORIES_PER_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pivots_agree_with_long_form(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    long = revenue.revenue_from_raw(load_tables(spark, base)).collect()
    cells = {(r.product_category_name, r.seller_state): r.total_revenue for r in long}
    states = sorted({s for _, s in cells})
    categories = sorted({c for c, _ in cells})

    wide = revenue.run_revenue_pivot(spark, base)
    assert wide.columns == ["product_category_name", *states]
    rows = wide.collect()
    assert len(rows) == len(categories)
    for row in rows:
        for state in states:
            expected = cells.get((row.product_category_name, state), 0.0)
            assert math.isclose(row[state], expected, rel_tol=1e-9, abs_tol=1e-9)

    share = revenue.run_revenue_share_pivot(spark, base)
    assert share.columns == ["seller_state", *categories]
    for row in share.collect():
        values = [row[c] for c in categories]
        total = sum(cells.get((c, row.seller_state), 0.0) for c in categories)
        if total != 0:
            assert math.isclose(sum(values), 100.0, rel_tol=1e-9)
