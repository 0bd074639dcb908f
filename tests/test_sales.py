import pytest

from marketlens.plans import sales
from tests.helpers import assert_matches_sql

CASES = [
    (sales.run_monthly_gmv, sales.MONTHLY_GMV_SQL),
    (sales.run_running_revenue_by_state, sales.RUNNING_REVENUE_BY_STATE_SQL),
    (sales.run_category_month_over_month, sales.CATEGORY_MONTH_OVER_MONTH_SQL),
    (sales.run_top_sellers_by_gmv, sales.TOP_SELLERS_BY_GMV_SQL),
    (sales.run_seller_activity, sales.SELLER_ACTIVITY_SQL),
    (sales.run_freight_by_weight_band, sales.FREIGHT_BY_WEIGHT_BAND_SQL),
    (sales.run_basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    (sales.run_order_payment_reconciliation, sales.ORDER_PAYMENT_RECONCILIATION_SQL),
    (sales.run_payment_type_summary, sales.PAYMENT_TYPE_SUMMARY_SQL),
    (sales.run_category_pair_counts, sales.CATEGORY_PAIR_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql, rel=1e-9)
