import pytest

from marketlens.plans import cleaning, facts
from tests.helpers import assert_matches_sql

CASES = [
    (cleaning.run_clean_sellers, cleaning.CLEAN_SELLERS_SQL),
    (cleaning.run_clean_sellers_trimmed, cleaning.CLEAN_SELLERS_TRIMMED_SQL),
    (cleaning.run_clean_orders, cleaning.CLEAN_ORDERS_SQL),
    (cleaning.run_clean_products, cleaning.CLEAN_PRODUCTS_SQL),
    (cleaning.run_zip_centroids, cleaning.ZIP_CENTROIDS_SQL),
    (cleaning.run_zip_centroids_preview, cleaning.ZIP_CENTROIDS_PREVIEW_SQL),
    (facts.run_shipment_facts, facts.SHIPMENT_FACTS_SQL),
    (facts.run_shipment_facts_distinct, facts.SHIPMENT_FACTS_DISTINCT_SQL),
    (facts.run_seller_customer_distance, facts.SELLER_CUSTOMER_DISTANCE_SQL),
    (facts.run_fallback_distance, facts.FALLBACK_DISTANCE_SQL),
    (facts.run_seller_average_distance, facts.SELLER_AVERAGE_DISTANCE_SQL),
    (facts.run_seller_average_distance_distinct, facts.SELLER_AVERAGE_DISTANCE_DISTINCT_SQL),
    (facts.run_distance_percentiles_by_state, facts.DISTANCE_PERCENTILES_BY_STATE_SQL),
    (facts.run_distance_histogram_by_state, facts.DISTANCE_HISTOGRAM_BY_STATE_SQL),
    (facts.run_state_flow_matrix, facts.STATE_FLOW_MATRIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)
