import pytest

from marketlens.plans import quality
from tests.helpers import assert_matches_sql

CASES = [
    (quality.run_order_status_counts, quality.ORDER_STATUS_COUNTS_SQL),
    (quality.run_order_null_timestamps_by_status, quality.ORDER_NULL_TIMESTAMPS_BY_STATUS_SQL),
    (quality.run_product_missing_profile, quality.PRODUCT_MISSING_PROFILE_SQL),
    (quality.run_product_cleaning_row_counts, quality.PRODUCT_CLEANING_ROW_COUNTS_SQL),
    (quality.run_category_product_counts, quality.CATEGORY_PRODUCT_COUNTS_SQL),
    (quality.run_zip_sample_counts, quality.ZIP_SAMPLE_COUNTS_SQL),
    (quality.run_untranslated_categories, quality.UNTRANSLATED_CATEGORIES_SQL),
    (quality.run_integrity_report, quality.INTEGRITY_REPORT_SQL),
    (quality.run_geolocation_outliers, quality.GEOLOCATION_OUTLIERS_SQL),
    (quality.run_centroids_without_outliers, quality.CENTROIDS_WITHOUT_OUTLIERS_SQL),
    (quality.run_table_missing_profile, quality.TABLE_MISSING_PROFILE_SQL),
    (quality.run_duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, base), base, sql)
