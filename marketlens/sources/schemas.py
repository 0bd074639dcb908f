"""Declared schemas of the nine raw marketplace tables.

Column names keep the source spelling, typos included (``lenght``). Zip code
prefixes are integers: leading zeros are not part of the value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", I),
    ("seller_city", S),
    ("seller_state", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_lenght", I),
    ("product_description_lenght", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", T),
    ("order_approved_at", T),
    ("order_delivered_carrier_date", T),
    ("order_delivered_customer_date", T),
    ("order_estimated_delivery_date", T),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", T),
    ("price", D),
    ("freight_value", D),
)

PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", D),
)

REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", T),
    ("review_answer_timestamp", T),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Table name (as stored) to declared schema, in the order reports list them.
RAW_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "sellers": SELLERS,
    "shop_orders": ORDERS,
    "products": PRODUCTS,
    "category_translation": CATEGORY_TRANSLATION,
    "geolocation": GEOLOCATION,
    "reviews": REVIEWS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
