"""A small hand-worked marketplace: every published figure checked by hand.

Centroids lie on the equator, where one degree of longitude is 111.194927 km.
All rows are made up for the test.
"""

import datetime as dt
import math

import pytest

from marketlens.plans import cleaning, facts, revenue
from marketlens.sources import schemas

T = dt.datetime(2022, 5, 1, 10, 0, 0)
KM = 111.19492664455873


@pytest.fixture(scope="module")
def golden(spark):
    def frame(schema, rows):
        names = schema.fieldNames()
        full = [tuple(r.get(n) for n in names) for r in rows]
        return spark.createDataFrame(full, schema)

    geo = [(100, 1.0, 0.0), (100, -1.0, 0.0), (200, 0.0, 1.0), (300, 0.0, 2.0), (300, 0.0, 2.0), (300, 0.0, 5.0), (400, None, None)]
    orders = [
        ("o1", "c2", "delivered", T, T, T), ("o2", "c1", "delivered", T, None, None),
        ("o3", "c1", "shipped", None, None, None), ("o4", "c1", "unavailable", T, T, T),
        ("o5", "c1", "delivered", None, None, None), ("o6", "c1", None, T, T, T),
        ("o7", "c3", "delivered", T, T, T),
    ]
    items = [("o1", 1, "p1", "s1"), ("o1", 2, "p1", "s1"), ("o1", 3, "p2", "s2"), ("o2", 1, "p2", "s1"),
             ("o3", 1, "p1", "s3"), ("o3", 2, "p3", "s2"), ("o4", 1, "p1", "s1"), ("o5", 1, "p1", "s1"),
             ("o6", 1, "p1", "s1"), ("o7", 1, "p1", "s1")]
    return {
        "geolocation": frame(schemas.GEOLOCATION, [
            {"geolocation_zip_code_prefix": z, "geolocation_lat": a, "geolocation_lng": b,
             "geolocation_city": "x", "geolocation_state": "XX"} for z, a, b in geo]),
        "customers": frame(schemas.CUSTOMERS, [
            {"customer_id": c, "customer_unique_id": c, "customer_zip_code_prefix": z,
             "customer_city": "x", "customer_state": "XX"} for c, z in [("c1", 100), ("c2", 200), ("c3", 999)]]),
        "sellers": frame(schemas.SELLERS, [
            {"seller_id": s, "seller_zip_code_prefix": z, "seller_city": "x", "seller_state": st}
            for s, z, st in [("s1", 100, "SP"), ("s2", 300, "RJ"), ("s3", 400, "MG")]]),
        "shop_orders": frame(schemas.ORDERS, [
            {"order_id": o, "customer_id": c, "order_status": st, "order_purchase_timestamp": T,
             "order_approved_at": a, "order_delivered_carrier_date": b, "order_delivered_customer_date": d,
             "order_estimated_delivery_date": T} for o, c, st, a, b, d in orders]),
        "order_items": frame(schemas.ORDER_ITEMS, [
            {"order_id": o, "order_item_id": i, "product_id": p, "seller_id": s, "shipping_limit_date": T,
             "price": 1.0, "freight_value": 1.0} for o, i, p, s in items]),
        "payments": frame(schemas.PAYMENTS, [
            {"order_id": o, "payment_sequential": n, "payment_type": "credit_card", "payment_installments": 1,
             "payment_value": v} for o, n, v in [("o1", 1, 60.0), ("o1", 2, 40.0), ("o2", 1, 50.0), ("o3", 1, None),
                                                 ("o4", 1, 10.0), ("o7", 1, 10.0)]]),
        "products": frame(schemas.PRODUCTS, [
            {"product_id": p, "product_category_name": c, "product_weight_g": w}
            for p, c, w in [("p1", "pt_a", 100), ("p2", "pt_b", 200), ("p3", "pt_x", 300), ("p4", "pt_a", None),
                            ("p5", None, 500)]]),
        "category_translation": frame(schemas.CATEGORY_TRANSLATION, [
            {"product_category_name": a, "product_category_name_english": b} for a, b in [("pt_a", "a"), ("pt_b", "b")]]),
    }


def _close(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_cleaning(golden):
    assert sorted(r.order_id for r in cleaning.clean_orders(golden["shop_orders"]).collect()) == ["o1", "o2", "o3", "o7"]
    prods = cleaning.clean_products(golden["products"], golden["category_translation"]).collect()
    assert sorted((r.product_id, r.product_category_name) for r in prods) == [("p1", "a"), ("p2", "b")]
    cents = {r[0]: (r[1], r[2]) for r in cleaning.zip_centroids(golden["geolocation"]).collect()}
    assert cents == {100: (0.0, 0.0), 200: (0.0, 1.0), 300: (0.0, 3.0), 400: (None, None)}


@pytest.mark.parametrize("distinct", [False, True])
def test_distances_and_state_means(golden, distinct):
    f = facts.facts_from_raw(golden)
    if distinct:
        f = f.dropDuplicates()
    assert f.count() == (5 if distinct else 6)
    dist = sorted(
        ((r.order_id, r.product_id, r.distance_km) for r in facts.seller_customer_distance(f).collect()),
        key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0),
    )
    expected = [("o1", "p1", KM)] * (1 if distinct else 2) + [
        ("o1", "p2", 2 * KM), ("o2", "p2", 0.0), ("o3", "p1", None), ("o3", "p3", 3 * KM)]
    assert len(dist) == len(expected)
    for got, want in zip(dist, expected):
        assert got[:2] == want[:2] and _close(got[2], want[2])
    assert _close(facts.fallback_distance(f).first()[0], 111.0)
    means = {r[0]: (r[1], r[2]) for r in facts.seller_average_distance(f).collect()}
    assert _close(means["MG"][0], 111.0) and means["MG"][1] == 1
    assert _close(means["RJ"][0], 277.9873) and means["RJ"][1] == 2
    if distinct:
        assert _close(means["SP"][0], 55.5975) and means["SP"][1] == 2
    else:
        assert _close(means["SP"][0], 74.1300) and means["SP"][1] == 3


@pytest.mark.parametrize("distinct", [False, True])
def test_revenue_and_pivots(golden, distinct):
    rev = revenue.revenue_from_raw(golden, distinct=distinct)
    cells = {(r[0], r[1]): r[2] for r in rev.collect()}
    assert cells == {("MG", "a"): 0.0, ("RJ", "b"): 100.0, ("SP", "a"): 100.0 if distinct else 200.0, ("SP", "b"): 50.0}
    wide = {r[0]: tuple(r[1:]) for r in revenue.revenue_pivot(rev).collect()}
    assert wide == {"a": (0.0, 0.0, 100.0 if distinct else 200.0), "b": (0.0, 100.0, 50.0)}
    share = {r[0]: tuple(r[1:]) for r in revenue.revenue_share_pivot(rev).collect()}
    assert share["MG"] == (0.0, 0.0) and share["RJ"] == (0.0, 100.0)
    sp = share["SP"]
    want = (66.6667, 33.3333) if distinct else (80.0, 20.0)
    assert _close(sp[0], want[0]) and _close(sp[1], want[1])
