"""K-means, canonical cities, sketches and components against brute force."""

import math
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlens.operators import components
from marketlens.operators.components import bipartite_components
from marketlens.plans import geography, reach
from tests.helpers import duckdb_rows


def _brute_kmeans(points, k=8, rounds=100):
    points = sorted(points)
    keys = [p[0] for p in points]
    xy = np.array([[p[1], p[2]] for p in points])
    centres = xy[:k].copy()
    k = len(centres)

    def assign(c):
        d = [(xy[:, 0] - cx) * (xy[:, 0] - cx) + (xy[:, 1] - cy) * (xy[:, 1] - cy) for cx, cy in c]
        return np.argmin(np.vstack(d), axis=0)

    prev = None
    used = centres.copy()
    for _ in range(rounds):
        a = assign(centres)
        if prev is not None and (a == prev).all():
            break
        used = centres.copy()
        for i in range(k):
            if (a == i).any():
                centres[i] = xy[a == i].mean(axis=0)
        prev = a
    a = assign(used)
    return {key: (int(c), centres[c][0], centres[c][1]) for key, c in zip(keys, a)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kmeans_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pts = duckdb_rows(
        base,
        "SELECT geolocation_zip_code_prefix, avg(geolocation_lat), avg(geolocation_lng) FROM geolocation "
        "GROUP BY 1 HAVING avg(geolocation_lat) IS NOT NULL AND avg(geolocation_lng) IS NOT NULL "
        "AND NOT isnan(avg(geolocation_lat)) AND NOT isnan(avg(geolocation_lng))",
    )
    expected = _brute_kmeans(pts)
    got = {r[0]: (r[1], r[2], r[3]) for r in geography.run_delivery_hub_kmeans(spark, base).collect()}
    assert set(got) == set(expected)
    mismatched = [key for key in got if got[key][0] != expected[key][0]]
    assert not mismatched
    for key, (c, x, y) in got.items():
        assert math.isclose(x, expected[key][1], rel_tol=1e-9)
        assert math.isclose(y, expected[key][2], rel_tol=1e-9)


def _normal(city):
    s = "".join(ch for ch in unicodedata.normalize("NFD", city) if not unicodedata.category(ch).startswith("M"))
    return " ".join(s.lower().split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zip_city_canonical_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duckdb_rows(base, "SELECT geolocation_zip_code_prefix, geolocation_city FROM geolocation")
    forms, raws, samples = defaultdict(Counter), defaultdict(set), Counter()
    for prefix, city in rows:
        forms[prefix][_normal(city)] += 1
        raws[prefix].add(city)
        samples[prefix] += 1
    expected = {}
    for prefix, counter in forms.items():
        best = max(counter.values())
        city = min((f for f, n in counter.items() if n == best), key=lambda f: f.encode("utf-8"))
        expected[prefix] = (city, len(raws[prefix]), samples[prefix])
    got = {r[0]: (r[1], r[2], r[3]) for r in geography.run_zip_city_canonical(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_persons_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(base, reach.EXACT_DISTINCT_PERSONS_BY_STATE_SQL)}
    got = {r[0]: (r[1], r[2]) for r in reach.run_approx_distinct_persons_by_state(spark, base).collect()}
    assert set(got) == set(exact)
    for state, (estimate, rows) in got.items():
        persons, expected_rows = exact[state]
        assert rows == expected_rows
        assert abs(estimate - persons) <= round(0.05 * persons) + 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_sellers_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r[0]: r[1] for r in duckdb_rows(base, reach.EXACT_SELLER_ROWS_SQL)}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in reach.run_approx_top_sellers(spark, base).collect()}
    for seller, count in exact.items():
        if count > 0.01 * n:
            assert seller in got
    for seller, est in got.items():
        assert exact[seller] > 0.005 * n
        assert abs(est - exact[seller]) <= 0.005 * n


def test_heavy_hitters_on_skewed_rows(spark):
    # Made-up rows: one value holds a third of all rows, the rest are spread thin.
    values = ["hot"] * 3000 + [f"v{i % 2000}" for i in range(6000)] + ["warm"] * 200
    df = spark.createDataFrame([(v,) for v in values], "seller_id string").repartition(7)
    got = {r[0]: r[1] for r in reach.approx_top_sellers(df).collect()}
    n = len(values)
    assert "hot" in got and "warm" in got
    assert abs(got["hot"] - 3000) <= 0.005 * n
    assert all(v in ("hot", "warm") for v in got)


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, p in edges:
        a, b = find(("s", s)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = defaultdict(lambda: [set(), set()])
    for s, p in edges:
        root = find(("s", s))
        groups[root][0].add(s)
        groups[root][1].add(p)
    return {min(ss): (len(ss), len(ps)) for ss, ps in groups.values()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seller_person_components_match_union_find(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    edges = duckdb_rows(
        base,
        """
        WITH o AS (SELECT * FROM shop_orders WHERE order_status IS NOT NULL AND order_status <> 'unavailable'
          AND NOT (order_status = 'delivered' AND order_approved_at IS NULL
          AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL))
        SELECT DISTINCT i.seller_id, c.customer_unique_id FROM order_items i
        JOIN o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
        """,
    )
    expected = _brute_components(edges)
    got = {r[0]: (r[1], r[2]) for r in reach.run_seller_person_components(spark, base).collect()}
    assert got == expected


def test_components_on_a_chain(spark):
    # Made-up graph: a long alternating chain plus a separate pair.
    edges = [(f"s{i:03d}", f"p{i:03d}") for i in range(40)] + [(f"s{i + 1:03d}", f"p{i:03d}") for i in range(39)]
    edges += [("zz", "lonely")]
    df = spark.createDataFrame(edges, "seller_id string, customer_unique_id string")
    sellers, persons = bipartite_components(df, "seller_id", "customer_unique_id")
    labels = {r[0]: r[1] for r in sellers.collect()}
    assert set(labels.values()) == {"s000", "zz"}
    assert {r[1] for r in persons.collect()} == {"s000", "zz"}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    # Made-up graph: 10,000 sellers, each sharing one buyer with the next.
    names = [f"s{i * 7919 % 10_007:05d}" for i in range(10_000)]
    edges = [(a, f"p{i}") for i, pair in enumerate(zip(names, names[1:])) for a in pair]
    calls = []
    hang = components._hang_on_smallest
    monkeypatch.setattr(components, "_hang_on_smallest", lambda *a, **k: calls.append(1) or hang(*a, **k))
    sellers, persons = bipartite_components(spark.createDataFrame(edges, "seller string, person string"), "seller", "person")
    assert len(calls) <= 2 * 20
    assert [tuple(r) for r in sellers.groupBy("label").count().collect()] == [("s00000", 10_000)]
    assert [tuple(r) for r in persons.groupBy("label").count().collect()] == [("s00000", 9_999)]
