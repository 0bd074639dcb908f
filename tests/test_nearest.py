"""Nearest points on the globe against all distances."""

import math

import numpy as np

from marketlens.operators import nearest
from marketlens.operators.nearest import with_nearest_km


def _km(a, b):
    (a1, b1), (a2, b2) = (map(math.radians, p) for p in (a, b))
    x = math.sin(a1) * math.sin(a2) + math.cos(a1) * math.cos(a2) * math.cos(b2 - b1)
    return 0.0 if a == b else 6371.0 * math.acos(max(-1.0, min(1.0, x)))


def test_equals_all_distances(spark):
    rng = np.random.default_rng(4)
    # Made-up places: a dense town, places all over the globe, poles and the date line.
    town = [(float(-23.5 + y), float(-46.6 + x)) for y, x in rng.normal(0, 0.3, (150, 2))]
    globe = [(float(y), float(x)) for y, x in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    edges = [(90.0, 0.0), (-90.0, 10.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.99), (0.0, 0.0)]
    places = [("ab"[i % 2], i, *p) for i, p in enumerate([*town, *globe, *edges])]
    points = [("ab"[i % 3 % 2], *p) for i, p in enumerate([*town[::5], *globe[::4], *edges[::2]])]
    got = with_nearest_km(
        spark.createDataFrame([*places, ("none", 999, 1.0, 1.0), ("a", 1000, None, 1.0)], "kind string, id int, lat double, lng double"),
        spark.createDataFrame([*points, ("a", None, None)], "kind string, y double, x double"),
        "kind", ("lat", "lng"), ("y", "x"),
    )
    found = {r.id: r.nearest_km for r in got.collect()}
    assert len(found) == len(places) + 2 and found.pop(999) is None and found.pop(1000) is None
    for kind, i, *place in places:
        best = min(_km(tuple(place), tuple(p)) for k, *p in points if k == kind)
        assert math.isclose(found[i], best, rel_tol=1e-6, abs_tol=1e-3)


def test_most_pairs_are_never_compared(spark, monkeypatch):
    # A made-up country of 40 by 40 places, each with a point nearby. With the
    # narrowest cells alone, in which only close points meet, all are found.
    monkeypatch.setattr(nearest, "CELL_WIDTHS", nearest.CELL_WIDTHS[:1])
    places = spark.range(1600).selectExpr("1 AS kind", "id % 40 + 0D AS lat", "id DIV 40 + 0D AS lng")
    points = places.selectExpr("kind", "lat + 0.1D AS y", "lng + 0.1D AS x")
    found = with_nearest_km(places, points, "kind", ("lat", "lng"), ("y", "x"))
    assert found.count() == 1600 and found.filter("nearest_km < 16").count() == 1600
