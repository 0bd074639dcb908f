"""Geographic expressions on latitude/longitude columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Bounding box of the marketplace's country, in degrees, bounds inclusive.
COUNTRY_LAT_RANGE = (-34.0, 6.0)
COUNTRY_LNG_RANGE = (-74.0, -34.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def great_circle_km(
    lat1: Column | str,
    lng1: Column | str,
    lat2: Column | str,
    lng2: Column | str,
    radius: float = EARTH_RADIUS_KM,
    clamp: bool = True,
) -> Column:
    """Distance by the spherical law of cosines.

    ``radius * acos(sin a1 sin a2 + cos a1 cos a2 cos(b2 - b1))`` with the
    angles in radians. With ``clamp`` the cosine is held to [-1, 1] and
    identical points give exactly 0, so rounding never turns a zero distance
    into NaN. A null coordinate gives null, also
    beside a NaN one; otherwise a NaN coordinate gives NaN.
    """
    a1, b1, a2, b2 = (_col(c) for c in (lat1, lng1, lat2, lng2))
    r1, r2 = F.radians(a1), F.radians(a2)
    cosine = F.sin(r1) * F.sin(r2) + F.cos(r1) * F.cos(r2) * F.cos(
        F.radians(b2) - F.radians(b1)
    )
    if not clamp:
        return F.acos(cosine) * F.lit(radius)
    # Spark orders NaN above every number, so NaN is tested before clamping.
    bounded = (
        F.when(F.isnan(cosine), cosine)
        .when(cosine > 1.0, F.lit(1.0))
        .when(cosine < -1.0, F.lit(-1.0))
        .otherwise(cosine)
    )
    any_nan = F.isnan(a1) | F.isnan(b1) | F.isnan(a2) | F.isnan(b2)
    any_null = a1.isNull() | b1.isNull() | a2.isNull() | b2.isNull()
    return (
        F.when(any_null, F.lit(None).cast("double"))
        .when(any_nan, F.lit(float("nan")))
        .when((a1 == a2) & (b1 == b2), F.lit(0.0))
        .otherwise(F.acos(bounded) * F.lit(radius))
    )


def in_box(
    lat: Column | str,
    lng: Column | str,
    lat_range: tuple[float, float] = COUNTRY_LAT_RANGE,
    lng_range: tuple[float, float] = COUNTRY_LNG_RANGE,
) -> Column:
    """True when both coordinates are present, not NaN and inside the box."""
    la, ln = _col(lat), _col(lng)
    return (
        la.isNotNull()
        & ln.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(ln)
        & la.between(lat_range[0], lat_range[1])
        & ln.between(lng_range[0], lng_range[1])
    )
