"""Distance to the nearest of many points on the globe, without comparing all.

Points are put into the cells of a cube around the globe. Whatever lies within a
cell's width of a place is in the cells around it, so a nearest point found that
near is the nearest of all. Places without one look again in wider cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, great_circle_km
from marketlens.session import checkpoint_dir

#: Widths of the cells, as shares of the globe's radius. The last are as wide as
#: the globe, so places and points that lie anywhere meet there.
CELL_WIDTHS = (0.005, 0.015, 0.05, 0.15, 0.5, 2.0)


def _cell(lat: str, lng: str, width: float) -> dict[str, Column]:
    lat, lng = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return {name: F.floor(axis / width) for name, axis in axes.items()}


def with_nearest_km(
    places: DataFrame, points: DataFrame, group: str, place: tuple[str, str], point: tuple[str, str]
) -> DataFrame:
    """``places`` with ``nearest_km``, the great-circle distance to the nearest
    of ``points`` in the same ``group``.

    ``place`` and ``point`` name the latitude and longitude in degrees. Rows of
    ``places`` are distinct. Null where the group has no point or a coordinate
    is null; a place with a NaN coordinate gets NaN.
    """
    checkpoint_dir(places.sparkSession)
    points = points.select(F.col(group).alias("_group"), *(F.col(c).alias(f"_{i}") for i, c in enumerate(point))).dropDuplicates()
    km = F.min(great_circle_km(*place, "_0", "_1"))
    found, left = None, places
    for width in CELL_WIDTHS:
        around = left
        for axis, cell in _cell(*place, width).items():
            around = around.withColumn(f"_{axis}", F.explode_outer(F.sequence(cell - 1, cell + 1)))
        dealt = points.select("*", *(cell.alias(f"_{axis}") for axis, cell in _cell("_0", "_1", width).items()))
        dealt = dealt.withColumnRenamed("_group", group)
        met = around.join(dealt, [group, "_x", "_y", "_z"], "left").groupBy(*places.columns).agg(km.alias("nearest_km"))
        met = met.checkpoint()
        # The straight line through the globe that belongs to the distance.
        line = 2 * F.sin(F.col("nearest_km") / (2 * EARTH_RADIUS_KM))
        sure = F.coalesce(line < width, F.lit(False)) | F.lit(width == CELL_WIDTHS[-1])
        found = met.filter(sure) if found is None else found.unionByName(met.filter(sure))
        left = met.filter(~sure).drop("nearest_km")
        if left.isEmpty():
            break
    return found
