"""Lloyd's k-means on two coordinate columns with deterministic seeding.

The k centres are the only state carried between rounds; they travel to the
executors as literals inside the assignment expression. Each round is one
distributed aggregation that both moves the centres and counts the points
whose assignment changed, so a round costs one pass over the points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class KMeansResult:
    assignments: DataFrame
    centres: list[tuple[float, float]]
    rounds: int


def nearest_centre(x: Column, y: Column, centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance; ties go to
    the lowest index."""
    dists = [(x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)) for cx, cy in centres]
    if len(dists) == 1:
        return F.lit(0)
    best = F.least(*dists)
    expr = F.when(dists[0] == best, F.lit(0))
    for i, d in enumerate(dists[1:], start=1):
        expr = expr.when(d == best, F.lit(i))
    return expr


def kmeans(
    points: DataFrame,
    key: str,
    x: str,
    y: str,
    k: int = 8,
    max_rounds: int = 100,
) -> KMeansResult:
    """Cluster ``points`` (one row per ``key``) into ``k`` groups.

    Initial centres are the points with the ``k`` smallest keys, centre i the
    i-th smallest. Each round assigns every point to its nearest centre and
    moves each centre to its points' mean (a centre with no points stays).
    Stops when no assignment changes or after ``max_rounds`` rounds.
    """
    pts = points.select(key, F.col(x).alias("_x"), F.col(y).alias("_y")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        seeds = pts.orderBy(key).limit(k).collect()
        centres = [(float(r["_x"]), float(r["_y"])) for r in seeds]
        if not centres:
            return KMeansResult(pts.select(key, F.lit(0).alias("cluster")).limit(0), [], 0)
        px, py = F.col("_x"), F.col("_y")
        previous: list[tuple[float, float]] | None = None
        used = list(centres)
        rounds = 0
        while rounds < max_rounds:
            rounds += 1
            now = nearest_centre(px, py, centres)
            changed = (
                F.lit(1)
                if previous is None
                else F.when(now != nearest_centre(px, py, previous), F.lit(1)).otherwise(F.lit(0))
            )
            stats = (
                pts.groupBy(now.alias("c"))
                .agg(F.avg("_x").alias("mx"), F.avg("_y").alias("my"), F.sum(changed).alias("moved"))
                .collect()
            )
            moved = sum(int(r["moved"]) for r in stats)
            if previous is not None and moved == 0:
                break
            previous = list(centres)
            used = list(centres)
            for r in stats:
                centres[int(r["c"])] = (float(r["mx"]), float(r["my"]))
        # The last assignment was made with ``used``; its clusters' centres
        # have since moved to their means, which are reported as the hubs.
        final = nearest_centre(px, py, used)
        return KMeansResult(
            pts.select(key, final.cast("int").alias("cluster"), "_x", "_y")
            .select(key, "cluster", *_centre_columns(centres)),
            centres,
            rounds,
        )
    finally:
        # The result depends only on the final centres, which are literals,
        # so it stays correct once the cached points are released.
        pts.unpersist()


def _centre_columns(centres: list[tuple[float, float]]) -> list[Column]:
    """``hub_x`` and ``hub_y``: the coordinates of each row's cluster centre."""
    cluster = F.col("cluster")
    cols = []
    for axis, name in ((0, "hub_x"), (1, "hub_y")):
        expr = F.when(cluster == 0, F.lit(centres[0][axis]))
        for i in range(1, len(centres)):
            expr = expr.when(cluster == i, F.lit(centres[i][axis]))
        cols.append(expr.alias(name))
    return cols
