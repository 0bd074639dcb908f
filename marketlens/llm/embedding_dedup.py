"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected at random to 16 dimensions, cut into two blocks of
eight, and each block is decoded to the nearest point of the E8 lattice. The
pair of points is a cell. A vector is filed in its own cell and in the cells
made with each block's next nearest point, in several tables with projections
of their own. Vectors that share a cell are compared by cosine.

With the default scale, one neighbour and eight tables, a pair at cosine 0.95
shares a cell with probability 0.98, a closer pair almost surely, and two
random vectors about once in 16,000 pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 5.0

#: Vectors of one cell that are compared in one task at a time.
BLOCK_ROWS = 512


def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps to neighbouring points."""
    whole = [
        a * np.eye(8)[i] + b * np.eye(8)[j] for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)
    ]
    halves = np.array([[(m >> k & 1) - 0.5 for k in range(8)] for m in range(256)])
    return np.concatenate([np.array(whole), halves[(halves < 0).sum(axis=1) % 2 == 0]])


def _nearest_even(y: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where rounding gives an odd
    sum, the coordinate rounded furthest goes the other way."""
    point = np.rint(y)
    error = y - point
    row = np.arange(len(y))
    worst = np.abs(error).argmax(axis=1)
    point[row, worst] += np.where(error[row, worst] >= 0, 1, -1) * (point.sum(axis=1) % 2 != 0)
    return point


def nearest_lattice_points(y: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: integers with an even sum, or all halves."""
    whole, half = _nearest_even(y), _nearest_even(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=1) <= ((y - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int, seed: int = 11) -> np.ndarray:
    """Hashes of the four cells of each vector in each table."""
    width = unit.shape[1]
    rng = np.random.default_rng(seed)
    roots = lattice_roots()
    mixers = rng.integers(1, 2**62, (tables, 2, 8), dtype=np.int64) * 2 + 1
    cells = np.empty((len(unit), tables, 4), dtype=np.int64)
    for t in range(tables):
        turn = rng.normal(size=(width, 16))
        # Short vectors keep their distances, longer ones on average.
        turn = np.linalg.qr(turn)[0] if width >= 16 else np.linalg.qr(turn.T)[0].T
        placed = unit @ turn * (SCALE * np.sqrt(max(width, 16) / 64))
        sides = []
        for block in (0, 1):
            y = placed[:, 8 * block : 8 * block + 8]
            own = nearest_lattice_points(y)
            step = roots[((y - own) @ roots.T).argmax(axis=1)]
            sides.append([((2 * p).astype(np.int64) * mixers[t, block]).sum(axis=1) for p in (own, own + step)])
        for k in range(4):
            # The width takes part, so vectors of different lengths never meet.
            cells[:, t, k] = sides[0][k & 1] + sides[1][k >> 1] + width * mixers[t, 0, :1]
    return cells


def _directions(vectors: DataFrame, tables: int) -> DataFrame:
    """``(vec_id, unit, cells)`` of usable vectors, one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            by_width: dict[int, list[int]] = {}
            for row, n in enumerate(b.column(1).value_lengths().to_pylist()):
                if n:
                    by_width.setdefault(n, []).append(row)
            for width, rows in by_width.items():
                part = b.take(pa.array(rows))
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                top = np.abs(x).max(axis=1)
                usable = np.isfinite(x).all(axis=1) & (top > 0)
                x = x[usable] / top[usable, None]
                unit = x / np.sqrt((x**2).sum(axis=1))[:, None]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).filter(pa.array(usable)),
                        pa.array(list(unit), pa.list_(pa.float64())),
                        pa.array(list(lattice_cells(unit, tables).reshape(len(unit), 4 * tables)), pa.list_(pa.int64())),
                    ],
                    ["vec_id", "unit", "cells"],
                )

    usable = vectors.filter("embedding is not null")
    return usable.mapInArrow(run, "vec_id long, unit array<double>, cells array<long>")


def _compare(min_cosine: float):
    """Links among the vectors of one cell, or between two blocks of it."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"vec_id": [], "links": [], "near": []}).astype("int64")
        if len(rows) < 2:
            return none
        unit, cells = np.stack(rows["unit"]), np.stack(rows["cells"])
        block, ids, copies = rows["block"].to_numpy(), rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
        a, b = np.nonzero(np.triu(unit @ unit.T >= min_cosine, 1))
        if rows["between"].iloc[0]:
            keep = block[a] != block[b]
            a, b = a[keep], b[keep]
        # A pair may meet in several cells; the one with the smallest hash counts it.
        here, first = rows["cell"].iloc[0], np.zeros(len(a), dtype=bool)
        shape = (-1, cells.shape[1] // 4, 4)
        for lo in range(0, len(a), 16384):
            x, y = cells[a[lo : lo + 16384]].reshape(shape), cells[b[lo : lo + 16384]].reshape(shape)
            met = np.where(x[:, :, :, None] == y[:, :, None, :], x[:, :, :, None], np.iinfo(np.int64).max)
            first[lo : lo + 16384] = met.min(axis=(1, 2, 3)) == here
        a, b = a[first], b[first]
        if not len(a):
            return none
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        label = ids.copy()
        while True:
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            if (label == before).all():
                break
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found].astype("int64"), "near": label[found]})

    return run


def _with_own_ids(distinct: DataFrame) -> DataFrame:
    """Different vectors that share a ``vec_id`` each get a negative one, a hash
    of the vector, while they are compared."""
    shared = distinct.groupBy("vec_id").agg(F.count("*").alias("n")).filter("n > 1").select("vec_id")
    if shared.isEmpty():
        return distinct
    apart = distinct.join(shared, "vec_id", "left_semi").withColumn(
        "vec_id", F.xxhash64("embedding").bitwiseOR(F.lit(-(2**63)))
    )
    return distinct.join(shared, "vec_id", "left_anti").unionByName(apart)


def embedding_groups(embeddings: DataFrame, min_cosine: float = 0.95, tables: int = 8) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Returns one
    row for each input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable by links, itself
    included) and ``kept`` (it is that smallest). Vectors that are null, empty,
    zero, or hold null or non-finite numbers link with nothing. Equal vectors
    are compared once and counted as often as they occur. Vectors of different
    lengths never link. Rows may share a ``vec_id``. A null ``vec_id`` links with nothing and is kept. An
    empty table gives none.

    A cell's vectors are compared in blocks, each pair of blocks in a task of
    its own, and tasks return counts and labels rather than pairs.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "embeddings")
    source = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    # Zero plus a number turns -0.0 into 0.0, so equal vectors are equal arrays.
    whole = source.filter("vec_id is not null and not exists(embedding, x -> x is null)")
    groups = whole.groupBy(F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding"))
    distinct = scratch.save(groups.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    distinct = _with_own_ids(distinct.withColumn("least", F.col("vec_id")))
    directions = scratch.save(_directions(distinct.select("vec_id", "embedding"), tables))

    filed = directions.select("vec_id", F.explode(F.array_distinct("cells")).alias("cell"))
    sizes = filed.groupBy("cell").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    placed = filed.join(sizes, "cell").withColumn("blocks", blocks)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "vec_id", "cell", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    full = placed.join(directions, "vec_id").join(distinct.select("vec_id", "copies"), "vec_id")
    found = full.withColumn("between", F.col("low") != F.col("high")).groupBy("cell", "low", "high").applyInPandas(
        _compare(min_cosine), "vec_id long, links long, near long"
    )
    found = scratch.save(found)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("u"), F.col("near").alias("v")), scratch)
    named = (
        distinct.join(directions.select("vec_id"), "vec_id")
        .join(links, "vec_id", "left")
        .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component"),
            "least",
        )
    )
    firsts = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(firsts, "component").select("embedding", "n_links", "component_id")
    key = F.when(F.col("vec_id").isNotNull(), F.transform("embedding", lambda x: x + F.lit(0.0)))
    return (
        source.withColumn("embedding", key)
        .join(named, "embedding", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def run_embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return embedding_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
