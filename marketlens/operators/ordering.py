"""Ordering, previews and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a deterministic top-n.

    Spark plans ``orderBy(...).limit(n)`` as a top-n: each task keeps its
    best ``n`` rows and only those are merged, so nothing is fully sorted.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` with their rank.

    Spark plans ``row_number() <= k`` over a partitioned window as a
    per-group limit applied before the shuffle, so each task sends at most
    ``k`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def with_standing(df: DataFrame, group: str, value: str, name: str, parts: int = 256) -> DataFrame:
    """Add each row's rank by ``value`` in its ``group``: 1 plus the rows there
    with a greater value, so equal rows share a rank.

    Rows are counted by value first. The values of a group are cut at quantiles
    into ``parts`` that are ranked separately, and each starts from the rows of
    the parts above it: a group with most of all rows, or a value that most
    rows share, is no single task's work.
    """
    counts = df.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    shares = [i / parts for i in range(parts)]
    cuts = counts.groupBy(F.col("_group").alias("_of")).agg(F.percentile_approx("_value", shares).alias("_cuts"))
    placed = counts.join(cuts, F.equal_null("_group", "_of")).withColumn(
        "_part", F.size(F.filter("_cuts", lambda cut: cut > F.col("_value")))
    )
    earlier = (Window.unboundedPreceding, -1)
    above = Window.partitionBy("_of").orderBy("_part").rowsBetween(*earlier)
    starts = placed.groupBy("_of", "_part").agg(F.sum("_rows").alias("_size"))
    starts = starts.select(F.col("_of").alias("_in"), F.col("_part").alias("_at"), F.sum("_size").over(above).alias("_start"))
    greater = Window.partitionBy("_of", "_part").orderBy(F.desc("_value")).rowsBetween(*earlier)
    ranked = placed.withColumn("_before", F.sum("_rows").over(greater)).join(
        starts, F.equal_null("_of", "_in") & (F.col("_part") == F.col("_at"))
    )
    rank = F.lit(1) + F.coalesce("_start", F.lit(0)) + F.coalesce("_before", F.lit(0))
    ranked = ranked.select("_group", "_value", rank.cast("long").alias(name))
    return df.join(ranked, F.equal_null(group, "_group") & F.equal_null(value, "_value")).drop("_group", "_value")
