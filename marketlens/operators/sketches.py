"""Frequent items from Spark's built-in sketch, in one native aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, tracked: int = 10_000) -> DataFrame:
    """Values that hold more than about ``support`` of all rows, with estimates.

    The sketch tracks ``tracked`` values in each task, so an estimate is off by
    a few times ``n / tracked`` at most. Every value above ``support`` is
    returned and none below three quarters of it. At most ``2 / support`` values
    can be that frequent, which bounds the result.
    """
    top = df.agg(
        F.expr(f"approx_top_k(`{column}`, {int(2 / support)}, {tracked})").alias("top"), F.count("*").alias("n")
    )
    found = top.select(F.explode("top").alias("t"), "n").filter(F.col("t.count") > F.col("n") * support * 0.875)
    return found.select(F.col("t.item").alias(column), F.col("t.count").alias("estimate"))
