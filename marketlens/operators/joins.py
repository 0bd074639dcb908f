"""Joins of facts to lookups and dimensions.

No join here forces a broadcast: Spark broadcasts a side only when the size
it measures (statically from files, or at run time under adaptive
execution) is below the threshold, and otherwise sort-merge joins it,
splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_translate(df: DataFrame, lookup: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Left-join ``lookup`` on exact ``key`` and put its ``value`` in place of
    ``key`` (named ``alias``, default ``key``); a miss gives null.

    ``lookup`` must hold at most one row per key, or rows would multiply.
    """
    target = alias or key
    lk = lookup.select(F.col(key).alias("_lookup_key"), F.col(value).alias("_lookup_value"))
    joined = df.join(lk, df[key] == lk["_lookup_key"], "left")
    return joined.select(
        *[F.col("_lookup_value").alias(target) if c == key else F.col(c) for c in df.columns]
    )
