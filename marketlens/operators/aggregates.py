"""Grouped counts, profiles and means.

Each is one aggregate, so Spark computes partial results before the shuffle
and a hot group key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.missing import is_missing


def non_null_counts(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Non-null values of ``col`` per key; a null key's group counts 0 when ``col`` is the key."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias))


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: per column, rows that are null (or NaN in floating columns)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = cols if cols is not None else df.columns
    return df.agg(*[F.count_if(is_missing(c, types[c])).alias(c) for c in names])


def group_means(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean of each column per group; nulls skipped, NaN propagates."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])
