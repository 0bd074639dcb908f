"""Pivots, partition totals and scalar fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def pivot_wide(
    df: DataFrame,
    index: str,
    on: str,
    value: str,
    values: Sequence | None = None,
) -> DataFrame:
    """Long to wide: one column per distinct ``on`` value holding ``value``.

    The input must hold at most one row per (index, on) cell. Without
    ``values`` Spark finds the distinct values with one small job and
    sorts them; passing them keeps the plan lazy and the schema fixed.
    """
    grouped = df.groupBy(index)
    pivoted = grouped.pivot(on, list(values)) if values is not None else grouped.pivot(on)
    return pivoted.agg(F.first(value))


def partition_total(df: DataFrame, keys: Sequence[str], col: str, alias: str) -> DataFrame:
    """Put the sum of ``col`` over each key group on every row of the group."""
    return df.withColumn(alias, F.sum(col).over(Window.partitionBy(*keys)))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """100 * part / total, null when the total is 0 or null."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p, F.when(t != 0, t)) * F.lit(100.0)


def fill_numeric(df: DataFrame, value=0) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric columns; strings stay."""
    # Columns are filled by position: names may hold dots or differ only in case.
    places = [f"_{i}" for i in range(len(df.columns))]
    numeric = [p for p, f in zip(places, df.schema.fields) if isinstance(f.dataType, NumericType)]
    if not numeric:
        return df
    return df.toDF(*places).na.fill(value, subset=numeric).toDF(*df.columns)


def storable(df: DataFrame) -> DataFrame:
    """``df`` with columns that Parquet can tell apart: of names that differ
    only in case, each after the first gets the next free number as a suffix."""
    taken = {name.lower() for name in df.columns}
    given: set[str] = set()
    names = []
    for name in df.columns:
        new, at = name, 1
        while new.lower() in (taken if at > 1 else given):
            at += 1
            new = f"{name}_{at}"
        given.add(new.lower())
        taken.add(new.lower())
        names.append(new)
    return df.toDF(*names)
