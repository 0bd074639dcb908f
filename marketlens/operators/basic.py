"""Projections and row filters used by the cleaning and fact plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def role_projection(df: DataFrame, suffix: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Suffix columns so one dimension can be joined in several roles."""
    names = cols if cols is not None else df.columns
    return df.select(*[F.col(c).alias(c + suffix) for c in names])


def map_string_columns(df: DataFrame, fn, cols: Iterable[str] | None = None) -> DataFrame:
    """Apply ``fn`` to string columns (all, or those listed), keeping order."""
    chosen = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        wanted = chosen is None or field.name in chosen
        if wanted and isinstance(field.dataType, StringType):
            out.append(fn(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def exclude_value(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column is not null and differs from ``value``."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit(value)))


def require_any_when(df: DataFrame, condition: Column, cols: Sequence[str]) -> DataFrame:
    """Drop rows meeting ``condition`` unless one of ``cols`` is not null."""
    any_present = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    return df.filter(~F.coalesce(condition, F.lit(False)) | any_present)


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is not null; NaN passes."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def filter_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keep rows meeting every predicate."""
    return df.filter(reduce(lambda a, b: a & b, predicates))
