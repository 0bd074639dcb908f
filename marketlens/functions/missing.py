"""Null and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, dtype: DataType) -> Column:
    """Null, or NaN for floating-point columns. Text 'NaN' is not missing."""
    column = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def truncate_to_int(c: Column | str) -> Column:
    """Truncate toward zero to an integer; NaN counts as 0."""
    return F.nanvl(_col(c).cast("double"), F.lit(0.0)).cast("int")
