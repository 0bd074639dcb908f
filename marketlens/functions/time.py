"""Conversions between wall-clock (``TIMESTAMP_NTZ``) and instant timestamps.

Both treat the wall clock as UTC, so results do not depend on the session
time zone (no daylight-saving gaps or repeats).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(c: Column) -> Column:
    """The instant whose UTC wall clock is ``c``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_to_ntz(c: Column) -> Column:
    """The UTC wall clock of instant ``c``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())
