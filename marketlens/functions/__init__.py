"""Column expressions built from Spark's native functions (no Python UDFs)."""

from marketlens.functions.geo import great_circle_km, in_box
from marketlens.functions.missing import is_missing, truncate_to_int
from marketlens.functions.text import collapse_whitespace, strip_whitespace

__all__ = [
    "collapse_whitespace",
    "great_circle_km",
    "in_box",
    "is_missing",
    "strip_whitespace",
    "truncate_to_int",
]
