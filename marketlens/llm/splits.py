"""Deterministic splits of documents by their id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, folds: int, fold: int = 2) -> Column:
    """True where ``crc32`` of the id's text leaves ``fold`` modulo ``folds``;
    false for a null id."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary")) if isinstance(doc_id, str) else F.crc32(
        doc_id.cast("string").cast("binary")
    )
    return F.coalesce(digest % folds == fold, F.lit(False))
