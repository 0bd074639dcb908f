"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.tasks import normalizer

# Whitespace characters: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every whitespace run into one space; outer runs stay as a space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def strip_whitespace(c: Column | str) -> Column:
    """Collapse whitespace runs, then drop the outer spaces."""
    return F.trim(collapse_whitespace(c))


def _normalizer(form: str):
    return F.pandas_udf(normalizer(form), StringType())


# Unicode normal forms. Spark has no built-in, so these run as Arrow-batched
# pandas UDFs; only the normalisation itself leaves the JVM.
nfc = _normalizer("NFC")
nfd = _normalizer("NFD")


def fold_accents(c: Column | str) -> Column:
    """Decompose (NFD) and drop combining marks: 'São' becomes 'Sao'."""
    return F.regexp_replace(nfd(_col(c)), r"\p{M}+", "")
