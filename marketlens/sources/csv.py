"""Headed CSV folders that round-trip every value of the raw tables.

Writing keeps outer spaces (Spark trims them on write by default), quotes
fields holding commas, quotes or line breaks (quotes doubled inside), and
writes timestamps to the microsecond. Reading applies the declared schema,
checks the header against it, and reads quoted line breaks as part of the
field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: What a quoted empty field reads as, before it becomes empty text again;
#: an unquoted one is null. No real field holds these control characters.
EMPTY_TEXT = "\x02\x03"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": EMPTY_TEXT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of headed CSV files."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV folder with a declared schema (or inferred types).

    With a schema the header must name its columns in order, and a value
    that does not parse as its declared type fails the read. Timestamps may
    have a space or a ``T`` before the time, and fractions or none. Quoted line
    breaks keep a file in one task, so a large export should be many files.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
    else:
        df = reader.schema(schema).csv(path)
    texts = {
        f.name: F.when(F.col(f"`{f.name}`") != EMPTY_TEXT, F.col(f"`{f.name}`")).when(F.col(f"`{f.name}`").isNotNull(), "")
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(texts)
