"""Relational databases over JDBC: replace tables, read them back in parallel.

Connection options and credentials come from the caller and are passed to
Spark's JDBC source as options only; they are never logged or returned.
Table names are quoted so their case is kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    quote: str = '"'
    extra: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.extra}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts

    def quoted(self, table: str) -> str:
        return f"{self.quote}{table}{self.quote}"


def write_table(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df`` (one connection per task)."""
    (
        df.write.format("jdbc")
        .options(**conn.options())
        .option("dbtable", conn.quoted(table))
        .option("batchsize", str(batch_size))
        .mode("overwrite")
        .save()
    )


def read_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole table, split on a numeric column into parallel reads.

    A first pass over that column alone, split by its range, finds quantiles;
    the table is then read in parts between them, which hold about equally many
    rows however the values are spread. Without a column the read is one
    partition.
    """
    options = conn.options()
    whole = {**options, "dbtable": conn.quoted(table)}
    if partition_column is None:
        return spark.read.format("jdbc").options(**whole).load()
    bounds = spark.read.format("jdbc").options(**options, query=bounds_query(conn, table, partition_column)).load().first()
    split = split_options(partition_column, bounds["lo"], bounds["hi"], num_partitions)
    column = spark.read.format("jdbc").options(**whole, **split).load().select(partition_column)
    parts = part_conditions(conn.quoted(partition_column), quantile_cuts(column, partition_column, num_partitions))
    properties = {k: v for k, v in options.items() if k != "url"}
    return spark.read.jdbc(conn.url, conn.quoted(table), predicates=parts, properties=properties)


def quantile_cuts(df: DataFrame, column: str, parts: int) -> list:
    """Values that cut ``df`` into ``parts`` of about equally many rows. A value
    that fills several parts cuts once, so there may be fewer."""
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * parts).alias("cuts")).first()["cuts"] if shares else None
    return sorted(set(cuts or []))


def part_conditions(column: str, cuts: Sequence) -> list[str]:
    """SQL conditions for the parts between ``cuts``; every row, nulls
    included, meets exactly one. ``column`` is quoted already."""
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def bounds_query(conn: JdbcConnection, table: str, column: str) -> str:
    return f"SELECT MIN({conn.quoted(column)}) AS lo, MAX({conn.quoted(column)}) AS hi FROM {conn.quoted(table)}"


def split_options(column: str, lo, hi, num_partitions: int) -> dict[str, str]:
    """Options that split a read on ``column``; none where it has one value or
    none. Spark takes whole numbers, so bounds are rounded outward."""
    if lo is None or lo == hi:
        return {}
    return {
        "partitionColumn": column,
        "lowerBound": str(math.floor(lo)),
        "upperBound": str(math.ceil(hi)),
        "numPartitions": str(num_partitions),
    }


def first_numeric_column(df: DataFrame) -> str | None:
    for f in df.schema.fields:
        if isinstance(f.dataType, NumericType):
            return f.name
    return None


def publish_tables(
    spark: SparkSession,
    conn: JdbcConnection,
    results: Mapping[str, DataFrame],
    num_partitions: int = 8,
) -> DataFrame:
    """Replace each result table over JDBC and count its rows as read back."""
    rows = []
    for name, df in results.items():
        write_table(df, conn, name)
        back = read_table(spark, conn, name, first_numeric_column(df), num_partitions)
        rows.append((name, back.agg(F.count(F.lit(1))).first()[0]))
    return spark.createDataFrame(rows, "table_name string, row_count long")


def read_tables(
    spark: SparkSession,
    conn: JdbcConnection,
    tables,
    partitioning: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> dict[str, DataFrame]:
    """Read whole tables into a name-to-frame map; ``partitioning`` names
    the numeric column to split each table's read on."""
    partitioning = partitioning or {}
    return {
        name: read_table(spark, conn, name, partitioning.get(name), num_partitions) for name in tables
    }


class JdbcStore:
    """A database as a table store, with ``TableStore``'s write and read calls.

    Writes replace the table (there are no versions, so a stopped run can
    leave a partly replaced set of tables; rerun to replace them all).
    Reads split on the table's first numeric column when it has one.
    """

    def __init__(self, spark: SparkSession, conn: JdbcConnection, num_partitions: int = 8):
        self.spark = spark
        self.conn = conn
        self.num_partitions = num_partitions
        self._numeric: dict[str, str | None] = {}

    def write(
        self, name: str, df: DataFrame, fingerprint: str = "none", reuse: bool = False, partition_by=(), bucket_by=None
    ) -> str:
        write_table(df, self.conn, name)
        self._numeric[name] = first_numeric_column(df)
        return name

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.conn, name, self._numeric.get(name), self.num_partitions)

    def read_version(self, name: str) -> DataFrame:
        return self.read(name)

    def exists(self, name: str) -> bool:
        return name in self._numeric

    def latest(self, name: str) -> str | None:
        return name if name in self._numeric else None
