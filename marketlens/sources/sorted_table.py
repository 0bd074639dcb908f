"""Tables stored in the order of a key, in files whose key ranges don't overlap.

A range sort gives each part of the key's values to one file. The first and last
key of every file are kept in a small table beside it, so a lookup knows the one
file to read before it reads any.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir
from marketlens.sources.store import TableStore


class SortedTable:
    """The table ``name`` of ``store``, sorted by ``key``: nulls first, then
    ascending. Rows with equal keys share a file and are in no fixed order."""

    def __init__(self, store: TableStore, name: str, key: str):
        self.store = store
        self.name = name
        self.key = key

    def write(self, df: DataFrame, files: int | None = None) -> None:
        """Replace the table by ``df``, numbered in its order.

        ``files`` is the number of ranges to cut the keys into; without it
        Spark chooses by size. Rows are numbered within their range, on from
        the rows of all earlier ranges, so none passes through one task.
        """
        checkpoint_dir(df.sparkSession)
        ranges = df.repartitionByRange(files, self.key) if files else df.repartitionByRange(self.key)
        line = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) + 1
        rows = ranges.sortWithinPartitions(self.key).select(
            F.spark_partition_id().alias("file_range"), line.alias("position"), "*"
        ).checkpoint()
        earlier = Window.orderBy("file_range").rowsBetween(Window.unboundedPreceding, -1)
        bounds = rows.groupBy("file_range").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(self.key).alias("first"),
            F.max(self.key).alias("last"),
            F.count_if(F.col(self.key).isNull()).alias("nulls"),
        )
        bounds = bounds.withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).checkpoint()
        placed = rows.join(bounds.select("file_range", "offset"), "file_range").withColumn(
            "position", F.col("position") + F.col("offset")
        )
        placed = placed.drop("offset").repartition("file_range").sortWithinPartitions("file_range", "position")
        # The list of ranges names the version it belongs to, so a reader never
        # pairs it with the files of another one.
        # An empty table has no folders to tell its columns, so it gets one file.
        folders = [] if bounds.isEmpty() else ["file_range"]
        version = self.store.write(self.name, placed, partition_by=folders)
        self.store.write(f"{self.name}_ranges", bounds.withColumn("version", F.lit(version)))

    def read(self) -> DataFrame:
        """All rows, with their ``position`` from 1 in the table's order."""
        known = self._ranges().first()
        rows = self.store.read_version(known["version"]) if known else self.store.read(self.name)
        return rows.drop("file_range")

    def lookup(self, value: Any) -> DataFrame:
        """The rows whose key is ``value``, read from one file."""
        ranges = self._ranges()
        within = F.col("nulls") > 0 if value is None else F.lit(value).between(F.col("first"), F.col("last"))
        found = ranges.filter(within).select("file_range", "version").first()
        if found is None:
            return self.read().limit(0)
        rows = self.store.read_version(found["version"]).filter(F.col("file_range") == found["file_range"])
        return rows.filter(F.equal_null(self.key, F.lit(value))).drop("file_range")

    def _ranges(self) -> DataFrame:
        return self.store.read(f"{self.name}_ranges")
