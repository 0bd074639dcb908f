"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import checkpoint_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A new folder of Parquet tables that cut the lineage of a long job.

    Tables live in the shared folder named by ``spark.checkpoint.dir``, so a
    lost executor loses none of them. ``drop`` removes only tables that this
    object wrote. With ``free_shuffles`` the shuffle files of a table go as soon
    as it is written, which bounds the disk that a job of many steps takes.
    """

    def __init__(self, spark: SparkSession, job: str, free_shuffles: bool = False):
        self.spark = spark
        self.free_shuffles = free_shuffles
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{len(self._tables)}"
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, "true" if self.free_shuffles else before)
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that ``save`` returned and nothing reads any more."""
        written = next(path for table, path in self._tables if table is stored)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
