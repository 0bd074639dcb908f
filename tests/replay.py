"""Replay a stored table through a streaming job in arrival order.

Backfills and restart drills need a batch table delivered as a sequence of
micro-batches. The table's own row order (file, then position in the file)
is its arrival order; rows are numbered with a per-file window over
``_metadata.row_index`` plus per-file offsets (a window over one row per
file), cut into ``parts`` consecutive slices, and each slice is committed as
its own file set, oldest first, so a file stream with
``maxFilesPerTrigger`` sees them in arrival order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def arrival_positions(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the Parquet table at ``path`` with a 0-based ``_arrival`` number."""
    df = spark.read.parquet(path)
    cols = df.columns
    located = df.select(*cols, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    return located.join(offsets, "_file").select(*cols, (F.col("_offset") + F.col("_row")).alias("_arrival"))


def replay_files(spark: SparkSession, path: str, folder: str, parts: int) -> list[str]:
    """Write the table at ``path`` into ``folder`` as ``parts`` arrival-ordered
    slices (one sub-folder each, written in order); return the sub-folders."""
    numbered = arrival_positions(spark, path).persist(StorageLevel.MEMORY_AND_DISK)
    total = numbered.count()
    written = []
    for i in range(parts):
        lo, hi = total * i // parts, total * (i + 1) // parts
        target = f"{folder.rstrip('/')}/part-{i:05d}"
        part = numbered.filter((F.col("_arrival") >= lo) & (F.col("_arrival") < hi))
        part.drop("_arrival").write.parquet(target)
        written.append(target)
    numbered.unpersist()
    return written


def replay_source(folder: str) -> str:
    """The file-stream path reading a replay folder's slices, oldest first."""
    return f"{folder.rstrip('/')}/part-*/*.parquet"
