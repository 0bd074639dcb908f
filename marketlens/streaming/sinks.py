"""Streaming sources and sinks with exactly-once results across restarts.

Aggregates are kept in a versioned table (``TableStore``) that each
micro-batch upserts by key; the version carries the batch id, so a batch
replayed after a failure is recognised and not applied twice. Appends go to
Spark's file sink, whose commit log already makes them exactly-once. Every
query keeps its offsets and state in a checkpoint folder, so a restart
resumes where the stopped run left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.sources.store import TableStore, _fs


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream."""
    fs, p = _fs(spark, path)
    source = path
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A file stream needs a folder or a pattern; a one-character class
        # turns the file's own name into a pattern matching only itself.
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _batch_tag(batch_id: int) -> str:
    return f"b{batch_id:010d}"


def _applied(store: TableStore, name: str, batch_id: int) -> bool:
    latest = store.latest(name)
    tag = TableStore.fingerprint_of(latest) if latest else None
    return tag is not None and tag.startswith("b") and tag[1:].isdigit() and int(tag[1:]) >= batch_id


def upsert_batch(store: TableStore, name: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing rows of ``name`` by key (nulls
    equal to nulls) with the batch's rows, once per batch id."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if _applied(store, name, batch_id):
            return
        current = store.read(name) if store.exists(name) else None
        if current is None:
            merged = batch
        else:
            incoming = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
            cond = reduce(
                lambda a, b: a & b, [current[k].eqNullSafe(incoming[f"_k_{k}"]) for k in keys]
            )
            merged = current.join(incoming, cond, "left_anti").unionByName(batch)
        store.write(name, merged, fingerprint=_batch_tag(batch_id))

    return apply


def run_available(
    df: DataFrame,
    checkpoint: str,
    *,
    output_mode: str = "update",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
