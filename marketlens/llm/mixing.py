"""Mix sources to target weights by whole epochs and an exact final cut.

Every document gets a random key that depends only on its own content. Keys
are uniform, so equal key ranges hold about equal numbers of documents; within
a source they are the range partitions of a sort by key. Running sums inside a
range plus the totals of earlier ranges give each document's place in its
source, and the cut falls exactly on the source's budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"

#: Documents that one key range holds on average.
RANGE_ROWS = 20_000


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """Target tokens of each source from its ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``total_share`` times all tokens by them. A source stops at ``max_epochs``
    times its size; what it can't take is shared again among the others.

    Sources fill up in order of size over weight: once the source with the
    smallest ratio is full, the rest share what is left as if it were never
    there. Source ``i`` in that order is full exactly if the share it would get
    after all smaller ones are full is above its limit.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * float(max_epochs)
    left = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rate = ranked.withColumn("limit", limit).withColumn("rate", left / F.sum("weight").over(onward))
    rate = rate.withColumn("full", F.col("rate") * F.col("weight") >= F.col("limit"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "rate"))).over(everything)
    return rate.withColumn("level", level["rate"]).select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``source``, ``size`` (words
    of the text, 0 for null), ``source_size``, ``target`` and ``taken``. A
    source's documents are taken whole as often as its target allows, then
    once more in key order up to the target, where the last one is taken in
    part; the words taken add up to the target without its fraction. Equal
    rows tie and may swap places. A null source is a source of its own. An
    empty table gives none. The result does not depend on partitioning.
    """
    return _keyed_takes(documents, weights, total_share, max_epochs, seed).drop("key")


def _row_key(seed: int) -> list[Column]:
    """``(doc_id, source, size, key)`` of a document; only equal rows share all."""
    return [
        F.col("doc_id"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    ]


def _keyed_takes(
    documents: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float, seed: int
) -> DataFrame:
    """What ``mix_sources`` returns, with the random ``key`` of each row."""
    scratch = Scratch(documents.sparkSession, "mixing")
    rows = scratch.save(documents.select(*_row_key(seed)))
    ranges = max(1, rows.count() // RANGE_ROWS)
    # The top 32 bits of the key pick one of equal ranges, in key order.
    high = F.shiftright("key", 32) + F.lit(2**31)
    rows = rows.withColumn("range", F.shiftright(high * F.lit(ranges), 32))

    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(
        totals.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, total_share, max_epochs
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, F.equal_null(starts["source"], targets["source"])).select(
        starts["source"].alias("in_source"), F.col("range").alias("in_range"), "range_start", "source_size", "target"
    )

    sorted_rows = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    placed = rows.withColumn("end", F.sum("size").over(sorted_rows.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(starts, F.equal_null("source", "in_source") & (F.col("range") == F.col("in_range")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - whole * F.col("source_size")
    start = F.col("range_start") + F.col("end") - F.col("size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select(
        "doc_id", "source", "size", "key", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: documents repeated as often as it takes them, with an
    ``epoch`` column from 0; the last repeat of a document at the cut keeps
    only the words taken. Options are those of ``mix_sources``. Rows without
    words are in no mix. Rows that share id, source and text get equal shares
    of what they take together, rounded down. A column ``epoch`` that the
    documents have already is replaced."""
    takes = _keyed_takes(documents, weights, total_share, max_epochs, seed).filter("size > 0")
    takes = takes.groupBy(F.struct("doc_id", "source", "size", "key").alias("own")).agg(
        F.floor(F.avg("taken")).alias("taken")
    )
    rows = documents.select(F.struct("*").alias("row"), F.struct(*_row_key(seed)).alias("own"))
    rows = rows.join(takes.filter("taken > 0"), "own")
    size = F.col("own.size")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / size).cast("int") - 1)))
    left = F.col("taken") - F.col("epoch") * size
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(WORD), 0), 1, left.cast("int")), " ")
    text = F.when(left >= size, F.col("row.text")).otherwise(cut)
    kept = [c for c in documents.columns if c != "epoch"]
    return rows.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept), "epoch")


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 3:1:2 mix takes of every row of ``documents``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("source")
