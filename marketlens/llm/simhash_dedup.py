"""Near-duplicate documents by SimHash, with pigeonring candidate filtering.

A document's fingerprint has 64 bits: a bit is 1 where more than half of the
hashes of its word shingles have it set. Documents whose fingerprints differ
in few bits are linked, and linked documents form groups.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of
``m`` segments. If two fingerprints differ in at most ``d`` bits, some segment
starts a chain in which every first ``k`` segments together differ in at most
``k * d / m`` bits. With ``m = d + 1`` the first segment must be equal and the
first two may differ in one bit, so fingerprints are bucketed by segment and
its successor with one bit left out: all members of a bucket meet the budget
of a chain of two. Pairs then face the budgets of longer chains, up to the
whole ring, which is the full Hamming distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.components import group_by_buckets
from marketlens.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64


def _majority(hashes: np.ndarray) -> int:
    """The 64 bits that over half of the hashes have set."""
    total = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_texts(column: pa.Array, shingle_words: int) -> np.ndarray:
    """A signed 64-bit fingerprint for each text; 0 for texts without words."""
    out = np.zeros(len(column), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for lo, hi, data, offsets in words.text_chunks(column):
        starts, ends, counts = words.word_bounds(data, offsets)
        # Lay the lower-cased words out again with one space after each.
        lengths = ends - starts
        after = np.cumsum(lengths + 1)
        fresh = after - lengths - 1
        flat = np.full(int(after[-1]) if len(after) else 0, 32, dtype=np.uint8)
        place = np.arange(int(lengths.sum())) + np.repeat(np.arange(len(starts)), lengths)
        flat[place] = words.LOWER[data[~words.IS_SPACE[data]]]
        text = flat.tobytes()
        first = fresh.tolist()
        last = (after - 1).tolist()
        at = 0
        for row, n in enumerate(counts.tolist()):
            if n:
                k = min(shingle_words, n)
                spans = zip(first[at : at + n - k + 1], last[at + k - 1 : at + n])
                out[lo + row] = _majority(np.array([digest(text[s:e], 42) for s, e in spans], dtype=np.uint64))
            at += n
    return out


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, document, fingerprint)`` of every row; null texts count as
    empty. ``document`` tells texts apart that share an id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = fingerprint_texts(b.column(1), shingle_words)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(prints)], ["doc_id", "document", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), "text", _document_key().alias("document"))
    return rows.mapInArrow(run, "doc_id long, document long, fingerprint long")


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """``(lowest bit, width)`` of each of ``max_distance + 1`` segments."""
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _buckets(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(node, bucket)``: fingerprints in one bucket have an equal segment
    followed by one that differs in at most one bit."""
    ring = _segments(max_distance)
    masks = [-1] if max_distance == 0 else []
    for i, (low, width) in enumerate(ring if max_distance else []):
        next_low, next_width = ring[(i + 1) % len(ring)]
        both = ((1 << width) - 1) << low | ((1 << next_width) - 1) << next_low
        masks += [_signed(both & ~(1 << (next_low + left_out))) for left_out in range(next_width)]
    # Each row becomes dozens here, so small partitions are not merged first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.repartition(tasks, "node").select("node", F.explode(F.lit(masks)).alias("mask"))
    return spread.select("node", F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"))


def _within_budgets(max_distance: int):
    """Condition for a link: some segment starts a chain within budget at every
    length, the last length being the ring, that is the Hamming distance."""
    ring = _segments(max_distance)
    m = len(ring)

    def linked(a: str, b: str) -> Column:
        apart = F.col(f"{a}.node").bitwiseXOR(F.col(f"{b}.node"))
        differ = [F.bit_count(apart.bitwiseAND(F.lit(_signed(((1 << w) - 1) << low)))) for low, w in ring]
        chains = F.lit(False)
        for i in range(m):
            chain = F.lit(True)
            for k in range(1, m):
                chain = chain & (sum((differ[(i + j) % m] for j in range(1, k)), differ[i]) <= k * max_distance // m)
            chains = chains | chain
        return chains & (F.bit_count(apart) <= max_distance)

    return linked


def _grouped(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``(fingerprint, doc_id, document, component, component_id)`` of every row;
    ``component`` names its group and ``component_id`` is the smallest id there."""
    scratch = Scratch(documents.sparkSession, "simhash")
    prints = scratch.save(fingerprints(documents, shingle_words))
    distinct = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least"))
    buckets = _buckets(distinct, max_distance)
    parts = group_by_buckets(buckets, None, _within_budgets(max_distance), scratch)
    # Sort-merge joins: a row for each text is too much to broadcast.
    named = distinct.join(parts.hint("merge"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(least.hint("merge"), "component").select(F.col("node").alias("fingerprint"), "component", "component_id")
    return prints.join(groups.hint("merge"), "fingerprint")


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``fingerprint`` (16 lower-case hex digits)
    and ``component_id``, the smallest ``doc_id`` of its group. Null and empty
    texts have fingerprint 0 and are linked like any other; rows with a null
    ``doc_id`` are returned, and a group with no other id has a null
    ``component_id``. Repeated rows are repeated. An empty table gives none.
    """
    return _grouped(documents, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def distinct_documents(documents: DataFrame, **options) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, in the same
    columns. Options are those of ``simhash_groups``. Documents of different
    groups may share an id; of those in one group the smallest fingerprint
    stays. Rows without an id all stay."""
    firsts = _grouped(documents, **options).filter("doc_id = component_id")
    kept = firsts.groupBy("component").agg(F.min(F.struct("fingerprint", "document")).alias("first")).select("first.document")
    rows = documents.filter("doc_id is not null").select(F.struct("*").alias("row"), _document_key().alias("document"))
    named = rows.join(kept.hint("merge"), "document", "left_semi").dropDuplicates(["document"])
    named = named.select(*(F.col("row")[c].alias(c) for c in documents.columns))
    return named.unionByName(documents.filter("doc_id is null"))


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
