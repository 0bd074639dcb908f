"""Ranked lexical search of documents for benchmark items, as matrix products.

The terms of the items are the only ones that score, so they form a compact
vocabulary. Item weights and document impacts over it are dense float64 tiles,
and BLAS multiplies them. All values are whole numbers; tiles are cut so that
no sum reaches 2**53, where float64 stops being exact. The best documents of
every tile are kept with all ties, so the order never depends on the tiles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Items and terms of items that one pass over the documents serves.
BLOCK_ITEMS = 20_000
BLOCK_TERMS = 4_000_000

#: Items multiplied at once, and the largest number of cells in a tile.
TILE_ITEMS = 256
TILE_CELLS = 1 << 21

#: No impact reaches this.
IMPACT_LIMIT = 10**6

#: Repeats of a term in an item that one column of a tile stands for.
COLUMN_REPEATS = 10**5

_HITS = pa.schema([("item", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, term hashes, terms per row)`` of slices."""
    for lo, hi, data, offsets in words.text_chunks(column):
        yield lo, hi, *words.word_hashes(data, offsets, words.IS_MARK)


@dataclass
class ItemBlock:
    """Items as counts of terms; ``vocabulary`` holds their sorted hashes."""

    numbers: np.ndarray
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, numbers: list[int], texts: list[str]) -> ItemBlock:
        rows, hashes = [], []
        for lo, hi, found, counts in _terms(pa.array(texts, pa.string())):
            rows.append(np.repeat(np.arange(lo, hi), counts))
            hashes.append(found)
        vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, count = np.unique(np.stack([np.concatenate(rows), term]), axis=1, return_counts=True)
        return cls(np.array(numbers), vocabulary, pairs[0], pairs[1], count)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(positions of known terms in hashes, their places in the vocabulary)``."""
        place = np.searchsorted(self.vocabulary, hashes)
        place[place == len(self.vocabulary)] = 0
        known = np.flatnonzero(self.vocabulary[place] == hashes)
        return known, place[known]


@dataclass
class Collection:
    """Documents with terms, all their terms, and each vocabulary term's
    number of documents."""

    documents: int
    terms: int
    frequencies: np.ndarray

    def weights(self) -> np.ndarray:
        return np.floor(1000 * np.log((2 * self.documents + 2) / (2 * self.frequencies + 1))).astype(np.int64)

    def impacts(self, tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``tf`` times in documents of ``lengths`` terms."""
        scaled = 25 * lengths.astype(object if 25 * int(lengths.max(initial=0)) * self.documents >= 2**63 else np.int64)
        norm = 100 - 25 + (scaled * self.documents // self.terms).astype(np.int64)
        return 10**9 * tf // (1000 * tf + 12 * norm)


def count_collection(documents: DataFrame, block: ItemBlock) -> Collection:
    """Count over all ``documents``. Tasks add up their own counts first, so the
    driver receives one number for each term of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(block.vocabulary)
        total = np.zeros(size + 2, dtype=np.int64)
        for b in batches:
            for _, _, hashes, counts in _terms(b.column(0)):
                at, term = block.find(hashes)
                row = np.repeat(np.arange(len(counts)), counts)[at]
                total[:size] += np.bincount(np.unique(row * size + term) % size, minlength=size)
                total[size:] += (counts > 0).sum(), counts.sum()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = documents.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    total = np.zeros(len(block.vocabulary) + 2, dtype=np.int64)
    for row in cells.toLocalIterator():
        total[row["cell"]] = row["n"]
    return Collection(int(total[-2]), int(total[-1]), total[:-2])


@dataclass
class ItemTile:
    """Dense weights (items x columns), the vocabulary term of each column, the
    columns that have the term of the one before again, and the ends of column
    slices whose products stay below 2**53."""

    first: int
    weights: np.ndarray
    terms: np.ndarray
    again: np.ndarray
    ends: list[int]


def item_tiles(block: ItemBlock, weights: np.ndarray) -> list[ItemTile]:
    """Cut the items of ``block`` into tiles over their own terms. A term that
    an item repeats very often takes several columns."""
    tiles = []
    for first in range(0, len(block.numbers), TILE_ITEMS):
        at = np.flatnonzero((block.item >= first) & (block.item < first + TILE_ITEMS))
        pieces = -(-block.count[at] // COLUMN_REPEATS)
        at, piece = np.repeat(at, pieces), np.concatenate([np.arange(n) for n in pieces] or [np.zeros(0, np.int64)])
        count = np.minimum(block.count[at] - piece * COLUMN_REPEATS, COLUMN_REPEATS)
        columns, column = np.unique(np.stack([block.term[at], piece]), axis=1, return_inverse=True)
        dense = np.zeros((min(TILE_ITEMS, len(block.numbers) - first), columns.shape[1]))
        dense[block.item[at] - first, column] = count * weights[block.term[at]]
        sums, ends, start = np.cumsum(dense, axis=1), [], 0
        while start < dense.shape[1]:
            before = sums[:, start - 1 : start] if start else 0
            over = ((sums - before) * IMPACT_LIMIT >= 2**53).any(axis=0)
            over[: start + 1] = False
            start = int(np.argmax(over)) if over.any() else dense.shape[1]
            ends.append(start)
        tiles.append(ItemTile(first, dense, columns[0], np.flatnonzero(np.diff(columns[0]) == 0) + 1, ends))
    return tiles


class BestHits:
    """The ``top`` highest scores of each item seen so far: equal scores by
    ascending document id, null ids last."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.least = np.ones(items, dtype=np.int64)
        self.hits = np.zeros((4, 0), dtype=np.int64)  # item, score, without id, id

    def add(self, item: np.ndarray, score: np.ndarray, nameless: np.ndarray, doc_id: np.ndarray) -> None:
        if not len(item):
            return
        hits = np.concatenate([self.hits, np.stack([item, score, nameless, doc_id])], axis=1)
        hits = hits[:, np.lexsort((hits[3], hits[2], -hits[1], hits[0]))]
        starts = np.searchsorted(hits[0], np.arange(len(self.least)))
        place = np.arange(hits.shape[1]) - starts[hits[0]]
        last = place == self.top - 1
        self.least[hits[0][last]] = hits[1][last]
        self.hits = hits[:, place < self.top]


def search_batch(
    ids: pa.Array, texts: pa.Array, block: ItemBlock, tiles: list[ItemTile], collection: Collection, best: BestHits
) -> None:
    """Add the documents of one batch to ``best``."""
    nameless = ids.is_null().to_numpy(zero_copy_only=False)
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
    size = len(block.vocabulary)
    for lo, hi, hashes, counts in _terms(texts):
        at, term = block.find(hashes)
        row = np.repeat(np.arange(hi - lo), counts)[at]
        cells, tf = np.unique(row * size + term, return_counts=True)
        row, term = cells // size, cells % size
        impact = collection.impacts(tf, counts[row])
        for tile in tiles:
            step = max(1, TILE_CELLS // max(1, len(tile.terms)))
            for start in range(0, hi - lo, step):
                end = min(start + step, hi - lo)
                part = slice(*np.searchsorted(row, [start, end]))
                column = np.searchsorted(tile.terms, term[part])
                column[column == len(tile.terms)] = 0
                own = tile.terms[column] == term[part]
                impacts = np.zeros((len(tile.terms), end - start))
                impacts[column[own], row[part][own] - start] = impact[part][own]
                for c in tile.again:
                    impacts[c] = impacts[c - 1]
                score, begin = 0, 0
                for stop in tile.ends:
                    product = tile.weights[:, begin:stop] @ impacts[begin:stop]
                    score, begin = score + product.astype(np.int64), stop
                item, doc = np.nonzero(score >= best.least[tile.first : tile.first + len(tile.weights), None])
                found = lo + start + doc
                best.add(item + tile.first, score[item, doc], nameless[found], ids[found])


def _ranked(hits: DataFrame, top: int, *group: str | Column) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search_documents(documents: DataFrame, benchmark: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for every item of ``benchmark``.

    Reads ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``, a whole number above 0. A score grows
    with how often a document uses the item's terms and how rare they are, and
    falls with its length. Equal scores rank by id, null ids last. Null texts
    and texts without a letter or digit have no terms: such items find nothing,
    such documents are never found. Equal rows of ``benchmark`` are one item;
    different texts with one id are ranked each on its own. Equal rows of
    ``documents`` are documents of their own. Empty tables give no rows.

    The benchmark is the query set. It passes the driver in blocks, each of
    which takes two passes over the documents.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "lexical-search")
    items = benchmark.filter(F.regexp_like("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"))).select("item_id", "text")
    items = scratch.save(items.distinct().withColumn("item", F.monotonically_increasing_id()))
    source = documents.select(F.col("doc_id").cast("long"), "text")
    rows, found = items.toLocalIterator(prefetchPartitions=True), None
    while block := _next_block(rows):
        collection = count_collection(source, block)
        if not collection.terms:
            break
        tiles = item_tiles(block, collection.weights())

        def run(
            batches: Iterator[pa.RecordBatch], block: ItemBlock = block, tiles: list = tiles, collection: Collection = collection
        ) -> Iterator[pa.RecordBatch]:
            best = BestHits(len(block.numbers), top)
            for b in batches:
                search_batch(b.column(0), b.column(1), block, tiles, collection, best)
            item, score, nameless, doc_id = best.hits
            doc_id = pa.array(doc_id, mask=nameless.astype(bool))
            yield pa.RecordBatch.from_arrays([pa.array(block.numbers[item]), doc_id, pa.array(score)], schema=_HITS)

        part = source.mapInArrow(run, "item long, doc_id long, score long")
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "item long, doc_id long, score long")
    # Every task of a large table has its own best documents; groups of tasks
    # are ranked first, so no item's hits all meet in one task.
    found = _ranked(found.withColumn("task", F.spark_partition_id()), top, "item", F.floor(F.sqrt("task"))).drop("task")
    return _ranked(found, top, "item").join(items, "item").select("item_id", "rank", "doc_id", "score")


def _next_block(rows: Iterator) -> ItemBlock | None:
    """The next items, up to ``BLOCK_ITEMS`` of them and about ``BLOCK_TERMS`` terms."""
    numbers, texts, size = [], [], 0
    for row in islice(rows, BLOCK_ITEMS):
        numbers.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"]) // 2
        if size >= BLOCK_TERMS:
            break
    return ItemBlock.of(numbers, texts) if numbers else None


def run_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best ``documents`` for each ``benchmark`` item."""
    return search_documents(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
