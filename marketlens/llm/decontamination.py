"""Find benchmark passages in documents, word for word or paraphrased.

Documents are read in overlapping passages. Benchmark items span a latent
space: a randomised singular value decomposition of their TF-IDF vectors, with
document frequencies from the whole corpus. A passage is a candidate for an
item if their projections are close by cosine. For each candidate the longest
common subsequence of words around the passage is measured, and the item's
answer, its rarest words, must appear there too. Long items are cut into
passages as well, each searched like an item, so a copied part is enough.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Document frequencies are kept by hash in a table of this fixed size.
FREQUENCY_BUCKETS = 1 << 18

PASSAGE_WORDS = 24
STEP_WORDS = 12

#: Longer items are cut into passages of this many words, which overlap by half.
ITEM_WORDS = 64

#: Passages of a text that are compared with all items at once.
PASSAGES_AT_ONCE = 4096

#: Items searched in one pass over the documents; more items take more passes.
BLOCK_ITEMS = 2000


_LEAKS = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "item_id", "first_word", "end_word")]
    + [(c, pa.float64()) for c in ("cosine", "common", "answer")]
)


def document_frequencies(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket of words, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64), 0
        last = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
        for b in batches:
            rows += len(b)
            for _, _, data, offsets in words.text_chunks(b.column(0)):
                hashes, counts = words.word_hashes(data, offsets)
                buckets = hashes & (FREQUENCY_BUCKETS - 1)
                place = np.arange(len(buckets))
                for text, at in zip(np.split(buckets, np.cumsum(counts)[:-1]), np.split(place, np.cumsum(counts)[:-1])):
                    last[text] = at  # of equal buckets, the last place stays
                    total[text[last[text] == at]] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(some, -1)), pa.array(np.append(total[some], rows))], ["bucket", "documents"]
        )

    found = documents.select("text").mapInArrow(run, "bucket long, documents long")
    found = found.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    bucket, count = found["bucket"].to_numpy(), found["documents"].to_numpy()
    total = np.zeros(FREQUENCY_BUCKETS)
    total[bucket[bucket >= 0]] = count[bucket >= 0]
    return np.log((count[bucket < 0].sum() + 1) / (total + 1)) + 0.1


@dataclass
class LatentSpace:
    """Benchmark items, their words, and the projection of words to the space."""

    item_ids: list
    rows: list  # tells which passages belong to one item
    items: list[np.ndarray]  # the word hashes of each item, in order
    vocabulary: np.ndarray  # sorted hashes of all their words
    projection: np.ndarray  # a row for each word of the vocabulary, times its weight
    directions: np.ndarray  # unit vectors of the items
    answers: list[frozenset]  # the rarest third of each item's words
    weights: np.ndarray  # inverse document frequencies by bucket


def _products(rows: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A' A right`` for the TF-IDF matrix ``A`` of the texts, one partial
    product from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(right.shape)
        for b in batches:
            for _, _, data, offsets in words.text_chunks(b.column(0)):
                hashes, counts = words.word_hashes(data, offsets)
                at = np.searchsorted(vocabulary, hashes)
                weight = weights[hashes & (FREQUENCY_BUCKETS - 1)]
                row = np.repeat(np.arange(len(counts)), counts)
                left = np.zeros((len(counts), right.shape[1]))
                np.add.at(left, row, weight[:, None] * right[at])
                norms = np.sqrt(np.bincount(row, weight**2, minlength=len(counts)))
                left /= np.maximum(norms, 1e-9)[:, None] ** 2
                np.add.at(total, at, weight[:, None] * left[row])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = rows.select("text").mapInArrow(run, "part binary").toArrow()["part"].to_pylist()
    return sum((np.frombuffer(p).reshape(right.shape) for p in parts), np.zeros(right.shape))


def item_passages(benchmark: DataFrame) -> DataFrame:
    """``(item_id, row, text)`` of items up to ``ITEM_WORDS`` words and of the
    passages of longer ones; ``row`` numbers the items."""
    rows = benchmark.select(F.col("item_id").cast("long"), F.monotonically_increasing_id().alias("row"), "text")
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]++"), 0))
    step = ITEM_WORDS // 2
    last = F.greatest(F.lit(0), F.coalesce(F.size("words"), F.lit(0)) - step - 1)
    starts = F.when(F.size("words") > ITEM_WORDS, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array(F.lit(0)))
    rows = rows.withColumn("start", F.explode(starts))
    passage = F.array_join(F.slice("words", F.col("start") + 1, ITEM_WORDS), " ")
    return rows.select("item_id", "row", F.when(F.size("words") > ITEM_WORDS, passage).otherwise(F.col("text")).alias("text"))


def fit_latent_space(items: DataFrame, weights: np.ndarray, rank: int = 128, seed: int = 3) -> LatentSpace | None:
    """Randomised singular value decomposition of the items' TF-IDF vectors.

    ``items`` has ``item_id``, ``row`` and ``text`` and at most a block of rows. Starts
    from random directions and applies the matrix products twice, each a Spark
    job over the items.
    """
    table = items.select("item_id", "row", "text").toArrow()
    ids, rows, texts = [], [], []
    for lo, hi, data, offsets in words.text_chunks(table["text"]):
        hashes, counts = words.word_hashes(data, offsets)
        texts += np.split(hashes, np.cumsum(counts)[:-1])
        ids += table["item_id"][lo:hi].to_pylist()
        rows += table["row"][lo:hi].to_pylist()
    some = [i for i, t in enumerate(texts) if len(t)]
    if not some:
        return None
    ids, rows, texts = [ids[i] for i in some], [rows[i] for i in some], [texts[i] for i in some]
    vocabulary = np.unique(np.concatenate(texts))
    rank = min(rank, len(vocabulary), len(texts))
    basis = np.random.default_rng(seed).normal(size=(len(vocabulary), min(rank + 8, len(vocabulary))))
    for _ in range(2):
        basis = np.linalg.qr(_products(items, vocabulary, weights, basis))[0]
    # The leading directions within the basis, by the size of their products.
    _, _, turn = np.linalg.svd(_products(items, vocabulary, weights, basis), full_matrices=False)
    projection = (basis @ turn[:rank].T) * weights[vocabulary & (FREQUENCY_BUCKETS - 1)][:, None]
    directions = np.stack([projection[np.searchsorted(vocabulary, t)].sum(axis=0) for t in texts])
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    answers = []
    for t in texts:
        different = np.unique(t)
        rarest = np.argsort(-weights[different & (FREQUENCY_BUCKETS - 1)], kind="stable")
        answers.append(frozenset(different[rarest[: max(1, len(different) // 3)]].tolist()))
    return LatentSpace(
        ids, rows, texts, vocabulary, projection.astype(np.float32), directions.astype(np.float32), answers, weights
    )


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; bit i of the state tells
    whether the best length grows at the i-th word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a):
        places[w] = places.get(w, 0) | 1 << i
    full = state = (1 << len(a)) - 1
    for w in b:
        hit = state & places.get(w, 0)
        state = ((state + hit) | (state - hit)) & full
    return len(a) - state.bit_count()


def leaks_in_text(
    hashes: np.ndarray, space: LatentSpace, min_cosine: float, min_common: float, min_answer: float
) -> list[tuple]:
    """``(item, first word, end word, cosine, common share, answer share)`` of
    the benchmark items in one document, the best place of each."""
    n = len(hashes)
    at = np.minimum(np.searchsorted(space.vocabulary, hashes), len(space.vocabulary) - 1)
    known = space.vocabulary[at] == hashes
    weight = space.weights[hashes & (FREQUENCY_BUCKETS - 1)] ** 2
    starts = np.arange(0, max(n - PASSAGE_WORDS, 0) + STEP_WORDS, STEP_WORDS)
    starts = starts[starts < n]
    ends = np.minimum(starts + PASSAGE_WORDS, n)
    sums = np.concatenate(([0], np.cumsum(weight)))
    known_sums = np.concatenate(([0], np.cumsum(np.where(known, weight, 0))))
    # The cosine with any item is at most the root of the weight in benchmark words.
    share = (known_sums[ends] - known_sums[starts]) / (sums[ends] - sums[starts])
    busy = np.flatnonzero(share >= min_cosine**2)
    if not len(busy):
        return []
    best: dict[int, tuple] = {}
    longest = max(map(len, space.items))
    for first in range(0, len(busy), PASSAGES_AT_ONCE):
        part = busy[first : first + PASSAGES_AT_ONCE]
        vectors = np.stack([
            space.projection[at[s:e][known[s:e]]].sum(axis=0) for s, e in zip(starts[part], ends[part])
        ])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        cosines = vectors @ space.directions.T * np.sqrt(share[part])[:, None]
        near: dict[int, set] = {}
        for p, item in zip(*(x.tolist() for x in np.nonzero(cosines >= min_cosine))):
            start, end = int(starts[part[p]]), int(ends[part[p]])
            if p not in near:
                near[p] = set(hashes[max(0, start - longest) : end + longest].tolist())
            answer, text = space.answers[item], space.items[item].tolist()
            if len(answer & near[p]) < min_answer * len(answer):
                continue
            # Slide around the passage by windows a little longer than the item.
            lo = max(0, start - len(text))
            region = hashes[lo : end + len(text)].tolist()
            width = len(text) + max(4, len(text) // 4)
            for s in range(0, max(1, len(region) - len(text) // 2), max(1, len(text) // 8)):
                window = region[s : s + width]
                answered = len(answer.intersection(window)) / len(answer)
                if answered < min_answer:
                    continue
                common = common_subsequence(text, window) / len(text)
                if common >= min_common and common > best.get(space.rows[item], (0,) * 5)[4]:
                    best[space.rows[item]] = (item, lo + s, min(lo + s + width, n), float(cosines[p, item]), common, answered)
    return sorted(best.values())


def latent_spaces(documents: DataFrame, benchmark: DataFrame) -> Iterator[LatentSpace]:
    """The items of ``benchmark`` that have words, in blocks of about
    ``BLOCK_ITEMS`` items or passages, so what tasks receive stays bounded."""
    weights = document_frequencies(documents)
    blocks = max(1, -(-item_passages(benchmark).count() // BLOCK_ITEMS))
    for block in range(blocks):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        space = fit_latent_space(item_passages(items), weights)
        if space is not None:
            yield space


def leaks_in_column(
    column: pa.Array, space: LatentSpace, min_cosine: float, min_common: float, min_answer: float
) -> Iterator[tuple[int, list[tuple]]]:
    """``(row, leaks)`` of each text in a column that has any."""
    for lo, _, data, offsets in words.text_chunks(column):
        hashes, counts = words.word_hashes(data, offsets)
        for row, text in enumerate(np.split(hashes, np.cumsum(counts)[:-1])):
            if len(text) and (found := leaks_in_text(text, space, min_cosine, min_common, min_answer)):
                yield lo + row, found


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = 0.4,
    min_common: float = 0.6,
    min_answer: float = 0.5,
) -> DataFrame:
    """Benchmark items that whole documents contain, also when reworded.

    Reads ``doc_id`` and ``text`` of ``documents``, ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns a row for each document
    and item found: ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` of
    the place, ``cosine``, ``common`` (share of the item's words in the longest
    common subsequence) and ``answer`` (share of its rarest third found). Of an
    item longer than ``ITEM_WORDS`` words these tell about its best passage.
    Null and empty texts on either side match nothing; repeated rows are
    searched like others. Empty tables give an empty result.

    The benchmark is the query set, searched block by block.
    """
    schema = (
        "doc_id long, item_id long, first_word long, end_word long, cosine double, common double, answer double"
    )
    source = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for space in latent_spaces(documents, benchmark):

        def run(batches: Iterator[pa.RecordBatch], space: LatentSpace = space) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows = [
                    (b.column(0)[row].as_py(), space.item_ids[k], *rest)
                    for row, leaks in leaks_in_column(b.column(1), space, min_cosine, min_common, min_answer)
                    for k, *rest in leaks
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(_LEAKS.names, r)) for r in rows], _LEAKS)

        part = source.mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found if found is not None else documents.sparkSession.createDataFrame([], schema)


def clean_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = 0.4,
    min_common: float = 0.6,
    min_answer: float = 0.5,
) -> DataFrame:
    """The documents without any benchmark item, in the same columns. Options
    are those of ``find_benchmark_leaks``. Every row is judged by its own text,
    so null and repeated ids need no care."""
    at = documents.columns.index("text")
    kept = documents
    for space in latent_spaces(documents, benchmark):

        def run(batches: Iterator[pa.RecordBatch], space: LatentSpace = space) -> Iterator[pa.RecordBatch]:
            for b in batches:
                clean = np.ones(len(b), dtype=bool)
                clean[[row for row, _ in leaks_in_column(b.column(at), space, min_cosine, min_common, min_answer)]] = False
                yield b.filter(pa.array(clean))

        kept = kept.mapInArrow(run, documents.schema)
    return kept


def run_find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` in the whole ``documents`` table."""
    return find_benchmark_leaks(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
