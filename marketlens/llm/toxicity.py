"""Toxicity of documents by the votes of their nearest labelled examples.

Documents and examples are TF-IDF vectors over the terms that tell the labels
apart. An inverted index holds the examples in blocks, with the highest weight
of each term in each block. These bound what any example of a block can reach,
so whole blocks are passed over and the nearest examples are still exact. Near
examples weigh more; how often such votes were right among the examples
themselves turns them into a probability.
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
from marketlens.llm.scratch import Scratch
from marketlens.llm.splits import held_out

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Examples in a block of the index, and blocks looked into first.
BLOCK = 64
FIRST_BLOCKS = 8

#: Share of toxic documents assumed before any example is seen.
PRIOR_SHARE = 0.1

#: Votes are counted in this many steps when they are calibrated.
VOTE_STEPS = 50

#: Neighbours that a result names as its evidence.
EVIDENCE = 3

_EVIDENCE_TYPE = "array<struct<example_id: bigint, cosine: double, toxic: int>>"


def term_counts(column: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(rows, row * len(terms) + term, occurrences)`` of slices of a text
    column, for the sorted term hashes ``terms``."""
    for lo, hi, data, offsets in words.text_chunks(column):
        hashes, counts = words.word_hashes(data, offsets, words.IS_MARK)
        place = np.searchsorted(terms, hashes)
        place[place == len(terms)] = 0
        known = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, np.int64)
        cells = np.repeat(np.arange(hi - lo), counts)[known] * len(terms) + place[known]
        yield hi - lo, *np.unique(cells, return_counts=True)


def telling_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Sorted hashes of terms whose presence depends on the label.

    A term is kept if its log-likelihood ratio is above what the luckiest of
    all terms reaches by chance; of more than ``max_terms`` the best are kept.
    ``examples`` has ``toxic`` and ``text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            toxic = b.column(0).to_numpy(zero_copy_only=False)
            for lo, hi, data, offsets in words.text_chunks(b.column(1)):
                hashes, counts = words.word_hashes(data, offsets, words.IS_MARK)
                terms, term = np.unique(hashes, return_inverse=True)
                once = np.unique(np.repeat(np.arange(hi - lo), counts) * max(1, len(terms)) + term)
                row, term = np.divmod(once, max(1, len(terms)))
                marked = np.bincount(term, toxic[lo + row], minlength=len(terms)).astype(np.int64)
                every = np.bincount(term, minlength=len(terms))
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(marked), pa.array(every)], ["term", "toxic", "n"])

    counts = examples.select("toxic", "text").mapInArrow(run, "term long, toxic long, n long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    counts = Scratch(examples.sparkSession, "toxicity").save(counts)
    total, marked = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not marked or marked == total:
        return np.zeros(0, dtype=np.int64)

    def part(seen, of_class, of_term):
        """Observed times the logarithm of observed over expected."""
        return F.when(seen > 0, seen * F.log(seen * total / (of_class * of_term))).otherwise(0.0)

    with_, n = F.col("toxic"), F.col("n")
    without = F.lit(total) - n
    ratio = 2 * (
        part(with_, F.lit(marked), n)
        + part(n - with_, F.lit(total - marked), n)
        + part(marked - with_, F.lit(marked), without)
        + part(total - marked - n + with_, F.lit(total - marked), without)
    )
    chance = 2 * np.log(counts.count())
    found = counts.select("term", ratio.alias("ratio")).filter(F.col("ratio") > float(chance))
    return np.sort([r["term"] for r in found.orderBy(F.desc("ratio"), "term").limit(max_terms).collect()]).astype(np.int64)


def inverse_frequencies(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each of ``terms`` over all ``documents``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, dtype=np.int64)
        for b in batches:
            for rows, cells, _ in term_counts(b.column(0), terms):
                total[:-1] += np.bincount(cells % len(terms), minlength=len(terms))
                total[-1] += rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    if not len(terms):
        return np.zeros(0)
    total = np.zeros(len(terms) + 1)
    for row in documents.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return np.log((total[-1] + 1) / (total[:-1] + 0.5))


@dataclass
class ExampleIndex:
    """Examples as unit vectors, by term and block of similar examples.

    ``cells`` holds the start of each (term, block) in ``members`` and
    ``weights``, ``peaks`` the highest weight there. ``blank_score`` is the
    score of documents without any of the terms.
    """

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    cells: np.ndarray
    members: np.ndarray
    weights: np.ndarray
    peaks: np.ndarray
    blank_score: float
    slope: tuple[float, float] = (0.0, 1.0)

    def vectors(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """``(terms, weights)`` of each text as a unit vector; None without terms."""
        for rows, cells, tf in term_counts(column, self.terms):
            row, term = np.divmod(cells, max(1, len(self.terms)))
            weight = (1 + np.log(tf)) * self.idf[term]
            ends = np.searchsorted(row, np.arange(rows + 1))
            for lo, hi in zip(ends[:-1], ends[1:]):
                w = weight[lo:hi]
                yield (term[lo:hi], w / np.sqrt(w @ w)) if hi > lo else None

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(examples, cosines)`` of the ``k`` highest cosines above 0; equal
        cosines by ascending id."""
        blocks = self.peaks.shape[1]
        bounds = weight @ self.peaks[term]
        order = np.argsort(-bounds, kind="stable")
        best, cosines, least = np.zeros(0, np.int64), np.zeros(0), 1e-9
        start, size = 0, FIRST_BLOCKS
        while start < blocks:
            near = order[start : start + size]
            near = near[bounds[near] >= least]
            if not len(near):
                break
            # Each look takes twice as many blocks, so that a vector needs few of them.
            start, size = start + size, size * 2
            cell = (term[:, None] * blocks + near).ravel()
            begin, n = self.cells[cell], self.cells[cell + 1] - self.cells[cell]
            ends = np.cumsum(n)
            posting = np.repeat(begin - ends + n, n) + np.arange(ends[-1])
            products = np.repeat(np.repeat(weight, len(near)), n) * self.weights[posting]
            reached = np.bincount(self.members[posting], products)
            found = np.flatnonzero(reached >= least)
            best = np.concatenate([best, found])
            # Rounded, so that equal vectors tie whatever the order of their sums.
            cosines = np.concatenate([cosines, np.round(reached[found], 9)])
            first = np.lexsort((self.ids[best], -cosines))[:k]
            best, cosines = best[first], cosines[first]
            if len(best) == k:
                least = cosines[-1] - 1e-8
        return best, cosines

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """Toxic share of the neighbours, each weighted by its closeness."""
        weight = cosines / (1.1 - cosines)
        return float(weight @ self.toxic[near] / weight.sum())

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope[0] + self.slope[1] * (vote - 0.5)))))


def build_index(examples: DataFrame, terms: np.ndarray, idf: np.ndarray) -> ExampleIndex:
    """Index the examples, of which there is a bounded number: tasks turn their
    texts into vectors, the driver puts these into blocks."""
    shell = ExampleIndex(terms, idf, *[np.zeros(0)] * 6, PRIOR_SHARE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [v or (np.zeros(0, np.int64), np.zeros(0)) for v in shell.vectors(b.column(2))]
            arrays = [b.column(0), b.column(1), pa.array([t for t, _ in found], pa.list_(pa.int64())),
                      pa.array([w for _, w in found], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "toxic", "term", "weight"])

    rows = examples.select("doc_id", "toxic", "text").mapInArrow(
        run, "doc_id long, toxic int, term array<long>, weight array<double>"
    ).collect()
    blank = [r["toxic"] for r in rows if not r["term"]]
    # Examples with the same strongest terms share blocks, which keeps bounds tight.
    rows = [(np.array(r["term"]), np.array(r["weight"]), r["doc_id"], r["toxic"]) for r in rows if r["term"]]
    rows.sort(key=lambda r: (r[0][np.argsort(-r[1], kind="stable")].tolist(), r[2], r[3]))
    blocks = max(1, -(-len(rows) // BLOCK))
    member = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    term, weight = (np.concatenate([r[i] for r in rows] or [np.zeros(0)]) for i in (0, 1))
    cell = term.astype(np.int64) * blocks + member // BLOCK
    order = np.argsort(cell, kind="stable")
    peaks = np.zeros(len(terms) * blocks)
    np.maximum.at(peaks, cell, weight)
    return ExampleIndex(
        terms,
        idf,
        np.array([r[2] for r in rows], dtype=np.int64),
        np.array([r[3] for r in rows], dtype=np.int64),
        np.searchsorted(cell[order], np.arange(len(terms) * blocks + 1)),
        member[order],
        weight[order],
        peaks.reshape(len(terms), blocks),
        (sum(blank) + PRIOR_SHARE) / (len(blank) + 1),
    )


def calibrate(examples: DataFrame, index: ExampleIndex, neighbours: int) -> tuple[float, float]:
    """Level and slope of a logistic curve from votes to probabilities, fitted to
    the votes that all examples get from the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((VOTE_STEPS + 1) * 2, dtype=np.int64)
        for b in batches:
            ids, toxic = b.column(0).to_pylist(), b.column(1).to_pylist()
            for own, label, vector in zip(ids, toxic, index.vectors(b.column(2))):
                if vector is None:
                    continue
                near, cosines = index.nearest(*vector, neighbours + 1)
                others = np.flatnonzero(index.ids[near] != own)[:neighbours]
                if len(others):
                    total[round(index.vote(near[others], cosines[others]) * VOTE_STEPS) * 2 + label] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    counts = np.zeros((VOTE_STEPS + 1) * 2)
    votes = examples.select("doc_id", "toxic", "text").mapInArrow(run, "cell long, n long")
    for row in votes.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    clean, toxic = counts.reshape(-1, 2).T
    x = np.stack([np.ones(VOTE_STEPS + 1), np.arange(VOTE_STEPS + 1) / VOTE_STEPS - 0.5], axis=1)
    # Starts from and is held near "the vote is about right", which few examples can't upset.
    start = np.array([0.0, 4.0])
    curve = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        gradient = x.T @ (toxic - (clean + toxic) * p) - (curve - start)
        step = np.linalg.solve((x.T * ((clean + toxic) * p * (1 - p))) @ x + np.eye(2), gradient)
        curve += np.clip(step, -2, 2)
    return float(curve[0]), float(curve[1])


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    neighbours: int = 15,
    folds: int = 5,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside one fold.

    Reads ``doc_id`` and ``text`` of ``documents``, ``doc_id`` and ``toxic`` of
    ``labels``; other columns are ignored. Returns one row for each input row:
    ``doc_id``, ``held_out`` (the id is in the fold that training leaves out),
    ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and
    ``evidence``, the nearest examples with their cosine and label. An example
    is never its own evidence.

    At most ``max_examples`` labelled ids are examples, chosen by a hash of the
    id; term frequencies cover all documents. Texts without a telling term,
    null and empty ones included, get the toxic share of such examples and no
    evidence. Labels other than 0 and 1 are ignored; an id with several labels
    counts with each. Without labels of both kinds no term tells them apart and
    all texts get one score. An empty table gives none.
    """
    source = documents.select(F.col("doc_id").cast("long"), "text")
    marked = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic in (0, 1)")
    marked = marked.filter(~held_out("doc_id", folds, 0)).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    examples = Scratch(documents.sparkSession, "toxicity").save(source.join(F.broadcast(marked), "doc_id"))
    terms = telling_terms(examples, max_terms)
    index = build_index(examples, terms, inverse_frequencies(source, terms))
    index.slope = calibrate(examples, index, neighbours)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores, evidence = [], []
            for own, vector in zip(b.column(0).to_pylist(), index.vectors(b.column(1))):
                near, cosines = index.nearest(*vector, neighbours + 1) if vector else (np.zeros(0, np.int64), np.zeros(0))
                others = np.flatnonzero(index.ids[near] != own)[:neighbours] if own is not None else np.arange(len(near))[:neighbours]
                near, cosines = near[others], cosines[others]
                scores.append(index.score(index.vote(near, cosines)) if len(near) else index.blank_score)
                evidence.append([
                    {"example_id": int(index.ids[i]), "cosine": float(c), "toxic": int(index.toxic[i])}
                    for i, c in zip(near[:EVIDENCE], cosines)
                ])
            kind = pa.list_(pa.struct([("example_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["doc_id", "score", "evidence"]
            )

    scored = source.mapInArrow(run, f"doc_id long, score double, evidence {_EVIDENCE_TYPE}")
    return scored.select(
        "doc_id",
        held_out("doc_id", folds, 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "evidence",
    )


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``."""
    return score_toxicity(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
