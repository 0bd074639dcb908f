"""Document quality by a regularised quadratic discriminant.

Each class is a Gaussian over transformed statistics of the text. The class
means and covariances come from sums over all labelled training documents,
shrunk towards the pooled covariance and its diagonal. A score is the
posterior of class 1: the difference of the two log densities, each a
Mahalanobis distance by a Cholesky factor computed once, plus the prior odds.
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

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES & 0xC0) != 0x80,  # characters: bytes that continue none
        (_BYTES >= 65) & (_BYTES <= 90),  # capitals
        (_BYTES >= 48) & (_BYTES <= 57),  # digits
        np.isin(_BYTES, [44, 46]),  # commas and full stops
        (_BYTES > 32) & (_BYTES < 127) & ~np.isin(_BYTES, [44, 46]) & ~np.isin(_BYTES | 32, np.arange(97, 123))
        & ~((_BYTES >= 48) & (_BYTES <= 57)),  # other ASCII marks
        words.IS_SPACE,
        _BYTES == 10,
    ],
    axis=1,
).astype(np.float64)

FEATURES = 10

#: Words of average length and without faults that every text is taken to have besides its own.
PRIOR_WORDS = 30


def text_statistics(column: pa.Array) -> np.ndarray:
    """Transformed statistics of each whole text, one row of ``FEATURES``."""
    out = np.zeros((len(column), FEATURES))
    for lo, hi, data, offsets in words.text_chunks(column):
        rows = hi - lo
        row_of = np.repeat(np.arange(rows), np.diff(offsets))
        counts = np.bincount(row_of * 256 + data, minlength=rows * 256).reshape(rows, 256) @ _CLASSES
        chars, capitals, digits, stops, marks, spaces, breaks = counts.T
        hashes, n = words.word_hashes(data, offsets)
        word_row = np.repeat(np.arange(rows), n)
        order = np.lexsort((hashes, word_row))
        same = np.zeros(len(hashes), dtype=bool)
        same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (word_row[order][1:] == word_row[order][:-1])
        repeated = np.bincount(word_row[order][same], minlength=rows)
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (word_row[1:] == word_row[:-1])
        doubled = np.bincount(word_row[again], minlength=rows)
        # Pseudo-counts keep a few odd words of a short text from outweighing it.
        some = n + PRIOR_WORDS
        letters = chars - spaces + 5 * PRIOR_WORDS
        shares = np.stack([capitals, digits, stops, marks]) / letters
        word_shares = np.stack([marks, repeated, doubled, breaks]) / some
        varied = np.log(some - repeated) / np.log(some)
        out[lo:hi] = np.column_stack([np.log(letters / some), varied, np.sqrt(shares).T, np.sqrt(word_shares).T])
    return out


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and constants, for classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1 for each row."""
        logs = []
        for mean, whiten, constant in zip(self.means, self.whiteners, self.constants):
            distance = (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            logs.append(constant - distance / 2)
        if not np.isfinite(self.constants).any():
            return np.full(len(x), 0.5)
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_discriminant(
    counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = 0.1, ridge: float = 0.02
) -> Discriminant:
    """Fit from each class's row count, feature sums and sums of products.

    A class covariance is mixed with the ``pooled`` share of the covariance
    within classes, then with the ``ridge`` share of its own diagonal. A class
    without rows has density zero.
    """
    width = sums.shape[1]
    some = np.maximum(counts, 1)
    means = sums / some[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    within = scatter.sum(axis=0) / max(counts.sum(), 1)
    whiteners, constants = [], []
    for n, spread in zip(counts, scatter):
        own = (1 - pooled) * spread / max(n, 1) + pooled * within
        own = (1 - ridge) * own + ridge * np.diag(np.diag(own)) + 1e-6 * np.eye(width)
        lower = np.linalg.cholesky(own)
        whiteners.append(np.linalg.inv(lower))
        with np.errstate(divide="ignore"):
            constants.append(np.log(n / max(counts.sum(), 1)) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(whiteners), np.array(constants))


def document_statistics(documents: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            flat = pa.array(text_statistics(b.column(1)).ravel())
            offsets = pa.array(np.arange(len(b) + 1, dtype=np.int32) * FEATURES)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "statistics"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all rows of ``statistics`` whose id has a 0 or 1 in ``labels``.

    ``labels`` has ``doc_id`` and ``quality``. Tasks reduce their rows to one
    set of sums for each class, so only a few hundred numbers reach the driver.
    """
    marked = labels.select(F.col("doc_id").cast("long"), "quality").filter("quality in (0, 1)")
    training = statistics.join(marked, "doc_id").select("quality", "statistics")
    width = 1 + FEATURES + FEATURES**2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, width))
        for b in batches:
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            quality = b.column(0).to_numpy(zero_copy_only=False)
            for k in (0, 1):
                part = x[quality == k]
                total[k] += np.concatenate(([len(part)], part.sum(axis=0), (part.T @ part).ravel()))
        cell = np.arange(2 * width)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel())], ["cell", "value"])

    cells = training.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(2 * width)
    for row in cells.collect():
        total[row["cell"]] = row["value"]
    total = total.reshape(2, width)
    products = total[:, 1 + FEATURES :].reshape(2, FEATURES, FEATURES)
    return fit_discriminant(total[:, 0], total[:, 1 : 1 + FEATURES], products)


def score_quality(statistics: DataFrame, model: Discriminant) -> DataFrame:
    """``(doc_id, score)`` of every row of ``statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(model.scores(x))], ["doc_id", "score"])

    return statistics.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double")


def classify_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 4
) -> DataFrame:
    """Quality of every document, learnt from the labels outside one fold.

    Reads ``doc_id`` and ``text`` of ``documents``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``held_out`` (the id is in
    the fold that training leaves out), ``score`` (0 to 1, the posterior of
    quality 1) and ``predicted`` (1 from ``threshold`` on). Null texts count as
    empty and are scored like others. Labels other than 0 and 1 are ignored; an
    id with several labels counts with each. With labels of one class only,
    that class gets every document; without labels each score is 0.5. An empty
    table gives none.
    """
    stored = Scratch(documents.sparkSession, "quality").save(document_statistics(documents))
    model = fit_quality(stored.filter(~held_out("doc_id", folds)), labels)
    return score_quality(stored, model).select(
        "doc_id",
        held_out("doc_id", folds).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least ``threshold``, in the same columns.

    Learns from all labelled rows. Every row is judged by its own text, so
    null and repeated ids need no care. Without labels all documents stay.
    """
    model = fit_quality(document_statistics(documents), labels)
    if not np.isfinite(model.constants).any():
        return documents
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.scores(text_statistics(b.column(at))) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def run_classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels``."""
    return classify_quality(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
