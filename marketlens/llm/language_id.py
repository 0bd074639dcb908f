"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its byte n-grams, hashed into a fixed
number of buckets, and a linear softmax reads the language off that mean. The
model is trained by stochastic gradient descent in NumPy. Its confidence is
calibrated by a temperature fitted on documents it has not trained on, and
documents below a minimum confidence are rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.splits import held_out

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNDETERMINED = "und"

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: Texts counted at once; each takes a counter for every bucket.
SLICE_ROWS = 512
_GRAM_MASKS = np.array([0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)  # two, three and four bytes
_GRAM_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def subword_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each bucket among a text's n-grams, one row for each text."""
    rows = len(offsets) - 1
    row_of = np.repeat(np.arange(rows), np.diff(offsets))
    # Three zero bytes end each text, so no n-gram spans two.
    place = np.arange(len(data)) + 3 * row_of
    padded = np.zeros(len(data) + 3 * rows + 4, dtype=np.uint8)
    padded[place] = np.where(words.IS_SPACE[data], 32, words.LOWER[data])
    windows = np.ndarray(len(padded) - 3, dtype="<u4", buffer=padded, strides=(1,))[place]
    row_of *= BUCKETS
    counts = np.zeros(rows * BUCKETS, dtype=np.int64)
    for mask, factor in zip(_GRAM_MASKS, _GRAM_FACTORS):
        codes = ((windows & mask) * factor) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(row_of + codes, minlength=rows * BUCKETS)
    counts = counts.reshape(rows, BUCKETS).astype(np.float32)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, shares: np.ndarray) -> np.ndarray:
        return (shares @ self.embeddings) @ self.output[:-1] + self.output[-1]

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(shares) / self.temperature)


def train_language_model(
    shares: np.ndarray, languages: np.ndarray, size: int = 16, steps: int = 2500, rate: float = 0.5, seed: int = 5
) -> LanguageModel:
    """Train on texts' bucket shares and languages.

    Runs whole epochs of batches of 32 texts until ``steps`` are done. Every
    fifth text only serves to fit the temperature, the one of a fixed
    range that makes these texts' languages likeliest.
    """
    names = sorted(set(languages))
    target = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        names, rng.normal(0, 1, (BUCKETS, size)).astype(np.float32), np.zeros((size + 1, len(names)), np.float32)
    )
    aside = np.arange(len(target)) % 5 == 4
    rows = np.flatnonzero(~aside)
    # Shares are about 1 / BUCKETS, so embeddings take larger steps.
    scale = np.float32(BUCKETS / 16)
    epochs = -(-steps * 32 // max(len(rows), 1))
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        rng.shuffle(rows)
        for lo in range(0, len(rows), 32):
            batch = rows[lo : lo + 32]
            mean = shares[batch] @ model.embeddings
            error = _softmax(mean @ model.output[:-1] + model.output[-1])
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = error @ model.output[:-1].T
            model.output[:-1] -= step * (mean.T @ error)
            model.output[-1] -= step * error.sum(axis=0)
            model.embeddings -= step * scale * (shares[batch].T @ back)
    if aside.any():
        logits = model.logits(shares[aside])
        losses = {
            t: -np.log(_softmax(logits / t)[np.arange(aside.sum()), target[aside]] + 1e-12).mean()
            for t in np.geomspace(0.25, 4, 33)
        }
        model.temperature = float(min(losses, key=losses.get))
    return model


def fit_language_model(documents: DataFrame, sample_rows: int = 4000) -> LanguageModel | None:
    """Train on a sample of about ``sample_rows`` documents with a language.

    Languages share the sample equally, and a rare one gives all its rows. The
    sample is picked by a hash of id and text, so it is the same at any
    partitioning. Without any language there is no model.
    """
    known = documents.filter("lang is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    totals = known.groupBy("lang").count().collect()
    if not totals:
        return None
    each = sample_rows / len(totals)
    shares = F.create_map(*(F.lit(v) for r in totals for v in (r["lang"], min(1.0, each / r["count"]))))
    picked = known.filter((F.shiftrightunsigned("key", 11) / float(2**53)) < shares[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo, hi, data, offsets in words.text_chunks(b.column(1), chunk_rows=SLICE_ROWS):
                rows = [r.tobytes() for r in subword_shares(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0)[lo:hi], pa.array(rows, pa.binary()), b.column(2)[lo:hi]], ["lang", "shares", "key"]
                )

    sample = picked.select("lang", "text", "key").mapInArrow(run, "lang string, shares binary, key long").toArrow()
    if not len(sample):
        return None
    order = np.argsort(sample["key"].to_numpy(), kind="stable")
    shares_of = np.frombuffer(b"".join(sample["shares"].to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)
    return train_language_model(shares_of[order], np.array(sample["lang"].to_pylist())[order])


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, min_confidence: float = 0.6
) -> DataFrame:
    """Language of every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``lang_pred`` (the likeliest language),
    ``score`` (its calibrated probability) and ``rejected`` (the score is below
    ``min_confidence``). Texts that are null or hold no letter are ``und`` with
    score 0 and rejected, as are all texts without a model. An empty table
    gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = np.full(len(b), UNDETERMINED, dtype=object)
            scores = np.zeros(len(b))
            lettered = pc.match_substring_regex(b.column(1), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
            if model is not None:
                for lo, hi, data, offsets in words.text_chunks(b.column(1), chunk_rows=SLICE_ROWS):
                    p = model.probabilities(subword_shares(data, offsets))
                    names[lo:hi] = np.array(model.languages, dtype=object)[p.argmax(axis=1)]
                    scores[lo:hi] = p.max(axis=1)
            names[~lettered] = UNDETERMINED
            scores[~lettered] = 0
            scores = np.minimum(scores, 1)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(scores < min_confidence)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learnt outside one of four folds."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(documents.filter(~held_out("doc_id", 4)))
    found = identify_languages(documents, model)
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", "rejected")
