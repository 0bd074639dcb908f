"""Toxicity votes: exact neighbours, held-out accuracy and odd rows. All texts
are made up, and harmless words stand for insults."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import toxicity

MARKS = ["grumble", "snarl", "hiss", "growl"]


def _corpus(n, seed=5):
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for i in range(n):
        words = [f"w{k}" for k in rng.zipf(1.4, 60) % 2000]
        if i % 6 == 0:
            for at in rng.integers(0, 60, 4):
                words[at] = MARKS[rng.integers(4)]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 6 == 0)))
    return rows, labels


@pytest.fixture(scope="module")
def frames(spark):
    rows, labels = _corpus(900)
    return (
        spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as score", "3 as term"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_held_out_documents_are_told_apart(frames):
    rows = toxicity.score_toxicity(*frames).collect()
    assert len(rows) == 900
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
    held = [r for r in rows if r.held_out]
    assert len(held) > 100 and np.mean([r.predicted == (r.doc_id % 6 == 0) for r in held]) > 0.99
    named = {e.example_id for r in rows for e in r.evidence}
    assert not named & {r.doc_id for r in held}
    assert all(e.example_id != r.doc_id for r in rows for e in r.evidence)


def test_neighbours_equal_a_search_of_all_examples(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"t{k}" for k in rng.zipf(1.5, rng.integers(1, 12)) % 40) for _ in range(700)]
    examples = spark.createDataFrame([(i, i % 2, t) for i, t in enumerate(texts)], "doc_id long, toxic int, text string")
    names = pa.array([f"t{k}" for k in range(40)])
    terms = np.sort(np.concatenate([toxicity.words.word_hashes(d, o)[0] for *_, d, o in toxicity.words.text_chunks(names)]))
    idf = rng.uniform(0.5, 5, 40)
    index = toxicity.build_index(examples, terms, idf)
    assert index.peaks.shape[1] > 8 and sorted(index.ids) == list(range(700))
    vectors = np.zeros((700, 40))
    for row, (t, w) in enumerate(index.vectors(pa.array(texts))):
        vectors[row, t] = w
    for row in range(0, 700, 7):
        term = np.flatnonzero(vectors[row])
        near, cosines = index.nearest(term, vectors[row, term], 15)
        exact = np.round(vectors @ vectors[row], 9)
        order = np.lexsort((np.arange(700), -exact))[:15]
        order = order[exact[order] > 0]
        assert index.ids[near].tolist() == order.tolist() and np.allclose(cosines, exact[order])


def test_odd_rows(spark, frames):
    documents, labels = frames
    long = " ".join(["plain"] * 200_000 + ["snarl"])
    odd = [(None, None), (None, "snarl hiss"), (2001, None), (2002, ""), (2003, long), (2003, "?"), (2004, "SNARL, hiss!")]
    odd = spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as score", "3 as term")
    more = labels.union(spark.createDataFrame([(2001, 0), (2002, None), (None, 1), (0, 1), (77777, 1), (5, 7)], labels.schema))
    got = [r for r in toxicity.score_toxicity(documents.union(odd), more).collect() if r.doc_id is None or r.doc_id > 2000]
    assert len(got) == 7
    by_text = sorted((r.doc_id or 0, r.predicted, len(r.evidence) > 0) for r in got)
    assert by_text == [(0, 0, False), (0, 1, True), (2001, 0, False), (2002, 0, False), (2003, 0, False), (2003, 1, True), (2004, 1, True)]
    assert toxicity.score_toxicity(documents.limit(0), labels).collect() == []
    for some in (labels.limit(0), labels.filter("toxic = 0"), labels.filter("toxic = 1")):
        assert len({r.score for r in toxicity.score_toxicity(documents, some).collect()}) == 1


def test_equal_examples_are_searched_in_few_looks(monkeypatch):
    blocks = 300
    n = blocks * toxicity.BLOCK
    index = toxicity.ExampleIndex(
        np.array([7]), np.ones(1), np.arange(n)[::-1], np.zeros(n, np.int64), np.arange(blocks + 1) * toxicity.BLOCK,
        np.arange(n), np.ones(n), np.ones((1, blocks)), 0.1,
    )
    looks = []
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: looks.append(1) or lexsort(keys))
    near, cosines = index.nearest(np.array([0]), np.ones(1), 5)
    assert index.ids[near].tolist() == [0, 1, 2, 3, 4] and cosines.tolist() == [1] * 5
    assert len(looks) <= 6
