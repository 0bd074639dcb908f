"""Ranked search against a version that scores every pair. All texts are made up."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from marketlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _expected(documents, items, top=20):
    counted = [(i, t, t.total()) for i, text in documents if (t := _terms(text))]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(w for _, t, _ in counted for w in t)
    out = []
    for item, text in dict.fromkeys(items):
        hits = []
        for doc, tf, n in counted:
            norm = 75 + 25 * n * n_docs // n_terms
            score = sum(
                q * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * norm))
                for w, q in _terms(text).items() if w in tf
            )
            if score:
                hits.append((-score, doc is None, doc or 0, doc))
        out += [(item, k + 1, h[3], -h[0]) for k, h in enumerate(sorted(hits, key=lambda h: h[:3])[:top])]
    return sorted(out, key=str)


def _search(spark, documents, items):
    documents = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as item", "2 as score", "'x' as rank")
    items = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as item", "4 as doc_id")
    return sorted(map(tuple, lexical_search.search_documents(documents.repartition(7), items).collect()), key=str)


def test_ranks_equal_scores_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    text = lambda n: " ".join(f"{'W' if k % 3 else 'w'}ord{k}{'.' if k % 2 else ''}" for k in rng.zipf(1.3, n) % 400)
    documents = [(i, text(int(rng.integers(1, 80)))) for i in range(300)]
    documents += [(1000 + i, documents[7][1]) for i in range(60)]  # ties beyond the top
    items = [(i, text(20)) for i in range(30)] + [(90, documents[7][1])]
    assert _search(spark, documents, items) == _expected(documents, items)


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(300_000))
    documents = [(1, None), (2, ""), (3, "?! ..."), (4, long), (None, "Été ČAS w1"), (None, "w1"), (5, "w1"), (5, "w1"), (6, "w1_w2-W1"), (7, "čas")]
    items = [(1, None), (2, ""), (3, "w1 W1"), (3, "w1 W1"), (3, "w2"), (None, "ČAS été"), (4, "nowhere"), (5, "--")]
    assert _search(spark, documents, items) == _expected(documents, items)
    assert _search(spark, documents, items[:1]) == [] == _search(spark, documents[:3], items)


def test_more_items_than_one_block_holds(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    documents = [(i, f"a{i % 4} b{i % 3} c") for i in range(50)]
    items = [(i, f"a{i % 5} c") for i in range(8)]
    assert _search(spark, documents, items) == _expected(documents, items)


def test_sums_stay_exact_when_items_repeat_a_term_very_often():
    texts = ["rare " * 250_000 + "other " * 3, "rare other"]
    block = lexical_search.ItemBlock.of([0, 1], texts)
    weight = 40_000  # near the largest that a table of any size gives
    (tile,) = lexical_search.item_tiles(block, np.full(2, weight))
    assert len(tile.terms) == 4 and len(tile.ends) > 1
    begin = 0
    for end in tile.ends:
        assert (tile.weights[:, begin:end].sum(axis=1) * lexical_search.IMPACT_LIMIT < 2**53).all()
        begin = end
    collection = lexical_search.Collection(1, 2, np.ones(2, np.int64))
    best = lexical_search.BestHits(2, 5)
    lexical_search.search_batch(pa.array([9]), pa.array(["rare other"]), block, [tile], collection, best)
    impact = int(collection.impacts(np.array([1]), np.array([2]))[0])
    assert best.hits[1].tolist() == [250_003 * weight * impact, 2 * weight * impact]
