"""Manifest digests against a plain recursive version. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from marketlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, node string, tree int, row int, size int"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes):
    """``(top, siblings of each node level by level as (left, right))``."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
    top, higher = _tree([_h(*run) for run in runs])
    return top, [[(run[:i], run[i + 1 :]), *above] for run, above in zip(runs, higher) for i in range(len(run))]


def _expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r[0] is not None, r[0] or 0, _leaf(*r[:5]), r[0]) for r in rows if r[2] == lang)
        trees.append((own, *_tree([leaf for _, _, leaf, _ in own])))
    root, higher = _tree([top for _, top, _ in trees])
    return [
        (doc_id, leaf, top, root, _h(*(d for left, right in path + above for d in left + right)))
        for (own, top, paths), above in zip(trees, higher)
        for (_, _, leaf, doc_id), path in zip(own, paths)
    ]


def _rows(counts):
    made = [(i * 7 % 1009, f"Text {i} žluť" if i % 5 else None, lang, "s" if i % 3 else None, i if i % 4 else None)
            for lang, n in counts for i in range(n)]
    return [(*r, "p", "n", 1, 2, 3) for r in made]


@pytest.mark.parametrize("counts", [[("en", 1)], [("en", 9)], [("en", 130), (None, 8), ("é", 1), ("Z", 65)], [(f"l{i:02}", 1 + i % 3) for i in range(20)]])
def test_proofs_equal_the_recursive_version(spark, counts):
    rows = _rows(counts)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = manifest.verify_documents(documents, F.lit(None)).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted(tuple(r)[:5] for r in got) == sorted(_expected(rows))


def test_a_changed_document_leads_to_another_root(spark):
    documents = spark.createDataFrame(_rows([("en", 30), ("de", 5)]), SCHEMA)
    offered = F.when(F.col("n_chars") == 7, manifest.document_digest(text=F.lower("text")))
    got = manifest.verify_documents(documents, offered).collect()
    # Only the English table has a row with this length.
    assert [r.doc_id for r in got if not r.verified] == [49]


def test_repeated_and_nameless_rows(spark):
    rows = [(None, "a", None, None, None), (5, "b", "en", "s", 1), (5, "b", "en", "s", 1), (5, "", "en", "s", 1), (None, None, "en", None, 0)]
    rows = [(*r, "p", "n", 1, 2, 3) for r in rows]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = manifest.verify_documents(documents, F.lit(None)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(_expected(rows), key=key)
    assert manifest.verify_documents(documents.limit(0), F.lit(None)).collect() == []


def test_digests_tell_apart_values_that_join_alike(spark):
    rows = [(1, "b", "a", "x", 1), (1, "", "ab", "x", 1), (1, None, "ab", "x", 1), (1, "-", "ab", "x", 1)]
    documents = spark.createDataFrame([(*r, "p", "n", 1, 2, 3) for r in rows], SCHEMA)
    assert documents.select(manifest.document_digest()).distinct().count() == 4
