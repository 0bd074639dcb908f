"""Operators against brute-force versions, exact rules and held-out accuracy."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    quality,
    recurrent_lm,
    secrets,
    simhash_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _variants(rng, words, copies, changes):
    """Copies of one text with a few words replaced, made up for the test."""
    out = []
    for _ in range(copies):
        w = list(words)
        for at in rng.integers(0, len(w), changes):
            w[at] = f"new{rng.integers(10**6)}"
        out.append(" ".join(w))
    return out


def _components(n, linked):
    label = list(range(n))
    for _ in range(n):
        before = list(label)
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label
    return label


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = [t for k in range(6) for t in _variants(rng, [f"w{rng.integers(500)}" for _ in range(300)], 25, k)]
    rows = simhash_dedup.simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = [0] * len(texts)
    for r in rows:
        prints[r.doc_id] = int(r.fingerprint, 16)
    for i in range(0, 150, 29):
        w = WORD.findall(texts[i])
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]), 42) for k in range(len(w) - 3)]
        assert prints[i] == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    near = [(a, b) for a in range(150) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(near) > 300 and [r.component_id for r in sorted(rows)] == _components(150, near)


def test_repeated_lines_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    lines = [t for k in range(8) for t in _variants(rng, [f"w{rng.integers(900)}" for _ in range(60)], 12, k // 2)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    sets = [{t[k : k + 16] for k in range(max(1, len(t) - 15))} for t in lines]
    near = [(a, b) for a in range(96) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = _components(96, near)
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {i for i in range(96) if label[i] != i}


def test_lines_that_share_a_passage_are_told_apart_without_their_texts(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_similar", lambda *_: lambda a, b: F.raise_error(f"{a}.about").cast("boolean"))
    rng = np.random.default_rng(3)
    words = lambda: " ".join(f"w{rng.integers(10**6)}" for _ in range(25))
    passage = words()
    docs = spark.createDataFrame([(i, f"{passage} {words()}") for i in range(40)], "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).collect() == []


def test_statistics_of_many_texts_take_little_memory():
    texts = pa.array(["some words of a text " * 100] * 2000)
    tracemalloc.start()
    quality.text_statistics(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_mix_takes_exact_targets(spark):
    rows = [(i, "w " * (i % 7), s) for i, s in enumerate(["a"] * 300 + ["b"] * 20 + ["c"] * 80 + [None] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    by = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
    sizes = {s: sum(len(WORD.findall(t)) for _, t, x in rows if x == s) for s in "abc"} | {None: 27}
    assert all(v[0] == sizes[s] and v[2] == int(v[1]) for s, v in by.items())
    # b, c and the null source are full; a takes what is left of 150 %.
    assert by["b"][1] == 2 * sizes["b"] and abs(sum(v[1] for v in by.values()) - 1.5 * sum(sizes.values())) < 1e-6
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(r.taken for r in got)


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(40, 64)), 20, axis=0)
    x += rng.normal(size=x.shape) * np.tile(np.linspace(0, 0.35, 20), 40)[:, None]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    true = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([r.n_links for r in sorted(got)])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() > 0


def test_lattice_points_are_nearest():
    y = np.random.default_rng(4).normal(size=(500, 8)) * 3
    own = embedding_dedup.nearest_lattice_points(y)
    others = own[:, None, :] + embedding_dedup.lattice_roots()
    assert (((y - own) ** 2).sum(1)[:, None] <= ((y[:, None] - others) ** 2).sum(2) + 1e-9).all()


def test_secrets_follow_names():
    # Made-up credentials.
    text = 'k = "q8Zr2LmX0pTv77"\nAPI_KEY=k\nuser: bob\ntoken: ab\n"db_passphrase": "Tr0ub4dor-and-3"\nAKIA' + "Z" * 16
    found = {(s.kind, text[s.start : s.end]) for s in secrets.secret_spans(text)}
    assert found == {("literal", "q8Zr2LmX0pTv77"), ("literal", "Tr0ub4dor-and-3"), ("access", "AKIA" + "Z" * 16)}
    assert [s.kind for s in secrets.secret_spans("pſ PassWord='abcdef' K")] == ["assign"]


@pytest.mark.parametrize(
    "declaration",
    [
        "api_secret: str = {}", "api_secret: Optional[str] = {}", "const apiToken: string = {};", "let apiToken: string | null = {}",
        "var apiKey string = {}", "char password[] = {};", "char password[32] = {};", "const char *password = {};",
        "String password = {};", "private static final String API_KEY = {};", "val apiKey: String? = {}",
        "const API_KEY: &'static str = {};", "Dim password As String = {}", "DECLARE @password VARCHAR(40) = {}",
        "apiKey := {}", "$password = {};", "password: {}", "connect(DB_PASSWORD)\nDB_PASSWORD = SETTING\nSETTING = {}",
    ],
)
def test_secrets_in_declarations(declaration):
    # A made-up credential.
    text = declaration.format('"q8Zr2LmX0pTv77"')
    assert "q8Zr2LmX0pTv77" in [text[s.start : s.end] for s in secrets.secret_spans(text) if s.kind == "literal"]


def test_common_subsequence():
    assert decontamination.common_subsequence([1, 2, 3, 4, 5], [9, 1, 3, 2, 4, 9, 5]) == 4
    assert decontamination.common_subsequence([1, 2], []) == 0


def test_reworded_benchmark_items_are_found(spark):
    rng = np.random.default_rng(5)
    text = lambda n: [f"w{rng.integers(3000)}" for _ in range(n)]
    items = [text(30) for _ in range(20)]
    docs = []
    for i in range(60):
        body = text(200)
        if i < 20:
            leak = [w if rng.random() > 0.12 else "other" for w in items[i]]
            body[70:70] = leak
        docs.append((i, " ".join(body)))
    found = decontamination.find_benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"),
    ).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert pairs <= {(i, i) for i in range(20)} and len(pairs) >= 19


def test_classifiers_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scored = [r for r in quality.run_classify_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.97
    langs = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    named = [r for r in language_id.run_identify_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in named]) > 0.97


def test_likelihood_beats_word_counts(spark, sf001):
    held = [r for r in recurrent_lm.run_score_likelihood(spark, sf001).collect() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("word", [0, 70, recurrent_lm.MODEL_WORDS])
def test_gradients_match_differences(word):
    rng = np.random.default_rng(6)
    model = recurrent_lm.start_model(np.arange(recurrent_lm.MODEL_WORDS, 0, -1.0), 50.0)
    weights = [w.astype(np.float64) for w in model.weights()]
    weights[2] += rng.normal(0, 0.3, weights[2].shape)
    weights[4] += rng.normal(0, 0.3, weights[4].shape)
    model = recurrent_lm.RecurrentModel(*weights)
    tokens, targets = np.full((3, 2), word), np.full((3, 2), word)
    fresh, state = np.array([[True, False], [False, False], [False, True]]), rng.normal(size=(2, recurrent_lm.STATE))

    def loss():
        s, total = state, 0
        for t in range(3):
            s = model.step(tokens[t], s * ~fresh[t][:, None])[0]
            total -= model.log_probabilities(s, targets[t]).sum()
        return total / 6

    grads, _ = recurrent_lm._window_gradients(model, tokens, fresh, targets, state)
    for weight, grad in zip(model.weights(), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        was = weight[at]
        weight[at] = was + 1e-5
        up = loss()
        weight[at] = was - 1e-5
        down = loss()
        weight[at] = was
        assert np.isclose((up - down) / 2e-5, grad[at], rtol=1e-3, atol=1e-7)


def test_likelihood_learns_from_all_documents(spark):
    """Each word is always followed by its partner; no sample is taken."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"a{k} b{k}" for k in rng.integers(0, 10, 200)) for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    held = [r for r in recurrent_lm.score_likelihood(docs, sample_rows=0).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_half_of_a_long_benchmark_item_is_found(spark):
    rng = np.random.default_rng(8)
    draw = lambda n: [f"w{k}" for k in rng.integers(0, 5000, n)]
    item, other = draw(300), draw(300)
    texts = [draw(200) + item[:150] + draw(200), draw(500), draw(100) + item[150:] + draw(50), draw(100) + item + draw(100)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other))], "item_id long, text string")
    found = decontamination.find_benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (2, 7), (3, 7)]


@pytest.mark.parametrize("width", [1, 4, 8, 15, 64])
def test_lattice_recall_at_every_width(width):
    rng = np.random.default_rng(width)
    a, b = rng.normal(size=(2, 2000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * b / np.linalg.norm(b, axis=1, keepdims=True) if width > 1 else a
    x, y = (embedding_dedup.lattice_cells(v, 8) for v in (a, b))
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.97
