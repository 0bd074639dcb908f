"""Every operator on nulls, empty and very long texts, repeated rows, clashing
column names and empty tables. All texts are made up for the tests."""

import pyarrow as pa
import pytest

from marketlens.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    quality,
    quotations,
    recurrent_lm,
    secrets,
    simhash_dedup,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, key int, size string, fingerprint int"


@pytest.fixture(scope="module")
def documents(spark):
    long = " ".join(f"word{i}" for i in range(60_000))
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "one two three four five"), (5, "one two three four five"),
             (None, "one two three four five"), (None, None), (6, "žluťoučký kůň\x0b úpěl"), (7, "one two three four five")]
    rows = [(i, t, "en" if i and i % 2 else None, None if i == 5 else "s", None, "x", 1, "y", 2) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


LABELS = [(4, 1), (5, 0), (6, None), (99, 1), (7, 0)]


def operators(spark):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five")], "item_id long, text string")
    return {
        "leaks": lambda d: decontamination.find_benchmark_leaks(d, benchmark),
        "languages": lambda d: language_id.identify_languages(d, language_id.fit_language_model(d)),
        "secrets": secrets.find_secrets,
        "simhash": simhash_dedup.simhash_groups,
        "lines": line_dedup.repeated_lines,
        "likelihood": recurrent_lm.score_likelihood,
        "mixing": mixing.mix_sources,
        "quality": lambda d: quality.classify_quality(d, labels),
    }


@pytest.mark.parametrize("name", ["leaks", "languages", "secrets", "simhash", "lines", "likelihood", "mixing", "quality"])
def test_odd_and_empty_documents(spark, documents, name):
    run = operators(spark)[name]
    rows = run(documents).collect()
    if name == "leaks":
        assert sorted((r.doc_id or 0, r.item_id) for r in rows) == [(0, 3), (5, 3), (5, 3), (7, 3)]
    elif name == "lines":
        # The row without an id comes first; its line stays.
        assert sorted(r.doc_id for r in rows) == [5, 5, 7] and {r.kept_doc_id for r in rows} == {None}
    else:
        assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1, 2, 3, 4, 5, 5, 6, 7]
    if name == "simhash":
        assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
        assert {r.component_id for r in rows if r.doc_id in (5, 7)} == {5}
    if name == "languages":
        assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    assert run(documents.limit(0)).collect() == []


@pytest.mark.parametrize(
    "stage",
    [
        lambda s, d: quality.good_documents(d, s.createDataFrame(LABELS, "doc_id long, quality int")),
        lambda s, d: line_dedup.without_repeated_lines(d),
        lambda s, d: simhash_dedup.distinct_documents(d),
        lambda s, d: decontamination.clean_documents(d, s.createDataFrame([(1, "a b c")], "item_id long, text string")),
    ],
)
def test_filters_keep_all_columns(spark, documents, stage):
    kept = stage(spark, documents)
    assert kept.columns == documents.columns
    assert 4 in {r.doc_id for r in kept.select("doc_id").collect()}
    assert stage(spark, documents.limit(0)).count() == 0


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]),
            (8, []), (None, [1.0, 0.0]), (9, [-1.0, -0.0]), (10, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as label", "2 as cells")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.embedding_groups(vectors).collect()}
    assert got[1] == (2, 1, True) and got[2] == (2, 1, False) and got[3] == (2, 1, False)
    assert all(got[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 10)) and got[None] == (0, None, True)
    assert embedding_dedup.embedding_groups(vectors.limit(0)).collect() == []


def test_odd_messages(spark):
    rows = [(1, "Hello there"), (2, "> hello  there\nHi"), (3, ">> Hello there\n> Hi\nFine"), (4, None), (5, "> never said\nSo"),
            (6, "> Hi\nAgain"), (None, "> Hello there"), (2, "> hello  there\nHi")]
    messages = spark.createDataFrame(rows, "message_id long, text string").selectExpr("*", "1 as depth", "2 as key")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in quotations.link_quotations(messages).collect()}
    assert got[2] == (1, 1, 1, "Hi") and got[3] == (2, 1, 2, "Fine") and got[6][:3] == (2, 1, 2)
    assert got[4] == (None, 4, 0, "") and got[5] == (None, 5, 0, "So") and got[None][:2] == (None, None)
    assert quotations.link_quotations(messages.limit(0)).collect() == []


def test_lines_without_spaces_are_compared_whole(spark):
    chinese = "".join(chr(0x4E00 + 37 * i % 2000) for i in range(200))
    texts = ["https://example.com/a", "https://example.com/b", "2024-01-05\tparis\t17\tblue", "2024-01-05\tparis\t93\tgreen",
             chinese[:16] + "天气很好我们去公园", chinese[:16] + "他昨天买了一本新书", "0" * 16 + "a" * 16, "0" * 16 + "b" * 16]
    lines = [*texts, chinese, chinese[:50] + "又" + chinese[50:], texts[0]]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    repeats = line_dedup.repeated_lines(documents).collect()
    # Only the text with one more character and the equal link repeat others.
    assert sorted((r.doc_id, r.kept_doc_id) for r in repeats) == [(9, 8), (10, 0)]


def test_lines_are_compared_at_every_character(spark):
    short = " ".join(f"{c}{c}" for c in "abcdefghij")
    long = [c * 14 + str(i) for i, c in enumerate("klmnopqrst")]
    one, two = " ".join([short, *long[:5]]), " ".join([short, *long])
    # Changing a long word touches one word but a sixth of the first line's shingles;
    # changing a short word touches many words but a twelfth of the second's.
    lines = [one, one.replace(long[4], "z" + long[4][1:]), "x" + two, "x" + two.replace("ff", "fz")]
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [(r.doc_id, r.kept_doc_id) for r in line_dedup.repeated_lines(documents).collect()] == [(3, 2)]


def test_trimmed_quotes_and_missing_messages(spark):
    # Made-up messages; the one that 5 answers is missing.
    first = "Hi all,\nthe train leaves at nine. We meet at the north gate.\nBring water and a hat.\nLunch is on the way."
    rows = [
        (1, first),
        (2, "Hi all,\nthe office is closed on Monday."),
        (3, "> We meet at the north gate.\nWhich one is that?"),
        (4, "> Bring water and a hat.\n> Lunch is on the way.\nGladly."),
        (5, ">> Bring water and a hat.\n> Is there a shop nearby?\nYes, two of them."),
        (6, ">> We meet at the north gate.\n> Which one is that?\nThe one by the river."),
        (7, "> Hi all,\n> something nobody wrote\nWhat?"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id) for r in quotations.link_quotations(messages).collect()}
    assert got == {1: (None, 1), 2: (None, 2), 3: (1, 1), 4: (1, 1), 5: (1, 1), 6: (3, 1), 7: (None, 7)}


def test_different_documents_may_share_an_id(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("sun", "moon", "star")]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1]), (2, texts[2]), (2, texts[2]), (3, texts[0])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash_dedup.distinct_documents(documents).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])


def test_documents_without_an_id_are_judged_by_their_own_text(spark):
    item = " ".join(f"question{i}" for i in range(30))
    clean = " ".join(f"plain{i}" for i in range(30))
    rows = [(None, item), (None, clean), (7, f"{clean} {item}"), (7, clean), (8, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as leaking_id")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    kept = decontamination.clean_documents(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(kept.collect(), key=str) == sorted([(None, clean, 1), (7, clean, 1), (8, None, 1)], key=str)


def test_long_texts_are_compared_in_parts(spark, monkeypatch):
    items = [" ".join(f"ask{k}x{i}" for i in range(20)) for k in range(3)]
    text = " ".join(f"{item} " + " ".join(f"fill{k}y{i}" for i in range(200)) for k, item in enumerate(items))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole = sorted(map(tuple, decontamination.find_benchmark_leaks(documents, benchmark).collect()))
    monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", 2)
    assert len(whole) == 3
    assert whole == sorted(map(tuple, decontamination.find_benchmark_leaks(documents, benchmark).collect()))


def test_a_mix_of_documents_without_ids_keeps_to_its_targets(spark):
    rows = [(None if i % 2 else i % 5, f"w{i} " * 10 if i % 4 else "same text", "ab"[i % 3 == 0]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as mix", "2 as epoch", "3 as own")
    targets = {r.source: int(r.target) for r in mixing.mix_sources(documents).select("source", "target").distinct().collect()}
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == ["doc_id", "text", "source", "mix", "own", "epoch"]
    got = {r.source: 0 for r in mixed.select("source").distinct().collect()}
    for r in mixed.collect():
        got[r.source] += len(r.text.split())
    # Rows that are equal throughout may fall short by less than a word each.
    assert all(targets[s] - 100 < n <= targets[s] for s, n in got.items()) and set(got) == set(targets)
    assert mixing.mixed_documents(documents.limit(0)).collect() == []


def test_different_vectors_may_share_an_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (3, [0.99, 0.01]), (1, [1.0, 0.0]), (4, [-1.0, 0.0])]
    got = embedding_dedup.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in got) == [
        (1, 1, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 2, 1, False), (4, 0, 4, True)
    ]


def test_slices_of_short_texts_hold_few_rows():
    column = pa.array(["ab", None, ""] * 1000)
    slices = [(lo, hi) for lo, hi, _, _ in words.text_chunks(column, chunk_rows=512)]
    assert slices == [(lo, min(lo + 512, 3000)) for lo in range(0, 3000, 512)]
