"""Plans of the grouping operators: nothing of the tables' size is broadcast."""

import pytest
from pyspark.sql import functions as F

from marketlens.llm import simhash_dedup
from marketlens.llm.components import group_by_buckets
from marketlens.llm.scratch import Scratch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def saved_plans(monkeypatch):
    plans = []
    save = Scratch.save
    monkeypatch.setattr(Scratch, "save", lambda self, df: plans.append(_plan(df)) or save(self, df))
    return plans


def test_exploded_buckets_are_not_broadcast(spark, saved_plans):
    nodes = spark.range(40).select(F.col("id").alias("node"))
    buckets = nodes.select("node", F.explode(F.array(F.expr("node div 4"), F.expr("100 + node div 8"))).alias("bucket"))
    parts = group_by_buckets(buckets, None, lambda a, b: F.lit(True), Scratch(spark, "test"))
    assert {r.node: r.component for r in parts.collect()} == {n: n // 8 * 8 for n in range(40) if n % 8}
    assert saved_plans and not [p for p in saved_plans if "Broadcast" in p]


@pytest.fixture
def saved_rows(monkeypatch):
    """``(columns, rows)`` of every stored table."""
    found = []
    save = Scratch.save

    def counted(self, df):
        stored = save(self, df)
        found.append((stored.columns, stored.count()))
        return stored

    monkeypatch.setattr(Scratch, "save", counted)
    return found


def test_copies_that_share_many_buckets_are_stored_once(spark, saved_rows):
    buckets = spark.range(60).select(F.col("id").alias("node"), F.explode(F.sequence(F.lit(1), F.lit(30))).alias("bucket"))
    parts = group_by_buckets(buckets, None, lambda a, b: F.lit(True), Scratch(spark, "test"))
    assert {r.node: r.component for r in parts.collect()} == dict.fromkeys(range(1, 60), 0)
    assert max(rows for _, rows in saved_rows) <= 60 * 6


def test_few_pairs_are_left_beside_a_large_group(spark, saved_rows):
    """Of 900 nodes in one bucket 151 are copies and 100 like a quarter of these."""
    buckets = spark.range(900).select(F.col("id").alias("node"), F.lit(1).alias("bucket"))

    def linked(a, b):
        a, b = F.col(f"{a}.node"), F.col(f"{b}.node")
        copy = lambda node: (node <= 20) | node.between(300, 429)
        alike = lambda one, other: copy(one) & other.between(500, 599) & (F.xxhash64(one, other) % 4 == 0)
        return (copy(a) & copy(b)) | alike(a, b) | alike(b, a)

    parts = group_by_buckets(buckets, None, linked, Scratch(spark, "test")).collect()
    assert {r.node for r in parts} == {*range(1, 21), *range(300, 430), *range(500, 600)}
    assert max(rows for columns, rows in saved_rows if columns == ["u", "v"]) < 1500


def test_fingerprints_are_not_broadcast(spark, saved_plans):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "A b c d"), (3, "e f g h i")], "doc_id long, text string")
    groups = simhash_dedup.simhash_groups(docs)
    assert "Broadcast" not in _plan(groups)
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3}
    assert "Broadcast" not in _plan(simhash_dedup.distinct_documents(docs))
