import math

from marketlens.plans import facts


def test_sample_is_reproducible_sub_multiset_of_expected_size(spark, data_root):
    base = f"{data_root}/sf0.1"
    full = facts.run_shipment_facts(spark, base)
    n = full.count()
    first = facts.run_sampled_shipment_facts(spark, base, seed=7)
    second = facts.run_sampled_shipment_facts(spark, base, seed=7)
    other = facts.run_sampled_shipment_facts(spark, base, seed=8)
    rows = first.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, second.collect()))
    assert sorted(map(tuple, rows)) != sorted(map(tuple, other.collect()))
    assert first.columns == full.columns
    assert first.exceptAll(full).count() == 0
    expected = 0.01 * n
    assert abs(len(rows) - expected) <= 4 * math.sqrt(expected) + 5


def test_sample_does_not_depend_on_how_the_scan_is_split(spark, data_root):
    base = f"{data_root}/sf0.1"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = sorted(map(tuple, facts.run_sampled_shipment_facts(spark, base).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = sorted(map(tuple, facts.run_sampled_shipment_facts(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [row[:2] for row in whole] == [row[:2] for row in split]


def test_repeated_rows_are_drawn_independently(spark, scratch):
    # Made-up table: one row a thousand times.
    spark.range(1000).selectExpr("1 as a").coalesce(1).write.parquet(f"{scratch}/copies")
    kept = facts.sampled_rows(spark.read.parquet(f"{scratch}/copies"), 0.5, 3).count()
    assert 400 < kept < 600
