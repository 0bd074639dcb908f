"""Tables stored in key order: positions, separate ranges and single-file lookups."""

import re

import pytest
from pyspark.sql import functions as F

from marketlens.plans import cleaning
from marketlens.sources.sorted_table import SortedTable
from marketlens.sources.store import TableStore
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_centroids_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    for _ in range(2):  # another run replaces the table
        assert_matches_sql(cleaning.run_zip_centroids_sorted(spark, base), base, cleaning.ZIP_CENTROIDS_SORTED_SQL)


@pytest.fixture()
def table(spark, scratch):
    keys = [None, None, *range(-50, 1000, 3), *[400] * 300]
    table = SortedTable(TableStore(spark, scratch), "numbers", "key")
    table.write(spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key int, value int").repartition(5), files=6)
    return table, keys


def test_positions_follow_the_key_without_gaps(table):
    table, keys = table
    rows = table.read().orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(keys) + 1))
    assert [r.key for r in rows] == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert sorted(r.value for r in rows) == list(range(len(keys)))


def test_ranges_of_files_do_not_overlap(table):
    table, _ = table
    files = table.read().groupBy(F.input_file_name()).agg(F.min("key"), F.max("key"), F.min("position"), F.max("position"))
    files = sorted((tuple(r)[1:] for r in files.collect()), key=lambda r: r[2])
    assert len(files) > 3
    assert all(a[1] < b[0] and a[3] + 1 == b[2] for a, b in zip(files, files[1:]))


@pytest.mark.parametrize("value,found", [(-50, 1), (400, 301), (997, 1), (None, 2), (-49, 0), (5000, 0)])
def test_a_lookup_reads_one_file(table, value, found, capsys):
    table, _ = table
    rows = table.lookup(value)
    assert rows.count() == found and {r.key for r in rows.collect()} <= {value}
    if found:
        assert len(rows.select(F.input_file_name()).distinct().collect()) == 1
        rows.explain()
        assert re.search(r"PartitionFilters: \[.*file_range", capsys.readouterr().out)


def test_an_empty_table(spark, scratch):
    table = SortedTable(TableStore(spark, scratch), "none", "key")
    table.write(spark.createDataFrame([], "key int, value int"))
    assert table.read().collect() == [] == table.lookup(3).collect()
