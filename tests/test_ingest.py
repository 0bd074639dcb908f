import os

import pytest

from marketlens.plans import ingest
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables
from tests.helpers import assert_same_rows, duckdb_rows


def test_quarantine_counts_and_rows(spark, odd_dir, scratch):
    store = TableStore(spark, scratch)
    counts = ingest.ingest_with_quarantine(spark, odd_dir, store).collect()
    assert_same_rows(counts, duckdb_rows(odd_dir, ingest.INGEST_WITH_QUARANTINE_SQL))
    tables = load_tables(spark, odd_dir)
    for name in RAW_SCHEMAS:
        valid = ingest.valid_rows(spark, store, name)
        bad = ingest.quarantined_rows(spark, store, name)
        assert valid.schema == tables[name].schema
        assert set(bad.columns) >= {"table_name", "reason"}
        restored = valid.unionByName(bad.drop("table_name", "reason"))
        assert restored.exceptAll(tables[name]).count() == 0
        assert tables[name].exceptAll(restored).count() == 0


def test_incremental_merge_equals_clean_orders_and_resumes(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    merged = ingest.orders_incremental_merge(spark, sf001, store)
    assert_same_rows(merged.collect(), duckdb_rows(sf001, ingest.ORDERS_INCREMENTAL_MERGE_SQL))
    assert merged.groupBy("order_id").count().filter("count > 1").count() == 0

    # A run stopped after ten months, then resumed.
    resumed = TableStore(spark, os.path.join(scratch, "resumed"))
    written = []
    write = resumed.write

    def stopping(name, *args, **kwargs):
        if len(written) > 10:
            raise InterruptedError("stopped for the test")
        written.append(name)
        return write(name, *args, **kwargs)

    resumed.write = stopping
    with pytest.raises(InterruptedError):
        ingest.orders_incremental_merge(spark, sf001, resumed)
    resumed.write = write
    again = ingest.orders_incremental_merge(spark, sf001, resumed)
    assert_same_rows(again.collect(), merged.collect())
    # Everything applied: a further run changes nothing.
    assert_same_rows(ingest.orders_incremental_merge(spark, sf001, resumed).collect(), merged.collect())


def test_csv_roundtrip_keeps_every_value(spark, odd_dir, scratch):
    rows = ingest.raw_tables_csv_roundtrip(spark, odd_dir, os.path.join(scratch, "csv")).collect()
    assert len(rows) == len(RAW_SCHEMAS)
    for r in rows:
        assert r.rows_written == r.rows_read, r
        assert r.rows_differing == 0, r
