"""Whole tables of a store written anew: packed, or repaired."""

import glob

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ingest
from ledgerline.plans.store import Store
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


def state(store):
    return [rows_of(x) for x in (store.keyed_transactions(), store.waiting(), store.log())]


def files(store, path):
    return glob.glob(f"{store.current_folder(path).removeprefix('file:')}/*/*.parquet")


@pytest.fixture
def small_loads(spark, sf001):
    """A store that got the history first, and then its batches in several loads."""
    t = Tables(spark, sf001)
    store = Store(spark, run_folder(spark, "test-maintenance"))
    store.write_transactions(t.ledger)
    store.write_log(t.audit_log)
    ids = [r.batch_id for r in t.batch_records.select("batch_id").distinct().orderBy("batch_id").collect()]
    for some in (ids[:2], ids[2:4], ids[4:]):
        ingest.ingest_batches(store, t.batch_records.where(F.col("batch_id").isin(some)), t.batches.where(F.col("batch_id").isin(some)))
    return store, t, ids


def test_packing_that_stops_part_way_changes_nothing(spark, small_loads, monkeypatch):
    store, _, _ = small_loads
    before, replace = state(store), store._replace

    def fails_at_the_log(path, *others):
        if "/audit_log-" in path:
            raise OSError("disk gone")
        replace(path, *others)

    monkeypatch.setattr(store, "_replace", fails_at_the_log)
    with pytest.raises(OSError):
        store.pack()
    monkeypatch.undo()
    assert state(store) == before
    store.pack()
    assert state(store) == before
