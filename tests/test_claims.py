"""A batch that leaves the store passes its keys on, as if it had never been sent."""

import pytest

from ledgerline import jobs
from ledgerline.plans import claims, ingest
from ledgerline.plans.store import Store
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables

from pyspark.sql import functions as F


def state(store):
    text = lambda df: sorted(str(tuple(r)) for r in df.collect())
    return text(store.transactions()), text(store.log()), text(store.waiting().drop("received_at"))


def loaded(spark, t, records):
    store = Store(spark, run_folder(spark, "test-claims"), history=t.ledger)
    ingest.ingest_batches(store, records, t.batches)
    return store


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


def displacing_batches(store, n):
    """Batches that hold keys which the records of other batches wait for, those with most first."""
    held = store.keyed_transactions().select("transaction_key", "batch_id")
    waiting = store.waiting().select("transaction_key")
    rows = held.join(waiting, "transaction_key").groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").limit(n).collect()
    return [r["batch_id"] for r in rows]


def test_withdrawn_batches_leave_the_store_as_if_never_sent(spark, tables):
    store = loaded(spark, tables, tables.batch_records)
    gone = displacing_batches(store, 2)
    assert len(gone) == 2
    for b in gone:
        assert claims.withdraw_batch(store, b).count() > 0
    after = state(store)
    assert after == state(loaded(spark, tables, tables.batch_records.where(~F.col("batch_id").isin(gone))))
    assert claims.withdraw_batch(store, gone[0]).count() == 0
    assert claims.withdraw_batch(store, "unknown").count() == 0
    assert state(store) == after


@pytest.mark.parametrize("step", ["write_transactions", "write_waiting"])
def test_a_withdrawal_that_stopped_part_way_can_be_repeated(spark, tables, monkeypatch, step):
    store = loaded(spark, tables, tables.batch_records)
    b = displacing_batches(store, 1)[0]

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(store, step, fail)
        with pytest.raises(OSError):
            claims.withdraw_batch(store, b)
    claims.withdraw_batch(store, b)
    assert state(store) == state(loaded(spark, tables, tables.batch_records.where(F.col("batch_id") != b)))


def test_job_returns_the_rows_of_the_other_batches(spark, odd, tables):
    b = jobs.largest_batch(tables.batch_records)
    rest = loaded(spark, tables, tables.batch_records.where(F.col("batch_id") != b))
    text = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert text(jobs.withdraw_batch(spark, odd)) == text(rest.transactions().select(*jobs.STORED_VALUES))
