"""Inserts that fail for some batches: retries, errors, and keys that pass on."""

from pyspark.sql import functions as F

from ledgerline.operators.classify import classify, summarize
from ledgerline.plans.isolated import ingest_isolated
from ledgerline.plans.store import Store
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables


def text(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_failed_batches_pass_their_keys_on(spark, odd):
    t = Tables(spark, odd)
    plain = classify(t.batch_records, t.batches, t.ledger)
    inter = plain.where("outcome = 'DUPLICATE_INTER' and origin = 'live'").groupBy("origin_batch_id").count()
    lasting, timeout = [r[0] for r in inter.orderBy(F.desc("count"), "origin_batch_id").limit(2).collect()]
    slow = plain.where(F.col("outcome") == "INSERTED").where(~F.col("batch_id").isin(lasting, timeout)).agg(F.min("batch_id")).first()[0]
    # Made up for the test: what the next tries of a batch end with.
    errors = {slow: [TimeoutError()] * 3, timeout: [TimeoutError()] * 9, lasting: [ValueError("refused")] * 9}
    pauses = []
    store = Store(spark, run_folder(spark, "test-isolated"), history=t.ledger)

    def insert(rows, only):
        failed = {b: e.pop() for b, e in errors.items() if e and (only is None or b in only)}
        store.write_transactions(rows.where(~F.col("batch_id").isin(list(failed))))
        return failed

    got = ingest_isolated(store, t.batch_records, t.batches, insert, sleep=pauses.append)
    assert pauses == [2, 4, 8]
    assert {b: type(e) for b, e in got.errors.items()} == {lasting: ValueError, timeout: TimeoutError}

    rest = classify(t.batch_records.where(~F.col("batch_id").isin(lasting, timeout)), t.batches, t.ledger)
    stored = {r.batch_id: r.inserted for r in summarize(rest).collect()}
    valid = {r[0] for r in plain.where("rule is null").select("batch_id").distinct().collect()}
    tries = {slow: 4, timeout: 4, lasting: 1}
    ids = [r[0] for r in t.batch_records.select("batch_id").distinct().collect()]
    assert {r.batch_id: tuple(r)[1:] for r in got.batches.collect()} == {
        b: (tries.get(b, 1 if b in valid else 0), b in (lasting, timeout), stored.get(b, 0)) for b in ids
    }
    ours = store.transactions().select("batch_id", "transaction_id", "member_id", "transaction_amount")
    names = ["batch_id", "stored_transaction_id", "stored_member_id", "stored_amount"]
    assert text(ours) == text(rest.where("outcome = 'INSERTED'").select(*names))
    local = "log_type in ('VALIDATION_FAIL', 'DUPLICATE_INTRA')"
    assert store.log().where(local).count() == plain.where(local.replace("log_type", "outcome")).count()


def test_without_errors_it_equals_plain_ingestion(spark, sf001):
    t = Tables(spark, sf001)
    store = Store(spark, run_folder(spark, "test-isolated"), history=t.ledger)
    got = ingest_isolated(store, t.batch_records, t.batches)
    expected = summarize(classify(t.batch_records, t.batches, t.ledger))
    assert not got.errors
    assert text(got.batches.select("batch_id", "inserted")) == text(expected.select("batch_id", "inserted"))
