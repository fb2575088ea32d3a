"""Corrections, refused records sent again, erased members and suspected double payments."""

import glob
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.classify import classify
from ledgerline.plans import corrections, ingest
from ledgerline.plans.store import Store
from ledgerline.schemas import BATCH_SCHEMA, RECORD_SCHEMA, TRANSACTION_SCHEMA
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables

NOON = datetime(2026, 5, 1, 12)


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


def loaded(spark, t):
    store = Store(spark, run_folder(spark, "test-corrections"))
    store.write_transactions(t.ledger)
    ingest.ingest_batches(store, t.batch_records, t.batches)
    return store


def test_corrections_are_applied_once(spark, odd):
    store = loaded(spark, Tables(spark, odd))
    before = store.transactions().count()
    first = rows_of(corrections.apply_corrections(store))
    after, kept = rows_of(store.transactions()), rows_of(corrections.versions(store))
    assert kept and len(after) <= before
    assert rows_of(corrections.apply_corrections(store)) == first
    assert (rows_of(store.transactions()), rows_of(corrections.versions(store))) == (after, kept)


def test_a_value_that_returns_is_a_new_version(spark):
    # Made-up record sent five times: changed, sent again as it is, changed back, other case.
    sent = [("m1", 5), ("m1", 7), ("m1", 7), ("m1", 5), (" M1", 5)]
    records = [(f"b{i}", 0, "t1", m, NOON, Decimal(a)) for i, (m, a) in enumerate(sent)]
    clocks = [(f"b{i}", "file", None, NOON + timedelta(hours=i)) for i in range(5)]
    store = Store(spark, run_folder(spark, "test-corrections"))
    ingest.ingest_batches(store, spark.createDataFrame(records, RECORD_SCHEMA), spark.createDataFrame(clocks, BATCH_SCHEMA))
    got = corrections.apply_corrections(store).orderBy("version").collect()
    assert [(r.version, r.transaction_amount, r.batch_id, r.is_current) for r in got] == [(1, 5, "b0", False), (2, 7, "b1", False), (3, 5, "b3", True)]
    assert [(r.transaction_amount, r.batch_id) for r in store.transactions().collect()] == [(5, "b3")]


def test_refused_records_are_stored_once_their_date_has_come(spark):
    # Made-up records: one from the future, sent twice, and one that stays wrong.
    rows = [("b", 0, "t1", "m", NOON + timedelta(days=2), Decimal(1)), ("b", 1, "t1", "m", NOON + timedelta(days=2), Decimal(1)), ("b", 2, "t2", "m", NOON, Decimal(-1))]
    store = Store(spark, run_folder(spark, "test-again"))
    clock = spark.createDataFrame([("b", "file", None, NOON)], BATCH_SCHEMA)
    outcomes = ingest.write_outcomes(store, classify(spark.createDataFrame(rows, RECORD_SCHEMA), clock, store.stored()))
    assert store.transactions().count() == 0
    for _ in range(2):
        got = corrections.reprocess_rejected(store, outcomes, NOON + timedelta(days=3)).orderBy("seq").collect()
        assert [(r.batch_id, r.seq, r.outcome) for r in got] == [("b", 0, "INSERTED"), ("b", 1, "DUPLICATE_INTRA"), ("b", 2, "VALIDATION_FAIL")]
        assert store.transactions().count() == 1 and store.log().count() == 5


def test_erased_member_is_gone_from_the_files_and_stays_away(spark, odd):
    t = Tables(spark, odd)
    store = loaded(spark, t)
    member = store.keyed_transactions().groupBy("member_key").count().orderBy(F.desc("count"), "member_key").first()[0]
    rest = rows_of(store.keyed_transactions().where(F.col("member_key") != member))
    for _ in range(2):
        store.erase_member(f" {member.lower()}")
        assert rows_of(store.keyed_transactions()) == rest
    for table in (store.transactions_path, store.waiting_path):
        for file in glob.glob(f"{table.removeprefix('file:')}/*/*.parquet"):
            assert member not in pq.ParquetFile(file).read(["member_key"])["member_key"].to_pylist()
    again = t.batch_records.withColumn("batch_id", F.concat("batch_id", F.lit("-again")))
    sent = ingest.ingest_batches(store, again, t.batches.withColumn("batch_id", F.concat("batch_id", F.lit("-again"))))
    assert sent.agg(F.sum("inserted")).first()[0] == 0
    ingest.ingest_batches(store, t.batch_records, t.batches)  # the first sending once more, as after a failure
    assert rows_of(store.keyed_transactions()) == rest


@pytest.mark.parametrize("hours", [1, 24, 100])
def test_double_payments_equal_a_plain_search(spark, hours):
    # Made-up payments of two members on a few amounts, some at exactly the limit.
    paid = [(f"t{i:03d}", "m1" if i % 3 else " M1" if i % 2 else "m2", NOON + timedelta(hours=i * i % 977), Decimal(i % 4)) for i in range(300)]
    table = spark.createDataFrame([(*p, NOON, None) for p in paid], TRANSACTION_SCHEMA)
    expected, last = set(), {}
    for key, member, date, amount in sorted(paid, key=lambda p: (p[2], p[0])):
        who = (member.strip().upper(), amount)
        if amount and who in last and date - last[who][1] <= timedelta(hours=hours):
            expected.add((key.upper(), last[who][0].upper()))
        last[who] = (key, date)
    got = corrections.suspected_double_payments(table, hours).collect()
    assert len(got) == len(expected) > 0
    assert {(r.transaction_key, r.earlier_transaction_key) for r in got} == expected
