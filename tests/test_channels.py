"""Staged entry and all channels together, against the row-by-row model."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from local_tables import rows
from pyspark.sql import functions as F
from test_payloads import model as payload_model

import model
from ledgerline.plans import ingest
from ledgerline.plans.store import Store
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables

COUNTS = ["total_received", "inserted", "skipped", "validation_failures", "intra_batch_duplicates", "insert_failures"]


def _inputs(folder):
    clocks = {b["batch_id"]: b["received_at"] for b in rows(folder, "batches")}
    ledger = [r["transaction_id"] for r in rows(folder, "ledger")]
    return clocks, ledger


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_insert_if_absent_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    clocks, ledger = _inputs(folder)
    want = model.ingest_channels(clocks, [], rows(folder, "staged_rows"), ledger, staged_matches_ledger_trimmed=True)
    t = Tables(spark, folder)
    store = Store(spark, run_folder(spark, "staged-test"), history=t.ledger)
    got = {r.batch_id: r.asDict() for r in ingest.insert_if_absent(store, t.staged_rows, t.batches).collect()}
    assert set(got) == set(want)
    for b, c in want.items():
        g = got[b]
        assert (g["received"], g["inserted"], g["skipped"], g["intra_batch_duplicates"], g["insert_failures"]) == (
            c["total_received"],
            c["inserted"],
            c["skipped"],
            c["intra_batch_duplicates"],
            c["insert_failures"],
        ), b


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_channels_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    clocks, ledger = _inputs(folder)
    typed = rows(folder, "batch_records")
    for p in rows(folder, "payloads"):
        reason, recs = payload_model(p["body"])
        if reason:
            continue
        for i, (tid, mid, d, a) in enumerate(recs):
            typed.append(
                dict(batch_id=p["batch_id"], seq=i, transaction_id=tid, member_id=mid, transaction_date=d, transaction_amount=a)
            )
    want = model.ingest_channels(clocks, typed, rows(folder, "staged_rows"), ledger)
    t = Tables(spark, folder)
    store = Store(spark, run_folder(spark, "channels-test"), history=t.ledger)
    summary = ingest.ingest_all_channels(store, t.batch_records, t.payloads, t.staged_rows, t.batches)
    got = {r.batch_id: r.asDict() for r in summary.collect()}
    assert set(got) == set(want)
    for b, c in want.items():
        assert {k: got[b][k] for k in COUNTS} == c, b
    assert store.transactions().count() == sum(c["inserted"] for c in want.values())
    logged = sum(c["total_received"] - c["inserted"] for c in want.values())
    assert store.log().count() == logged


def test_staged_ids_with_leading_spaces_across_calls(spark, tmp_path):
    # Made-up staged rows: the same ID with a leading space in two batches, then without it.
    clock = datetime(2026, 1, 15)
    batches = spark.createDataFrame([(b, clock + timedelta(hours=i)) for i, b in enumerate("abc")], "batch_id string, received_at timestamp_ntz")
    rows = [(b, i, "M", clock, Decimal(1)) for b, i in (("a", " ABC"), ("b", " ABC"), ("c", "ABC"))]
    staged = spark.createDataFrame(
        rows,
        "batch_id string, transaction_id string, member_id string, transaction_date timestamp_ntz, transaction_amount decimal(38,18)",
    )
    whole = {r.batch_id: r.inserted for r in ingest.insert_if_absent(Store(spark, f"{tmp_path}/one"), staged, batches).collect()}
    store, apart = Store(spark, f"{tmp_path}/many"), {}
    for b in "abc":
        apart |= {r.batch_id: r.inserted for r in ingest.insert_if_absent(store, staged.where(F.col("batch_id") == b), batches).collect()}
    assert apart == whole == {"a": 1, "b": 0, "c": 1}
