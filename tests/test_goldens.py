"""Whole-flow cases on small batches built here, each from an empty store."""

import uuid
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import stamp
from ledgerline.operators.classify import classify
from ledgerline.plans import ingest, reports
from ledgerline.plans.store import Store
from ledgerline.schemas import BATCH_SCHEMA, RECORD_SCHEMA, STAGED_SCHEMA
from ledgerline.session import run_folder

AS_OF = datetime(2026, 7, 1)
VALID_DATE = AS_OF - timedelta(minutes=5)

# Two weeks of a bike rental's bookings, made up for the tests: four that can be stored, one of
# them sent twice, a refund that is refused and a booking without a member.
SAMPLE = [
    ("ride/7731", "rider-sofia", datetime(2026, 3, 2, 7, 41, 12), Decimal("3.20")),
    ("ride/7732", "rider-sofia", datetime(2026, 3, 2, 18, 5, 50), Decimal("4.05")),
    ("pass/0090", "rider-emre", datetime(2026, 3, 6, 12, 0, 1), Decimal("61.00")),
    ("ride/7732", "rider-sofia", datetime(2026, 3, 2, 18, 5, 50), Decimal("4.05")),
    ("ride/7740", "rider-liu", datetime(2026, 3, 14, 22, 59, 3), Decimal("0.00")),
    ("refund/12", "rider-emre", datetime(2026, 3, 14, 9, 30), Decimal("-61.00")),
    ("ride/7741", None, datetime(2026, 3, 15, 8, 8, 8), Decimal("2.75")),
]


def records(spark, batch_id, rows):
    data = [(batch_id, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def clocks(spark, *batch_ids, at=AS_OF):
    return spark.createDataFrame(
        [(b, "file", None, at + timedelta(seconds=i)) for i, b in enumerate(batch_ids)], BATCH_SCHEMA
    )


def new_store(spark):
    return Store(spark, run_folder(spark, "golden"))


def counts(summary_row):
    r = summary_row
    return (r.total_received, r.inserted, r.skipped, r.intra_batch_duplicates, r.validation_failures)


def valid(tid):
    return (tid, "rider-noor", VALID_DATE, Decimal("1.90"))


def test_sample_batch_then_resend(spark):
    store = new_store(spark)
    first = ingest.ingest_batches(store, records(spark, "march", SAMPLE), clocks(spark, "march")).collect()
    assert counts(first[0]) == (7, 4, 0, 1, 2)
    assert first[0].message == (
        "Batch march: 4 inserted, 0 skipped (inter-batch duplicates), 1 intra-batch duplicates, 2 validation failures."
    )
    totals = {r.member_key: (r.transaction_count, r.total_amount) for r in reports.member_totals(store.transactions()).collect()}
    assert totals == {
        "RIDER-SOFIA": (2, Decimal("7.25")),
        "RIDER-EMRE": (1, Decimal("61.00")),
        "RIDER-LIU": (1, Decimal("0.00")),
    }
    resent = ingest.ingest_batches(store, records(spark, "march-2", SAMPLE), clocks(spark, "march-2")).collect()
    assert counts(resent[0]) == (7, 0, 4, 1, 2)
    assert store.transactions().count() == 4


def test_only_the_refused_record_of_a_batch_is_logged(spark):
    store = new_store(spark)
    rows = [valid("ride/1"), SAMPLE[5], valid("ride/2")]
    s = ingest.ingest_batch(store, records(spark, "g3", rows), clocks(spark, "g3"), "g3").collect()[0]
    assert counts(s) == (3, 2, 0, 0, 1)
    log = store.log().collect()
    assert [(r.log_id, r.transaction_id, r.log_type, r.detail) for r in log] == [
        (1, "refund/12", "VALIDATION_FAIL", "TransactionAmount cannot be negative.")
    ]


def test_repeat_within_batch_is_logged(spark):
    store = new_store(spark)
    rows = [valid("ride/1"), valid("ride/2"), valid("ride/1"), valid("ride/1")]
    s = ingest.ingest_batch(store, records(spark, "g4", rows), clocks(spark, "g4"), "g4").collect()[0]
    assert counts(s) == (4, 2, 0, 2, 0)
    assert sorted((r.log_id, r.transaction_id, r.log_type) for r in store.log().collect()) == [
        (2, "ride/1", "DUPLICATE_INTRA"),
        (3, "ride/1", "DUPLICATE_INTRA"),
    ]


def test_transient_failure_is_retried_and_replay_is_clean(spark):
    store = new_store(spark)
    recs = records(spark, "g5", [valid(f"ride/{i}") for i in range(3)])
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            # A first attempt that stored one row and then failed.
            ingest.ingest_batches(store, recs.where(F.col("seq") == 0), clocks(spark, "g5"))
            raise OSError("connection reset")
        return ingest.ingest_batches(store, recs, clocks(spark, "g5"))

    s = ingest.with_retries(flaky, sleep=waits.append).collect()[0]
    assert len(calls) == 2 and waits == [2.0]
    assert counts(s) == (3, 3, 0, 0, 0)
    assert sorted(r.transaction_id for r in store.transactions().collect()) == ["ride/0", "ride/1", "ride/2"]
    again = ingest.ingest_batch(store, recs, clocks(spark, "g5"), "g5").collect()[0]
    assert counts(again) == (3, 3, 0, 0, 0)
    assert store.transactions().count() == 3 and store.log().count() == 0


def test_lasting_failure_reaches_the_caller(spark):
    waits = []

    def broken():
        raise OSError("database unavailable")

    with pytest.raises(OSError):
        ingest.with_retries(broken, sleep=waits.append)
    assert waits == [2.0, 4.0, 8.0]


def test_all_invalid_batch_writes_only_the_log(spark):
    store = new_store(spark)
    rows = [
        ("", "rider-noor", VALID_DATE, Decimal("1")),
        ("ride/5", "", VALID_DATE, Decimal("1")),
        ("ride/6", "rider-noor", datetime(1, 1, 1), Decimal("1")),
    ]
    s = ingest.ingest_batch(store, records(spark, "g7", rows), clocks(spark, "g7"), "g7").collect()[0]
    assert counts(s) == (3, 0, 0, 0, 3)
    assert sorted(r.detail for r in store.log().collect()) == [
        "MemberID is required.",
        "TransactionDate is required.",
        "TransactionID is required.",
    ]
    assert store.transactions().count() == 0


def test_empty_batch_is_refused(spark):
    store = new_store(spark)
    with pytest.raises(ingest.EmptyBatchError):
        ingest.ingest_batch(store, records(spark, "x", []), clocks(spark, "x"), "x")


def staged(spark, batch_id, rows):
    return spark.createDataFrame([(batch_id, *r) for r in rows], STAGED_SCHEMA)


def test_staged_entry_inserts_and_then_skips(spark):
    store = new_store(spark)
    c = clocks(spark, "s1", "s2")
    first = ingest.insert_if_absent(store, staged(spark, "s1", SAMPLE[:5]), c).collect()[0]
    assert (first.received, first.inserted, first.intra_batch_duplicates, first.skipped) == (5, 4, 1, 0)
    intra = [r for r in store.log().collect() if r.log_type == "DUPLICATE_INTRA"]
    assert [r.detail for r in intra] == ["Duplicate TransactionID within same batch payload; first occurrence kept."]
    second = ingest.insert_if_absent(store, staged(spark, "s2", [*SAMPLE[:3], valid("ride/7750"), valid("ride/7751")]), c).collect()[0]
    assert (second.inserted, second.skipped) == (2, 3)
    assert store.transactions().count() == 6


def _one(spark, rows, stored_ids=(), batch="e"):
    """Outcomes of one batch against stored IDs, in position order."""
    stored = None
    if stored_ids:
        stored = spark.createDataFrame(
            [(t, datetime(2025, 1, 1), "old") for t in stored_ids], "transaction_id string, inserted_at timestamp_ntz, batch_id string"
        )
    out = classify(records(spark, batch, rows), clocks(spark, batch), stored).orderBy("seq")
    return out.collect()


PAD64 = "A" * 64
# Made-up IDs exercising white space, length, case and rounding rules.
EDGE_CASES = [
    ("tab and space only", [("\t ", "M1", VALID_DATE, Decimal(1))], ["VALIDATION_FAIL"], "V1"),
    ("64 characters with padding", [(" " + PAD64 + "　", "M1", VALID_DATE, Decimal(1))], ["INSERTED"], None),
    ("65 characters", [("B" * 65, "M1", VALID_DATE, Decimal(1))], ["VALIDATION_FAIL"], "V2"),
    ("33 emoji", [("\U0001F600" * 33, "M1", VALID_DATE, Decimal(1))], ["VALIDATION_FAIL"], "V2"),
    ("32 emoji", [("\U0001F600" * 32, "M1", VALID_DATE, Decimal(1))], ["INSERTED"], None),
    ("member of 65", [("T1", "M" * 65, VALID_DATE, Decimal(1))], ["VALIDATION_FAIL"], "V4"),
    ("blank id and negative amount", [(" ", "M1", VALID_DATE, Decimal(-1))], ["VALIDATION_FAIL"], "V1"),
    ("date at the limit", [("T1", "M1", AS_OF + timedelta(minutes=5), Decimal(1))], ["INSERTED"], None),
    ("date one microsecond later", [("T1", "M1", AS_OF + timedelta(minutes=5, microseconds=1), Decimal(1))], ["VALIDATION_FAIL"], "V6"),
    ("amount zero", [("T1", "M1", VALID_DATE, Decimal(0))], ["INSERTED"], None),
    ("amount just below zero", [("T1", "M1", VALID_DATE, Decimal("-0.001"))], ["VALIDATION_FAIL"], "V7"),
    ("missing amount", [("T1", "M1", VALID_DATE, None)], ["INSERTED"], None),
    ("amount too large once rounded", [("T1", "M1", VALID_DATE, Decimal("9999999999999999.995"))], ["INSERT_FAIL"], None),
    ("case and padding repeat", [("abc", "M1", VALID_DATE, Decimal(1)), (" ABC ", "M1", VALID_DATE, Decimal(2))], ["INSERTED", "DUPLICATE_INTRA"], None),
    ("sharp s is not SS", [("straße", "M1", VALID_DATE, Decimal(1)), ("STRASSE", "M1", VALID_DATE, Decimal(1))], ["INSERTED", "INSERTED"], None),
    ("invalid then valid", [("T1", "", VALID_DATE, Decimal(1)), ("T1", "M1", VALID_DATE, Decimal(1))], ["VALIDATION_FAIL", "INSERTED"], None),
]


@pytest.mark.parametrize("name,rows,want,rule", EDGE_CASES, ids=[c[0] for c in EDGE_CASES])
def test_row_edge_cases(spark, name, rows, want, rule):
    out = _one(spark, rows)
    assert [r.outcome for r in out] == want
    if rule:
        assert out[0].rule == rule


def test_rounding_of_stored_values(spark):
    out = _one(spark, [("T1", "M1", datetime(2026, 1, 1, 23, 59, 59, 500000), Decimal("1.005"))])[0]
    assert out.stored_amount == Decimal("1.01")
    assert out.stored_date == datetime(2026, 1, 2)


def test_padded_id_is_stored_trimmed_and_logged_raw(spark):
    out = _one(spark, [(" " + PAD64 + " ", "M1", VALID_DATE, Decimal(1)), (PAD64.lower(), "M1", VALID_DATE, Decimal(1))])
    assert out[0].stored_transaction_id == PAD64
    assert out[1].outcome == "DUPLICATE_INTRA" and out[1].transaction_id == PAD64.lower()


def test_stored_id_in_other_case_three_times(spark):
    rows = [("ride/é", "M1", VALID_DATE, Decimal(5))] * 3
    out = _one(spark, rows, stored_ids=["RIDE/É"])
    assert [r.outcome for r in out] == ["DUPLICATE_INTER", "DUPLICATE_INTRA", "DUPLICATE_INTRA"]
    assert out[0].origin == "ledger" and out[0].origin_transaction_id == "RIDE/É"


def test_repeat_spans_a_large_batch(spark):
    rows = [valid(f"T{i}") for i in range(4000)] + [valid("T0")]
    s = ingest.ingest_batches(new_store(spark), records(spark, "big", rows), clocks(spark, "big")).collect()[0]
    assert counts(s) == (4001, 4000, 0, 1, 0)


def test_results_do_not_depend_on_partitioning_or_time_zone(spark):
    rows = [valid(f"T{i % 7}") for i in range(50)] + [("x" * 70, "M1", VALID_DATE, Decimal(1))]
    base = records(spark, "p", rows)
    clock = clocks(spark, "p")
    want = sorted(tuple(r) for r in classify(base, clock).select("seq", "outcome").collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = sorted(tuple(r) for r in classify(base.repartition(5), clock).select("seq", "outcome").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


def test_stamp_is_not_shifted_by_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.range(1).select(stamp("2026-07-01 00:00:00").alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == AS_OF


def test_unique_batch_ids_do_not_collide(spark):
    a, b = uuid.uuid4().hex, uuid.uuid4().hex
    s = ingest.ingest_batches(
        new_store(spark), records(spark, a, [valid("Q")]).unionByName(records(spark, b, [valid("Q")])), clocks(spark, a, b)
    ).collect()
    got = {r.batch_id: (r.inserted, r.skipped) for r in s}
    assert got == {a: (1, 0), b: (0, 1)}


def test_deterministic_errors_are_not_retried(spark):
    waits = []

    def wrong():
        raise ValueError("no such column")

    with pytest.raises(ValueError):
        ingest.with_retries(wrong, sleep=waits.append)
    assert waits == []


def test_staged_source_casts_and_keeps_unfit_values_null(spark):
    from ledgerline.sources.staged import staged_source

    # Made-up loosely typed rows: one castable, one with a date and amount that do not cast.
    raw = spark.createDataFrame(
        [("T1", "M1", "2026-01-02 03:04:05.5", "12.345"), ("T2", "M2", "not a date", "ten")],
        "transaction_id string, member_id string, transaction_date string, transaction_amount string",
    )
    got = staged_source(raw, batch_id="s9").orderBy("transaction_id").collect()
    assert got[0].batch_id == "s9" and got[0].transaction_amount == Decimal("12.345")
    assert got[0].transaction_date == datetime(2026, 1, 2, 3, 4, 5, 500000)
    assert got[1].transaction_date is None and got[1].transaction_amount is None


def test_untagged_records_get_one_batch_id(spark):
    from ledgerline.functions import tag_batch

    raw = spark.createDataFrame(
        [(i, f"T{i}", "M1", VALID_DATE, Decimal(1)) for i in range(5)],
        "pos int, transaction_id string, member_id string, transaction_date timestamp_ntz, transaction_amount decimal(38,18)",
    )
    tagged, bid = tag_batch(raw, seq="pos")
    assert {r.batch_id for r in tagged.collect()} == {bid}
    s = ingest.ingest_batch(new_store(spark), tagged, clocks(spark, bid), bid).collect()[0]
    assert counts(s) == (5, 5, 0, 0, 0)
