"""The set-based outcome plan against the row-by-row model, on real tables."""

from collections import Counter

import pytest
from local_tables import rows

import model
from ledgerline.operators.classify import classify, dedupe_first_wins, new_rows, summarize
from ledgerline.sources.tables import Tables


def _model(folder):
    recs = rows(folder, "batch_records")
    clocks = {b["batch_id"]: b["received_at"] for b in rows(folder, "batches")}
    ledger = [r["transaction_id"] for r in rows(folder, "ledger")]
    return model.ingest(recs, clocks, ledger)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outcomes_match_row_by_row_model(spark, which, request):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    got = Counter(
        (r.batch_id, r.seq, r.outcome)
        for r in classify(t.batch_records, t.batches, t.ledger).select("batch_id", "seq", "outcome").collect()
    )
    want = Counter((b, s, o) for b, s, o, _ in _model(folder))
    assert got == want


def test_busy_keys_get_the_same_outcomes(spark, odd):
    t = Tables(spark, odd)
    one, many = (classify(t.batch_records, t.batches, t.ledger, busy_key=n).drop("rule", "error") for n in (10**6, 4))
    assert Counter(one.collect()) == Counter(many.collect())


def test_records_are_shuffled_once(spark, sf001, capsys):
    t = Tables(spark, sf001)
    classify(t.batch_records, t.batches, None).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_summaries_add_up_and_match_model(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.batch_id: r.asDict() for r in summarize(classify(t.batch_records, t.batches, t.ledger)).collect()}
    want = model.summaries(_model(sf001))
    assert set(got) == set(want)
    for b, s in got.items():
        parts = s["inserted"] + s["skipped"] + s["validation_failures"] + s["intra_batch_duplicates"] + s["insert_failures"]
        assert parts == s["total_received"]
        for k, v in want[b].items():
            assert s[k] == v, (b, k)
        assert s["message"] == (
            f"Batch {b}: {s['inserted']} inserted, {s['skipped']} skipped (inter-batch duplicates), "
            f"{s['intra_batch_duplicates']} intra-batch duplicates, {s['validation_failures']} validation failures."
        )


def test_dedupe_marks_one_kept_per_key(spark, odd):
    t = Tables(spark, odd)
    d = dedupe_first_wins(t.batch_records, t.batches)
    kept = Counter((r.batch_id, r.transaction_key) for r in d.where("kept").collect())
    assert kept and all(n == 1 for n in kept.values())
    outcomes = Counter(o for _, _, o, _ in _model(odd))
    valid = sum(n for o, n in outcomes.items() if o != "VALIDATION_FAIL")
    assert d.count() == valid


def test_new_rows_complement_is_in_ledger(spark, sf001):
    t = Tables(spark, sf001)
    ledger_keys = {model.key(r["transaction_id"]) for r in rows(sf001, "ledger")}
    got = new_rows(t.batch_records, t.batches, t.ledger).collect()
    assert got
    assert all(model.key(r.transaction_id) not in ledger_keys for r in got)
    kept = dedupe_first_wins(t.batch_records, t.batches).where("kept").count()
    in_ledger = (
        dedupe_first_wins(t.batch_records, t.batches)
        .where("kept")
        .select("transaction_key")
        .collect()
    )
    assert kept - len(got) == sum(1 for r in in_ledger if r.transaction_key in ledger_keys)


def test_rules_that_allow_a_null_id_lose_no_record(spark):
    from datetime import datetime

    at = datetime(2026, 1, 2)
    records = spark.createDataFrame(
        [("b", 0, None, "M1", at, 1), ("b", 1, None, "M2", at, 2), ("b", 2, "A", "M1", at, 3)],
        "batch_id string, seq long, transaction_id string, member_id string, transaction_date timestamp_ntz, transaction_amount int",
    ).selectExpr("* except (transaction_amount)", "cast(transaction_amount as decimal(38,18)) as transaction_amount")
    clocks = spark.createDataFrame([("b", at)], "batch_id string, received_at timestamp_ntz")
    got = classify(records, clocks, None, rules=[]).select("seq", "outcome").collect()
    assert sorted(r.seq for r in got) == [0, 1, 2] and all(r.outcome for r in got)
