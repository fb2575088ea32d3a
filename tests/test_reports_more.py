"""Reports without reference SQL, against exact answers computed here."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from local_tables import rows

import model
from ledgerline import jobs
from ledgerline.plans import approx
from ledgerline.sources.tables import Tables


def test_amount_quantiles_are_within_rank_bounds(spark, sf01):
    by_month = defaultdict(list)
    for r in rows(sf01, "ledger"):
        d = r["transaction_date"]
        by_month[date(d.year, d.month, 1)].append(r["transaction_amount"])
    got = approx.approx_amount_quantiles(Tables(spark, sf01).ledger).collect()
    assert {r.month for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.month, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_members_within_five_percent(spark, sf01):
    clocks = {b["batch_id"]: b["received_at"] for b in rows(sf01, "batches")}
    exact, counts = defaultdict(set), Counter()
    for r in rows(sf01, "batch_records"):
        at = clocks.get(r["batch_id"])
        if model.first_rule(r, at):
            continue
        m = date(at.year, at.month, 1)
        exact[m].add(model.key(r["member_id"]))
        counts[m] += 1
    got = jobs.approx_distinct_members(spark, sf01).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        assert r.records == counts[r.month]
        assert abs(r.members - len(exact[r.month])) <= 0.05 * len(exact[r.month])


def test_repair_keeps_first_stored_row_per_key(spark, sf001):
    ledger = rows(sf001, "ledger")
    got = jobs.repair_ledger_keys(spark, sf001).collect()
    keys = Counter(model.key(r.transaction_id) for r in got)
    assert all(n == 1 for n in keys.values())
    assert len(keys) == len({model.key(r["transaction_id"]) for r in ledger})
    earliest = {}
    for r in ledger:
        k = model.key(r["transaction_id"])
        earliest[k] = min(earliest.get(k, r["inserted_at"]), r["inserted_at"])
    assert all(r.inserted_at == earliest[model.key(r.transaction_id)] for r in got)


def test_clustered_layout_answers_lookups_like_a_full_scan(spark, sf001):
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    table = jobs.cluster_transactions_by_key(spark, sf001)
    sample = t.ledger.select("transaction_id", "member_id", "batch_id").where(F.col("batch_id").isNotNull()).first()
    key = model.key(sample.transaction_id)
    member = model.key(sample.member_id)
    assert table.where(F.col("transaction_key") == key).count() == sum(
        1 for r in rows(sf001, "ledger") if model.key(r["transaction_id"]) == key
    )
    assert table.where(F.col("member_key") == member).count() == sum(
        1 for r in rows(sf001, "ledger") if model.key(r["member_id"]) == member
    )
    assert table.where(F.col("batch_id") == sample.batch_id).count() == t.ledger.where(
        F.col("batch_id") == sample.batch_id
    ).count()


def test_trace_tells_every_source(spark, sf001):
    t = Tables(spark, sf001)
    k = jobs.most_traced_key(t.ledger, t.audit_log, t.batch_records)
    got = jobs.trace_transaction(spark, sf001).collect()
    want_ledger = sum(1 for r in rows(sf001, "ledger") if model.key(r["transaction_id"]) == k)
    want_log = sum(1 for r in rows(sf001, "audit_log") if model.key(r["transaction_id"]) == k)
    outcomes = model.ingest(
        rows(sf001, "batch_records"),
        {b["batch_id"]: b["received_at"] for b in rows(sf001, "batches")},
        [r["transaction_id"] for r in rows(sf001, "ledger")],
    )
    want_records = Counter(o for _, _, o, r in outcomes if model.key(r["transaction_id"]) == k)
    src = Counter(r.source for r in got)
    assert src["ledger"] == want_ledger and src["audit_log"] == want_log
    assert Counter(r.event for r in got if r.source == "batch_records") == want_records
    ats = [(r.at, r.source, r.batch_id or "") for r in got]
    assert ats == sorted(ats)


def test_custom_rules_apply_after_the_defaults(spark, sf001):
    t = Tables(spark, sf001)
    default = {r.batch_id: r for r in jobs.ingest_batches(spark, sf001).collect()}
    custom = {r.batch_id: r for r in jobs.custom_rules(spark, sf001).collect()}
    assert set(custom) == set(default)
    for b, r in custom.items():
        assert r.total_received == default[b].total_received
        assert r.validation_failures >= default[b].validation_failures
        assert r.inserted <= default[b].inserted


def test_json_ingest_matches_model_and_stream(spark, sf001):
    from test_payloads import model as payload_model

    clocks = {b["batch_id"]: b["received_at"] for b in rows(sf001, "batches")}
    typed = []
    for p in rows(sf001, "payloads"):
        reason, recs = payload_model(p["body"])
        for i, (tid, mid, d, a) in enumerate(recs if not reason else []):
            typed.append(dict(batch_id=p["batch_id"], seq=i, transaction_id=tid, member_id=mid, transaction_date=d, transaction_amount=a))
    want = model.ingest_channels(clocks, typed, [], [r["transaction_id"] for r in rows(sf001, "ledger")])
    got = {r.batch_id: r.asDict() for r in jobs.ingest_json_payloads(spark, sf001).collect()}
    assert set(got) == set(want)
    for b, c in want.items():
        assert {k: got[b][k] for k in c} == c
    streamed = {r.batch_id: r.asDict() for r in jobs.ingest_payload_stream(spark, sf001).collect()}
    assert streamed == got


def test_payload_rejection_summary(spark, odd):
    from test_payloads import model as payload_model

    clients = {b["batch_id"]: b["client"] for b in rows(odd, "batches")}
    received, refused = Counter(), Counter()
    for p in rows(odd, "payloads"):
        c = clients.get(p["batch_id"])
        received[c] += 1
        reason, _ = payload_model(p["body"])
        if reason:
            refused[(c, reason)] += 1
    got = {(r.client, r.reason): (r.refused, r.received, r.refused_share) for r in jobs.payload_rejection_summary(spark, odd).collect()}
    assert got == {k: (n, received[k[0]], n / received[k[0]]) for k, n in refused.items()}


@pytest.mark.parametrize("member", ["m20000001", "  M20000001\t"])
def test_member_lookup_ignores_case_and_padding(spark, sf001, member):
    got = jobs.member_lookup(spark, sf001, member_id=member).count()
    want = sum(1 for r in rows(sf001, "ledger") if model.key(r["member_id"]) == "M20000001")
    assert got == want


def test_trace_ignores_case_and_padding_of_the_id(spark, sf001):
    t = Tables(spark, sf001)
    k = jobs.most_traced_key(t.ledger, t.audit_log, t.batch_records)
    default = [tuple(r) for r in jobs.trace_transaction(spark, sf001).collect()]
    padded = [tuple(r) for r in jobs.trace_transaction(spark, sf001, transaction_id="\t" + k.lower() + " ").collect()]
    assert padded == default and default
