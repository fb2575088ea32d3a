"""Physical plans: built-in expressions only, no windows in ingestion, bounded top-k,
filters and column pruning reaching the scans."""

from datetime import datetime, timedelta
from decimal import Decimal


import model
from ledgerline.operators.classify import classify, summarize
from ledgerline.plans import reports
from ledgerline.schemas import BATCH_SCHEMA, RECORD_SCHEMA
from ledgerline.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_take_a_bounded_ordered_slice(spark, sf001):
    t = Tables(spark, sf001)
    assert "TakeOrderedAndProject" in plan(reports.recent_transactions(t.ledger))
    assert "TakeOrderedAndProject" in plan(reports.recent_log(t.audit_log))


def test_batch_filter_and_columns_reach_the_scan(spark, sf001):
    t = Tables(spark, sf001)
    text = plan(reports.batch_log(t.audit_log, "some-batch"))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,some-batch)]" in text
    text = plan(reports.member_totals(t.ledger))
    assert "ReadSchema: struct<member_id:string,transaction_amount:decimal(18,2)>" in text


def test_hot_key_and_hot_copies_give_exact_results(spark):
    # Made-up batches where one ID holds about 40% of the records and one record is
    # delivered a hundred times over.
    start = datetime(2026, 1, 1)
    rows, seq = [], 0
    for b in ("h1", "h2", "h3"):
        for i in range(300):
            tid = "HOT-1" if i % 5 < 2 else f"T{b}{i}"
            rows.append((b, seq, tid, "M1", start, Decimal("1.00")))
            seq += 1
        rows.extend([(b, seq, "COPY-1", "M1", start, Decimal("2.00"))] * 100)
        seq += 1
    recs = spark.createDataFrame(rows, RECORD_SCHEMA).repartition(7)
    clocks = spark.createDataFrame(
        [(b, "file", None, start + timedelta(days=n + 1)) for n, b in enumerate(("h1", "h2", "h3"))], BATCH_SCHEMA
    )
    got = {r.batch_id: r.asDict() for r in summarize(classify(recs, clocks)).collect()}
    want = model.summaries(
        model.ingest(
            [dict(zip(RECORD_SCHEMA.fieldNames(), r)) for r in rows],
            {b: start + timedelta(days=n + 1) for n, b in enumerate(("h1", "h2", "h3"))},
            [],
        )
    )
    assert {b: {k: got[b][k] for k in c} for b, c in want.items()} == want
    assert got["h1"]["inserted"] == 182 and got["h2"]["skipped"] == 2


def test_member_lookup_on_a_keyed_table_filters_at_the_scan(spark, sf001):
    from ledgerline import jobs

    table = jobs.cluster_transactions_by_key(spark, sf001)
    text = plan(reports.member_lookup(table, " m20000001 "))
    assert "EqualTo(member_key,M20000001)" in text
