"""Properties of ingestion: one job over many batches equals one call per batch in
arrival order; a resend inserts nothing; a replay changes nothing; counts add up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.plans import ingest
from ledgerline.plans.store import Store
from ledgerline.schemas import SUMMARY_COLUMNS
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables

STORED = ["batch_id", "transaction_id", "member_id", "transaction_date", "transaction_amount", "inserted_at"]


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_one_job_equals_calls_in_arrival_order(spark, sf001):
    t = Tables(spark, sf001)
    together = Store(spark, run_folder(spark, "together"), history=t.ledger)
    summary = ingest.ingest_batches(together, t.batch_records, t.batches)
    one_by_one = Store(spark, run_folder(spark, "one-by-one"), history=t.ledger)
    present = {r.batch_id for r in t.batch_records.select("batch_id").distinct().collect()}
    order = [r.batch_id for r in t.batches.orderBy("received_at", "batch_id").collect() if r.batch_id in present]
    singles = [ingest.ingest_batch(one_by_one, t.batch_records, t.batches, b).collect()[0] for b in order]
    assert _sorted(together.transactions(), STORED) == _sorted(one_by_one.transactions(), STORED)
    assert sorted(tuple(r) for r in summary.select(*SUMMARY_COLUMNS).collect()) == sorted(tuple(r) for r in singles)
    assert _sorted(together.log(), ["batch_id", "log_id", "log_type"]) == _sorted(one_by_one.log(), ["batch_id", "log_id", "log_type"])


def test_resend_inserts_nothing_and_replay_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = Store(spark, run_folder(spark, "resend"), history=t.ledger)
    first = {r.batch_id: r for r in ingest.ingest_batches(store, t.batch_records, t.batches).collect()}
    before = _sorted(store.transactions(), STORED)
    again = {r.batch_id: r for r in ingest.ingest_batches(store, t.batch_records, t.batches).collect()}
    assert again == first
    assert _sorted(store.transactions(), STORED) == before
    renamed = t.batch_records.withColumn("batch_id", F.concat("batch_id", F.lit("-again")))
    # Same clock as the first delivery, so validation gives the same verdicts.
    clocks = t.batches.select(F.concat("batch_id", F.lit("-again")).alias("batch_id"), "received_at")
    resent = ingest.ingest_batches(store, renamed, clocks).collect()
    assert sum(r.inserted for r in resent) == 0
    assert sum(r.skipped for r in resent) == sum(r.inserted + r.skipped for r in first.values())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["b1", "b2", "b3"]),
            st.sampled_from(["A", " a", "B\t", "b", "", None, "C" * 65, "straße", "STRASSE"]),
            st.sampled_from(["M1", " m1 ", "", None]),
            st.sampled_from([0, -1, 1, 2, 10**17]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_counts_add_up_and_keys_stay_unique(spark, rows):
    from datetime import datetime
    from decimal import Decimal

    import model
    from ledgerline.operators.classify import classify, stored_rows, summarize
    from ledgerline.schemas import BATCH_SCHEMA, RECORD_SCHEMA

    # Made-up records mixing valid, invalid and repeated IDs across three batches.
    data = [
        (b, i, tid, mid, datetime(2026, 1, 1), Decimal(a) / 100) for i, (b, tid, mid, a) in enumerate(rows)
    ]
    recs = spark.createDataFrame(data, RECORD_SCHEMA)
    clocks = spark.createDataFrame(
        [(b, "file", None, datetime(2026, 2, 1, 0, 0, n)) for n, b in enumerate(["b1", "b2", "b3"])], BATCH_SCHEMA
    )
    out = classify(recs, clocks)
    summary = summarize(out).collect()
    assert sum(r.total_received for r in summary) == len(rows)
    for r in summary:
        assert r.inserted + r.skipped + r.validation_failures + r.intra_batch_duplicates + r.insert_failures == r.total_received
    keys = [model.key(r.transaction_id) for r in stored_rows(out).collect()]
    assert len(keys) == len(set(keys))
    want = model.summaries(
        model.ingest(
            [dict(zip(RECORD_SCHEMA.fieldNames(), d)) for d in data],
            {"b1": datetime(2026, 2, 1), "b2": datetime(2026, 2, 1, 0, 0, 1), "b3": datetime(2026, 2, 1, 0, 0, 2)},
            [],
        )
    )
    assert {r.batch_id: {k: r[k] for k in want[r.batch_id]} for r in summary} == want


def test_results_do_not_depend_on_session_settings(spark, odd):
    from ledgerline import jobs

    names = ["classify_records", "read_json_batches", "insert_if_absent", "daily_ingest_totals", "coerce_staged_rows"]

    def run():
        return {n: sorted(map(repr, getattr(jobs, n)(spark, odd).collect())) for n in names}

    want = run()
    keys = ["spark.sql.ansi.enabled", "spark.sql.session.timeZone", "spark.sql.shuffle.partitions"]
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        got = run()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == want
