"""Streams stopped and restarted end with the same tables as one batch run."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.classify import classify, log_rows, stored_rows, summarize
from ledgerline.plans.store import Store
from ledgerline.schemas import LOG_SCHEMA, SUMMARY_COLUMNS
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables, stream_table
from ledgerline.streaming import ingest as streaming


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def _split_by_arrival(spark, t, target, parts):
    """Write batch_records into ``target`` as several appends, in arrival order."""
    present = {r.batch_id for r in t.batch_records.select("batch_id").distinct().collect()}
    order = [r.batch_id for r in t.batches.orderBy("received_at", "batch_id").select("batch_id").collect()]
    order = [b for b in order if b in present]
    size = -(-len(order) // parts)
    chunks = [order[i : i + size] for i in range(0, len(order), size)]
    return [t.batch_records.where(F.col("batch_id").isin(c)) for c in chunks]


@pytest.mark.parametrize("latest_first", [False, True])
def test_record_stream_restart_equals_batch_run(spark, sf001, latest_first):
    t = Tables(spark, sf001)
    root = run_folder(spark, "stream-test")
    src = f"{root}/tables"
    chunks = _split_by_arrival(spark, t, src, 3)[:: -1 if latest_first else 1]
    store = Store(spark, f"{root}/store", history=t.ledger)
    checkpoint = f"{root}/checkpoint"

    def run():
        source = stream_table(spark, src, "batch_records", max_files_per_trigger=1)
        streaming.run_to_end(streaming.ingest_stream(source, t.batches, store, checkpoint, track_members=True))

    chunks[0].write.mode("append").parquet(f"{src}/batch_records.parquet")
    run()
    first_stop = store.transactions().count()
    for c in chunks[1:]:
        c.write.mode("append").parquet(f"{src}/batch_records.parquet")
    run()
    run()  # nothing new: a restart with no input changes nothing

    outcomes = classify(t.batch_records, t.batches, t.ledger)
    want = stored_rows(outcomes)
    cols = ["batch_id", "transaction_id", "member_id", "transaction_date", "transaction_amount"]
    assert 0 < first_stop < want.count()
    assert _rows(store.transactions(), cols) == _rows(want, cols)
    assert _rows(streaming.read_summaries(store), SUMMARY_COLUMNS) == _rows(summarize(outcomes), SUMMARY_COLUMNS)
    totals = {r.member_key: (r.new_count, r.new_amount) for r in streaming.member_running_totals(store).collect()}
    assert sum(n for n, _ in totals.values()) == want.count()
    assert _rows(store.log(), LOG_SCHEMA.fieldNames()) == _rows(log_rows(outcomes), LOG_SCHEMA.fieldNames())
    # Received records take a folder for each micro-batch, however many batches these have.
    files = spark.read.parquet(streaming.inbound_path(store)).inputFiles()
    assert files and all("/inbound/epoch=" in x and "batch_id=" not in x for x in files)


def test_hourly_failure_stream_counts_each_entry_once(spark, sf001):
    t = Tables(spark, sf001)
    root = run_folder(spark, "hourly-test")
    log = t.audit_log
    ids = sorted(r.log_id for r in log.select("log_id").collect())
    cut = ids[len(ids) // 2]
    out, checkpoint = f"{root}/out", f"{root}/checkpoint"

    def run():
        source = stream_table(spark, f"{root}/tables", "audit_log")
        streaming.run_to_end(streaming.hourly_failures_stream(source, out, checkpoint))

    log.where(F.col("log_id") <= cut).write.mode("append").parquet(f"{root}/tables/audit_log.parquet")
    run()
    log.where(F.col("log_id") > cut).write.mode("append").parquet(f"{root}/tables/audit_log.parquet")
    run()
    want = log.groupBy(F.date_trunc("hour", "logged_at").cast("timestamp_ntz").alias("w"), "log_type").count()
    assert _rows(spark.read.parquet(out), ["window_start", "log_type", "entries"]) == _rows(want, ["w", "log_type", "count"])
