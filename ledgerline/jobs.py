"""Ready-to-run jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``batches``, ``batch_records``, ``staged_rows``, ``payloads``, ``ledger``,
``audit_log``), reads what it needs with the declared schemas and returns a DataFrame.
The ``ledger`` table is the store's history: transactions stored before the batches
arrived. Jobs that write put a fresh store under the session's shared checkpoint
folder and return what they wrote or summarized.

Jobs with a parameter (one batch, one member, one transaction) take it as a keyword;
left out, it is chosen from the data: the largest batch, the busiest member, the most
traced transaction key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import member_key, transaction_key
from ledgerline.operators import classify as cls
from ledgerline.operators import staged
from ledgerline.operators.validation import validate_records as _validate_records
from ledgerline.plans import approx, claims, corrections, ingest, maintenance, reports
from ledgerline.plans.store import STORED_COLUMNS, Store
from ledgerline.schemas import DUPLICATE_INTER, SUMMARY_COLUMNS
from ledgerline.session import cut_lineage, run_folder
from ledgerline.sources import json_batches
from ledgerline.sources.tables import Tables, stream_table
from ledgerline.streaming import ingest as streaming


STORED_VALUES = ["batch_id", "transaction_id", "member_id", "transaction_date", "transaction_amount"]


def _store(spark: SparkSession, name: str, history: DataFrame | None) -> Store:
    return Store(spark, run_folder(spark, name), history=history)


# -- parameter defaults --------------------------------------------------------------


def largest_batch(records: DataFrame) -> str:
    """The batch with the most records (ties: smallest ID)."""
    row = (
        records.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("batch_id").asc())
        .first()
    )
    if row is None:
        raise ValueError("no records")
    return row["batch_id"]


def busiest_logged_batch(log: DataFrame) -> str:
    """The batch with the most audit log rows (ties: smallest ID)."""
    row = (
        log.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("batch_id").asc())
        .first()
    )
    return row["batch_id"] if row else ""


def busiest_member(txns: DataFrame) -> str:
    """The member key with the most stored rows (ties: smallest key)."""
    row = (
        txns.groupBy(member_key("member_id").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("k").asc())
        .first()
    )
    return row["k"] if row else ""


def most_traced_key(txns: DataFrame, log: DataFrame, records: DataFrame) -> str:
    """The transaction key seen most often over the ledger, the log and the inbound
    records together (ties: smallest key)."""
    keys = (
        txns.select(transaction_key("transaction_id").alias("k"))
        .unionByName(log.select(transaction_key("transaction_id").alias("k")))
        .unionByName(records.select(transaction_key("transaction_id").alias("k")))
        .where(F.col("k").isNotNull() & (F.col("k") != ""))
    )
    row = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("k").asc()).first()
    return row["k"] if row else ""


# -- typed batches ---------------------------------------------------------------------


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbound record with the first of the seven rules it fails."""
    t = Tables(spark, tables_dir)
    return _validate_records(t.batch_records, t.batches)


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with their key and whether they are the first of it in their batch."""
    t = Tables(spark, tables_dir)
    return cls.dedupe_first_wins(t.batch_records, t.batches)


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: one outcome and detail per inbound record, over all batches in order."""
    t = Tables(spark, tables_dir)
    return cls.classify(t.batch_records, t.batches, t.ledger).select(
        "batch_id", "seq", "transaction_id", "outcome", "detail"
    )


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch alone: first occurrences whose key the ledger does not hold."""
    t = Tables(spark, tables_dir)
    return cls.new_rows(t.batch_records, t.batches, t.ledger)


def ingest_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log rows that ingesting all batches writes, read back from the log."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_log_rows", t.ledger)
    ingest.ingest_batches(store, t.batch_records, t.batches)
    return store.log()


def ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every typed batch in arrival order; one summary per batch."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_batches", t.ledger)
    return ingest.ingest_batches(store, t.batch_records, t.batches)


def ingest_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Ingest one batch against the ledger alone, as one API call; its summary."""
    t = Tables(spark, tables_dir)
    b = batch_id or largest_batch(t.batch_records)
    store = _store(spark, "ingest_batch", t.ledger)
    return ingest.ingest_batch(store, t.batch_records, t.batches, b)


def duplicate_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each record skipped as already stored, where its key was first stored."""
    t = Tables(spark, tables_dir)
    out = cls.classify(t.batch_records, t.batches, t.ledger)
    return out.where(F.col("outcome") == DUPLICATE_INTER).select(
        "batch_id", "seq", "origin", "origin_batch_id", "origin_transaction_id"
    )


def client_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submitting client: batches, records received, inserted, skipped, rejected."""
    t = Tables(spark, tables_dir)
    summary = cls.summarize(cls.classify(t.batch_records, t.batches, t.ledger))
    joined = summary.join(t.batches.select("batch_id", "client"), "batch_id", "left")
    agg = joined.groupBy("client").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("total_received").alias("received"),
        F.sum("inserted").alias("inserted"),
        F.sum("skipped").alias("skipped"),
        F.sum(F.col("validation_failures") + F.col("intra_batch_duplicates") + F.col("insert_failures")).alias(
            "rejected"
        ),
    )
    return agg.select(
        "client",
        "batches",
        *[F.col(c).cast("long").alias(c) for c in ("received", "inserted", "skipped", "rejected")],
        F.when(F.col("received") > 0, F.col("rejected") / F.col("received"))
        .otherwise(F.lit(0.0))
        .cast("double")
        .alias("reject_rate"),
    )


def member_totals_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member over the ledger plus every row ingesting all batches would store."""
    t = Tables(spark, tables_dir)
    new = cls.stored_rows(cls.classify(t.batch_records, t.batches, t.ledger))
    return reports.member_totals(t.ledger.unionByName(new))


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation failures per batch and first failing rule, with the batch's size."""
    t = Tables(spark, tables_dir)
    checked = _validate_records(t.batch_records, t.batches)
    received = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received"))
    failures = (
        checked.where(F.col("rule").isNotNull())
        .groupBy("batch_id", "rule")
        .agg(F.first("error").alias("error"), F.count(F.lit(1)).alias("failures"))
    )
    return failures.join(received, "batch_id").select(
        "batch_id",
        "rule",
        "error",
        "failures",
        "received",
        (F.col("failures") / F.col("received")).cast("double").alias("share"),
    )


# Lateness buckets: (label, upper bound in days, exclusive); the last has no bound.
LATENESS_BUCKETS = [("0-1d", 1), ("1-7d", 7), ("7-30d", 30), ("30-365d", 365)]


def record_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late valid records arrive relative to their batch, in buckets."""
    t = Tables(spark, tables_dir)
    checked = cls.checked_records(t.batch_records, t.batches).where(F.col("error").isNull())
    late = F.col("received_at") - F.col("transaction_date")
    bucket = F.when(late < F.make_dt_interval(F.lit(0)), F.lit("ahead"))
    for label, days in LATENESS_BUCKETS:
        bucket = bucket.when(late < F.make_dt_interval(F.lit(days)), F.lit(label))
    bucket = bucket.otherwise(F.lit("365d+"))
    return (
        checked.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("batch_id").alias("batches"))
    )


def trace_transaction(spark: SparkSession, tables_dir: str, transaction_id: str | None = None) -> DataFrame:
    """Everything known about one transaction ID, in time order.

    Outcomes of inbound records depend only on records and stored rows with the same
    key, so only those are classified, and the answer equals a full dry run's.
    """
    t = Tables(spark, tables_dir)
    k = transaction_key(F.lit(transaction_id)) if transaction_id is not None else F.lit(
        most_traced_key(t.ledger, t.audit_log, t.batch_records)
    )
    ledger = t.ledger.where(transaction_key("transaction_id") == k)
    stored = ledger.select(
        F.lit("ledger").alias("source"),
        "batch_id",
        "transaction_id",
        F.lit("STORED").alias("event"),
        F.col("inserted_at").alias("at"),
    )
    logged = t.audit_log.where(transaction_key("transaction_id") == k).select(
        F.lit("audit_log").alias("source"),
        "batch_id",
        "transaction_id",
        F.col("log_type").alias("event"),
        F.col("logged_at").alias("at"),
    )
    recs = t.batch_records.where(transaction_key("transaction_id") == k)
    inbound = cls.classify(recs, t.batches, ledger).select(
        F.lit("batch_records").alias("source"),
        "batch_id",
        "transaction_id",
        F.col("outcome").alias("event"),
        F.col("received_at").alias("at"),
    )
    return stored.unionByName(logged).unionByName(inbound).orderBy("at", "source", "batch_id")


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records skipped as duplicates although they differ from the stored transaction."""
    t = Tables(spark, tables_dir)
    outcomes = cut_lineage(cls.classify(t.batch_records, t.batches, t.ledger), "outcomes")
    return reports.ignored_corrections(outcomes, t.ledger)


def suspected_double_payments(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Payments probably stored twice under different IDs: same member, same amount, at most
    ``hours`` apart, over the ledger and all that ingesting the typed batches adds."""
    t = Tables(spark, tables_dir)
    new = cls.stored_rows(cls.classify(t.batch_records, t.batches, t.ledger))
    return corrections.suspected_double_payments(t.ledger.unionByName(new.select(*t.ledger.columns)), hours)


def reprocess_rejected(spark: SparkSession, tables_dir: str, at: datetime | None = None) -> DataFrame:
    """Ingest every typed batch, then send all refused records again at a later time (default:
    when the latest batch came in); the new outcome of each."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "reprocess_rejected", t.ledger)
    outcomes = ingest.write_outcomes(store, cls.classify(t.batch_records, t.batches, store.stored()))
    at = at or t.batches.agg(F.max("received_at")).first()[0] or datetime(1970, 1, 1)  # without batches, nothing was refused
    return corrections.reprocess_rejected(store, outcomes, at)


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger and every typed batch into one store, then update it with the changed
    values that were resent under stored IDs; all versions of all transactions."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "apply_corrections", None)
    store.write_transactions(t.ledger)
    ingest.ingest_batches(store, t.batch_records, t.batches)
    return corrections.apply_corrections(store)


# -- stored-table reports ------------------------------------------------------------


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored transactions with their declared schema."""
    return Tables(spark, tables_dir).ledger


def list_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored transactions, most recently inserted first."""
    return reports.list_transactions(Tables(spark, tables_dir).ledger)


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recently inserted transactions."""
    return reports.recent_transactions(Tables(spark, tables_dir).ledger)


def recent_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 newest audit log entries across all batches."""
    return reports.recent_log(Tables(spark, tables_dir).audit_log)


def batch_log(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """One batch's audit log, oldest entry first (default: the batch with the most entries)."""
    log = Tables(spark, tables_dir).audit_log
    return reports.batch_log(log, batch_id if batch_id is not None else busiest_logged_batch(log))


def log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log entries per batch and log type with their first time, newest first."""
    return reports.log_summary(Tables(spark, tables_dir).audit_log)


def member_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and exact sum of stored transactions per member, busiest first."""
    return reports.member_totals(Tables(spark, tables_dir).ledger)


def top_members_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 members with the largest stored totals, ranked."""
    return reports.top_members_by_amount(Tables(spark, tables_dir).ledger)


def member_lookup(spark: SparkSession, tables_dir: str, member_id: str | None = None) -> DataFrame:
    """One member's stored transactions (default: the busiest member)."""
    ledger = Tables(spark, tables_dir).ledger
    return reports.member_lookup(ledger, member_id if member_id is not None else busiest_member(ledger))


def member_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members stored under several spellings differing only in case or padding."""
    return reports.member_spelling_variants(Tables(spark, tables_dir).ledger)


def daily_ingest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct transactions and members, and amount per day of insertion."""
    return reports.daily_ingest_totals(Tables(spark, tables_dir).ledger)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct members and amount per calendar month of the transaction date."""
    return reports.monthly_totals(Tables(spark, tables_dir).ledger)


def member_recent_activity(
    spark: SparkSession, tables_dir: str, cutoff: str | None = None, days: int = 30
) -> DataFrame:
    """Per member, activity in a trailing window of ``days`` before ``cutoff`` (default: the
    latest transaction date)."""
    return reports.member_recent_activity(Tables(spark, tables_dir).ledger, cutoff, days)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys held more than once and required columns holding nulls."""
    return reports.check_constraints(Tables(spark, tables_dir).ledger)


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per historic batch, rows stored beside failures logged by type."""
    t = Tables(spark, tables_dir)
    return reports.batch_reconciliation(t.ledger, t.audit_log, t.batches)


# -- JSON payloads ---------------------------------------------------------------------


def reject_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused request bodies with their reason, kept in a quarantine table."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "reject_bad_payloads", None)
    ingest.quarantine_payloads(store, t.payloads)
    return store.quarantine().select("batch_id", "reason")


def read_json_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every accepted request body, in element order."""
    return json_batches.read_json_batches(Tables(spark, tables_dir).payloads)


def payload_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names as senders spell them in accepted request bodies."""
    return json_batches.payload_field_census(Tables(spark, tables_dir).payloads)


def payload_rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused request bodies per submitting client and reason."""
    t = Tables(spark, tables_dir)
    return json_batches.payload_rejection_summary(t.payloads, t.batches)


def ingest_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest accepted request bodies in arrival order against the ledger."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_json_payloads", t.ledger)
    return ingest.ingest_json_payloads(store, t.payloads, t.batches)


# -- staged rows -----------------------------------------------------------------------


def coerce_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows fitted to the stored types, with a flag for rows that cannot fit."""
    return staged.coerce_staged_rows(Tables(spark, tables_dir).staged_rows)


def staged_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows dropped as repeats within their batch, per batch and key."""
    return staged.staged_duplicates(Tables(spark, tables_dir).staged_rows)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insert-if-absent entry on every staged batch in arrival order."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "insert_if_absent", t.ledger)
    return ingest.insert_if_absent(store, t.staged_rows, t.batches)


# -- approximate reports ---------------------------------------------------------------


def approx_distinct_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members sending valid records, per month of arrival."""
    t = Tables(spark, tables_dir)
    return approx.approx_distinct_members(t.batch_records, t.batches)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored amounts per month."""
    return approx.approx_amount_quantiles(Tables(spark, tables_dir).ledger)


def approx_heavy_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members sending at least 1% of all inbound records, with their share."""
    return approx.approx_heavy_members(Tables(spark, tables_dir).batch_records)


# -- maintenance -----------------------------------------------------------------------


def repair_ledger_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger into a store and rewrite it there with one row per key, the row
    stored first; dropped rows go to a side table."""
    store = _store(spark, "repair_ledger_keys", None)
    store.write_transactions(Tables(spark, tables_dir).ledger)
    maintenance.repair_keys(store)
    return store.transactions()


def cluster_transactions_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger in the store's layout, with fold keys: sorted and filtered by transaction,
    member and batch, so that a lookup by any of them skips most files."""
    store = _store(spark, "cluster_transactions_by_key", None)
    store.write_transactions(Tables(spark, tables_dir).ledger)
    return store.keyed_transactions().select(*STORED_COLUMNS, "transaction_key", "member_key")


def reset_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger and audit log into a store, then empty both tables keeping
    their schemas; returns the emptied transactions table."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "reset_tables", None)
    store.write_transactions(t.ledger)
    store.write_log(t.audit_log)
    store.reset()
    return store.transactions()


def withdraw_batch(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Ingest every typed batch, then take one back out (default: the largest); the rows
    that the other batches have stored afterwards."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "withdraw_batch", t.ledger)
    ingest.ingest_batches(store, t.batch_records, t.batches)
    claims.withdraw_batch(store, batch_id if batch_id is not None else largest_batch(t.batch_records))
    return store.transactions().select(*STORED_VALUES)


def stored_layout_lookup(
    spark: SparkSession,
    tables_dir: str,
    transaction_id: str | None = None,
    member_id: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Load the ledger and all typed batches into one store, and look up a transaction, a
    member and a batch there (default: those with the most rows) by its layout."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "stored_layout_lookup", None)
    store.write_transactions(t.ledger)
    ingest.ingest_batches(store, t.batch_records, t.batches)

    def busiest(column: str) -> str:
        counts = store.keyed_transactions().where(F.col(column).isNotNull()).groupBy(column).count()
        row = counts.orderBy(F.desc("count"), column).first()
        return row[column] if row else ""

    found = [
        ("transaction", store.find_transaction(transaction_id if transaction_id is not None else busiest("transaction_key"))),
        ("member", store.find_member(member_id if member_id is not None else busiest("member_key"))),
        ("batch", store.find_batch(batch_id if batch_id is not None else busiest("batch_id"))),
    ]
    parts = [rows.select(F.lit(name).alias("lookup"), *STORED_VALUES[1:], "batch_id") for name, rows in found]
    return parts[0].union(parts[1]).union(parts[2])


# -- streaming -------------------------------------------------------------------------


def _stream_ingest(spark: SparkSession, tables_dir: str, name: str, track_members: bool = False) -> Store:
    t = Tables(spark, tables_dir)
    store = _store(spark, name, t.ledger)
    query = streaming.ingest_stream(
        stream_table(spark, tables_dir, "batch_records"),
        t.batches,
        store,
        f"{store.root}/_checkpoint",
        track_members=track_members,
    )
    streaming.run_to_end(query)
    return store


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the typed records into a store; the stored rows at the end."""
    store = _stream_ingest(spark, tables_dir, "ingest_stream")
    return store.transactions().select(*STORED_VALUES)


def stream_member_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-member totals of rows newly stored while typed batches stream in."""
    store = _stream_ingest(spark, tables_dir, "stream_member_totals", track_members=True)
    return streaming.member_running_totals(store)


def ingest_payload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw request bodies into a store; one summary per accepted payload."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_payload_stream", t.ledger)
    query = streaming.ingest_payload_stream(
        stream_table(spark, tables_dir, "payloads"), t.batches, store, f"{store.root}/_checkpoint"
    )
    streaming.run_to_end(query)
    return streaming.read_summaries(store)


def stream_hourly_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit log entries per hour and log type, counted as a stream."""
    root = run_folder(spark, "stream_hourly_failures")
    query = streaming.hourly_failures_stream(
        stream_table(spark, tables_dir, "audit_log"), f"{root}/hourly", f"{root}/_checkpoint"
    )
    streaming.run_to_end(query)
    return spark.read.parquet(f"{root}/hourly")


# -- custom rules ----------------------------------------------------------------------


def member_format_rules() -> list:
    """An example of caller-defined rules: the seven defaults, then a member ID must be
    'M' and eight digits, and an amount must stay below one million."""
    from ledgerline.functions import trim_ws
    from ledgerline.operators.validation import Rule, default_rules

    return default_rules() + [
        Rule("M1", "MemberID must be M followed by 8 digits.", ~trim_ws("member_id").rlike("^[Mm][0-9]{8}$")),
        Rule("M2", "TransactionAmount must be below 1000000.", F.col("transaction_amount") >= F.lit(1000000)),
    ]


def custom_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every typed batch with caller-defined rules in place of the defaults."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "custom_rules", t.ledger)
    return ingest.ingest_batches(store, t.batch_records, t.batches, rules=member_format_rules())


def ingest_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed files, JSON bodies and staged batches ingested together in arrival order
    into one store; one summary per batch with its channel."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "ingest_all_channels", t.ledger)
    return ingest.ingest_all_channels(store, t.batch_records, t.payloads, t.staged_rows, t.batches)


def inter_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch on its own: first occurrences whose key the ledger already holds (the
    complement of ``new_rows`` among first occurrences), with the stored ID."""
    t = Tables(spark, tables_dir)
    return cls.stored_duplicates(t.batch_records, t.batches, t.ledger)


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of ``ingest_batches``: the per-batch summaries, with nothing written."""
    t = Tables(spark, tables_dir)
    return cls.summarize(cls.classify(t.batch_records, t.batches, t.ledger)).select(*SUMMARY_COLUMNS)
