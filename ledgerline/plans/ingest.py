"""Ingestion entries.

``ingest_batches`` is the whole flow for any number of typed batches: classify every
record, materialize the outcomes once, write the audit log, then the transactions, and
return one summary per batch. ``ingest_batch`` is one API call (one batch), and
``replay_batch`` runs a batch again after a failure without double inserts.
``ingest_json_payloads`` does the same for raw request bodies (refused bodies go to the
quarantine), ``insert_if_absent`` is the entry for staged rows, and
``ingest_all_channels`` takes all three kinds of batch in one arrival order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import transaction_key, trim_ws
from ledgerline.operators.channels import channel_summary, classify_channels
from ledgerline.operators.classify import RECORD_COLUMNS, claim_rows, classify, log_rows, summarize
from ledgerline.operators.staged import staged_outcomes, staged_summary
from ledgerline.operators.validation import Rule
from ledgerline.plans.store import Store
from ledgerline.schemas import DUPLICATE_INTER, INSERTED, SUMMARY_COLUMNS
from ledgerline.sources.json_batches import decode_payloads, read_json_batches

R = TypeVar("R")


class EmptyBatchError(ValueError):
    """A batch with no records is refused."""


# Found in the message of a failed Spark job, which names the error that made its task fail.
TRANSIENT_CAUSES = ("IOException", "FetchFailed", "Connection reset", "TimeoutException", "SQLTransient", "deadlock")


def is_transient(error: BaseException) -> bool:
    """Failures worth retrying: I/O, connections, time-outs and deadlocks, also where they made
    a Spark job fail. Any other error, such as bad data in a task, fails the same way again."""
    if isinstance(error, (AnalysisException, ValueError, TypeError, KeyError)):
        return False
    return isinstance(error, OSError) or any(cause in str(error) for cause in TRANSIENT_CAUSES)


def with_retries(
    action: Callable[[], R],
    attempts: int = 3,
    delays: Sequence[float] = (2.0, 4.0, 8.0),
    transient: Callable[[BaseException], bool] = is_transient,
    sleep: Callable[[float], None] = time.sleep,
) -> R:
    """Run ``action``; on a transient failure wait and run it again, up to ``attempts``
    retries (2, 4 and 8 seconds by default). A lasting failure is raised to the caller.
    Safe for ingestion because a rerun rewrites the same batch partitions."""
    for attempt in range(attempts + 1):
        try:
            return action()
        except Exception as e:
            if attempt >= attempts or not transient(e):
                raise
            sleep(delays[min(attempt, len(delays) - 1)])
    raise AssertionError("unreachable")


def write_outcomes(store: Store, outcomes: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Materialize outcomes, write the log first, then the transactions and the records that
    wait for a key, each in place of what these batches had stored before, and return the
    materialized outcomes."""
    # Random IDs hardly compress, so each is written once and its other forms are added again.
    again = {"stored_transaction_id": F.when(F.col("kept"), trim_ws("transaction_id"))}
    again["transaction_key"] = F.when(F.col("rule").isNull(), transaction_key("transaction_id"))
    staged = store.materialize(outcomes.drop(*again), "outcomes").withColumns(again).select(*outcomes.columns)
    batch_ids = staged.select("batch_id")
    store.write_log(log_rows(staged, stamp), batch_ids)
    store.write_transactions(claim_rows(staged, INSERTED, stamp), batch_ids)
    store.write_waiting(claim_rows(staged, DUPLICATE_INTER, stamp), batch_ids)
    return staged


def ingest_batches(
    store: Store,
    records: DataFrame,
    batches: DataFrame,
    rules: Sequence[Rule] | None = None,
    stamp: Column | None = None,
) -> DataFrame:
    """Ingest all batches present in ``records`` in arrival order and return one
    summary per batch.

    ``batches`` gives each batch's ``received_at``: its clock for the future-date rule
    and its place in arrival order. ``stamp`` sets ``inserted_at`` and ``logged_at``;
    by default each batch is stamped with its own ``received_at``, once per batch.
    Keys already in the store count as taken, except those written earlier by the
    same batches, so running the same batches again changes nothing.
    """
    batch_ids = records.select("batch_id").distinct()
    outcomes = classify(records, batches, store.stored(exclude_batches=batch_ids), rules, origins=False)
    staged = write_outcomes(store, outcomes, stamp)
    return summarize(staged).select(*SUMMARY_COLUMNS)


def ingest_batch(
    store: Store,
    records: DataFrame,
    batches: DataFrame,
    batch_id: str,
    rules: Sequence[Rule] | None = None,
    stamp: Column | None = None,
    retries: int = 3,
) -> DataFrame:
    """Ingest one batch, as one API call does, and return its one-row summary.

    An empty batch is refused with ``EmptyBatchError``. The batch is checked against
    everything stored except its own earlier rows, so calling this again for the same
    ``batch_id`` (a replay after a failure) leaves the store as one clean run would,
    while the same records under a new ``batch_id`` (a resend) are skipped as stored.
    Transient failures are retried; a lasting one reaches the caller.
    """
    mine = records.where(F.col("batch_id") == F.lit(batch_id))
    if not mine.limit(1).count():
        raise EmptyBatchError(f"Batch {batch_id} has no records.")
    clock = batches.where(F.col("batch_id") == F.lit(batch_id))

    # The writes happen inside the call; the returned summary reads the staged outcomes.
    return with_retries(lambda: ingest_batches(store, mine, clock, rules, stamp), attempts=retries)


replay_batch = ingest_batch


def quarantine_payloads(store: Store, payloads: DataFrame) -> DataFrame:
    """Decode payloads once, keep refused bodies with their reason in the store's
    quarantine, and return the decoded payloads (materialized, so bodies are parsed
    once however often the result is used)."""
    decoded = store.materialize(decode_payloads(payloads), "payloads")
    refused = decoded.where(F.col("reason").isNotNull())
    if refused.limit(1).count():
        store.write_quarantine(refused)
    return decoded


def ingest_json_payloads(
    store: Store,
    payloads: DataFrame,
    batches: DataFrame,
    rules: Sequence[Rule] | None = None,
    stamp: Column | None = None,
) -> DataFrame:
    """Refuse bad bodies whole (quarantined with a reason), decode the rest into
    records and ingest them in arrival order: one summary per accepted payload."""
    decoded = quarantine_payloads(store, payloads)
    records = read_json_batches(payloads, decoded)
    return ingest_batches(store, records, batches, rules, stamp)


def insert_if_absent(
    store: Store,
    staged: DataFrame,
    batches: DataFrame,
    stamp: Column | None = None,
) -> DataFrame:
    """Run the insert-if-absent entry on every staged batch in arrival order: fit
    types, keep one row per ID, skip stored IDs, insert the rest. Returns the counts
    per batch. Repeats are logged with the staged-entry wording; skipped and unfit
    rows are logged with the ID as staged."""
    batch_ids = staged.select("batch_id").distinct()
    outcomes = staged_outcomes(staged, batches, store.stored(exclude_batches=batch_ids))
    # Log IDs are fixed before materializing, so every later read sees the same ones.
    done = store.materialize(outcomes.drop("transaction_key").withColumn("log_id", F.monotonically_increasing_id()), "staged")
    clock = stamp if stamp is not None else F.col("received_at")
    logged = done.where(F.col("outcome") != INSERTED)
    store.write_log(
        logged.select(
            "log_id",
            "batch_id",
            "transaction_id",
            F.col("outcome").alias("log_type"),
            "detail",
            clock.alias("logged_at"),
        ),
        batch_ids,
    )
    claims = done.select(
        "outcome",
        "transaction_id",
        "member_id",
        "transaction_date",
        "transaction_amount",
        clock.alias("inserted_at"),
        "batch_id",
        "received_at",
        F.col("log_id").alias("seq"),
    )
    store.write_transactions(claims.where(F.col("outcome") == INSERTED), batch_ids)
    store.write_waiting(claims.where(F.col("outcome") == DUPLICATE_INTER), batch_ids)
    return staged_summary(done)


def ingest_all_channels(
    store: Store,
    records: DataFrame,
    payloads: DataFrame,
    staged: DataFrame,
    batches: DataFrame,
) -> DataFrame:
    """Ingest typed batches, accepted JSON bodies and staged batches together, in one
    arrival order, into one store: refused bodies are quarantined, inserted rows of all
    channels go to the transactions table and rejected or skipped rows to the log.
    Returns one summary per batch with its channel."""
    decoded = quarantine_payloads(store, payloads)
    typed = records.select(*RECORD_COLUMNS).unionByName(read_json_batches(payloads, decoded))
    ids = typed.select("batch_id").unionByName(staged.select("batch_id")).distinct()
    history = store.stored(exclude_batches=ids).select("transaction_id")
    outcomes = classify_channels(typed, staged, batches, history)
    done = store.materialize(outcomes.withColumn("row_id", F.monotonically_increasing_id()), "channels")
    done = done.withColumn("seq", F.coalesce(F.col("seq"), F.col("row_id")))
    store.write_log(
        done.where(F.col("outcome") != INSERTED).select(
            F.col("seq").alias("log_id"),
            "batch_id",
            F.col("log_transaction_id").alias("transaction_id"),
            F.col("outcome").alias("log_type"),
            "detail",
            F.col("received_at").alias("logged_at"),
        ),
        ids,
    )
    store.write_transactions(claim_rows(done, INSERTED), ids)
    store.write_waiting(claim_rows(done, DUPLICATE_INTER), ids)
    return channel_summary(done, batches)
