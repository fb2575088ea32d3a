"""Ingest many batches in one run although the inserts of some fail.

An insert can fail for one batch and work for the others: a time-out, a lock, a row that the
target refuses. All batches are inserted together; those that failed with a transient error are
tried again after a pause, and the others aren't held up. A batch that fails for good stores no
row and claims no key, so its keys go to the next batches that sent them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.classify import claim_rows, classify, log_rows
from ledgerline.operators.validation import Rule
from ledgerline.plans.claims import drop_settled, log_entries, next_claimants
from ledgerline.plans.ingest import is_transient
from ledgerline.plans.store import Store
from ledgerline.schemas import DUPLICATE_INTER, INSERTED, LOG_SCHEMA

# Stores rows of whole batches and returns the error of each batch that could not be stored. An
# error that concerns no batch in particular is raised. The second argument names the batches to
# try, some of which may have no rows; None stands for all.
Insert = Callable[[DataFrame, list[str] | None], Mapping[str, Exception]]


@dataclass
class Outcome:
    """``batches`` has one row for each batch: batch_id, attempts, failed and inserted.
    ``errors`` has the last error of each batch whose insert failed for good."""

    batches: DataFrame
    errors: dict[str, Exception]


def ingest_isolated(
    store: Store,
    records: DataFrame,
    batches: DataFrame,
    insert: Insert | None = None,
    rules: Sequence[Rule] | None = None,
    delays: Sequence[float] = (2.0, 4.0, 8.0),
    transient: Callable[[BaseException], bool] = is_transient,
    sleep: Callable[[float], None] = time.sleep,
) -> Outcome:
    """Ingest ``records`` like ``ingest_batches``, with ``insert`` in place of the plain write to
    the store (by default, that write).

    The log is written first, so it has the invalid and repeated records of failed batches too.
    A transient error is retried after each of ``delays``, any other one never. Only the names of
    failed batches come to the driver. ``attempts`` counts the tries to insert what a batch holds
    by itself, and is 0 without a valid record; keys it inherits are added afterwards."""

    def plain(rows: DataFrame, only: list[str] | None) -> Mapping[str, Exception]:
        store.write_transactions(rows)
        return {}

    insert = insert or plain
    mine = records.select("batch_id").distinct()
    staged = store.materialize(classify(records, batches, store.stored(exclude_batches=mine), rules, origins=False), "outcomes")
    ids = staged.select("batch_id")
    store.write_log(log_rows(staged), ids)
    store.write_waiting(claim_rows(staged, DUPLICATE_INTER), ids)
    store.write_transactions(claim_rows(staged, INSERTED).limit(0), ids)

    attempts: dict[str, int] = {}
    errors: dict[str, Exception] = {}
    rows = claim_rows(staged, INSERTED)
    failed = dict(insert(rows, None))
    for n in range(1, len(delays) + 2):
        again = []
        for b, error in failed.items():
            attempts[b] = n
            if n <= len(delays) and transient(error):
                again.append(b)
            else:
                errors[b] = error
        if not again:
            break
        sleep(delays[n - 1])
        failed = dict(insert(rows.where(F.col("batch_id").isin(again)), again))
        attempts.update({b: n + 1 for b in again})

    if errors:
        leaving = store.spark.createDataFrame([(b,) for b in errors], "batch_id string")
        lost = staged.where(F.col("outcome") == INSERTED).join(leaving, "batch_id", "left_semi")
        heirs = store.materialize(next_claimants(store, lost, leaving), "claimants")
        store.write_log(store.spark.createDataFrame([], LOG_SCHEMA), log_entries(heirs))
        store.write_transactions(heirs, heirs.select("batch_id", "transaction_key"))
        drop_settled(store, heirs, leaving)

    tries = F.create_map(*(F.lit(x) for pair in attempts.items() for x in pair)) if attempts else F.lit(None).cast("map<string,int>")
    stored = store.transactions().join(mine, "batch_id", "left_semi").groupBy("batch_id").agg(F.count("*").alias("inserted"))
    known = staged.groupBy("batch_id").agg(F.count_if(F.col("rule").isNull()).alias("valid"))
    report = known.join(stored, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("valid") == 0, 0).otherwise(F.coalesce(F.try_element_at(tries, F.col("batch_id")), F.lit(1))).cast("long").alias("attempts"),
        F.col("batch_id").isin(list(errors)).alias("failed"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
    )
    return Outcome(report, errors)
