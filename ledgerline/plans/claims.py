"""Pass transaction keys on when the batch that holds them leaves the store.

A key belongs to the first batch, in arrival order, that sent a storable record with it. The
records of later batches were skipped only because of that one, so the store keeps them waiting.
When a batch is withdrawn, or its insert fails for good, each of its keys goes to the next
claimant, as if the batch had never been sent. Only keys that the batch held are decided again.

Writes follow an order that lets a run which stopped part way be repeated: the log first, then
the transactions, then the waiting records. Until the last step, all that is needed to find the
next claimants again is still there.

Batches can also come in late, after others with a later ``received_at`` took their keys.
``restore_order`` then hands these keys back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.store import OWN, STORE_SCHEMA, Store
from ledgerline.schemas import DETAIL_DUPLICATE_INTER, DUPLICATE_INTER, LOG_SCHEMA

# A waiting record's entry in the log; copies of it in its batch have another type.
LOG_ENTRY = ["batch_id", "log_id", "log_type", "transaction_id"]
# The columns of a stored record, those that make up its place in arrival order first.
IN_ORDER = ["received_at", "batch_id", *(c for c in STORE_SCHEMA.fieldNames() if c not in ("received_at", "batch_id"))]


def next_claimants(store: Store, keys: DataFrame, leaving: DataFrame) -> DataFrame:
    """For each of ``keys`` (transaction_key) that nobody but the ``leaving`` batches (batch_id)
    holds: the waiting record of the earliest other batch, if there is one."""
    keys = keys.select("transaction_key").distinct()
    waiting = store.waiting().join(keys, "transaction_key", "left_semi").join(leaving, "batch_id", "left_anti")
    held = store.stored(exclude_batches=leaving).join(keys, "transaction_key", "left_semi")
    first = waiting.join(held, "transaction_key", "left_anti").groupBy("transaction_key").agg(F.min(F.struct(*IN_ORDER)).alias("first"))
    return first.select("first.*").select(*STORE_SCHEMA.fieldNames())


def log_entries(claims: DataFrame, *more: str) -> DataFrame:
    """The log entries of waiting records."""
    return claims.select("batch_id", F.col("seq").alias("log_id"), F.lit(DUPLICATE_INTER).alias("log_type"), "transaction_id", *more)


def withdraw_batch(store: Store, batch_id: str) -> DataFrame:
    """Take a batch out of the store as if it had never been sent, and store the records that
    were skipped only because of it. Returns those records.

    The batch's rows leave the transactions table, the log and the waiting records. Rows of
    other batches and of the history stay as they are. A second call changes nothing."""
    spark = store.spark
    leaving = spark.createDataFrame([(batch_id,)], "batch_id string")
    keys = store.keyed_transactions().where(F.col("batch_id") == batch_id)
    claims = store.materialize(next_claimants(store, keys, leaving), "claimants")
    logged = store.log().where(F.col("batch_id") == batch_id).select(*LOG_ENTRY)
    store.write_log(spark.createDataFrame([], LOG_SCHEMA), logged.unionByName(log_entries(claims)))
    store.write_transactions(claims, leaving)
    drop_settled(store, claims, leaving)
    return claims


def drop_settled(store: Store, claims: DataFrame, leaving: DataFrame) -> None:
    """Take ``claims``, which are stored now, and all records of the ``leaving`` batches from the
    waiting ones."""
    settled = claims
    if claims.isEmpty():  # an earlier run may have stopped just before this step
        settled = store.waiting().join(store.keyed_transactions().select(*OWN), OWN, "left_semi")
    waiting = store.waiting().join(leaving, "batch_id", "left_semi")
    store.write_waiting(store.spark.createDataFrame([], STORE_SCHEMA), waiting.select(*OWN).unionByName(settled.select(*OWN)))


def restore_order(store: Store, late: DataFrame) -> None:
    """Give the ``late`` batches (batch_id), which were just ingested, the keys that batches with
    a later place in arrival order hold. Afterwards the store is as if all its batches had been
    ingested in arrival order.

    If this stops part way, ingest the same batches again and repeat it."""
    mine = store.waiting().join(late.select("batch_id").distinct(), "batch_id", "left_semi")
    mine = mine.groupBy("transaction_key").agg(F.min(F.struct(*IN_ORDER)).alias("claim"))
    held = store.keyed_transactions().select("transaction_key", F.struct(*IN_ORDER).alias("holder"))
    place = lambda c: F.struct(F.col(f"{c}.received_at"), F.col(f"{c}.batch_id"))
    swaps = store.materialize(held.join(mine, "transaction_key").where(place("claim") < place("holder")), "swaps")
    if swaps.isEmpty():
        return
    claims, holders = swaps.select("claim.*"), swaps.select("holder.*")
    both = claims.unionByName(holders)
    skipped = log_entries(holders.withColumn("logged_at", F.col("inserted_at")), "logged_at")
    store.write_log(skipped.withColumn("detail", F.lit(DETAIL_DUPLICATE_INTER)), log_entries(both))
    store.write_waiting(holders, both.select(*OWN))
    store.write_transactions(claims, both.select(*OWN))


def passed_over(store: Store, batches: DataFrame) -> DataFrame:
    """The other batches (batch_id) with records that wait for a key of these ``batches``."""
    ids = batches.select("batch_id").distinct()
    keys = store.keyed_transactions().join(ids, "batch_id", "left_semi").select("transaction_key")
    return store.waiting().join(keys, "transaction_key", "left_semi").select("batch_id").distinct().join(ids, "batch_id", "left_anti")
