"""The insert-if-absent entry for staged rows.

Staged rows arrive typed and are neither validated nor trimmed. They are fitted to the
stored types on entry (dates rounded to the second, amounts to cents); a row that does
not fit is an ``INSERT_FAIL``. Among a batch's fitting rows with the same staged key
(the ID without trailing spaces, case-folded; leading spaces count) one is kept and the
rest are repeats; a kept row whose key is already stored, or was inserted by an earlier
staged batch, is skipped; the rest are inserted.

As in the typed path, rows are shuffled once, by key, and decided along each key's arrival
order. For keys of very many rows (``BUSY_KEY``), picking one row per key and the first batch
per key are aggregates combined map-side, not windows, so a hot key or a row staged many
times over is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import round_amount, round_seconds, staged_key, transaction_key, utf16_length
from ledgerline.operators.classify import BUSY_KEY, FEW_RECORDS, busy_keys
from ledgerline.schemas import (
    DETAIL_DUPLICATE_INTER,
    DETAIL_DUPLICATE_INTRA_STAGED,
    DETAIL_INSERT_FAIL,
    DUPLICATE_INTER,
    DUPLICATE_INTRA,
    INSERT_FAIL,
    INSERTED,
    MAX_ID_LENGTH,
)

FITTED = ["transaction_id", "member_id", "transaction_date", "transaction_amount"]
OUTCOME_VALUES = ["batch_id", *FITTED, "received_at"]


def coerce_staged_rows(staged: DataFrame) -> DataFrame:
    """Fit staged rows to the stored types and flag those that cannot fit (a null
    field, an ID or member over 64 UTF-16 units, or an amount of 10^16 or more once
    rounded). Negative amounts and future dates fit."""
    amount = round_amount("transaction_amount")
    fits = (
        F.col("transaction_id").isNotNull()
        & F.col("member_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("transaction_amount").isNotNull()
        & (utf16_length("transaction_id") <= MAX_ID_LENGTH)
        & (utf16_length("member_id") <= MAX_ID_LENGTH)
        & amount.isNotNull()
    )
    return staged.select(
        "batch_id",
        "transaction_id",
        "member_id",
        round_seconds("transaction_date").alias("transaction_date"),
        amount.alias("transaction_amount"),
        F.coalesce(fits, F.lit(False)).alias("fits"),
    )


def _keep_one(fitting: DataFrame) -> DataFrame:
    """Distinct fitted rows per (batch, key) with their multiplicity ``copies`` and
    ``is_kept``: whether the row is the one kept for its key (the smallest by value,
    so reruns keep the same row)."""
    distinct_rows = fitting.groupBy("batch_id", "transaction_key", *FITTED).agg(
        F.count(F.lit(1)).alias("copies")
    )
    keep = (
        distinct_rows.groupBy("batch_id", "transaction_key")
        .agg(F.min(F.struct(*FITTED)).alias("keep"))
        .withColumnsRenamed({"batch_id": "k_batch_id", "transaction_key": "k_key"})
    )
    # Null-safe on the batch so rows without a batch are kept, not dropped.
    on = distinct_rows["batch_id"].eqNullSafe(keep["k_batch_id"]) & (distinct_rows["transaction_key"] == keep["k_key"])
    joined = distinct_rows.join(keep, on)
    return joined.select(
        *[distinct_rows[c] for c in distinct_rows.columns],
        F.struct(*FITTED).eqNullSafe(F.col("keep")).alias("is_kept"),
    )


def staged_duplicates(staged: DataFrame) -> DataFrame:
    """Per batch and staged key held by two or more fitting rows: the rows, how many
    are dropped, and how many distinct fitted values they carry."""
    fitting = coerce_staged_rows(staged).where("fits").withColumn("transaction_key", staged_key("transaction_id"))
    per_row = fitting.groupBy("batch_id", "transaction_key", *FITTED).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("batch_id", "transaction_key")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
        .select(
            "batch_id",
            "transaction_key",
            F.col("rows").cast("long").alias("rows"),
            (F.col("rows") - 1).cast("long").alias("dropped"),
            F.col("variants").cast("long").alias("variants"),
        )
    )


def _is_taken(owner: str) -> Column:
    """Whether a kept row's key is stored already, or belongs to another batch."""
    return F.coalesce(F.col("in_store"), F.lit(False)) | (F.col(owner) != F.col("batch_id"))


def _decide_in_order(fitting: DataFrame, stored_keys: DataFrame | None, few: bool) -> DataFrame:
    """Outcomes of fitting rows, with all rows of a key in one task, read in arrival order."""
    in_order = Window.partitionBy("transaction_key").orderBy("received_at", "batch_id", *FITTED)
    before = F.lag(F.struct("batch_id")).over(in_order)
    decided = fitting.withColumns({"is_kept": ~before.eqNullSafe(F.struct("batch_id")), "owner": F.first("batch_id").over(in_order)})
    if stored_keys is not None:
        if few:
            stored_keys = stored_keys.join(fitting.select("transaction_key"), "transaction_key", "left_semi")
        decided = decided.join(stored_keys.distinct().withColumn("in_store", F.lit(True)), "transaction_key", "left")
    else:
        decided = decided.withColumn("in_store", F.lit(None).cast("boolean"))
    taken = _is_taken("owner")
    return decided.select(
        *OUTCOME_VALUES,
        "transaction_key",
        F.when(~F.col("is_kept"), F.lit(DUPLICATE_INTRA)).when(taken, F.lit(DUPLICATE_INTER)).otherwise(F.lit(INSERTED)).alias("outcome"),
        F.when(~F.col("is_kept"), F.lit(DETAIL_DUPLICATE_INTRA_STAGED)).when(taken, F.lit(DETAIL_DUPLICATE_INTER)).alias("detail"),
    )


def _decide_busy(fitting: DataFrame, clocks: DataFrame, stored_keys: DataFrame | None) -> DataFrame:
    """The same for keys with very many rows, which no task has to read alone."""
    rows = _keep_one(fitting.drop("received_at", "fits")).join(clocks, "batch_id", "left")

    kept = rows.where("is_kept")
    owner = kept.groupBy("transaction_key").agg(F.min(F.struct("received_at", "batch_id")).alias("owner"))
    decided = kept.join(owner, "transaction_key", "left")
    if stored_keys is not None:
        stored_keys = stored_keys.join(owner.select("transaction_key"), "transaction_key", "left_semi").distinct()
        decided = decided.join(stored_keys.withColumn("in_store", F.lit(True)), "transaction_key", "left")
    else:
        decided = decided.withColumn("in_store", F.lit(None).cast("boolean"))
    taken = _is_taken("owner.batch_id")
    decided = decided.withColumns(
        {
            "outcome": F.when(taken, F.lit(DUPLICATE_INTER)).otherwise(F.lit(INSERTED)),
            "detail": F.when(taken, F.lit(DETAIL_DUPLICATE_INTER)),
        }
    )
    # A kept row delivered several times: the first copy carries the outcome.
    kept_out = decided.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *OUTCOME_VALUES,
        "transaction_key",
        F.when(F.col("copy_no") == 1, F.col("outcome")).otherwise(F.lit(DUPLICATE_INTRA)).alias("outcome"),
        F.when(F.col("copy_no") == 1, F.col("detail"))
        .otherwise(F.lit(DETAIL_DUPLICATE_INTRA_STAGED))
        .alias("detail"),
    )
    dropped = (
        rows.where(~F.col("is_kept"))
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            *OUTCOME_VALUES,
            "transaction_key",
            F.lit(DUPLICATE_INTRA).alias("outcome"),
            F.lit(DETAIL_DUPLICATE_INTRA_STAGED).alias("detail"),
        )
    )
    return kept_out.unionByName(dropped)


def staged_outcomes(staged: DataFrame, batches: DataFrame, stored: DataFrame | None, busy_key: int = BUSY_KEY) -> DataFrame:
    """One row per staged row with its outcome, detail and fitted values.

    ``stored`` holds rows already stored (``transaction_id``); a stored ID matches when
    it equals the staged key once trimmed and case-folded. Where ``own`` is set, the row
    was stored by this store and its leading spaces count, as they do between batches of
    one call. Batches are taken in order
    of ``received_at`` then ``batch_id``. Keys of about ``busy_key`` rows or more are spread
    over many tasks.
    """
    clocks = batches.select("batch_id", "received_at")
    coerced = coerce_staged_rows(staged).join(clocks, "batch_id", "left")

    failed = coerced.where(~F.col("fits")).select(
        *OUTCOME_VALUES,
        F.lit(None).cast("string").alias("transaction_key"),
        F.lit(INSERT_FAIL).alias("outcome"),
        F.lit(DETAIL_INSERT_FAIL).alias("detail"),
    )

    fitting = coerced.where("fits").withColumn("transaction_key", staged_key("transaction_id"))
    stored_keys = None
    if stored is not None:
        stored_key = transaction_key("transaction_id")
        if "own" in stored.columns:
            stored_key = F.when(F.col("own"), staged_key("transaction_id")).otherwise(stored_key)
        stored_keys = stored.select(stored_key.alias("transaction_key"))
    count, busy = busy_keys(staged, busy_key, staged_key)
    is_busy = F.col("transaction_key").isin(busy)
    found = failed.unionByName(_decide_in_order(fitting.where(~is_busy) if busy else fitting, stored_keys, count <= FEW_RECORDS))
    return found.unionByName(_decide_busy(fitting.where(is_busy), clocks, stored_keys)) if busy else found


def staged_summary(outcomes: DataFrame) -> DataFrame:
    """Per staged batch: rows received and how many of each outcome."""
    o = F.col("outcome")
    return outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(o == INSERT_FAIL).alias("insert_failures"),
        F.count_if(o == DUPLICATE_INTRA).alias("intra_batch_duplicates"),
        F.count_if(o == DUPLICATE_INTER).alias("skipped"),
        F.count_if(o == INSERTED).alias("inserted"),
    )
