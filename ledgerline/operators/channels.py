"""Outcomes for typed, JSON and staged batches ingested together into one store.

All batches are taken in one arrival order (``received_at``, then ``batch_id``). Typed
and JSON batches follow the typed rules (validate, first wins, fit, then the stored-key
check on the trimmed, case-folded ID); staged batches follow the insert-if-absent rules
(fit, keep one row per staged key, then the stored-key check). The stored keys are the
history's plus everything an earlier batch of any channel inserted, but the two kinds
of batch compare IDs differently: typed batches trim all white space, staged batches
drop only trailing spaces. The insert decisions are therefore made in two set-based
passes rather than one:

1. A typed candidate (first occurrence that fits) is inserted when its trimmed key is
   not in the history and no candidate of either channel with that trimmed key comes
   earlier. The earliest candidate of a trimmed key is always inserted, since nothing
   stored before it can match it under either comparison.
2. A staged candidate (kept row that fits) is inserted when its staged key is not in
   the history and no staged candidate, and no typed row inserted in pass 1, with that
   staged key comes earlier. A typed row is stored trimmed, so its staged key is its
   trimmed key.

The first pass shuffles the typed records once, by key; the second one shuffles only keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import staged_key, transaction_key
from ledgerline.operators.classify import classify
from ledgerline.operators.staged import _keep_one, coerce_staged_rows
from ledgerline.schemas import (
    DETAIL_DUPLICATE_INTER,
    DETAIL_DUPLICATE_INTRA_STAGED,
    DETAIL_INSERT_FAIL,
    DUPLICATE_INTER,
    DUPLICATE_INTRA,
    INSERT_FAIL,
    INSERTED,
    VALIDATION_FAIL,
)
from ledgerline.session import cut_lineage

# One row per inbound record of any channel.
CHANNEL_OUTCOME_COLUMNS = [
    "batch_id",
    "seq",
    "transaction_id",
    "log_transaction_id",
    "outcome",
    "detail",
    "stored_transaction_id",
    "stored_member_id",
    "stored_date",
    "stored_amount",
    "received_at",
]

_TYPES = {
    "seq": "bigint",
    "detail": "string",
    "stored_transaction_id": "string",
    "stored_member_id": "string",
    "stored_date": "timestamp_ntz",
    "stored_amount": "decimal(18,2)",
}


def _out(df: DataFrame, **cols: Column) -> DataFrame:
    sel = []
    for name in CHANNEL_OUTCOME_COLUMNS:
        if name in cols:
            sel.append(cols[name].alias(name))
        elif name in df.columns:
            sel.append(F.col(name))
        else:
            sel.append(F.lit(None).cast(_TYPES[name]).alias(name))
    return df.select(*sel)


def _copies(df: DataFrame) -> DataFrame:
    return df.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def classify_channels(
    typed: DataFrame,
    staged: DataFrame,
    clocks: DataFrame,
    history: DataFrame | None,
) -> DataFrame:
    """Outcomes for typed records (``typed``: record columns, JSON records included)
    and staged rows (``staged``), all batches in one arrival order, against the
    ``history`` of stored rows (``transaction_id``)."""
    order = F.struct("received_at", "batch_id")

    # Staged side: fitting, one kept row per staged key.
    coerced = coerce_staged_rows(staged).join(clocks.select("batch_id", "received_at"), "batch_id", "left")
    unfit = _out(
        coerced.where(~F.col("fits")),
        log_transaction_id=F.col("transaction_id"),
        outcome=F.lit(INSERT_FAIL),
        detail=F.lit(DETAIL_INSERT_FAIL),
    )
    kept_rows = _keep_one(
        coerced.where("fits").withColumn("transaction_key", staged_key("transaction_id")).drop("received_at", "fits")
    ).join(clocks.select("batch_id", "received_at"), "batch_id", "left")
    kept_rows = cut_lineage(kept_rows, "staged")
    staged_cand = kept_rows.where("is_kept").withColumns(
        {"trimmed_key": transaction_key("transaction_id"), "o": order}
    )

    # Pass 1: the typed entry, in which an earlier staged candidate takes its trimmed key.
    rivals = staged_cand.select(F.col("trimmed_key").alias("transaction_key"), "received_at", "batch_id")
    raw_id = F.col("outcome").isin(VALIDATION_FAIL, DUPLICATE_INTRA)
    typed_out = _out(
        classify(typed, clocks, history, origins=False, rivals=rivals),
        log_transaction_id=F.when(raw_id, F.col("transaction_id")).otherwise(F.col("stored_transaction_id")),
    )
    # The second pass and the result both read it.
    typed_out = cut_lineage(typed_out, "typed")

    # Pass 2: staged candidates against staged candidates and typed inserts.
    first_k2 = (
        staged_cand.select(F.col("transaction_key").alias("k"), "o")
        .unionByName(typed_out.where(F.col("outcome") == INSERTED).select(transaction_key("stored_transaction_id").alias("k"), order.alias("o")))
        .groupBy("k")
        .agg(F.min("o").alias("first_o"))
    )
    staged_dec = staged_cand.join(first_k2, staged_cand["transaction_key"] == first_k2["k"], "left").drop("k")
    if history is not None:
        hist_k2 = history.select(staged_key("transaction_id").alias("k")).distinct().withColumn("in_history", F.lit(True))
        staged_dec = staged_dec.join(hist_k2, staged_dec["transaction_key"] == hist_k2["k"], "left").drop("k")
    else:
        staged_dec = staged_dec.withColumn("in_history", F.lit(None).cast("boolean"))
    staged_dec = staged_dec.withColumn("inserted", F.col("in_history").isNull() & (F.col("first_o") == F.col("o")))

    # Staged rows: kept rows with their decision, then the dropped ones.
    sk = _copies(staged_dec)
    s_first = F.col("copy_no") == 1
    staged_kept = _out(
        sk,
        log_transaction_id=F.col("transaction_id"),
        outcome=F.when(~s_first, F.lit(DUPLICATE_INTRA))
        .when(F.col("inserted"), F.lit(INSERTED))
        .otherwise(F.lit(DUPLICATE_INTER)),
        detail=F.when(~s_first, F.lit(DETAIL_DUPLICATE_INTRA_STAGED)).when(
            ~F.col("inserted"), F.lit(DETAIL_DUPLICATE_INTER)
        ),
        stored_transaction_id=F.col("transaction_id"),
        stored_member_id=F.col("member_id"),
        stored_date=F.col("transaction_date"),
        stored_amount=F.col("transaction_amount"),
    )
    staged_dropped = _out(
        _copies(kept_rows.where(~F.col("is_kept"))),
        log_transaction_id=F.col("transaction_id"),
        outcome=F.lit(DUPLICATE_INTRA),
        detail=F.lit(DETAIL_DUPLICATE_INTRA_STAGED),
    )
    return typed_out.unionByName(unfit).unionByName(staged_kept).unionByName(staged_dropped)


def channel_summary(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per batch with its channel and outcome counts."""
    o = F.col("outcome")
    counts = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_received"),
        F.count_if(o == INSERTED).alias("inserted"),
        F.count_if(o == DUPLICATE_INTER).alias("skipped"),
        F.count_if(o == VALIDATION_FAIL).alias("validation_failures"),
        F.count_if(o == DUPLICATE_INTRA).alias("intra_batch_duplicates"),
        F.count_if(o == INSERT_FAIL).alias("insert_failures"),
    )
    return counts.join(batches.select("batch_id", "channel"), "batch_id", "left").select(
        "batch_id",
        "channel",
        "total_received",
        "inserted",
        "skipped",
        "validation_failures",
        "intra_batch_duplicates",
        "insert_failures",
    )

