"""Give every inbound record exactly one ingestion outcome.

Outcomes are decided in this order:

1. ``VALIDATION_FAIL``: a rule fails (the first failing rule's message is the detail).
2. ``DUPLICATE_INTRA``: an earlier *valid* record of the same batch has the same key.
3. ``INSERT_FAIL``: the amount, rounded to cents, does not fit ``decimal(18,2)``.
4. ``DUPLICATE_INTER``: the key is already stored, or was inserted by an earlier batch.
5. ``INSERTED``.

Batches are ordered by ``(received_at, batch_id)``. Instead of walking the batches one
after another, the first storable record of each key over all batches is found with one
aggregate: it is inserted unless the key is already stored, and every later storable
record with that key is an inter-batch duplicate. That is exactly what ingesting the
batches one by one would give, but it is one set-based plan.

Records are shuffled once, by key, and decided along each key's arrival order.

Skew: a key with very many records (``BUSY_KEY``) would keep one task busy. For such keys
first-wins is an aggregate (the smallest position per batch and key, ties broken by value,
combined map-side) joined back to the records; adaptive execution can split a skewed join
partition. Copies of one record (same batch and position) are collapsed by a map-side
combined count and expanded again at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import fold_key, round_amount, round_seconds, transaction_key, trim_ws
from ledgerline.operators.validation import TRIMMED, Rule, default_rules, validate
from ledgerline.session import cut_lineage
from ledgerline.schemas import (
    DETAIL_DUPLICATE_INTER,
    DETAIL_DUPLICATE_INTRA,
    DETAIL_INSERT_FAIL,
    DUPLICATE_INTER,
    DUPLICATE_INTRA,
    INSERT_FAIL,
    INSERTED,
    VALIDATION_FAIL,
)

# From so many records on, a key is not decided in one task.
BUSY_KEY = 1_000_000

# The keys of fewer records are looked up among the stored ones before these are shuffled.
FEW_RECORDS = 1_000_000

RECORD_COLUMNS = [
    "batch_id",
    "seq",
    "transaction_id",
    "member_id",
    "transaction_date",
    "transaction_amount",
]

OUTCOME_COLUMNS = RECORD_COLUMNS + [
    "received_at",
    "rule",
    "error",
    "transaction_key",
    "kept",
    "outcome",
    "detail",
    "stored_transaction_id",
    "stored_member_id",
    "stored_date",
    "stored_amount",
    "origin",
    "origin_batch_id",
    "origin_transaction_id",
]

OWNER_TYPE = "struct<inserted_at:timestamp_ntz,batch_id:string,transaction_id:string>"

_NULLS = {
    "rule": "string",
    "error": "string",
    "transaction_key": "string",
    "kept": "boolean",
    "detail": "string",
    "stored_transaction_id": "string",
    "stored_member_id": "string",
    "stored_date": "timestamp_ntz",
    "stored_amount": "decimal(18,2)",
    "origin": "string",
    "origin_batch_id": "string",
    "origin_transaction_id": "string",
}


def _shape(df: DataFrame, **cols: Column) -> DataFrame:
    """Project to OUTCOME_COLUMNS, filling the columns not given with typed nulls."""
    out = []
    for name in OUTCOME_COLUMNS:
        if name in cols:
            out.append(cols[name].alias(name))
        elif name in df.columns:
            out.append(F.col(name))
        else:
            out.append(F.lit(None).cast(_NULLS[name]).alias(name))
    return df.select(*out)


def checked_records(
    records: DataFrame,
    clocks: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Records with their batch clock, first failing rule, and (for valid ones) key.
    Each ID is trimmed once per row and shared by the rules and the key."""
    base = records.select(*RECORD_COLUMNS).join(
        clocks.select("batch_id", "received_at"), "batch_id", "left"
    )
    checked = validate(base, rules if rules is not None else default_rules("received_at"), keep_trimmed=True)
    checked = checked.withColumn(
        "transaction_key",
        F.when(F.col("rule").isNull(), fold_key(TRIMMED["transaction_id"])),
    ).drop(*TRIMMED.values())
    return checked


# Order among records of a batch: position, then the values, so that two different
# records delivered at the same position still have exactly one first.
FIRST_ORDER = ["seq", "transaction_id", "member_id", "transaction_date", "transaction_amount"]


def flag_first(checked: DataFrame) -> DataFrame:
    """Every checked record with ``is_first``: whether it comes first, by position, among
    the valid records of its batch with the same key (identical copies of the first
    record are all flagged; an invalid record, or one without a key that custom rules
    let through, is its own group).

    The first records come from an aggregate combined map-side, joined back on the
    key, so a key repeated very often is reduced before it is shuffled and a skewed
    join partition can be split by adaptive execution. The result is written once as
    a Parquet table under the shared checkpoint folder: the outcome plan reads it in
    several branches, and without the cut each branch would shuffle and validate the
    records again.
    """
    group = F.when(
        F.col("rule").isNull() & F.col("transaction_key").isNotNull(), F.concat(F.lit("k"), F.col("transaction_key"))
    ).otherwise(F.concat(F.lit("s"), F.coalesce(F.col("seq").cast("string"), F.lit(""))))
    keyed = checked.withColumn("first_group", group)
    firsts = (
        keyed.groupBy("batch_id", "first_group")
        .agg(F.min(F.struct(*FIRST_ORDER)).alias("first"))
        .withColumnsRenamed({"batch_id": "f_batch_id", "first_group": "f_group"})
    )
    # Null-safe on the batch so records without a batch are kept, not dropped.
    on = keyed["batch_id"].eqNullSafe(firsts["f_batch_id"]) & (keyed["first_group"] == firsts["f_group"])
    flagged = keyed.join(firsts, on).select(
        *[keyed[c] for c in keyed.columns if c != "first_group"],
        F.struct(*FIRST_ORDER).eqNullSafe(F.col("first")).alias("is_first"),
    )
    return cut_lineage(flagged, "flagged")


def first_wins(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the valid records of ``flag_first`` into later repeats and first
    occurrences per (batch, key).

    Returns ``(repeats, winners)``: ``repeats`` has one row per record that is not the
    first of its key in its batch; ``winners`` has one row per (batch, key) with
    ``copies``, the number of identical deliveries of that first record.
    """
    valid = flagged.where(F.col("rule").isNull())
    repeats = valid.where(~F.col("is_first")).drop("is_first")
    winners = (
        valid.where(F.col("is_first"))
        .groupBy(*RECORD_COLUMNS, "received_at", "transaction_key")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return repeats, winners


def normalize(df: DataFrame) -> DataFrame:
    """Add the stored form of records: IDs trimmed (case kept), the date rounded to the
    nearest second, and the amount (0 when missing) rounded to cents, null when it does
    not fit the stored type."""
    return df.withColumns(
        {
            "stored_transaction_id": trim_ws("transaction_id"),
            "stored_member_id": trim_ws("member_id"),
            "stored_date": round_seconds("transaction_date"),
            "stored_amount": round_amount(F.coalesce(F.col("transaction_amount"), F.lit(0))),
        }
    )


def stored_owners(stored: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per stored transaction key, the row stored first: ``ledger_owner`` is a struct of
    ``(inserted_at, batch_id, transaction_id)``.

    A ``transaction_key`` column already in ``stored`` is used as is, so a store laid
    out by that key (bucketed) is aggregated without a shuffle. With ``keys``, only
    stored keys among them are kept before aggregating (a semi join that Spark
    broadcasts when the key set is small, as for one batch).
    """
    if "transaction_key" not in stored.columns:
        stored = stored.withColumn("transaction_key", transaction_key("transaction_id"))
    stored = stored.select("transaction_key", F.struct("inserted_at", "batch_id", "transaction_id").alias("o"))
    if keys is not None:
        stored = stored.join(keys, "transaction_key", "left_semi")
    return stored.groupBy("transaction_key").agg(F.min("o").alias("ledger_owner"))


def classify(
    records: DataFrame,
    clocks: DataFrame,
    stored: DataFrame | None = None,
    rules: Sequence[Rule] | None = None,
    busy_key: int = BUSY_KEY,
    origins: bool = True,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """One row per inbound record with its outcome (see the module docstring).

    ``records`` has the inbound record columns; ``clocks`` gives each batch's
    ``received_at``, which is both its clock for the future-date rule and its place in
    arrival order; ``stored`` holds already stored rows (``transaction_id``,
    ``inserted_at``, ``batch_id``) whose keys count as taken.

    Besides the outcome the result carries the stored form of first occurrences
    (trimmed IDs, date rounded to the second, amount rounded to cents) and, for
    inter-batch duplicates, where the key was first stored.

    Keys of about ``busy_key`` records or more are spread over many tasks.

    Without ``origins`` the columns that tell where a key was first stored are null, and only
    the keys of ``stored`` are shuffled. ``rivals`` (``transaction_key``, ``received_at``,
    ``batch_id``) are claims of batches that come in another way: each takes its key from the
    records of later batches.
    """
    count, busy = busy_keys(records, busy_key)
    if stored is not None and not origins:
        key = F.col("transaction_key") if "transaction_key" in stored.columns else transaction_key("transaction_id")
        nothing = {"inserted_at": "timestamp_ntz", "batch_id": "string", "transaction_id": "string"}
        stored = stored.select(key.alias("transaction_key"), *[F.lit(None).cast(kind).alias(c) for c, kind in nothing.items()])
    if rivals is not None:
        rivals = rivals.groupBy("transaction_key").agg(F.min(F.struct("received_at", "batch_id")).alias("rival"))

    if not busy:
        found = _classify_in_order(records, clocks, stored, rules, count <= FEW_RECORDS, rivals)
    else:
        is_busy = F.coalesce(transaction_key("transaction_id").isin(busy), F.lit(False))
        rest = _classify_in_order(records.where(~is_busy), clocks, stored, rules, count <= FEW_RECORDS, rivals)
        found = rest.unionByName(_classify_busy(records.where(is_busy), clocks, stored, rules, rivals))
    if origins:
        return found
    return found.withColumns({c: F.lit(None).cast("string") for c in ("origin", "origin_batch_id", "origin_transaction_id")})


def _is_taken(decided: DataFrame, rivals: DataFrame | None, key: str) -> tuple[DataFrame, Column]:
    """Whether the key of a record belongs to another batch, or was stored before."""
    taken = F.col("ledger_owner").isNotNull() | (F.col("live_owner.batch_id") != F.col("batch_id"))
    if rivals is None:
        return decided, taken
    decided = decided.join(rivals.withColumnRenamed("transaction_key", key), key, "left")
    return decided, taken | F.coalesce(F.col("rival") < F.struct("received_at", "batch_id"), F.lit(False))


def busy_keys(records: DataFrame, least: int, key: Callable[[str], Column] = transaction_key) -> tuple[int, list[str]]:
    """The number of records, and the keys (by ``key``) of IDs that about ``least`` records or more have. A
    sketch of fixed size is enough, as it only chooses how a key is decided."""
    found = records.agg(F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(transaction_id, 100, 10000)").alias("top")).first()
    ids = [x["item"] for x in found["top"] or [] if x["item"] is not None and x["count"] >= least]
    if not ids:
        return found["n"], []
    keys = records.sparkSession.createDataFrame([(x,) for x in ids], "id string").select(key("id").alias("k"))
    return found["n"], sorted({r["k"] for r in keys.collect()})


def _classify_in_order(
    records: DataFrame,
    clocks: DataFrame,
    stored: DataFrame | None,
    rules: Sequence[Rule] | None,
    few: bool,
    rivals: DataFrame | None = None,
) -> DataFrame:
    """``classify`` with all records of a key in one task, read in arrival order."""
    # No key starts with white space, so a record without one is on its own.
    alone = F.concat(F.lit(" "), F.coalesce(F.col("seq").cast("string"), F.lit("-")), F.coalesce(F.concat(F.lit(" "), "batch_id"), F.lit("")))
    checked = checked_records(records, clocks, rules).withColumn("place", F.coalesce("transaction_key", alone))
    in_order = Window.partitionBy("place").orderBy("received_at", "batch_id", *FIRST_ORDER)
    before = F.lag(F.struct("batch_id")).over(in_order)
    first = normalize(checked.withColumn("is_first", ~before.eqNullSafe(F.struct("batch_id"))))

    valid, fits = F.col("rule").isNull(), F.col("stored_amount").isNotNull()
    claim = F.when(valid & F.col("is_first") & fits, F.struct("received_at", "batch_id", "stored_transaction_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    decided = first.withColumn("live_owner", F.first(claim, ignorenulls=True).over(so_far))
    if stored is not None:
        keys = records.select(transaction_key("transaction_id").alias("transaction_key")).distinct() if few else None
        owners = stored_owners(stored, keys).withColumnRenamed("transaction_key", "place")
        decided = decided.join(owners, "place", "left")
    else:
        decided = decided.withColumn("ledger_owner", F.lit(None).cast(OWNER_TYPE))

    in_ledger = F.col("ledger_owner").isNotNull()
    decided, taken = _is_taken(decided, rivals, "place")
    decided = decided.withColumn(
        "outcome",
        F.when(~valid, F.lit(VALIDATION_FAIL))
        .when(~F.col("is_first"), F.lit(DUPLICATE_INTRA))
        .when(~fits, F.lit(INSERT_FAIL))
        .when(taken, F.lit(DUPLICATE_INTER))
        .otherwise(F.lit(INSERTED)),
    )
    kept, outcome = valid & F.col("is_first"), F.col("outcome")
    is_inter = outcome == DUPLICATE_INTER

    def origin(ledger: Column, live: Column) -> Column:
        return F.when(is_inter, F.when(in_ledger, ledger).otherwise(live))

    return _shape(
        decided,
        kept=F.when(valid, F.col("is_first")),
        detail=F.when(~valid, F.col("error"))
        .when(outcome == DUPLICATE_INTRA, F.lit(DETAIL_DUPLICATE_INTRA))
        .when(outcome == INSERT_FAIL, F.lit(DETAIL_INSERT_FAIL))
        .when(is_inter, F.lit(DETAIL_DUPLICATE_INTER)),
        **{c: F.when(kept, F.col(c)) for c in ("stored_transaction_id", "stored_member_id", "stored_date", "stored_amount")},
        origin=origin(F.lit("ledger"), F.lit("live")),
        origin_batch_id=origin(F.col("ledger_owner.batch_id"), F.col("live_owner.batch_id")),
        origin_transaction_id=origin(F.col("ledger_owner.transaction_id"), F.col("live_owner.stored_transaction_id")),
    )


def _classify_busy(
    records: DataFrame, clocks: DataFrame, stored: DataFrame | None, rules: Sequence[Rule] | None, rivals: DataFrame | None = None
) -> DataFrame:
    """``classify`` for keys with very many records, which no task has to read alone."""
    flagged = flag_first(checked_records(records, clocks, rules))

    invalid = _shape(
        flagged.where(F.col("rule").isNotNull()),
        outcome=F.lit(VALIDATION_FAIL),
        detail=F.col("error"),
    )

    valid = flagged.where(F.col("rule").isNull())
    repeats, winners = first_wins(flagged)
    repeated = _shape(
        repeats,
        kept=F.lit(False),
        outcome=F.lit(DUPLICATE_INTRA),
        detail=F.lit(DETAIL_DUPLICATE_INTRA),
    )

    winners = normalize(winners)
    fits = F.col("stored_amount").isNotNull()
    live_owner = (
        winners.where(fits)
        .groupBy("transaction_key")
        .agg(F.min(F.struct("received_at", "batch_id", "stored_transaction_id")).alias("live_owner"))
    )
    decided = winners.join(live_owner, "transaction_key", "left")
    if stored is not None:
        candidates = valid.select("transaction_key").distinct()
        decided = decided.join(stored_owners(stored, candidates), "transaction_key", "left")
    else:
        decided = decided.withColumn(
            "ledger_owner",
            F.lit(None).cast(OWNER_TYPE),
        )

    in_ledger = F.col("ledger_owner").isNotNull()
    decided, taken = _is_taken(decided, rivals, "transaction_key")
    outcome = (
        F.when(~fits, F.lit(INSERT_FAIL))
        .when(taken, F.lit(DUPLICATE_INTER))
        .otherwise(F.lit(INSERTED))
    )
    detail = (
        F.when(~fits, F.lit(DETAIL_INSERT_FAIL))
        .when(taken, F.lit(DETAIL_DUPLICATE_INTER))
    )
    is_inter = fits & taken
    decided = decided.withColumns(
        {
            "winner_outcome": outcome,
            "winner_detail": detail,
            "origin": F.when(is_inter, F.when(in_ledger, F.lit("ledger")).otherwise(F.lit("live"))),
            "origin_batch_id": F.when(
                is_inter,
                F.when(in_ledger, F.col("ledger_owner.batch_id")).otherwise(F.col("live_owner.batch_id")),
            ),
            "origin_transaction_id": F.when(
                is_inter,
                F.when(in_ledger, F.col("ledger_owner.transaction_id")).otherwise(
                    F.col("live_owner.stored_transaction_id")
                ),
            ),
        }
    )
    # The first delivery of a winner carries its outcome; further identical deliveries
    # of the same record are repeats within the batch.
    expanded = decided.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    first_copy = F.col("copy_no") == 1
    winners_out = _shape(
        expanded,
        kept=first_copy,
        outcome=F.when(first_copy, F.col("winner_outcome")).otherwise(F.lit(DUPLICATE_INTRA)),
        detail=F.when(first_copy, F.col("winner_detail")).otherwise(F.lit(DETAIL_DUPLICATE_INTRA)),
        stored_transaction_id=F.when(first_copy, F.col("stored_transaction_id")),
        stored_member_id=F.when(first_copy, F.col("stored_member_id")),
        stored_date=F.when(first_copy, F.col("stored_date")),
        stored_amount=F.when(first_copy, F.col("stored_amount")),
        origin=F.when(first_copy, F.col("origin")),
        origin_batch_id=F.when(first_copy, F.col("origin_batch_id")),
        origin_transaction_id=F.when(first_copy, F.col("origin_transaction_id")),
    )
    return invalid.unionByName(repeated).unionByName(winners_out)


def dedupe_first_wins(
    records: DataFrame, clocks: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """One row per valid record: its key and whether it is the first of that key in its
    batch (by position). Invalid records claim no key."""
    repeats, winners = first_wins(flag_first(checked_records(records, clocks, rules)))
    kept = winners.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "batch_id", "seq", "transaction_key", (F.col("copy_no") == 1).alias("kept")
    )
    return repeats.select("batch_id", "seq", "transaction_key", F.lit(False).alias("kept")).unionByName(kept)


def new_rows(
    records: DataFrame,
    clocks: DataFrame,
    stored: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Per batch on its own: first occurrences whose key is not stored yet.

    Each batch is checked against ``stored`` alone, not against other batches.
    Returns ``batch_id``, ``seq`` and the trimmed ID in the sender's case.
    """
    _, winners = first_wins(flag_first(checked_records(records, clocks, rules)))
    stored_keys = stored.select(transaction_key("transaction_id").alias("transaction_key"))
    return winners.join(stored_keys, "transaction_key", "left_anti").select(
        "batch_id", "seq", trim_ws("transaction_id").alias("transaction_id")
    )


def stored_duplicates(
    records: DataFrame,
    clocks: DataFrame,
    stored: DataFrame,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Per batch on its own: first occurrences whose key is already stored, with the
    trimmed ID as sent and the ID as stored."""
    _, winners = first_wins(flag_first(checked_records(records, clocks, rules)))
    owners = stored_owners(stored, winners.select("transaction_key"))
    return winners.join(owners, "transaction_key").select(
        "batch_id",
        "seq",
        trim_ws("transaction_id").alias("transaction_id"),
        F.col("ledger_owner.transaction_id").alias("stored_transaction_id"),
    )


def summarize(outcomes: DataFrame) -> DataFrame:
    """One summary row per batch: counts per outcome and the summary message."""
    from ledgerline.functions import summary_message

    o = F.col("outcome")
    counts = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_received"),
        F.count_if(o == INSERTED).alias("inserted"),
        F.count_if(o == DUPLICATE_INTER).alias("skipped"),
        F.count_if(o == VALIDATION_FAIL).alias("validation_failures"),
        F.count_if(o == DUPLICATE_INTRA).alias("intra_batch_duplicates"),
        F.count_if(o == INSERT_FAIL).alias("insert_failures"),
    )
    return counts.withColumn(
        "message",
        summary_message("batch_id", "inserted", "skipped", "intra_batch_duplicates", "validation_failures"),
    )


def log_rows(outcomes: DataFrame, logged_at: Column | None = None) -> DataFrame:
    """Audit log rows: one per record that was not inserted.

    ``log_id`` is the record's position in its batch, so ``(batch_id, log_id)`` names a
    row. Validation failures and repeats within the batch keep the ID as received;
    insert failures and inter-batch duplicates log the trimmed ID.
    """
    raw_id = F.col("outcome").isin(VALIDATION_FAIL, DUPLICATE_INTRA)
    return outcomes.where(F.col("outcome") != INSERTED).select(
        F.col("seq").alias("log_id"),
        "batch_id",
        F.when(raw_id, F.col("transaction_id")).otherwise(trim_ws("transaction_id")).alias("transaction_id"),
        F.col("outcome").alias("log_type"),
        "detail",
        (logged_at if logged_at is not None else F.col("received_at")).alias("logged_at"),
    )


def stored_rows(outcomes: DataFrame, inserted_at: Column | None = None) -> DataFrame:
    """The inserted records in stored form, with ``inserted_at`` (default: the batch's
    clock) and the batch that stored them."""
    return outcomes.where(F.col("outcome") == INSERTED).select(
        F.col("stored_transaction_id").alias("transaction_id"),
        F.col("stored_member_id").alias("member_id"),
        F.col("stored_date").alias("transaction_date"),
        F.col("stored_amount").alias("transaction_amount"),
        (inserted_at if inserted_at is not None else F.col("received_at")).alias("inserted_at"),
        "batch_id",
    )


def claim_rows(outcomes: DataFrame, outcome: str, inserted_at: Column | None = None) -> DataFrame:
    """The records with ``outcome`` (inserted, or skipped as already stored) in stored form,
    with their place in arrival order: the batch's clock and the position in the batch."""
    return outcomes.where(F.col("outcome") == outcome).select(
        F.col("stored_transaction_id").alias("transaction_id"),
        F.col("stored_member_id").alias("member_id"),
        F.col("stored_date").alias("transaction_date"),
        F.col("stored_amount").alias("transaction_amount"),
        (inserted_at if inserted_at is not None else F.col("received_at")).alias("inserted_at"),
        "batch_id",
        "received_at",
        "seq",
    )
