"""Monitoring reports and checks over the stored transactions and the audit log.

Each report is a function from DataFrames to a DataFrame, planned by Catalyst: scans
read only the columns used, aggregates combine map-side (so a very busy member or batch
never lands whole in one task), and top-k reports use a bounded ordered take.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import member_key, round_amount, round_seconds, stamp, transaction_key
from ledgerline.schemas import (
    DUPLICATE_INTER,
    DUPLICATE_INTRA,
    INSERT_FAIL,
    INSERTED,
    LOG_SCHEMA,
    TRANSACTION_SCHEMA,
    VALIDATION_FAIL,
)

STORED_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
REQUIRED_COLUMNS = ["transaction_id", "member_id", "transaction_date", "transaction_amount", "inserted_at"]


def list_transactions(txns: DataFrame) -> DataFrame:
    """All stored transactions, most recently inserted first (ties by ID, then amount)."""
    return txns.select(*STORED_COLUMNS).orderBy(
        F.col("inserted_at").desc(), F.col("transaction_id").asc(), F.col("transaction_amount").asc()
    )


def recent_transactions(txns: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recently inserted transactions."""
    return list_transactions(txns).limit(n)


def recent_log(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest audit log entries across all batches."""
    return (
        log.select(*LOG_COLUMNS)
        .orderBy(F.col("logged_at").desc(), F.col("batch_id").asc(), F.col("log_id").desc())
        .limit(n)
    )


def batch_log(log: DataFrame, batch_id: str) -> DataFrame:
    """One batch's audit log, oldest entry first. The batch filter reaches the scan."""
    return (
        log.where(F.col("batch_id") == F.lit(batch_id))
        .select(*LOG_COLUMNS)
        .orderBy(F.col("logged_at").asc(), F.col("log_id").asc())
    )


def log_summary(log: DataFrame) -> DataFrame:
    """Entries and first occurrence per batch and log type, newest first."""
    return (
        log.groupBy("batch_id", "log_type")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("logged_at").alias("first_occurrence"))
        .orderBy(F.col("first_occurrence").desc(), F.col("batch_id").asc(), F.col("log_type").asc())
    )


def _with_member_key(txns: DataFrame) -> DataFrame:
    return txns.withColumn("member_key", member_key("member_id"))


def member_totals(txns: DataFrame) -> DataFrame:
    """Count and exact sum per member key, busiest member first. ``member_id`` is the
    smallest stored spelling of the member."""
    return (
        _with_member_key(txns)
        .groupBy("member_key")
        .agg(
            F.min("member_id").alias("member_id"),
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("transaction_amount").alias("total_amount"),
        )
        .orderBy(F.col("transaction_count").desc(), F.col("member_key").asc())
    )


def top_members_by_amount(txns: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` members with the largest totals, ranked 1..n (ties by member key)."""
    top = member_totals(txns).orderBy(F.col("total_amount").desc(), F.col("member_key").asc()).limit(n)
    # The window runs over at most n rows, after the bounded take.
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("member_key").asc())),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "member_key", "member_id", "transaction_count", "total_amount"
    )


def member_lookup(txns: DataFrame, member: str) -> DataFrame:
    """One member's stored transactions; case and outer white space do not matter.

    A table that stores ``member_key`` (the store's own, or one laid out by key) is
    filtered on that column, so the filter reaches the Parquet scan and its statistics;
    otherwise the key is computed per row."""
    wanted = member_key(F.lit(member))
    key = F.col("member_key") if "member_key" in txns.columns else member_key("member_id")
    return txns.where(key == wanted).select(
        "transaction_id", "member_id", "transaction_date", "transaction_amount"
    )


def member_spelling_variants(txns: DataFrame) -> DataFrame:
    """Members stored under two or more spellings that differ only in case or outer
    white space, with the spellings sorted and the member's row count."""
    per_spelling = _with_member_key(txns).groupBy("member_key", "member_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("member_key")
        .agg(F.array_sort(F.collect_list("member_id")).alias("spellings"), F.sum("n").alias("rows"))
        .where(F.size("spellings") >= 2)
    )


def daily_ingest_totals(txns: DataFrame) -> DataFrame:
    """Rows, distinct transaction and member keys, and amount per day of insertion."""
    return (
        txns.select(
            F.to_date("inserted_at").alias("day"),
            transaction_key("transaction_id").alias("tk"),
            member_key("member_id").alias("mk"),
            "transaction_amount",
        )
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("tk").alias("distinct_transactions"),
            F.count_distinct("mk").alias("distinct_members"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )


def monthly_totals(txns: DataFrame) -> DataFrame:
    """Rows, distinct members and amount per calendar month of the transaction date."""
    return (
        txns.select(
            F.trunc(F.to_date("transaction_date"), "month").alias("month"),
            member_key("member_id").alias("mk"),
            "transaction_amount",
        )
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("mk").alias("members"),
            F.sum("transaction_amount").alias("total_amount"),
        )
    )


def member_recent_activity(
    txns: DataFrame, cutoff: str | datetime | None = None, days: int = 30
) -> DataFrame:
    """Per member, the rows dated in ``(cutoff - days, cutoff]``: count, exact sum,
    latest date and smallest spelling. The default cutoff is the latest date of all rows."""
    if cutoff is None:
        cutoff = txns.agg(F.max("transaction_date")).first()[0] or "0001-01-01 00:00:00"
    c = stamp(cutoff)
    window = (F.col("transaction_date") > c - F.make_dt_interval(F.lit(days))) & (F.col("transaction_date") <= c)
    return (
        _with_member_key(txns.where(window))
        .groupBy("member_key")
        .agg(
            F.min("member_id").alias("member_id"),
            F.count(F.lit(1)).alias("recent_count"),
            F.sum("transaction_amount").alias("recent_amount"),
            F.max("transaction_date").alias("last_transaction"),
        )
    )


def check_constraints(txns: DataFrame) -> DataFrame:
    """Rows breaking the store's rules: keys held more than once, and required columns
    holding nulls. A clean table gives no rows."""
    dupes = (
        txns.select(transaction_key("transaction_id").alias("transaction_key"))
        .where(F.col("transaction_key").isNotNull())
        .groupBy("transaction_key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit("duplicate_key").alias("problem"),
            "transaction_key",
            F.lit(None).cast("string").alias("column_name"),
            "rows",
        )
    )
    counts = txns.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_COLUMNS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in REQUIRED_COLUMNS)
    nulls = (
        counts.selectExpr(f"stack({len(REQUIRED_COLUMNS)}, {stacked}) AS (column_name, rows)")
        .where(F.col("rows") > 0)
        .select(
            F.lit("null_field").alias("problem"),
            F.lit(None).cast("string").alias("transaction_key"),
            "column_name",
            "rows",
        )
    )
    return dupes.unionByName(nulls)


def batch_reconciliation(txns: DataFrame, log: DataFrame, batches: DataFrame) -> DataFrame:
    """Per historic batch: rows it stored beside the failures it logged, by type."""
    stored = (
        txns.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    t = F.col("log_type")
    logged = log.groupBy("batch_id").agg(
        F.count_if(t == VALIDATION_FAIL).alias("validation_failures"),
        F.count_if(t == DUPLICATE_INTRA).alias("intra_batch_duplicates"),
        F.count_if(t == DUPLICATE_INTER).alias("inter_batch_duplicates"),
        F.count_if(t == INSERT_FAIL).alias("insert_failures"),
    )
    both = stored.join(logged, "batch_id", "full_outer").join(
        batches.select("batch_id", "channel", "client"), "batch_id", "left"
    )
    counts = ["stored", "validation_failures", "intra_batch_duplicates", "inter_batch_duplicates", "insert_failures"]
    both = both.fillna(0, subset=counts)
    return both.select(
        "batch_id",
        "channel",
        "client",
        *[F.col(c).cast("long").alias(c) for c in counts],
        sum((F.col(c) for c in counts), F.lit(0)).cast("long").alias("accounted"),
    )


def ignored_corrections(outcomes: DataFrame, txns: DataFrame) -> DataFrame:
    """Skipped repeats that say something else than the stored transaction: another member, date
    or amount, as they would be stored. ``outcomes`` are those of ``classify`` against ``txns``,
    read three times. What is stored of a key is its first row in ``txns``, or else the record
    that was inserted."""
    sent = outcomes.where(F.col("outcome").isin(DUPLICATE_INTRA, DUPLICATE_INTER))
    order = ["inserted_at", "transaction_amount", "transaction_date", "member_id"]
    keyed = txns.withColumn("transaction_key", transaction_key("transaction_id"))
    keyed = keyed.join(sent.select("transaction_key"), "transaction_key", "left_semi")
    first = keyed.groupBy("transaction_key").agg(F.min(F.struct(*order)).alias("first")).select(
        "transaction_key",
        F.col("first.member_id").alias("stored_member_id"),
        F.col("first.transaction_date").alias("stored_date"),
        F.col("first.transaction_amount").alias("stored_amount"),
    )
    inserted = outcomes.where(F.col("outcome") == INSERTED).select(*first.columns)
    both = sent.drop(*first.columns[1:]).join(first.unionByName(inserted), "transaction_key")
    amount = round_amount(F.coalesce(F.col("transaction_amount"), F.lit(0)))
    same = (
        member_key("member_id").eqNullSafe(member_key("stored_member_id"))
        & round_seconds("transaction_date").eqNullSafe(F.col("stored_date"))
        & amount.eqNullSafe(F.col("stored_amount"))
    )
    return both.where(~same).select(
        "batch_id",
        "seq",
        "transaction_id",
        "outcome",
        F.col("member_id").alias("sent_member_id"),
        "stored_member_id",
        F.col("transaction_date").alias("sent_date"),
        "stored_date",
        F.col("transaction_amount").alias("sent_amount"),
        "stored_amount",
    )
