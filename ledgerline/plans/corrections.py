"""Look again at what ingestion decided: changed values, refused records, double payments.

Ingestion only inserts. A record whose ID is stored already is skipped, whatever it says, and
a refused record stays refused. The jobs here act on what was left aside by then.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import member_key, transaction_key
from ledgerline.operators.classify import RECORD_COLUMNS, classify
from ledgerline.plans.ingest import write_outcomes
from ledgerline.plans.store import STORED_COLUMNS, Store
from ledgerline.schemas import BATCH_SCHEMA, VALIDATION_FAIL

# Where a key has several stored rows, the first one in this order counts.
FIRST_STORED = ["inserted_at", "transaction_amount", "transaction_date", "member_id", "batch_id", "transaction_id"]

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_key", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("batch_id", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def first_stored(rows: DataFrame) -> DataFrame:
    """One row per transaction key of stored ``rows``: the one stored first."""
    first = rows.groupBy(transaction_key("transaction_id").alias("transaction_key")).agg(F.min(F.struct(*FIRST_STORED)).alias("first"))
    return first.select("transaction_key", "first.*")


def suspected_double_payments(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Payments that follow another one of the same member and amount within ``hours``, under
    another ID. Each is set beside the one just before it; amounts of 0 are no payments.

    Payments are compared within periods at least as long as ``hours``, and the first of a
    period with the last of the one before. So no task gets all payments of a busy member."""
    days = max(1, -(-hours // 24))
    period = F.floor(F.datediff(F.col("transaction_date").cast("date"), F.lit("1970-01-01").cast("date")) / days)
    own = ["transaction_key", "member_key", "transaction_amount", "transaction_date"]
    paid = first_stored(rows).where("transaction_amount != 0").withColumn("member_key", member_key("member_id")).select(*own, period.alias("period"))
    alike = ["member_key", "transaction_amount", "period"]
    place = F.struct("transaction_date", "transaction_key")
    last = paid.groupBy(*alike).agg(F.max(place).alias("last")).withColumn("period", F.col("period") + 1)
    before = F.lag(place).over(Window.partitionBy(*alike).orderBy("transaction_date", "transaction_key"))
    pairs = paid.withColumn("before", before).join(last, alike, "left").withColumn("before", F.coalesce("before", "last"))
    near = F.col("before.transaction_date") + F.expr(f"INTERVAL '{hours}' HOUR") >= F.col("transaction_date")
    return pairs.where(near).select(
        *own, F.col("before.transaction_key").alias("earlier_transaction_key"), F.col("before.transaction_date").alias("earlier_date")
    )


def reprocess_rejected(store: Store, outcomes: DataFrame, at: datetime, batch_id: str | None = None) -> DataFrame:
    """Send all records that ``outcomes`` (of an ingestion into ``store``) has as refused again,
    as one new batch received ``at`` that time. A record refused for a date then in the future
    can be stored now. Returns the first place, first error and new outcome of each record.

    Without a ``batch_id`` the batch is named after its time, so that a second call is a replay
    and stores nothing more."""
    batch_id = batch_id or f"reprocessed-{at:%Y%m%dT%H%M%S%f}"
    refused = outcomes.where(F.col("outcome") == VALIDATION_FAIL).orderBy("received_at", "batch_id", "seq")
    # Numbers rise along the sorted partitions; they are written so that they stay the same.
    sent = store.materialize(
        refused.select(
            F.monotonically_increasing_id().alias("seq"),
            F.col("batch_id").alias("first_batch_id"),
            F.col("seq").alias("first_seq"),
            F.col("detail").alias("first_error"),
            *[c for c in RECORD_COLUMNS if c not in ("batch_id", "seq")],
        ),
        "refused",
    )
    clock = store.spark.createDataFrame([(batch_id, None, None, at)], BATCH_SCHEMA)
    again = classify(sent.withColumn("batch_id", F.lit(batch_id)).select(*RECORD_COLUMNS), clock, store.stored(exclude_batches=clock), origins=False)
    new = write_outcomes(store, again).select("seq", "outcome")
    return sent.join(new, "seq").select(
        F.col("first_batch_id").alias("batch_id"), F.col("first_seq").alias("seq"), "transaction_id", "first_error", "outcome"
    )


def versions(store: Store) -> DataFrame:
    """The versions of corrected transactions, the current ones too."""
    return store.read_or_empty(f"{store.root}/versions", VERSION_SCHEMA)


def apply_corrections(store: Store) -> DataFrame:
    """Update stored transactions with the values that later batches sent under the same ID, and
    keep all earlier versions. Returns every version of every transaction.

    The skipped records of a key follow its stored row in arrival order. Each that differs from
    the one before in member, date or amount is a version. A corrected key has one row in the
    transactions table, which belongs to the batch that sent its last version. Versions always
    start from the row stored first, which ``versions`` keeps, so a second run, also after one
    that stopped part way, gives the same. Rows of the store's ``history`` are not its own to
    update: load them into the store first."""
    values = ["transaction_id", "member_id", "transaction_date", "transaction_amount", "batch_id"]
    rows = [
        versions(store).where("version = 1").select("transaction_key", *values, "valid_from"),
        store.keyed_transactions().select("transaction_key", *values, F.col("inserted_at").alias("valid_from")),
        store.waiting().where("transaction_key is not null").select("transaction_key", *values, F.col("received_at").alias("valid_from")),
    ]
    known, stored, later = (x.withColumn("sent", F.lit(i)) for i, x in enumerate(rows))

    # All steps read the rows of a key in this order, so they are shuffled once.
    first_stored = F.when(F.col("sent") == 1, F.struct("transaction_amount", "transaction_date", "member_id"))
    in_order = Window.partitionBy("transaction_key").orderBy("sent", "valid_from", first_stored, "batch_id", "transaction_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = known.unionByName(stored).unionByName(later)
    every = every.withColumns({"place": F.row_number().over(in_order), "start": F.first("sent").over(so_far)})
    every = every.where("start < 2 and (place = 1 or sent = 2)")
    says = F.struct(member_key("member_id"), "transaction_date", "transaction_amount")
    every = every.withColumn("changed", ~says.eqNullSafe(F.lag(says).over(in_order))).where("place = 1 or changed")
    every = every.withColumns({"version": F.row_number().over(in_order), "is_current": F.lead("sent").over(in_order).isNull()})
    every = store.materialize(every.select(*VERSION_SCHEMA.fieldNames()), "versions")

    corrected = every.where("version > 1 or not is_current")
    corrected.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{store.root}/versions")
    current = corrected.where("is_current").withColumnRenamed("valid_from", "inserted_at").withColumn("received_at", F.col("inserted_at"))
    store.write_transactions(current.select(*STORED_COLUMNS, "received_at"), current.select("transaction_key"))
    return every.drop("transaction_id")
