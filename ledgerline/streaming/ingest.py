"""Structured Streaming entries: ingest batches as they arrive, and live monitors.

The stream's state is the store itself. Stored IDs never expire, so there is no
watermark and no record is dropped for lateness. Each micro-batch is handed to the same
idempotent batch ingestion used for files (``foreachBatch``): a micro-batch replayed
after a failure carries the same batch IDs, and dynamic partition overwrite replaces
exactly those batches' rows, so nothing is stored or logged twice. Progress is kept in
the checkpoint folder, so a stopped query resumes where it left off.

Batches are ordered by ``received_at`` then ``batch_id``, in whatever order their files come:
a batch that comes late takes back the keys that later ones took meanwhile, so the store ends
as one run over all batches would leave it. A batch whose records arrive over
several micro-batches is kept whole: received records are kept in an inbound table
(partitioned by micro-batch, so a replayed one rewrites only its own rows, and sorted by
batch), and every batch touched by a micro-batch is ingested again from all of its
records received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import member_key, summary_message
from ledgerline.plans.claims import passed_over, restore_order
from ledgerline.plans.ingest import ingest_batches, ingest_json_payloads
from ledgerline.plans.store import FEW_BATCHES, Store
from ledgerline.schemas import MEMBER_DELTA_SCHEMA, RECORD_SCHEMA, SUMMARY_COLUMNS, SUMMARY_SCHEMA


def _write_by_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into its own partition; a replayed micro-batch
    rewrites the same partition, so nothing is counted twice."""
    (
        df.withColumn("epoch", F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _latest_per_batch(df: DataFrame) -> DataFrame:
    """Keep each batch's rows from the last micro-batch that ingested it."""
    last = df.groupBy(F.col("batch_id").alias("b")).agg(F.max("epoch").alias("e"))
    on = df["batch_id"].eqNullSafe(last["b"]) & (df["epoch"] == last["e"])
    return df.join(last, on).drop("b", "e", "epoch")


def summaries_path(store: Store) -> str:
    return f"{store.root}/summaries"


def member_deltas_path(store: Store) -> str:
    return f"{store.root}/member_deltas"


def inbound_path(store: Store) -> str:
    return f"{store.root}/inbound"


def _receive(store: Store, df: DataFrame, epoch_id: int) -> DataFrame:
    """Keep a micro-batch's records and return all records received so far for the
    batches it touches."""
    path = inbound_path(store)
    names = RECORD_SCHEMA.fieldNames()
    _write_by_epoch(df.select(*names).repartitionByRange("batch_id", "seq").sortWithinPartitions("batch_id", "seq"), path, epoch_id)
    received = store.spark.read.schema(T.StructType(RECORD_SCHEMA.fields + [T.StructField("epoch", T.LongType())])).parquet(path)
    now, before = received.where(F.col("epoch") == epoch_id), received.where(F.col("epoch") != epoch_id)
    touched = now.select("batch_id").distinct()
    few = [r["batch_id"] for r in touched.limit(FEW_BATCHES + 1).collect()]
    if len(few) <= FEW_BATCHES:  # the file statistics tell where these are
        before = before.where(F.col("batch_id").isin(few))
    return now.select(*names).unionByName(before.join(touched, "batch_id", "left_semi").select(*names))


def read_summaries(store: Store) -> DataFrame:
    """The per-batch summaries a stream has written so far (the latest for a batch
    ingested again when more of its records arrived). Keys can pass to a batch that came
    late, so the inserted and skipped records are those that the store has now."""
    schema = T.StructType(SUMMARY_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    found = _latest_per_batch(store.read_or_empty(summaries_path(store), schema)).drop("inserted", "skipped", "message")
    for name, rows in (("inserted", store.transactions()), ("skipped", store.waiting())):
        counts = rows.groupBy(F.col("batch_id").alias("b")).agg(F.count(F.lit(1)).alias(name))
        found = found.join(counts, found["batch_id"].eqNullSafe(counts["b"]), "left").drop("b").na.fill(0, [name])
    message = summary_message("batch_id", "inserted", "skipped", "intra_batch_duplicates", "validation_failures")
    return found.withColumn("message", message).select(*SUMMARY_COLUMNS)


def _record_member_deltas(store: Store, staged_summary_batches: DataFrame, epoch_id: int) -> None:
    """Per (batch, member key): rows and amount newly stored by those batches, kept per
    micro-batch; a batch ingested again later supersedes its earlier entries."""
    ids = staged_summary_batches.select("batch_id").distinct()
    ids = store.materialize(ids.union(passed_over(store, ids)), "batches")
    new = store.transactions().join(ids, "batch_id", "left_semi")
    deltas = new.groupBy("batch_id", member_key("member_id").alias("member_key")).agg(
        F.min("member_id").alias("member_id"),
        F.count(F.lit(1)).alias("new_count"),
        F.sum("transaction_amount").alias("new_amount"),
    )
    # A batch that has no rows left still supersedes its earlier entries.
    none = ids.select("batch_id", F.lit(0).cast("long").alias("new_count"))
    _write_by_epoch(deltas.unionByName(none, allowMissingColumns=True), member_deltas_path(store), epoch_id)


def ingest_stream(
    source: DataFrame,
    batches: DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
    track_members: bool = False,
) -> StreamingQuery:
    """Start ingesting a stream of typed records; each micro-batch is ingested whole
    against everything stored before it, and its summaries are written per batch."""

    def per_micro_batch(df: DataFrame, epoch_id: int) -> None:
        summary = ingest_batches(store, _receive(store, df, epoch_id), batches)
        restore_order(store, summary)
        _write_by_epoch(summary, summaries_path(store), epoch_id)
        if track_members:
            _record_member_deltas(store, summary, epoch_id)

    writer = source.writeStream.foreachBatch(per_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingest_payload_stream(
    source: DataFrame,
    batches: DataFrame,
    store: Store,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting a stream of raw JSON request bodies: refused bodies are
    quarantined, the rest ingested in arrival order, one summary per payload."""

    def per_micro_batch(df: DataFrame, epoch_id: int) -> None:
        summary = ingest_json_payloads(store, df, batches)
        restore_order(store, summary)
        _write_by_epoch(summary, summaries_path(store), epoch_id)

    writer = source.writeStream.foreachBatch(per_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def member_running_totals(store: Store) -> DataFrame:
    """Running per-member counts and amounts of rows stored by the stream so far."""
    schema = T.StructType(MEMBER_DELTA_SCHEMA.fields + [T.StructField("epoch", T.LongType())])
    deltas = _latest_per_batch(store.read_or_empty(member_deltas_path(store), schema)).where("new_count > 0")
    return deltas.groupBy("member_key").agg(
        F.min("member_id").alias("member_id"),
        F.sum("new_count").cast("long").alias("new_count"),
        F.sum("new_amount").cast("decimal(28,2)").alias("new_amount"),
    )


def hourly_failures_stream(source: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count audit log entries per hour (UTC wall time) and log type as they are
    written. Every window stays open, so late entries are still counted; the current
    counts are rewritten to ``output`` after each micro-batch."""
    counts = (
        source.groupBy(F.window("logged_at", "1 hour"), "log_type")
        .agg(F.count(F.lit(1)).alias("entries"))
        .select(F.col("window.start").alias("window_start"), "log_type", "entries")
    )

    def publish(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
