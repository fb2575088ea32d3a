"""Schemas, outcome names and message texts shared by every job.

Everything here is declared, never inferred: IDs made of digits stay strings and
timestamps are ``timestamp_ntz`` holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Inbound typed record, one element of a batch before any check.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("transaction_amount", T.DecimalType(38, 18)),
    ]
)

# Staged rows handed straight to the insert-if-absent entry (no order, no checks).
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("transaction_amount", T.DecimalType(38, 18)),
    ]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored transactions, as the store keeps them.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("inserted_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

# Audit log of rejected and skipped records.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("log_type", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType())]
    + [
        T.StructField(c, T.LongType())
        for c in (
            "total_received",
            "inserted",
            "skipped",
            "validation_failures",
            "intra_batch_duplicates",
            "insert_failures",
        )
    ]
    + [T.StructField("message", T.StringType())]
)

# Per batch and member key: rows and amount a batch newly stored.
MEMBER_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("member_key", T.StringType()),
        T.StructField("member_id", T.StringType()),
        T.StructField("new_count", T.LongType()),
        T.StructField("new_amount", T.DecimalType(28, 2)),
        T.StructField("batch_id", T.StringType()),
    ]
)

SUMMARY_COLUMNS = [
    "batch_id",
    "total_received",
    "inserted",
    "skipped",
    "validation_failures",
    "intra_batch_duplicates",
    "insert_failures",
    "message",
]

# Outcomes, one per inbound record, decided in this order.
VALIDATION_FAIL = "VALIDATION_FAIL"
DUPLICATE_INTRA = "DUPLICATE_INTRA"
INSERT_FAIL = "INSERT_FAIL"
DUPLICATE_INTER = "DUPLICATE_INTER"
INSERTED = "INSERTED"

# Detail texts written to the audit log; they must match the stored log exactly.
DETAIL_DUPLICATE_INTRA = "Duplicate TransactionID within this batch payload; first occurrence kept."
DETAIL_DUPLICATE_INTRA_STAGED = "Duplicate TransactionID within same batch payload; first occurrence kept."
DETAIL_DUPLICATE_INTER = "TransactionID already exists in dbo.Transactions; insert skipped."
DETAIL_INSERT_FAIL = "Record does not fit the target column types."

# Batch summary message (printf style): batch id, inserted, skipped, intra-batch
# duplicates and validation failures, in that order.
SUMMARY_MESSAGE_FORMAT = (
    "Batch %s: %d inserted, %d skipped (inter-batch duplicates), "
    "%d intra-batch duplicates, %d validation failures."
)

MAX_ID_LENGTH = 64
FUTURE_TOLERANCE_MINUTES = 5
DEFAULT_DATE = "0001-01-01 00:00:00"
