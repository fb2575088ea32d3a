"""Load newly accepted transactions into an external relational table.

Rows go out in chunks of at most 2,000 per round trip, each call limited to 120 seconds,
and a transient failure is retried three times after 2, 4 and 8 seconds. Only IDs the
target lacks are sent: the target's keys are read first and anti-joined, so loading the
same rows again adds nothing. Spark opens one connection per task, so the load runs in
parallel over the partitions of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import transaction_key
from ledgerline.plans.ingest import with_retries

CHUNK_ROWS = 2000
CALL_TIMEOUT_SECONDS = 120
RETRY_DELAYS = (2.0, 4.0, 8.0)
LOADED_COLUMNS = ["transaction_id", "member_id", "transaction_date", "transaction_amount", "inserted_at", "batch_id"]


def load_transactions_jdbc(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
) -> int:
    """Append the rows whose transaction ID the target table lacks; returns how many
    rows were sent. ``rows`` carries the stored transaction columns."""
    spark = rows.sparkSession
    props = dict(properties or {})

    def load() -> int:
        existing = spark.read.jdbc(url, table, properties=props).select(
            transaction_key("transaction_id").alias("transaction_key")
        )
        new = (
            rows.select(*LOADED_COLUMNS)
            .withColumn("transaction_key", transaction_key("transaction_id"))
            .join(existing, "transaction_key", "left_anti")
            .drop("transaction_key")
        )
        count = new.count()
        if count:
            (
                new.write.option("batchsize", CHUNK_ROWS)
                .option("queryTimeout", CALL_TIMEOUT_SECONDS)
                .jdbc(url, table, mode="append", properties=props)
            )
        return count

    return with_retries(load, attempts=len(RETRY_DELAYS), delays=RETRY_DELAYS)


def read_loaded(rows_like: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The target table read back with the loaded columns."""
    return rows_like.sparkSession.read.jdbc(url, table, properties=dict(properties or {})).select(
        *[F.col(c) for c in LOADED_COLUMNS]
    )
