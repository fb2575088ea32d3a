"""Approximate reports, cheap enough to run over all inbound data.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), which are built
per partition and merged, so a busy month or member costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import is_blank, member_key
from ledgerline.operators.classify import checked_records

# Relative standard error of the distinct-count sketch; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_members(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Per calendar month of the batch's arrival: estimated distinct member keys among
    valid records, and the exact number of those records."""
    valid = checked_records(records, batches).where(F.col("error").isNull())
    return (
        valid.select(
            F.trunc(F.to_date("received_at"), "month").alias("month"),
            member_key("member_id").alias("mk"),
        )
        .groupBy("month")
        .agg(
            F.approx_count_distinct("mk", rsd=DISTINCT_RSD).alias("members"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def approx_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Per calendar month of the transaction date: row count and the approximate
    median, 90th and 99th percentile of stored amounts."""
    q = F.percentile_approx("transaction_amount", QUANTILES, QUANTILE_ACCURACY)
    out = (
        txns.groupBy(F.trunc(F.to_date("transaction_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
    )
    return out.select(
        "month",
        "transactions",
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_heavy_members(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Member keys holding at least ``min_share`` of all inbound records, with their
    record count and share.

    Counts per member are exact: the aggregate is combined map-side, so its shuffle
    carries one row per member per task, and a member with a third of all rows costs
    no more than any other. The total is one extra count over a single column.
    """
    total = records.count()
    if total == 0:
        return records.sparkSession.createDataFrame([], "member_key string, records bigint, share double")
    counts = (
        records.where(~is_blank("member_id"))
        .groupBy(member_key("member_id").alias("member_key"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counts.where(F.col("records") >= F.lit(min_share * total)).select(
        "member_key", "records", (F.col("records") / F.lit(float(total))).alias("share")
    )
