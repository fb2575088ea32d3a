"""The layout of the store's tables: few files, whole replacement, lookups that skip data."""

import glob

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.functions import member_key, transaction_key
from ledgerline.plans.store import Store
from ledgerline.session import run_folder
from ledgerline.sources.tables import Tables


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


def made_up_rows(spark, batches, each):
    return spark.range(batches * each).select(
        F.format_string("T-%07d", F.col("id")).alias("transaction_id"),
        F.format_string("M-%05d", F.col("id") * 7919 % 20011).alias("member_id"),
        F.lit("2026-01-02 03:04:05").cast("timestamp_ntz").alias("transaction_date"),
        (F.col("id") % 100).cast("decimal(18,2)").alias("transaction_amount"),
        F.lit("2026-01-03 00:00:00").cast("timestamp_ntz").alias("inserted_at"),
        F.format_string("b-%05d", F.floor(F.col("id") / each)).alias("batch_id"),
    )


def rows_read(df):
    """How many rows the scan of a table gave on after skipping what can't match."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    total, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            nodes.append(node.executedPlan())
        if node.nodeName().startswith("Scan"):
            total += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_many_small_batches_fill_few_files(spark):
    store = Store(spark, run_folder(spark, "test-layout"))
    store.write_transactions(made_up_rows(spark, 5_000, 2))
    assert store.transactions().count() == 10_000
    assert len(glob.glob(f"{store.transactions_path.removeprefix('file:')}/*/*.parquet")) <= 8


def test_a_batch_is_replaced_whole(spark):
    store = Store(spark, run_folder(spark, "test-layout"))
    rows = made_up_rows(spark, 40, 10)
    store.write_transactions(rows)
    some = rows.where("batch_id in ('b-00003', 'b-00004')")
    fewer = some.where("transaction_id < 'T-0000035'")
    store.write_transactions(fewer, some.select("batch_id"))
    expected = rows.where("batch_id not in ('b-00003', 'b-00004')").union(fewer)
    assert rows_of(store.transactions()) == rows_of(expected)
    store.write_transactions(rows.limit(0), rows.select("batch_id"))
    assert store.transactions().count() == 0
    store.write_transactions(rows)
    assert rows_of(store.transactions()) == rows_of(rows)


def test_lookups_skip_data_and_equal_a_full_search(spark):
    store = Store(spark, run_folder(spark, "test-layout"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files from little data
    try:
        store.write_transactions(made_up_rows(spark, 400, 100))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    every = store.transactions()
    n = every.count()
    for found, same in (
        (store.find_transaction(" t-0012345\t"), every.where("transaction_id = 'T-0012345'")),
        (store.find_member("m-00017"), every.where("member_id = 'M-00017'")),
        (store.find_batch("b-00123"), every.where("batch_id = 'b-00123'")),
    ):
        assert rows_of(found) == rows_of(same) != []
        assert 0 < rows_read(found) < n


@pytest.mark.parametrize("given", [{}, {"transaction_id": "no such ID", "member_id": " m20000001 ", "batch_id": "none"}])
def test_lookup_job_equals_a_search_of_all_rows(spark, odd, given):
    t = Tables(spark, odd)
    new = jobs.ingest_stream(spark, odd)
    table = t.ledger.select(*jobs.STORED_VALUES).unionByName(new)
    keys = table.select("*", transaction_key("transaction_id").alias("t"), member_key("member_id").alias("m"))
    most = lambda c: keys.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first()[0]
    wanted = (
        ("transaction", "t", given["transaction_id"].upper() if given else most("t")),
        ("member", "m", given["member_id"].strip().upper() if given else most("m")),
        ("batch", "batch_id", given["batch_id"] if given else most("batch_id")),
    )
    expected = []
    for name, column, value in wanted:
        expected += rows_of(keys.where(F.col(column) == value).select(F.lit(name), *jobs.STORED_VALUES[1:], "batch_id"))
    assert rows_of(jobs.stored_layout_lookup(spark, odd, **given)) == sorted(expected)
