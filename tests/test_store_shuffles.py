"""Rows that a step leaves as they are aren't shuffled for it."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.channels import classify_channels
from ledgerline.operators.staged import staged_outcomes, staged_summary
from ledgerline.plans.corrections import apply_corrections
from ledgerline.plans.store import Store
from ledgerline.schemas import BATCH_SCHEMA, RECORD_SCHEMA, STAGED_SCHEMA, TRANSACTION_SCHEMA
from ledgerline.session import run_folder

DAY = datetime(2026, 1, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def loaded(spark) -> Store:
    store = Store(spark, run_folder(spark, "shuffles"))
    rows = [("t1", "m1", DAY, 1, DAY, "b1"), ("t2", "m2", DAY, 2, DAY, "b1"), ("t3", "M1 ", DAY, 3, DAY, "b2")]
    values = spark.createDataFrame([(*r[:3], None, *r[4:]) for r in rows], TRANSACTION_SCHEMA)
    store.write_transactions(values.withColumn("transaction_amount", F.lit(1).cast("decimal(18,2)")))
    return store


def test_new_batches_leave_stored_rows_in_place(spark):
    store = loaded(spark)
    new = spark.createDataFrame([("b3",)], "batch_id string")
    assert "Exchange" not in plan(store.stored(exclude_batches=new))
    again = spark.createDataFrame([("b1",), ("b3",)], "batch_id string")
    assert [r.transaction_key for r in store.stored(exclude_batches=again).collect()] == ["T3"]


def test_erasing_a_member_joins_nothing(spark, monkeypatch):
    store, written = loaded(spark), {}
    materialize = Store.materialize

    def noted(self, df, name):
        written[name] = plan(df)
        return materialize(self, df, name)

    monkeypatch.setattr(Store, "materialize", noted)
    store.erase_member("m1")
    assert "Exchange" not in written["rest"]
    assert [r.transaction_id for r in store.transactions().collect()] == ["t2"]


def test_versions_take_one_shuffle(spark, monkeypatch):
    store, written = loaded(spark), {}
    materialize = Store.materialize

    def noted(self, df, name):
        written[name] = plan(df)
        return materialize(self, df, name)

    monkeypatch.setattr(Store, "materialize", noted)
    assert apply_corrections(store).count() == 3
    assert written["versions"].count("Exchange hashpartitioning(transaction_key") == 1


def test_channels_join_no_typed_records(spark):
    """An earlier staged row takes the key of a typed record, a later one doesn't."""
    at = [(b, None, None, datetime(2026, 1, d)) for b, d in (("s1", 2), ("t1", 3), ("s2", 4))]
    one = {"seq": 0, "member_id": "m", "transaction_date": DAY, "transaction_amount": None}
    typed = spark.createDataFrame([{**one, "seq": i, "batch_id": "t1", "transaction_id": x} for i, x in enumerate(("a", "b"))], RECORD_SCHEMA)
    typed = typed.withColumn("transaction_amount", F.lit(1).cast("decimal(38,18)"))
    staged = spark.createDataFrame([{**one, "batch_id": b, "transaction_id": x} for b, x in (("s1", "A"), ("s2", "B"))], STAGED_SCHEMA)
    staged = staged.withColumn("transaction_amount", F.lit(1).cast(staged.schema["transaction_amount"].dataType))
    found = classify_channels(typed, staged, spark.createDataFrame(at, BATCH_SCHEMA), None)
    assert {(r.batch_id, r.transaction_id): r.outcome for r in found.collect()} == {
        ("s1", "A"): "INSERTED", ("t1", "a"): "DUPLICATE_INTER", ("t1", "b"): "INSERTED", ("s2", "B"): "DUPLICATE_INTER"
    }
    # A plan that hasn't run is listed once. Both joins are for staged rows.
    assert plan(found.select("*")).count("Join ") == 2


def test_staged_rows_take_one_shuffle(spark):
    # Made-up rows: repeats within a batch and between batches, padded IDs, whole copies, a row that doesn't fit.
    ids = [("b2", "t1", 1), ("b1", "T1 ", 2), ("b1", "t1", 3), ("b1", " t1", 4), ("b1", "t2", 5), ("b1", "t2", 5), ("b2", "t3", 6), ("b2", "t4", None)]
    staged = spark.createDataFrame([(b, i, "m", DAY, None if a is None else Decimal(a)) for b, i, a in ids], STAGED_SCHEMA)
    clocks = spark.createDataFrame([("b1", "http", "c", DAY), ("b2", "http", "c", DAY)], BATCH_SCHEMA)
    stored = spark.createDataFrame([("t3",)], "transaction_id string")
    assert plan(staged_outcomes(staged, clocks, None)).count("Exchange hashpartitioning(transaction_key") == 1
    found, busy = (sorted(map(str, staged_outcomes(staged, clocks, stored, n).collect())) for n in (1_000, 1))
    assert found == busy
    counts = {r.batch_id: tuple(r)[1:] for r in staged_summary(staged_outcomes(staged, clocks, stored)).collect()}
    assert counts == {"b1": (5, 0, 2, 0, 3), "b2": (3, 1, 0, 2, 0)}


def test_stored_files_are_packed_tightly(spark):
    names = [f.rsplit("/", 1)[-1] for f in loaded(spark).keyed_transactions().inputFiles()]
    assert names and all(".zstd." in name for name in names)
