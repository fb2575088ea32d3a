import hashlib
import random

import pytest

from ledgerline.llm import order_minhash


def made_up_rows(n=300):
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(500)]
    rows = [(i * 3, " ".join(rng.choice(words) for _ in range(rng.choice([0, 1, 4, 30, 200])))) for i in range(n)]
    return [*rows, (7, None), (6, rows[2][1]), (6, rows[2][1]), (None, "no id"), (n * 5, "a b c d e f " * 20_000)]


@pytest.mark.parametrize("rows_in_range", [10, 1000])
def test_edits_and_likeness(spark, monkeypatch, rows_in_range):
    monkeypatch.setattr(order_minhash, "_RANGE_ROWS", rows_in_range)
    rows = sorted(((i, t or "") for i, t in made_up_rows()), key=lambda r: (-1 if r[0] is None else r[0], r[1]))
    expected = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        k = len(text) // 4
        expected.append((str(i), len(text), hashlib.sha256((text[: len(text) - k] + after[:k]).encode()).hexdigest()))
    got = order_minhash.compare_edits(spark.createDataFrame(made_up_rows(), "doc_id long, text string").repartition(7)).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    by_text = {}
    for r in got:
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        by_text.setdefault((r.n_chars, r.fingerprint), r)
    long = [r for r in got if 800 < r.n_chars < 5000]
    assert len(long) > 30 and sum(r.near_edited for r in long) / len(long) > 0.35
    assert sum(r.near_next for r in long) / len(long) < 0.02
    twice = [r for r in got if r.doc_id == 6]
    assert len(twice) == 3 and len({r.fingerprint for r in twice}) == 1


def test_order_matters(spark):
    words = [f"w{i}" for i in range(400)]
    moved = words[200:] + words[:200]
    rows = order_minhash.compare_edits(spark.createDataFrame([(1, " ".join(words)), (2, " ".join(moved))], "doc_id long, text string")).collect()
    assert 0.2 < rows[0].near_next < 0.8  # the same content in another order


def test_empty_table(spark):
    assert order_minhash.compare_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_are_shuffled_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = order_minhash.compare_edits(spark.createDataFrame(made_up_rows(20), "doc_id long, text string"))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("REPARTITION_BY_NUM") == 2 and plan.count("ReusedExchange") == 1
