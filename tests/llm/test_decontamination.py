import random

from ledgerline.llm import decontamination
from ledgerline.llm.decontamination import common_in_order, drop_leaks, find_leaks, without_leaks, word_counts


def test_common_in_order():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_in_order(a, b) == table[-1][-1]


def test_finds_reworded_items(spark, tmp_path):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    items = [[rng.choice(words) for _ in range(rng.randint(12, 50))] for _ in range(30)]
    rows = []
    for i in range(400):  # made-up texts; every fourth has an item with some words changed
        text = [rng.choice(words) for _ in range(rng.randint(0, 200))]
        if i % 4 == 0:
            item = [w if rng.random() > 0.1 else rng.choice(words) for w in items[i % 30]]
            at = rng.randint(0, len(text))
            text[at:at] = item
        rows.append((i, " ".join(text).upper(), "x"))
    rows += [(1001, None, "x"), (1002, "", "x"), (None, "w1 w2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "w1")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    expected = {(i, i % 30) for i in range(0, 400, 4)}
    assert not got - expected and len(got) >= 0.9 * len(expected)
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert drop_leaks(spark, docs, str(tmp_path)).count() == len(rows) - len(got)
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_finds_an_item_that_a_third_of_all_texts_hold(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    item = " ".join(rng.sample(words, 25))
    rows = []
    for i in range(300):  # made-up texts
        text = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(2)]
        rows.append((i, f" {item} ".join(text) if i % 3 == 0 else " ".join(text)))
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.likeness) for r in got.collect()) == [(i, 1.0) for i in range(0, 300, 3)]


def test_finds_items_of_any_length(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    items = [[rng.choice(words) for _ in range(n)] for n in (4, 5, 7, 8, 10, 20, 40, 130, 400, 1500)]
    rows, expected = [], set()
    for i in range(200):  # made-up texts; every other one has an item, as it is or with two words in five changed
        number, text = i // 2 % len(items), [rng.choice(words) for _ in range(rng.randint(0, 300))]
        item = list(items[number])
        if i % 3 == 0 and len(item) >= 8:
            answer = max(2, len(item) // 4)
            changed = rng.sample(range(len(item) - answer), len(item) * 2 // 5)
            item = [f"new{k}" if k in changed else w for k, w in enumerate(item)]
        if i % 2 == 0:
            at = rng.randint(0, len(text))
            text[at:at] = item
            expected.add((i, number))
        rows.append((i, " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected


def test_rows_without_id_are_judged_by_their_own_text(spark):
    item = "which of these made up rivers flows north past the old salt mill answer the brannet"
    docs = spark.createDataFrame([(None, f"so {item} then"), (None, "clean"), (5, item), (5, "clean too"), (6, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(str(r.text) for r in without_leaks(docs, benchmark).collect()) == ["None", "clean", "clean too"]


def test_words_of_all_documents_are_counted(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('same W', id % 7) as text")
    counts = word_counts(docs)
    assert counts.sum() == 24_000 and counts.max() >= 12_000


def test_filtering_looks_up_the_words_that_are_rare_in_all_documents(spark, tmp_path, monkeypatch):
    seen = []
    prepare = decontamination._prepare
    monkeypatch.setattr(decontamination, "_prepare", lambda names, lists, counts, share: seen.append(counts) or prepare(names, lists, counts, share))
    spark.createDataFrame([(1, "one two three four five")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.range(12_000).selectExpr("id as doc_id", "'made up' as text")
    assert drop_leaks(spark, docs, str(tmp_path)).count() == 12_000
    assert seen[0].sum() == 24_000
