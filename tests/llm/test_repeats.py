import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import repeats
from ledgerline.llm.substring_dedup import remove_repeated_passages
from ledgerline.llm.suffix_dedup import remove_long_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, size):
    """Every window of every document against all windows, word for word."""
    first, split = {}, [(i, WORD.findall(t or "")) for i, t in rows]
    for i, w in split:
        i = 2**63 - 1 if i is None else i
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - size + 1):
            if first[tuple(w[k : k + size])] < (2**63 - 1 if i is None else i):
                gone.update(range(k, k + size))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def made_up_rows(seed, n=120):
    """Texts made up for the test from few words, with shared passages, runs, odd white
    space, nulls, repeated rows and one long text."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(12)] + ["ä", "日本", "x y"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(5, 40))] for _ in range(6)] + [["a"] * 30]
    rows = []
    for i in range(n):
        w = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            cut = rng.randint(0, len(p) - 1)
            w += rng.choice([p, p[cut:], p[:cut], [rng.choice(vocabulary) for _ in range(rng.randint(0, 9))]])
        rows.append((i, rng.choice([" ", "\n", "\t ", "  "]).join(w)))
    rows += [(n, None), (n + 1, ""), (n + 2, " \n"), (None, rows[5][1]), (7, rows[7][1]), (n + 3, " ".join(vocabulary * 400))]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("operator, size", [(remove_repeated_passages, 13), (remove_long_repeats, 12), (remove_repeated_passages, 4)])
def test_equals_brute_force(spark, monkeypatch, seed, operator, size):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 30)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("x")).repartition(5)
    got = operator(docs, size).collect()
    assert all(r.block == "x" for r in got)
    found = sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(WORD.findall(r.text or ""))) for r in got)
    assert found == sorted((str(i), n, gone, text) for i, n, gone, text in expected(rows, size))


def test_keeps_spacing_and_nulls(spark):
    text = "one  two\nthree four five six"
    rows = [(1, text), (2, f"Start\t{text}\n\nend  here"), (3, None)]
    got = {r.doc_id: r.text for r in remove_long_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()}
    assert got == {1: text, 2: "Start\tend  here", 3: None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0


def test_digest_of_the_rest(spark, tmp_path):
    from ledgerline.llm.substring_dedup import repeated_passages

    rows = [(i, t) for i, t in made_up_rows(3) if i is not None]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in repeated_passages(spark, str(tmp_path)).collect())
    assert got == sorted((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in expected(rows, 13))


def test_two_copies_behind_doubled_words(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_ROWS", 100)
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for i in range(600):  # made-up texts; two share a passage, whose first or last word one of them doubles
        passage = [word() for _ in range(rng.choice([13, 13, 14, 20]))]
        if i % 5 == 0:
            passage[1:3] = passage[:1] * 2
        around = [[word() for _ in range(rng.randint(0, 4))] for _ in range(4)]
        rows.append((2 * i, " ".join(around[0] + passage + around[1])))
        rows.append((2 * i + 1, " ".join(around[2] + passage[:1] * rng.randint(0, 2) + passage + passage[-1:] * rng.randint(0, 2) + around[3])))
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 13).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in got) == expected(rows, 13)
