import hashlib
import random

import pytest

from ledgerline.llm.merkle import audit_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of a small tree, and for each leaf what is before and after it on each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(("".join(nodes[i - i % 2 : i]), "".join(nodes[i + 1 : i - i % 2 + 2])))
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def expected(rows, received):
    groups, subroots, out = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode())), [], []
    members = {g: sorted(((r[0] is not None, r[0] or 0, leaf(r), leaf(t), r[0]) for r, t in zip(rows, received) if r[2] == g)) for g in groups}
    trees = {g: climb([m[2] for m in members[g]]) for g in groups}
    root, above = climb([trees[g][0] for g in groups])
    for g, rest in zip(groups, above):
        for m, path in zip(members[g], trees[g][1]):
            node = m[3]
            for before, after in path + rest:
                node = sha(before, node, after)
            out.append((m[4], m[2], trees[g][0], root, sha(*(x for pair in path + rest for x in pair)), node, node == root))
    return out


def made_up_rows(seed, n):
    rng = random.Random(seed)
    langs = ["en"] * 12 + ["de", "", "é", "\U0001f600", "ﬁ", None]
    ids = rng.sample(range(-50, 10 * n), n)
    return [(i, rng.choice(["a", "", None]), rng.choice(langs), rng.choice([None, 3, 70]), rng.choice([None, "", "tëxt", "x" * 1000])) for i in ids]


@pytest.mark.parametrize("seed, n, height", [(1, 1, 12), (2, 90, 12), (3, 90, 2), (4, 300, 1), (5, 129, 3)])
def test_equals_one_small_tree(spark, seed, n, height):
    rows = made_up_rows(seed, n)
    received = [(i, s, g, c if c is None or i % 3 else c + 1, t) for i, s, g, c, t in rows]
    table = [(*r, t[3], "clash") for r, t in zip(rows, received)]
    docs = spark.createDataFrame(table, "doc_id long, source string, lang string, n_chars int, text string, seen int, tree string").repartition(4)
    got = audit_rows(docs, COLUMNS, {"n_chars": "seen"}, height=height).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, received))


def test_null_keys_repeated_rows_and_no_rows(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "x"), (None, None, None, None, None), (7, "a", "en", 1, "x"), (7, "a", "en", 1, "x"), (7, "b", "en", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    got = audit_rows(docs, COLUMNS, {}, height=1).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows, rows), key=key)
    assert all(r.verified for r in got)
    assert audit_rows(docs.limit(0), COLUMNS, {}).collect() == []


def test_finds_a_row_received_without_its_text(spark):
    docs = spark.range(40).selectExpr("id as doc_id", "'t' as text", "if(id = 5, null, 't') as got", "'en' as lang")
    found = audit_rows(docs, ["doc_id", "text"], {"text": "got"}, height=2).where("not verified").collect()
    assert [r.doc_id for r in found] == [5]
