import random
import re

import pytest

from ledgerline.llm.ngram_join import components, drop_near_copies, link_similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text, size):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def smallest(nodes, links):
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in nodes}


def made_up_rows(seed):
    rng = random.Random(seed)
    rows, vocabulary = [], [f"w{i}" for i in range(60)]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 8, 40, 120]))]
        for _ in range(rng.choice([1, 2, 12])):
            w = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                w[rng.randrange(len(w))] = rng.choice(vocabulary)
            rows.append((len(rows) * 2, rng.choice([" ", "\n "]).join(w).replace("w1", rng.choice("wW") + "1")))
    return [*rows, (1001, None), (1003, ""), (1005, " "), (1007, "long word " * 30_000)]


@pytest.mark.parametrize("seed, size, percent", [(1, 4, 85), (2, 4, 85), (3, 5, 80), (4, 2, 60)])
def test_equals_brute_force(spark, seed, size, percent):
    rows = made_up_rows(seed)
    sets = {i: grams(t, size) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest(sets, links)
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, percent).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), expected[i]) for i in sets)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 400), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, 300: 200, 400: 200}


def test_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(3, text, "a"), (2, text + " more", "b"), (9, "something else", "c"), (10, None, "d"), (None, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert {r.component_id for r in drop_near_copies(spark, docs, "").collect()} == {"b", "c", "d", "e"}
    assert drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_keeps_one_row_of_repeated_and_unnamed_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(4, text), (4, text), (7, text + " more"), (None, text), (None, "alone here"), (None, "alone here"), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(4, text), (None, "alone here"), (8, "")], key=str)
