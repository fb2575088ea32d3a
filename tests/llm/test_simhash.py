import random
import re

import pytest
from test_ngram_join import smallest
from xxhash import xxh64_intdigest

from ledgerline.llm.simhash import link_fingerprints, near_fingerprints, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [1, 7, 1 << 20])
def test_fingerprint_of_odd_texts(part):
    texts = [None, "", " \n", "one", "One two", "a b c", "A\tb\x0bc d", "É é x y z ß", "to be or not to be or not to be", "x " * 500]
    assert [simhash(t, part=part) for t in texts] == [plain(t) for t in texts]


@pytest.mark.parametrize("seed, distance", [(1, 0), (2, 1), (3, 2), (4, 3), (5, 5), (6, 7)])
def test_finds_every_near_pair(spark, seed, distance):
    rng = random.Random(seed)
    found = {0, 2**64 - 1, 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(12):
            found.add(x)
            for bit in rng.sample(range(64), rng.randint(0, distance + 1)):
                x ^= 1 << bit
    signed = lambda x: x - 2**64 if x >> 63 else x
    expected = {tuple(sorted((signed(a), signed(b)))) for a in found for b in found if a < b and (a ^ b).bit_count() <= distance}
    got = near_fingerprints(spark.createDataFrame([(signed(x),) for x in found], "fingerprint long"), distance).collect()
    assert {tuple(r) for r in got} == expected


def test_components_equal_brute_force(spark):
    rng, rows = random.Random(9), []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([2, 5, 60, 300]))]
        for _ in range(15):
            rows.append((len(rows) * 3, " ".join(words)))
            words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
    rows += [(5, None), (4, ""), (8, " ")]
    marks = {i: plain(t) for i, t in rows}
    expected = smallest(marks, [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3])
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(5)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in link_fingerprints(docs).collect()} == {i: (f"{marks[i]:016x}", expected[i]) for i in marks}


def test_missing_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "another text of some words"), (3, "a b c d"), (3, "a b c d"), (2, "a b c d"), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in link_fingerprints(docs).collect()), key=str)
    assert got == sorted([(None, 2), (None, None), (3, 2), (3, 2), (2, 2), (9, 9)], key=str)
    assert link_fingerprints(docs.limit(0)).collect() == []
