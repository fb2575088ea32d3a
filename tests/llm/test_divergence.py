import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerline.llm.divergence import compare_sources, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    counts, holders, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(words)
        holders[lang].update(set(words))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in holders[lang].items() if n >= least]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(gap(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in "abcxyzé" for b in ["", "q", "Z", "ß", "\U0001f600", "ﬁ"]]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for _ in range(n):
        text = rng.choice([" ", "-", "1", "\n"]).join(rng.choices(words, weights, k=rng.choice([0, 1, 5, 40])))
        rows.append((text, rng.choice(["en", "en", "de", "", None]), rng.choice(["a", "a", "b", "é", "c", None])))
    return [*rows, (None, "en", "without text"), ("rare", "fr", "a"), ("rarer", "fr", "b"), (None, None, None)]


@pytest.mark.parametrize("seed, n, least, top", [(1, 60, 3, 200), (2, 200, 3, 4), (3, 150, 1, 9)])
def test_equals_brute_force(spark, seed, n, least, top):
    rows = made_up_rows(seed, n)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int").repartition(6)
    got = [tuple(r) for r in compare_sources(docs, least, top).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, least, top)
    assert compare_sources(docs.limit(0)).collect() == []


@pytest.mark.parametrize("k", [1, 3, 20])
def test_skyband_keeps_what_fewer_than_k_dominate(k):
    rng = random.Random(k)
    rows = [(f"{x}", rng.randrange(1, 12), rng.randrange(12)) for x in rng.sample(range(1000), 300)]
    beats = lambda a, b: a != b and a[1] >= b[1] and a[2] <= b[2] and a[0] <= b[0]
    got = skyband(pa.table(dict(zip(("term", "n", "lang_n"), map(list, zip(*rows))))), k).to_pylist()
    assert {tuple(r.values()) for r in got} == {b for b in rows if sum(beats(a, b) for a in rows) < k}
