import random

from ledgerline.llm.url_filters import RULES, judge_urls


def plain(url):
    """Host, path and rule of a url, without Spark."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", "", None
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r, _ in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    urls = ["http://A.Example.NET/en/1", "https://example.net/de/x?y=/en/", "http://net", "http://net?a", "http://badexample.com/de/1", "http://x.example.com/de/", "http://www.b.org/fr/1#top", None, "no scheme/en/", "", "a://b://c.net/d", "http://x.net:80/a"]
    docs = spark.createDataFrame([(i, u, None, "kept") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, bad int, rule string")
    got = judge_urls(docs, RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == [plain(u) for u in [*urls, urls[0]]]
    assert all(r.verdict == dict(RULES).get(r.rule, "allow") for r in got)


def test_bad_branch_is_rejected(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):  # made up: one section of one host is mostly bad
        section = rng.choice(["news", "wiki", "promo"])
        bad = int(rng.random() < (0.95 if section == "promo" else 0.05))
        rows.append((i, f"http://h{i % 2}.example/{section if i % 2 else 'x'}/{i}", bad if rng.random() < 0.5 else None, "promo" if i % 2 and section == "promo" else ""))
    got = judge_urls(spark.createDataFrame([(a, b, c if a % 2 else (0 if c is not None else None), d) for a, b, c, d in rows], "page_id long, url string, bad int, kind string"), []).collect()
    assert len(got) == len(rows)
    assert {(r.kind, r.verdict) for r in got} == {("promo", "block"), ("", "allow")}


def test_branch_among_small_ones(spark):
    # Made up: one section differs from many others that have a few pages each.
    rows = [(f"http://{host}.example/{'promo' if i < 500 else f'user{i // 5}'}/{i}", int((i < 500) == (host == "a")), host) for host in "ab" for i in range(2000)]
    got = judge_urls(spark.createDataFrame(rows, "url string, bad int, name string"), []).collect()
    assert {(r.bad, r.verdict) for r in got} == {(1, "block"), (0, "allow")}


def test_branch_far_down(spark):
    # Made up: pages differ in the seventh segment only.
    rows = [(f"http://a.example/1/2/3/4/5/6/{'promo' if i % 4 == 0 else 'news'}/{i}", int(i % 4 == 0)) for i in range(800)]
    got = judge_urls(spark.createDataFrame(rows, "url string, bad int"), []).collect()
    assert {(r.bad, r.verdict) for r in got} == {(1, "block"), (0, "allow")}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string, bad int"), RULES).count() == 0
