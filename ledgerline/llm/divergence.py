"""Compare the word use of the sources of each language.

Every (lang, source) group gives each term of its language a share, in parts per billion, with
one added to all counts. Two reports follow: how far each pair of sources of a language is
apart, summed over all terms, and the terms that a source uses more than its language does.

The second report needs only the first ranks. A term can't be among the first k of its group if
k others are at least as frequent there, no more frequent in the language, and earlier in the
alphabet. Tasks drop such terms from their part of a group; what is left, the *skyband*, is
merged in two steps and ranked exactly. So a group with most of the terms is never sorted whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.long_texts import word_lists
from ledgerline.session import cut_lineage

UNIT = 1_000_000_000
_HELD = 1_000_000
_MERGES = 64
# A term is a run of ASCII letters, as lower case, and of bytes of other characters.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_BAND = "lang string, source string, part int, term string, n long, lang_n long"


def count_terms(docs: DataFrame) -> DataFrame:
    """For each term of each (lang, source): n occurrences in ``docs`` documents. Each group
    also has a row with a null term, even if it has no terms at all."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])

    def rows(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = [*found]
            size = len(terms) + 1
            numbers = [*found.values(), 0], [*map(holders[lang, source].__getitem__, terms), 0]
            names = pa.array([*terms, None], pa.binary()).cast(pa.string())
            yield pa.record_batch([[lang] * size, [source] * size, names, *numbers], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                seen, total = set(), counts[lang, source]
                for words in word_lists(text.encode().translate(_LETTERS)):
                    total.update(words)
                    seen.update(words)
                holders[lang, source].update(seen)
            if sum(map(len, counts.values())) > _HELD:
                yield from rows(counts, holders)
                counts.clear(), holders.clear()
        yield from rows(counts, holders)

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Tasks have added up their terms already, so the rows are dealt out before they are added.
    parts = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long").repartition("lang", "source", "term")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: str, total: str, terms: str) -> Column:
    """The share of ``n`` among ``total`` occurrences of ``terms`` terms, in exact arithmetic."""
    return F.call_function("div", (F.col(n) + 1).cast("decimal(19,0)") * F.lit(UNIT), F.col(total) + F.col(terms)) + 1


def _shares(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``share`` for arrays, where ``whole`` is the sum of occurrences and terms. It takes three
    digits at a time, so that no number gets too large."""
    out, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return out + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """Of ``rows`` (term, n, lang_n), those that fewer than ``k`` others dominate."""
    if rows.num_rows <= k:
        return rows
    # No term is dominated by one that comes later in this order.
    rows = rows.sort_by([("n", "descending"), ("lang_n", "ascending"), ("term", "ascending")])
    n, low = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
    # Of terms with equal counts, each dominates all later ones.
    new = np.flatnonzero(np.append(True, (n[1:] != n[:-1]) | (low[1:] != low[:-1])))
    rows = rows.take(np.flatnonzero(np.arange(len(n)) - np.repeat(new, np.diff(np.append(new, len(n)))) < k))
    low, names = rows["lang_n"].to_numpy(), pc.rank(rows["term"].combine_chunks()).to_numpy()
    kept, lows, kept_names = [], np.empty(len(low), np.int64), np.empty(len(low), np.int64)
    for i in range(len(low)):
        size = len(kept)
        if size < k or np.count_nonzero((lows[:size] <= low[i]) & (kept_names[:size] <= names[i])) < k:
            lows[size], kept_names[size] = low[i], names[i]
            kept.append(i)
    return rows.take(kept)


def leading_terms(shares: DataFrame, k: int) -> DataFrame:
    """Of ``shares`` (lang, source, term, n, lang_n), the rows that can be among the first ``k``
    of their group."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.int32()), ("term", pa.string()), ("n", pa.int64()), ("lang_n", pa.int64())])

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size = TaskContext.get().partitionId() // _MERGES, defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for tables in held.values():
                yield from skyband(pa.concat_tables(tables), k).to_batches()
            held.clear()

        for batch in batches:
            table = pa.table([batch["lang"], batch["source"], pa.array(np.full(batch.num_rows, part, np.int32)), batch["term"], batch["n"], batch["lang_n"]], schema=schema)
            table = table.sort_by([("lang", "ascending"), ("source", "ascending")])
            groups = list(zip(table["lang"].to_pylist(), table["source"].to_pylist()))
            cuts = [0, *(i for i in range(1, len(groups)) if groups[i] != groups[i - 1]), len(groups)] if groups else [0]
            for a, b in zip(cuts, cuts[1:]):
                held[groups[a]].append(table.slice(a, b - a))
            size += batch.num_rows
            if size > _HELD:
                yield from flush()
                size = 0
        yield from flush()

    merge = lambda rows: skyband(rows, k)
    band = shares.select("lang", "source", "term", "n", "lang_n").mapInArrow(local, _BAND)
    return band.groupBy("lang", "source", "part").applyInArrow(merge, _BAND).groupBy("lang", "source").applyInArrow(merge, _BAND).drop("part")


def _pair_sums(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language, the gaps between them summed over all its terms.
    ``groups`` has the occurrences and terms of each source. It is taken to the driver: the
    result has a row for each pair of its rows, so it is by far the smaller one."""
    known = defaultdict(list)
    for row in groups.select("lang", "source", F.col("total") + F.col("terms")).collect():
        known[row[0]].append((row[1], row[2]))
    known = groups.sparkSession.sparkContext.broadcast({lang: ([s for s, _ in found], np.array([p for _, p in found], np.int64)) for lang, found in known.items()})
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch["lang"]
            for lang in pc.unique(langs).to_pylist():
                names, whole = known.value[lang]
                none = _shares(np.zeros_like(whole), whole)
                total = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                mine = batch.filter(pc.equal(langs, lang))["sources"]
                step = max(1, _HELD // len(names))
                for at in range(0, len(mine), step):
                    some = mine.slice(at, step)
                    held = some.flatten()
                    table = np.tile(none, (len(some), 1))
                    term = np.repeat(np.arange(len(some)), pc.list_value_length(some).to_numpy())
                    source = pc.index_in(held.field("source"), pa.array(names)).to_numpy()
                    table[term, source] = _shares(held.field("n").to_numpy(), whole[source])
                    for i in range(len(names)):
                        apart = table[:, i : i + 1] - table
                        total[i] += (apart * apart // table).sum(axis=0)
        for lang, total in sums.items():
            names = known.value[lang][0]
            for i, name in enumerate(names):
                yield pa.record_batch([[lang] * len(names), [name] * len(names), names, total[i]], schema=schema)

    sums = kept.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long")
    return sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language of ``docs`` (text, lang, source).

    Terms are runs of letters (all characters beyond ASCII count as such), A-Z as lower case; a
    language keeps those of at least ``least_docs`` of its documents. With p and q as the shares
    of a term in two groups, their gap is (p - q) ** 2 / q, rounded down. Returns lang, source,
    part, item, value and rank (by value, then item):

    - part ``pair``: the gaps to each other source of the language, summed over all terms;
    - part ``term``: the gap to the whole language of each term that the source uses more often
      than it, the first ``top`` only.

    Nulls count as empty texts, which are a language and a source of their own. Repeated rows
    count each time. A language without kept terms has pairs with value 0. An empty table gives
    no rows. Other columns are not read."""
    counts = cut_lineage(count_terms(docs), "terms")
    # A row for each term of a language, with at most one entry for each of its sources.
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = cut_lineage(kept.where(F.col("docs") >= least_docs), "kept-terms")
    used = kept.select("lang", "term", "lang_n", F.inline("sources"))

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = cut_lineage(groups.na.fill(0, ["total", "terms", "lang_total"]), "sources")

    p, q = F.col("p"), F.col("q")
    shares = used.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
    sums = _pair_sums(kept, groups.where("terms > 0"))
    other = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(other, "lang").where("source != item").join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    first = leading_terms(shares.where(p > q), top).join(groups, ["lang", "source"])
    first = first.withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")}).withColumn("value", gap(p, q))
    terms = first.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return pairs.union(terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of each language of ``documents``."""
    return compare_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
