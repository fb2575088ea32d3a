"""Find benchmark items in documents, reworded ones too, by the words they share in order.

Documents are read in windows whose length follows the item's. An item leaks if enough of its
words stand in one window in the same order, and enough of those of its last part, the answer.

Comparing every window with every item would take too long, so only windows with some of the
item's rarest words are compared. The rarest words are so many that a leak can't do without
them: of ``n`` words that must hold ``m`` in common, any ``n - m + k`` have ``k`` in common.
How often words occur in all documents decides which ones are looked up, and an item is found
however many documents hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, in_parts, words

# Items with fewer words must stand in a text word for word: parts of them occur by chance.
_SHORT = 8
_ITEMS = 20_000
_TERMS = 1 << 16


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words with each hashed number occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_TERMS, np.int64)
        for batch in in_parts(batches):
            total += np.bincount(_terms(words(batch["text"], lower=True).hashes), minlength=_TERMS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    counts = np.zeros(_TERMS, np.int64)
    for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r.term] = r.n
    return counts


def places_of(item: list[int]) -> dict[int, int]:
    """For each word of an item the places where it stands, as bits."""
    places: dict[int, int] = {}
    for i, x in enumerate(item):
        places[x] = places.get(x, 0) | 1 << i
    return places


def common_in_order(item: list[int], passage: list[int], places: dict[int, int] | None = None) -> int:
    """The length of the longest common subsequence, a bit for each word of the item."""
    places = places_of(item) if places is None else places
    full = (1 << len(item)) - 1
    row = full
    for x in passage:
        if x in places:
            hit = row & places[x]
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


@dataclass
class _Items:
    """Items with what decides about them, and the looked-up words in order of their hashes,
    each with the item it belongs to."""

    names: list[int]
    lists: list[list[int]]
    need: np.ndarray  # words in common
    rare: np.ndarray  # looked-up words in common
    step: np.ndarray  # from one window to the next
    length: np.ndarray  # of a window
    keys: np.ndarray
    owners: np.ndarray


def _prepare(names: list[int], lists: list[np.ndarray], counts: np.ndarray, in_order: float) -> _Items:
    size = np.array([len(x) for x in lists], np.int64)
    need = np.array([n if n < _SHORT else max(1, math.ceil(in_order * n - 1e-9)) for n in size.tolist()], np.int64)
    rare = np.maximum(1, need // 3)
    step = np.maximum(1, size // 8)
    # A reworded item may be half as long again, wherever it starts between two windows.
    length = np.where(size < _SHORT, size, size + size // 2 + step - 1)
    picked = [np.unique(x[np.argsort(counts[_terms(x)], kind="stable")[: n - m + k]]) for x, n, m, k in zip(lists, size, need, rare)]
    keys = np.concatenate([np.zeros(0, np.uint64), *picked])
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in picked])
    order = np.argsort(keys, kind="stable")
    return _Items(names, [x.tolist() for x in lists], need, rare, step, length, keys[order], owners[order])


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for each entry, ``size`` numbers each."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def candidates(text: Words, items: _Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and first word of each window with enough looked-up words of the item."""
    none = np.zeros(0, np.int64)
    known = np.zeros(_TERMS, bool)
    known[_terms(items.keys)] = True
    at = np.flatnonzero(known[_terms(text.hashes)])
    low, high = (np.searchsorted(items.keys, text.hashes[at], side=s) for s in ("left", "right"))
    item, word = items.owners[_ranges(low, high - low)], np.repeat(at, high - low)
    if not len(item):
        return none, none, none
    order = np.argsort(item, kind="stable")
    item, word = item[order], word[order]
    of = np.searchsorted(text.first, word, side="right") - 1
    last = np.arange(len(item)) + items.rare[item] - 1
    inside = np.minimum(last, len(item) - 1)
    close = (last < len(item)) & (item[inside] == item) & (of[inside] == of) & (word[inside] - word < items.length[item])
    item, of, begin, end = item[close], of[close], word[close], word[inside][close]
    # All windows from the first that reaches the last of these words to the last that has the first.
    start, step = text.first[of], items.step[item]
    least = np.maximum(0, -((start + items.length[item] - 1 - end) // step))
    many = np.maximum(0, (begin - start) // step - least + 1)
    windows = np.stack([np.repeat(of, many), np.repeat(item, many), np.repeat(start, many) + _ranges(least, many) * np.repeat(step, many)])
    if not windows.shape[1]:
        return none, none, none
    windows = windows[:, np.lexsort(windows[::-1])]
    return tuple(windows[:, np.append(True, (np.diff(windows) != 0).any(axis=0))])


def _item_blocks(docs: DataFrame, benchmark: DataFrame, in_order: float) -> Iterator[Broadcast]:
    """The items of ``benchmark``, prepared for the search, in blocks of limited size."""
    counts = word_counts(docs)
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").collect()
    for start in range(0, max(1, len(rows)), _ITEMS):
        block = rows[start : start + _ITEMS]
        split = words(pa.array([r.text for r in block], pa.string()), lower=True)
        keep = np.flatnonzero(split.counts >= 4).tolist()
        yield docs.sparkSession.sparkContext.broadcast(
            _prepare([block[i].item_id for i in keep], [split.hashes[split.first[i] : split.first[i + 1]] for i in keep], counts, in_order)
        )


def _leaks_in(column: pa.Array, items: _Items, places: dict[int, dict[int, int]], answer: float) -> dict[tuple[int, int], float]:
    """The likeness of each (text, item) of a column of texts where the item leaks. ``places``
    keeps what was worked out for an item."""
    text = words(column, lower=True)
    best: dict[tuple[int, int], float] = {}
    for doc, i, a in zip(*(x.tolist() for x in candidates(text, items))):
        if best.get((doc, i), 0) == 1:
            continue
        item, need = items.lists[i], int(items.need[i])
        if i not in places:
            places[i] = places_of(item)
        passage = text.hashes[a : min(a + int(items.length[i]), int(text.first[doc + 1]))].tolist()
        if sum(map(places[i].__contains__, passage)) < need:
            continue
        same = common_in_order(item, passage, places[i])
        last = item[-max(2, len(item) // 4) :]
        if same >= need and common_in_order(last, passage) >= answer * len(last):
            best[doc, i] = max(same / len(item), best.get((doc, i), 0))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, in_order: float = 0.6, answer: float = 0.5) -> DataFrame:
    """doc_id, item_id and likeness (the share of the item's words found in order, the best
    of all windows) for each item of ``benchmark`` (item_id, text) that leaks into a
    document (doc_id, text). Null and empty texts leak nothing; items of fewer than four
    words are left out, as they occur by chance."""
    kind = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("likeness", pa.float64())])
    found = None
    for shared in _item_blocks(docs, benchmark, in_order):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, places = shared.value, {}
            for batch in in_parts(batches, 500):
                best = _leaks_in(batch["text"], items, places, answer)
                ids = batch["doc_id"].to_pylist()
                columns = [[ids[d] for d, _ in best], [items.names[i] for _, i in best], list(best.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], schema=kind)

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, likeness double")
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leak of ``benchmark`` into ``documents``."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, in_order: float = 0.6, answer: float = 0.5) -> DataFrame:
    """The rows of ``docs`` into whose text no item of ``benchmark`` leaks. Each row is judged by
    its own text, so null and repeated ids make no difference."""
    at, rest = docs.columns.index("text"), docs
    for shared in _item_blocks(docs, benchmark, in_order):

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, places = shared.value, {}
            for batch in in_parts(batches, 500):
                leaking = {doc for doc, _ in _leaks_in(batch.column(at), items, places, answer)}
                yield batch.filter(pa.array([i not in leaking for i in range(batch.num_rows)], pa.bool_()))

        rest = rest.mapInArrow(clean, docs.schema)
    return rest


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents into which no benchmark item leaks."""
    return without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
