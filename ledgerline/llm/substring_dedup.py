"""Remove repeated word passages, found by recompressing the documents.

Recompression replaces neighbouring symbols by new ones, round after round. Each round
halves the alphabet by a hash into left and right letters; a left letter followed by a
right one becomes one new symbol, and then a run of equal letters becomes one. A new
symbol's name is a hash of what it replaces, so equal pairs and runs get the same name
in every task without a lookup. Whether letters merge depends on their neighbours alone:
two equal passages therefore hold the same symbols, but for a few at their ends.
Spark brings equal symbols together; only a passage whose inner symbols all occur in
other documents too is compared word for word (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.repeats import without_earlier_passages
from ledgerline.llm.words import Words, mix

ROUNDS = 2
_FAR = 1 << 40


def recompress(found: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols that the last round makes: name, and the first and last word that
    decide it (far outside if the edge of a text does)."""
    name, text = found.hashes, found.text_of
    low = np.arange(len(name))
    high, fresh = low.copy(), np.zeros(len(name), bool)
    for turn in range(rounds):
        if len(name) < 2:
            break
        if turn:
            name, text, low, high = _runs(name, text, low, high, turn)
        left = (mix(name, turn + 1) & np.uint64(1)).astype(bool)
        next_same, last_same = np.zeros(len(name), bool), np.zeros(len(name), bool)
        next_same[:-1] = last_same[1:] = text[:-1] == text[1:]
        after, before = np.append(np.arange(1, len(name)), len(name) - 1), np.append(0, np.arange(len(name) - 1))
        fresh = left & ~left[after] & next_same
        # A single left letter depends on what follows, a right one on what precedes.
        other, alone = np.where(left, after, before), ~np.where(left, next_same, last_same) & ~fresh
        new_low = np.where(alone, np.where(left, low, -_FAR), np.minimum(low, low[other]))
        new_high = np.where(alone, np.where(left, _FAR, high), np.maximum(high, high[other]))
        name = np.where(fresh, mix(name * np.uint64(3) + mix(name[after], turn), turn + 64), name)
        keep = np.append(True, ~fresh[:-1])
        name, text, low, high, fresh = name[keep], text[keep], new_low[keep], new_high[keep], fresh[keep]
    return name[fresh], low[fresh], high[fresh]


def _runs(name: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """Replace each run of two or more equal letters by one symbol, named by letter and
    length. The letters around a run decide where it ends, and whether a letter is single."""
    begins = np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))
    at = np.flatnonzero(begins)
    size = np.diff(np.append(at, len(name)))
    last = at + size - 1
    many = size > 1
    before, after = np.maximum(at - 1, 0), np.minimum(last + 1, len(name) - 1)
    edge_before = (at == 0) | (text[before] != text[at])
    edge_after = (last == len(name) - 1) | (text[after] != text[at])
    new_low = np.where(edge_before, -_FAR, np.minimum(np.minimum(low[at], low[last]), np.minimum(low[before], low[after])))
    new_high = np.where(edge_after, _FAR, np.maximum(np.maximum(high[at], high[last]), np.maximum(high[before], high[after])))
    return np.where(many, mix(name[at] + size.astype(np.uint64), turn + 32), name[at]), text[at], new_low, new_high


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``docs`` without the words of passages of ``size`` words that start in an earlier
    document too; one space joins the words that stay. See
    ``repeats.without_earlier_passages`` for nulls, ties and added columns."""

    def marks(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        name, low, high = recompress(found)
        inside = (low >= 0) & (high < _FAR) & (high - low < size)
        name, low, high = name[inside], low[inside], high[inside]
        return name, np.maximum(high - size + 1, found.first[found.text_of[low]]), low + 1

    return without_earlier_passages(docs, size, marks, single_spaces=True)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many of them stand in passages of 13
    words that an earlier document has too, and the SHA-256 of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kept = remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
