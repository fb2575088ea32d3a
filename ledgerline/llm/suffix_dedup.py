"""Remove long repeated passages, found by the minimisers that they share.

A minimiser is a position whose next words have the smallest hash of all starts around it.
Equal passages have their minimisers at equal places, so only passages all of whose
minimisers occur in other documents too can be repeated. Those are compared by a hash of all
their words, at every start, which finds repeats of any greater length (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.repeats import without_earlier_passages
from ledgerline.llm.words import Words, runs_of, whole


def minimisers(found: Words, size: int, head: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimisers, as the hash of their first ``head`` words, and for each the
    range of passage starts for which it is the smallest inside the passage."""
    least, width, window = runs_of(found.hashes, head), 1, size - head + 1
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    while width * 2 <= window:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[window - width : window - width + n])
    starts = np.flatnonzero(whole(found, size))
    least = least[starts]
    begins = np.append(True, (least[1:] != least[:-1]) | (np.diff(starts) > 1))[: len(starts)]
    at = np.flatnonzero(begins)
    last = np.append(at[1:], len(starts))[: len(at)] - 1
    return least[at], starts[at], starts[last] + 1


def remove_long_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` without the words of passages of at least ``size`` words that an earlier
    document has too; what stays keeps its spacing. See
    ``repeats.without_earlier_passages`` for nulls, ties and added columns."""
    head = max(1, size // 3)
    return without_earlier_passages(docs, size, lambda found: minimisers(found, size, head), single_spaces=False)


def long_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` without passages of 50 words or more that an
    earlier one has too, with its words and how many were removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_long_repeats(docs)


def drop_long_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: ``docs`` with long repeats cut from the texts and n_chars brought up to
    date. Texts of which nothing is left go."""
    cut = remove_long_repeats(docs)
    kept = cut.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_removed") == 0))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
