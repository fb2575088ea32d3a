"""Link documents whose SimHash fingerprints differ in a few bits only.

The 64 bits of a fingerprint are read as a ring of eight segments. If two fingerprints differ
in at most ``distance`` bits, then there is a segment to start from such that every chain of
neighbouring segments from there on, however long, has no more than its share of the
differences: l segments have at most ``distance * l / 8``. The first segments of such a chain
are therefore equal, and few of the following ones can differ.

Each fingerprint is filed under what remains of a chain when the segments that may differ are
left out, for every start and choice of them. Only fingerprints filed together are compared,
on all their bits and inside the join, so that no pair leaves it but the links. With a distance
of 3 a file has 32 fixed bits: the files stay small for billions of documents.

Equal fingerprints are one entry, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.long_texts import PART_BYTES, word_lists
from ledgerline.llm.ngram_join import components
from ledgerline.session import cut_lineage, ensure_checkpoint_dir

SEGMENTS = 8
CHAIN = 5
_BITS = 64 // SEGMENTS
_SEED = 42


def simhash(text: str | None, size: int = 3, part: int = PART_BYTES) -> int:
    """The fingerprint of a text: each bit is set if it is set in over half of the hashes of
    all runs of ``size`` words, repeats included. A-Z count as lower case. Fewer words are one
    run; without words the fingerprint is 0."""
    total, ones, held = 0, np.zeros(64, np.int64), []
    for more in word_lists((text or "").encode().lower(), part):
        held = held[-(size - 1) :] + more if total else held + more
        if len(held) < size:
            continue
        runs = map(b" ".join, zip(*(held[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(held), _SEED) if held else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def open_segments(distance: int) -> list[tuple[int, ...]]:
    """The largest choices of segments in a chain that may differ, while every shorter chain
    from the same start keeps to its share."""
    share = [distance * n // SEGMENTS for n in range(CHAIN + 1)]
    fits = lambda some: all(sum(i < n for i in some) <= share[n] for n in range(CHAIN + 1))
    return [some for some in combinations(range(CHAIN), share[CHAIN]) if fits(some)]


def chain_keys(fingerprint: str, distance: int) -> Column:
    """The files of a fingerprint: for each start on the ring and each choice of segments that
    may differ, the other segments of the chain."""
    keys, choices = [], open_segments(distance)
    for start in range(SEGMENTS):
        at = start * _BITS
        turned = F.shiftrightunsigned(fingerprint, at).bitwiseOR(F.shiftleft(fingerprint, 64 - at)) if at else F.col(fingerprint)
        for nth, some in enumerate(choices):
            fixed = sum((1 << _BITS) - 1 << _BITS * i for i in range(CHAIN) if i not in some)
            name = start * len(choices) + nth << CHAIN * _BITS
            keys.append(turned.bitwiseAND(F.lit(fixed)).bitwiseOR(F.lit(name)))
    return F.array(*keys)


def near_fingerprints(found: DataFrame, distance: int) -> DataFrame:
    """All pairs a < b of the distinct numbers in ``found`` (fingerprint) that differ in at most
    ``distance`` bits, some of them more than once."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    filed = found.select("fingerprint", F.explode(chain_keys("fingerprint", distance)).alias("file"))
    a, b = filed.alias("a"), filed.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    pairs = a.join(b, (F.col("a.file") == F.col("b.file")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def link_fingerprints(docs: DataFrame, distance: int = 3) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, its fingerprint as 16 hex digits, and
    component_id, the smallest doc_id reachable by links between fingerprints that differ in at
    most ``distance`` bits.

    Null texts and texts without words have the fingerprint 0 and link like any other. Repeated
    rows each give one. Rows without doc_id get the component of their fingerprint, which is
    null if nothing in it has a doc_id. Other columns are not read."""
    ensure_checkpoint_dir(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py()) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], found.view(np.int64)], schema=schema)

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, fingerprint long")
    rows = cut_lineage(rows, "simhash")
    found = cut_lineage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    nodes = components(near_fingerprints(found, distance).distinct()).toDF("fingerprint", "component")
    linked = found.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    linked = cut_lineage(linked, "simhash-components")
    named = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of each of ``documents`` by fingerprints with at most 3 differing bits."""
    return link_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
