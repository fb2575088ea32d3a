"""Pack tokenised documents into as few fixed-length sequences as possible.

How to pack depends only on how many pieces there are of each length, so the plan is made
from that histogram, which has at most one row a length however many documents there are.
Each length in turn, longest first, looks for one, two or three others that fill the rest
of a sequence exactly, and uses such a combination as often as the counts allow. What is
left is packed by best fit. Pieces then take their places by their rank within a length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

END_ID = 0
_SLOT_ROWS = 20_000
_REMEMBERED = 500_000
# How byte-level BPE splits text before merging.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Texts with other characters, or with what may be a special token, go to the tokenizer
# whole, as its classes of letters and white space may differ from those above.
_UNUSUAL = regex.compile(r"[^\t\n\r -~\xa1-ɏ]|<\|")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's definition, from ``folder`` or else the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Texts to little-endian 32-bit ids; remembers how recent parts of words split."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            return self._encode(text)
        parts = _SPLIT.findall(text)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if new := list(set(parts).difference(self.known)):
            for part, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
                self.known[part] = np.array(found.ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """One encoder a process, so that the tasks of a Python worker share what it learnt."""
    return Encoder(definition)


def token_pieces(docs: DataFrame, definition: str, capacity: int = 2048) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity``. Only
    the first piece of a longer document may be shorter. A null text is empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.ids(text.as_py() or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                ends = [*range(n, 0, -capacity)][::-1]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(memoryview(ids)[4 * start : 4 * end])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are. Uses every
    piece that ``counts`` has."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(*lengths: int) -> bool:
        """Consume this combination as often as it is there."""
        n = min(int(left[x]) // lengths.count(x) for x in set(lengths))
        if n:
            left[list(set(lengths))] -= [n * lengths.count(x) for x in set(lengths)]
            plan.append((lengths, n))
        return n > 0

    def pair(total: int, most: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the longer one as long as possible."""
        high = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        fits = np.flatnonzero((left[high] > 0) & (left[total - high] > (high * 2 == total)))
        return (int(high[fits[0]]), int(total - high[fits[0]])) if len(fits) else None

    for length in range(capacity, 0, -1):
        gap = capacity - length
        if not gap:
            use(length)
        elif left[length]:
            use(length, gap)
            while left[length] and (found := pair(gap, length)):
                if not use(length, *found):
                    break
            for third in np.flatnonzero(left[: min(length, gap - 1) + 1])[::-1].tolist():
                while left[length] and left[third] and (found := pair(gap - third, third)):
                    if not use(length, third, *found):
                        break
                if not left[length]:
                    break
    while left.any():
        gap, chosen, rest = capacity, [], left.copy()
        while gap and (fits := np.flatnonzero(rest[: gap + 1])).size:
            chosen.append(int(fits[-1]))
            rest[fits[-1]] -= 1
            gap -= chosen[-1]
        use(*chosen)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length, any others) with a sequence_id and the offset of
    each in its sequence. Sequences are filled from 0 without gaps."""
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for lengths, n in plan_packing(counts, capacity):
        offset = 0
        for x in lengths:
            places.append((x, used[x], used[x] + n, sequence - used[x], offset))
            used[x] += n
            offset += x
        sequence += n
    # At most a few rows a length, whatever the number of pieces.
    plan = spark.createDataFrame(places, "at long, from_rank long, to_rank long, shift long, offset long")

    # Ranks within a length: first by slot, so that a frequent length has many of them.
    slots = sum(counts.values()) // _SLOT_ROWS + 1
    dealt = pieces.withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)))
    sizes = dealt.groupBy("length", "slot").count()
    before = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "slot").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(sizes, ["length", "slot"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    here = (ranked.length == plan.at) & (ranked["rank"] >= plan.from_rank) & (ranked["rank"] < plan.to_rank)
    placed = ranked.join(F.broadcast(plan), here)
    return placed.select(*(ranked[c] for c in pieces.columns), (ranked["rank"] + plan["shift"]).alias("sequence_id"), plan["offset"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 tokens."""
    return pack_stage(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir)


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Last pipeline stage: where each piece of each document goes."""
    return pack(token_pieces(docs, tokenizer_file()))
