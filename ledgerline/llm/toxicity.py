"""Classify toxic text by compression distance.

Two zstandard dictionaries are built from labelled text: one from wording that toxic
documents use in many different places and ordinary ones hardly do, one from ordinary
wording. Each word of a text, with a space around it, is a window. It is compressed with
either dictionary, and the two compressed lengths together with its own length say how
much closer it is to toxic text. Long runs without a space are taken apart where letters of
another kind or punctuation begin, and what is still long into overlapping windows. How telling each combination of lengths is, and what
probability a document's most telling window stands for, is calibrated on labelled rows.

All labelled documents count, both for the dictionaries and for the calibration.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.ngram_join import bitmap_of, in_bitmap, spot_of
from ledgerline.llm.repeats import free_name
from ledgerline.session import cut_lineage, ensure_checkpoint_dir

REJECT_FROM = 0.3
# Zstandard leaves very short input as it is, so each window follows a phrase that both
# dictionaries end with. It looks for no match in the last 8 bytes, so some follow. Neither
# has a byte in common with the words around them.
_CARRIER = bytes(range(1, 9)) + bytes(range(128, 152))
_TAIL = bytes(range(192, 200))
_LONGEST = 60
_REMEMBERED = 1_000_000
_SPACES = "[\\x09-\\x0D ]+"
_KINDS = re.compile(rb"[\x80-\xff]+|[0-9A-Za-z']+")


@dataclass
class ToxicityModel:
    """Both dictionaries, the log odds of each (window, toxic, ordinary) length triple,
    and steps from a document's highest log odds to a probability."""

    toxic: bytes
    ordinary: bytes
    weights: dict[tuple[int, int, int], float] = field(default_factory=dict)
    steps: list[tuple[float, float]] = field(default_factory=list)


def _windows(text: str | None) -> set[bytes]:
    """The windows of a text; they cover every letter and digit."""
    found = set((text or "").encode().split())
    for run in [w for w in found if len(w) > _LONGEST]:
        found.remove(run)
        for part in _KINDS.findall(run):
            found.update(part[at : at + _LONGEST] for at in range(0, max(1, len(part) - _LONGEST // 2), _LONGEST // 2))
    return found


class _Windows:
    """Compressed lengths of the windows of texts; keeps those of recent words."""

    def __init__(self, model: ToxicityModel) -> None:
        how = zstandard.ZstdCompressionParameters(strategy=zstandard.STRATEGY_BTOPT, min_match=3, window_log=17, hash_log=15, chain_log=15, search_log=3, write_content_size=0)
        self.tools = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how) for x in (model.toxic, model.ordinary)]
        self.known: dict[bytes, tuple[int, int, int]] = {}

    def lengths(self, text: str | None) -> set[tuple[int, int, int]]:
        words = _windows(text)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if new := [w for w in words if w not in self.known]:
            # One by one: a call for many windows at once prepares the dictionary anew.
            windows = [b"%b %b %b" % (_CARRIER, w, _TAIL) for w in new]
            sizes = [[len(tool.compress(x)) for x in windows] for tool in self.tools]
            self.known.update(zip(new, zip(map(len, windows), *sizes)))
        return {self.known[w] for w in words}


def _dictionary(words: list[str]) -> bytes:
    return " ".join(["", *(f"{w} " for w in words)]).encode() + _CARRIER


def _highest(model: ToxicityModel, found: set[tuple[int, int, int]]) -> float:
    return max((model.weights.get(x, 0.0) for x in found), default=0.0)


def _rising(rows: list[tuple[float, int, int]]) -> list[tuple[float, float]]:
    """The rising steps that fit rows (value, how many are 1, how many there are) best, by
    pooling neighbours that fall. No value comes twice."""
    steps = [[value, ones, total] for value, ones, total in sorted(rows)]
    pooled: list[list[float]] = []
    for step in steps:
        pooled.append(step)
        while len(pooled) > 1 and pooled[-2][1] * pooled[-1][2] >= pooled[-1][1] * pooled[-2][2]:
            last = pooled.pop()
            pooled[-1][1] += last[1]
            pooled[-1][2] += last[2]
    return [(value, ones / total) for value, ones, total in pooled]


def _labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The text and label of each document with a label. A bitmap of fixed size first leaves out
    most others, so that their texts aren't shuffled."""
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(known.select(F.col("doc_id").cast("string").alias("doc"))))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(in_bitmap(wanted.value, batch["spot"].to_numpy())).select(["doc_id", "text"])

    found = docs.withColumn("spot", spot_of(F.col("doc_id").cast("string"))).mapInArrow(some, docs.schema)
    return found.join(known.hint("merge"), "doc_id").select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1). Rows with a
    null id, label or text are left out. Without labelled toxic text every score is 0."""
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = cut_lineage(_labelled(docs.select("doc_id", "text").where("text is not null and doc_id is not null"), known), "labelled")
    found = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not found.get(1) or not found.get(0):
        return ToxicityModel(_dictionary([]), _dictionary([]))

    # Copies repeat whole sentences, so only different surroundings count as different uses in toxic
    # text. In ordinary text all uses count: that many more speak against a word, never for it.
    words = labelled.where("toxic = 1").select(F.concat(F.array(F.lit("")), F.split("text", _SPACES), F.array(F.lit(""))).alias("w"))
    uses = words.select(F.posexplode("w").alias("at", "word"), "w").where("word != ''")
    uses = uses.select("word", F.xxhash64(F.expr("try_element_at(w, at)"), "word", F.expr("try_element_at(w, at + 2)")).alias("use")).distinct()
    ordinary = labelled.where("toxic = 0").select(F.explode(F.split("text", _SPACES)).alias("word")).where("word != ''")
    counts = uses.select("word", F.lit(1).alias("toxic")).unionByName(ordinary.groupBy("word").count().select("word", F.lit(0).alias("toxic"), "count"), True)
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("t"), F.coalesce(F.sum("count"), F.lit(0)).alias("o"))
    odds = F.log((F.col("t") + 0.5) / (found[1] + 1) / ((F.col("o") + 0.5) / (found[0] + 1)))
    counts = counts.withColumn("odds", odds).where("t >= 8 or odds < 1").persist(StorageLevel.DISK_ONLY)
    toxic = counts.where("t >= 8 and odds > 2.5").orderBy(F.desc("t"), "word").limit(3000)
    ordinary = counts.where("odds < 1").orderBy(F.desc("o"), "word").limit(3000)
    # Collected as one, only the words of the two lists reach the driver, not those of each partition.
    both = toxic.select("word", F.lit(0).alias("which"), F.col("t").alias("n")).unionByName(ordinary.select("word", F.lit(1).alias("which"), F.col("o").alias("n")))
    rows = sorted(both.collect(), key=lambda r: (-r.n, r.word), reverse=True)
    counts.unpersist()
    model = ToxicityModel(*(_dictionary([r.word[:_LONGEST] for r in rows if r.which == x]) for x in (0, 1)))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(model)
        for batch in batches:
            each = [[x * 10**6 + y * 10**3 + z for x, y, z in windows.lengths(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(each, pa.list_(pa.int32()))], names=["toxic", "lengths"])

    seen = cut_lineage(labelled.mapInArrow(lengths, "toxic int, lengths array<int>"), "lengths")
    pairs = seen.select("toxic", F.explode("lengths").alias("x")).groupBy("x").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    for r in pairs.collect():  # at most one row for each triple of lengths
        gain = math.log((r.t + 0.5) / (found[1] + 1) / ((r.o + 0.5) / (found[0] + 1)))
        model.weights[r.x // 10**6, r.x // 10**3 % 1000, r.x % 1000] = gain - 1 / math.sqrt(r.t + 1)

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [_highest(model, {(x // 10**6, x // 10**3 % 1000, x % 1000) for x in e}) for e in batch["lengths"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(each, pa.float64())], names=["toxic", "value"])

    values = seen.mapInArrow(highest, "toxic int, value double").groupBy("value").agg(F.sum("toxic").alias("ones"), F.count("*").alias("n"))
    model.steps = _rising([(r.value, r.ones, r.n) for r in values.collect()])  # no more values than weights
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that its whole text is toxic, from 0 to 1, in column
    ``name`` (replaced if there). Null and empty texts get the lowest score."""
    docs = docs.drop(name)
    values = [x for x, _ in model.steps]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(model)
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            at = [bisect_right(values, _highest(model, windows.lengths(x.as_py()))) - 1 if values else -1 for x in text]
            scores = pa.array([model.steps[max(i, 0)][1] if values else 0.0 for i in at], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{kinds}, `{name}` double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of ids, whose labels are kept for measuring."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents``, having learnt from ``labels`` outside the
    held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels), "score")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents whose score stays under ``REJECT_FROM``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    name = free_name(docs, "toxicity")
    return score_toxicity(docs, fit_toxicity(docs, labels), name).where(F.col(name) < REJECT_FROM).select(docs.columns)
