"""Fingerprint texts by order min-hash, with Spark's own functions only.

A fingerprint estimates likeness in edit distance, not just in content. Each run of five
words is a k-mer, numbered by how often it occurred before. Hashing deals the k-mers into
cells and the smallest of each cell is selected. The two of a pair of cells are put in the
order they have in the text and hashed together, so a fingerprint changes when passages move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = 5
TUPLES = 32
_RANGE_ROWS = 200
_MOST_RANGES = 10_000
_PLACE_BITS = 24


def following(docs: DataFrame) -> DataFrame:
    """Each text with the next one by ascending doc_id, and the first after the last. Equal
    ids are ordered by text, null ids come first. Returns range, nth, guest, doc_id, text and
    next_text; rows with ``guest`` only repeat the first text of the next range.

    Rows are dealt by ranges of ids, whose borders are ids in the table, at most
    ``_MOST_RANGES`` of them."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    held = docs.select(key.alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = min(held.count() // _RANGE_ROWS + 1, _MOST_RANGES)
    found = held.agg(F.min("key").alias("least"), F.percentile_approx("key", [i / n for i in range(n)], 100 * n).alias("borders")).first()
    borders = sorted({found.least, *(found.borders or [])} - {None}) or [0]
    # Binary search for the last border that is not above the key.
    table = F.lit(borders)
    steps = F.array(*(F.lit(2**i) for i in reversed(range(len(borders).bit_length()))))
    last = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(table, at + step), F.lit(2**63 - 1)) <= F.col("key"), at + step).otherwise(at))
    dealt = held.withColumn("at", last)
    before = F.pmod(F.col("at") - 1, F.lit(len(borders)))
    both = F.when(F.get(table, F.col("at")) == F.col("key"), F.array("at", before)).otherwise(F.array("at"))
    # No range is null. A later join would filter for that on one side only, and Spark would then shuffle the texts twice.
    dealt = dealt.select("doc_id", "text", F.posexplode(both).alias("guest", "range")).where("range is not null")
    dealt = dealt.repartition(len(borders) // 8 + 1, "range")
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return dealt.select("range", F.row_number().over(order).alias("nth"), "guest", "doc_id", "text", F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def selected(texts: DataFrame) -> DataFrame:
    """The signature of each text of ``texts`` (range, nth, side, text): one row with range,
    nth and, for side 0 and 1, an array of ``TUPLES`` hashes. A text without words has no
    row or only nulls."""
    words = texts.select("range", "nth", "side", F.split(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), " +").alias("w"))
    starts = words.select("range", "nth", "side", "w", F.posexplode(F.slice("w", F.lit(1), F.greatest(F.size("w") - (WORDS - 1), F.lit(1)))).alias("place", "word"))
    run = F.xxhash64(*(F.get("w", F.col("place") + i) for i in range(WORDS)))
    kmers = starts.where("word != ''").select("range", "nth", "side", "place", run.alias("kmer"))
    again = Window.partitionBy("kmer", "range", "nth", "side").orderBy("place")
    order = F.xxhash64("kmer", F.row_number().over(again))
    low = (1 << _PLACE_BITS) - 1
    # The high bits rank a k-mer in its cell, the low ones remember its place.
    value = order.bitwiseAND(F.lit(~low)).bitwiseOR(F.least(F.col("place").cast("long"), F.lit(low)))
    cells = kmers.select("range", "nth", "side", value.alias("value"), F.pmod(order, F.lit(2 * TUPLES)).alias("cell"))
    pairs = cells.groupBy("range", "nth", "side", F.shiftright("cell", 1).alias("tuple")).agg(
        F.min(F.when(F.col("cell") % 2 == 0, F.col("value"))).alias("a"), F.min(F.when(F.col("cell") % 2 == 1, F.col("value"))).alias("b")
    )
    first = F.coalesce(F.col("a").bitwiseAND(F.lit(low)) <= F.col("b").bitwiseAND(F.lit(low)), F.lit(True))
    a, b = F.shiftright("a", _PLACE_BITS), F.shiftright("b", _PLACE_BITS)
    pairs = pairs.select("range", "nth", "side", "tuple", F.when(first, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a)).alias("hash"))
    pick = lambda side, i: F.max(F.when((F.col("side") == side) & (F.col("tuple") == i), F.col("hash"))).alias(f"s{side}_{i}")
    wide = pairs.groupBy("range", "nth").agg(*(pick(side, i) for side in (0, 1) for i in range(TUPLES)))
    return wide.select("range", "nth", *(F.array(*(f"s{side}_{i}" for i in range(TUPLES))).alias(f"side{side}") for side in (0, 1)))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes, of those that either signature has; 1 for two without."""
    has = F.size(F.filter(F.arrays_zip(one.alias("x"), other.alias("y")), lambda p: p["x"].isNotNull() | p["y"].isNotNull()))
    same = F.size(F.filter(F.arrays_zip(one.alias("x"), other.alias("y")), lambda p: p["x"] == p["y"]))
    return F.when(has == 0, 1.0).otherwise(same / has)


def fingerprint(signature: Column) -> Column:
    """A signature as text; a dash stands for a hash that a short text lacks."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.hex(x))), ".", "-")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited form, whose last quarter
    is replaced by the start of the next text, and estimate how like the text is to its edited
    form and to the next text. A null text counts as empty; each row gives one."""
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    texts = following(docs).withColumn("edited", F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter)))
    sides = texts.select("range", "nth", F.posexplode(F.when(F.col("guest") == 1, F.array("text")).otherwise(F.array("text", "edited"))).alias("side", "text"))
    about = texts.select("range", "nth", "guest", "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    none = F.array_repeat(F.lit(None).cast("long"), TUPLES)
    both = about.join(selected(sides), ["range", "nth"], "left").withColumns({x: F.coalesce(x, none) for x in ("side0", "side1")})
    both = both.withColumn("next", F.lead("side0").over(Window.partitionBy("range").orderBy("nth"))).where("guest = 0")
    return both.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("side0")).alias("fingerprint"), fingerprint(F.col("side1")).alias("edited_fingerprint"),
        likeness(F.col("side0"), F.col("side1")).alias("near_edited"), likeness(F.col("side0"), F.coalesce("next", none)).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every text of ``documents`` and its edited form."""
    return compare_edits(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
