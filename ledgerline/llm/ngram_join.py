"""Link documents whose sets of word n-grams overlap, by their exact Jaccard similarity.

Each set is ordered rare n-grams first. Two similar sets must then share one of their first
few, so only these prefixes are joined. Lengths, positions in the prefix and a parity sketch
of the whole set rule out most of the pairs left; the others are verified once, on the sets.

Equal sets count as one. Sets that share a prefix n-gram are first compared with one hub
each, which joins large groups of near copies without forming all their pairs. The hub is the
set with the fewest rarer n-grams, as that is the least edited copy and links with most others. Then all
pairs that still lie in different components are compared, so no link is lost.

Whole sets are sent only for documents in pairs that get this far. A bitmap of fixed size,
over hashes of their ids, picks these out of the table; chance hits cost time only.

How rare an n-gram is comes from a table of ``_COUNTERS`` counts of hashed n-grams over all
documents. Its size is fixed; a coarse count costs time, never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.repeats import free_name, pack, pack_sorted, unpack, unpack_sorted
from ledgerline.llm.words import Words, in_parts, mix, runs_of, words
from ledgerline.session import ensure_checkpoint_dir

_COUNTERS = 1 << 20
_CHUNKS = 64
_SPOT_BITS = 26
_SHORT_HASH = np.uint64(24)


def ngram_sets(found: Words, size: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, sorted. Fewer words than ``size`` are one n-gram."""
    grams = runs_of(found.hashes, size)
    for begin, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - begin >= size:
            yield np.unique(grams[begin : end - size + 1])
        else:
            yield runs_of(found.hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64)


def _identity(grams: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(grams, 7), dtype=np.uint64)]), len(grams))[0].view(np.int64))


def _columns(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have an n-gram with each hashed number."""
    kind = pa.schema([("chunk", pa.int32()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in in_parts(batches):
            for grams in ngram_sets(words(batch["text"], lower=True), size):
                np.add.at(total, (grams >> np.uint64(44)).astype(np.int64), 1)
        yield _columns(kind, [(i, pack(x)) for i, x in enumerate(np.split(total, _CHUNKS))])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(unpack(x.as_py(), np.int64) for x in rows["counts"])
        return pa.Table.from_batches([_columns(kind, [(rows["chunk"][0].as_py(), pack(total))])])

    parts = docs.select("text").mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInArrow(add, "chunk int, counts binary").collect()
    found = {r.chunk: unpack(bytes(r.counts), np.int64) for r in parts}
    return np.concatenate([found.get(i, np.zeros(_COUNTERS // _CHUNKS, np.int64)) for i in range(_CHUNKS)])


def spot_of(doc_id: str | Column) -> Column:
    """The place of a document in the bitmap."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _SPOT_BITS)


def bitmap_of(ids: DataFrame) -> np.ndarray:
    """A bit for each place, set where one of the ids (doc) has it."""
    at = spot_of("doc") + 1  # Spark numbers the bits of its bitmaps from 1
    parts = ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros((1 << _SPOT_BITS) // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(bytes(row.bits), np.uint8)
        out[(row.part - 1) * len(bits) : row.part * len(bits)] = bits
    return out


def in_bitmap(bitmap: np.ndarray, spot: np.ndarray) -> pa.Array:
    """Whether each of these places is set."""
    return pa.array((bitmap[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool))


def components(links: DataFrame, turns: int = 1_000) -> DataFrame:
    """For each node of ``links`` (a, b) that isn't the smallest of its component: node and
    component, the smallest. Edges are redirected to smaller nodes in turns, until they stay.
    After fewer ``turns``, nodes with one component are connected, but not all that are
    connected have one."""
    edges, before = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).checkpoint(), None
    for turn in range(turns):
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = around.join(least, "a").where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = edges.join(least, "a")
        edges = down.select("a", F.col("least").alias("b")).union(down.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct().checkpoint()
        if turn == turns - 1:
            break
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def link_similar(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links between sets of ``size`` words with a Jaccard
    similarity of ``percent`` / 100 or more. A-Z count as lower case.

    Null texts and texts without words have no n-grams and link with nothing. Rows with one
    doc_id count as one document. A row without doc_id takes the component of an equal set."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rarity = spark.sparkContext.broadcast(_frequencies(docs, size))
    about = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set", pa.int64()), *((f"s{i}", pa.int64()) for i in range(4))])
    entry = pa.schema([("bucket", pa.int64()), *((x, pa.binary()) for x in ("grams", "sets", "sizes", "places"))])
    posting = pa.schema([(x, pa.int64()) for x in ("gram", "set", "n", "place")])
    packed = pa.schema([("set", pa.int64()), ("grams", pa.binary())])
    buckets = docs.count() // 1000 + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for doc_id, grams in zip(batch["doc_id"].to_pylist(), ngram_sets(words(batch["text"], lower=True), size)):
                odd = np.packbits((np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1).astype(bool)).view(np.int64)
                rows.append((doc_id, len(grams), _identity(grams) if len(grams) else None, *odd.tolist()))
            yield _columns(about, rows)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found, seen = [], set()
            for grams in ngram_sets(words(batch["text"], lower=True), size):
                n, name = len(grams), _identity(grams)
                if not n or name in seen:
                    continue
                seen.add(name)
                order = np.lexsort((grams, rarity.value[(grams >> np.uint64(44)).astype(np.int64)]))
                first = grams[order[: n - (percent * n + 99) // 100 + 1]]
                found.append(np.stack((first.view(np.int64), np.full(len(first), name), np.full(len(first), n), np.arange(len(first)))))
            if not found:
                continue
            gram, name, n, place = np.concatenate(found, axis=1)
            order = np.argsort(gram.view(np.uint64))
            gram, name, n, place = gram.view(np.uint64)[order], name[order], n[order], place[order]
            bucket = ((gram >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cut = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            yield _columns(entry, [(int(bucket[a]), pack_sorted(gram[a:b]), *(pack(np.ascontiguousarray(x[a:b])) for x in (name, n, place))) for a, b in zip(cut, np.append(cut[1:], len(gram)))])

    def shared(rows: pa.Table) -> pa.Table:
        gram = np.concatenate([unpack_sorted(x.as_py()) for x in rows["grams"]]).view(np.int64)
        name, n, place = (np.concatenate([unpack(x.as_py(), np.int64) for x in rows[c]]) for c in ("sets", "sizes", "places"))
        order = np.lexsort((name, gram))
        gram, name, n, place = gram[order], name[order], n[order], place[order]
        new = np.append(True, (gram[1:] != gram[:-1]) | (name[1:] != name[:-1]))
        gram, name, n, place = gram[new], name[new], n[new], place[new]
        same = gram[1:] == gram[:-1]
        many = np.append(same, False) | np.append(False, same)
        return pa.table([x[many] for x in (gram, name, n, place)], schema=posting)

    def sets_of(ids: DataFrame) -> DataFrame:
        """The whole sets of these documents (doc), and of a few others."""
        wanted = spark.sparkContext.broadcast(bitmap_of(ids))

        def pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_parts(batches):
                text = batch["text"].filter(in_bitmap(wanted.value, batch["spot"].to_numpy()))
                found = {_identity(x): x for x in ngram_sets(words(text, lower=True), size) if len(x)}
                yield _columns(packed, [(k, pack_sorted(x >> _SHORT_HASH)) for k, x in found.items()])

        return docs.where("doc_id is not null").select(spot_of("doc_id").alias("spot"), "text").mapInArrow(pack_sets, kinds(packed)).dropDuplicates(["set"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b, one, other in zip(*(batch[c].to_pylist() for c in ("a_doc", "b_doc", "one", "other"))):
                x, y = unpack_sorted(one), unpack_sorted(other)
                both = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
                if 100 * both >= percent * (len(x) + len(y) - both):
                    rows.append((a, b))
            yield _columns(pa.schema([("a", pa.int64()), ("b", pa.int64())]), rows)

    kinds = lambda schema: ", ".join(f"`{f.name}` {({pa.int64(): 'long'}).get(f.type, 'binary')}" for f in schema)
    described = docs.mapInArrow(describe, kinds(about)).checkpoint()
    sets = described.where("set is not null and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("doc"), *(F.first(f"s{i}").alias(f"s{i}") for i in range(4)))
    postings = docs.mapInArrow(prefixes, kinds(entry)).groupBy("bucket").applyInArrow(shared, kinds(posting)).persist(StorageLevel.DISK_ONLY)
    postings.count()  # fills it once, before several branches of a plan want it at a time

    def links(pairs: DataFrame) -> DataFrame:
        """Verify distinct pairs of sets (a, b) and return their documents."""
        side = lambda x: sets.select(F.col("set").alias(x), F.col("doc").alias(f"{x}_doc"), *(F.col(f"s{i}").alias(f"{x}{i}") for i in range(4)))
        apart = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(4)), F.lit(0))
        near = pairs.join(side("a"), "a").join(side("b"), "b").where(apart <= F.col("most")).select("a", "b", "a_doc", "b_doc").checkpoint()
        content = sets_of(near.select(F.explode(F.array("a_doc", "b_doc")).alias("doc")))
        full = near.join(content.select(F.col("set").alias("a"), F.col("grams").alias("one")), "a").join(content.select(F.col("set").alias("b"), F.col("grams").alias("other")), "b")
        return full.select("a_doc", "b_doc", "one", "other").mapInArrow(verify, "a long, b long")

    def possible(joined: DataFrame) -> DataFrame:
        """Of pairs x, y of postings of one n-gram: those that lengths and places allow."""
        n, m, p, q = (F.col(x) for x in ("x.n", "y.n", "x.place", "y.place"))
        need = F.ceil(percent * (n + m) / (100 + percent))
        fits = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (F.least(p, q) + F.least(n - p, m - q) >= need)
        return joined.where(fits).select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b"), (n + m - 2 * need).alias("most")).distinct()

    hubs = postings.groupBy("gram").agg(F.min(F.struct("place", "n", "set")).alias("hub")).select("gram", "hub.*")
    star = possible(postings.alias("x").join(hubs.alias("y"), "gram").where("x.set != y.set"))
    first = components(links(star), turns=5)
    nearest = first.groupBy("node").agg(F.min("component").alias("component"))
    group = sets.join(nearest, sets["doc"] == nearest["node"], "left").select("set", F.coalesce("component", "doc").alias("component"))
    placed = postings.join(group, "set")
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    placed = placed.join(mixed, "gram", "left_semi")
    rest = possible(placed.alias("x").join(placed.alias("y"), "gram").where("x.component < y.component")).join(star.select("a", "b"), ["a", "b"], "left_anti")
    found = components(first.toDF("a", "b").union(links(rest)))
    postings.unpersist()
    same = described.join(sets.select("set", "doc"), "set", "left").join(found, F.col("doc") == found["node"], "left")
    return same.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of each of ``documents`` by sets of 4 words and a similarity of 0.85."""
    return link_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"), 4, 85)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: of each group of documents linked by sets of 5 words and a similarity
    of 0.8, the one with the smallest doc_id.

    One row stays of those with one doc_id. Rows without doc_id are told apart by their text
    and go before all others. Documents without words stay."""
    name, often = free_name(docs, "component_id"), free_name(docs, "often")
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)  # larger than usual ids
    known = docs.withColumn(name, F.coalesce(F.col("doc_id").cast("long"), by_text))
    linked = link_similar(known.select(F.col(name).alias("doc_id"), "text"), 5, 80).where("doc_id = component_id")
    stay = linked.groupBy(F.col("doc_id").alias(name)).agg((F.count("*") > 1).alias(often)).checkpoint()
    once = known.join(stay.where(~F.col(often)), name, "left_semi")
    repeated = stay.where(often)
    if not repeated.isEmpty():
        once = once.unionByName(known.join(repeated, name, "left_semi").dropDuplicates([name]))
    return once.select(docs.columns)
