"""A Merkle tree over the rows of a table, to find rows that changed on their way.

Each row is a leaf: a digest of its columns. Rows with one group value form a tree, and the
roots of these trees form another one, so a single root stands for the whole table. The
siblings along the way from a leaf to the root prove that the row belongs to it.

The tree is never changed. A row received in another form makes a new *version*: only the
nodes above its leaf are copied, all others are shared. Trees are cut into aligned blocks of
``2 ** height`` leaves. A block is the work of one task and carries on as a single node of the
next, much smaller level, so neither a task nor the driver ever holds a whole tree, and a group
with most of the rows is spread like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

HEIGHT = 12

_BLOCK = pa.schema([
    ("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("node", pa.binary()), ("leaves", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("nodes", pa.list_(pa.binary())), ("received", pa.list_(pa.binary())),
])
_BLOCK_SQL = "tree string, place long, size long, node binary, leaves long, ids array<long>, nodes array<binary>, received array<binary>"
_PATH = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.string())), ("root", pa.string())])
_PROOF = pa.schema([
    ("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
    ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_()),
])


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns in order, as bytes. A value is written as its number of UTF-8
    bytes, a colon and its text, and null as a dash, so no two rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a block, level by level up to its top. A tree of ``size`` nodes that fits
    into one block ends at its root; the blocks of a larger one all have the same height."""
    out = [nodes]
    for _ in range(min(height, (size - 1).bit_length())):
        out.append([_hash("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings(nodes: list[list[str]], at: int) -> list[str]:
    """What stands before and after the node at each level, from the leaf ``at`` to the top."""
    path = []
    for level in nodes[:-1]:
        run = at - at % 2
        path += ("".join(level[run:at]), "".join(level[at + 1 : run + 2]))
        at //= 2
    return path


def copied_top(node: str, path: list[str]) -> str:
    """The top of the version in which ``node`` stands at the start of ``path``."""
    for before, after in zip(path[::2], path[1::2]):
        node = _hash(before + node + after)
    return node


def _places(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place in their tree, from 0, and the tree's size. Ranges of rows
    are numbered where they are; only the counts of the ranges are added up."""
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = cut_lineage(dealt.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "merkle-leaves")
    runs = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return dealt.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One row for each aligned block of ``nodes`` (tree, place, size, id, node, received), with
    the block's top as ``node``. The blocks of a tree are numbered like the nodes of a smaller
    tree, of ``size`` nodes; ``leaves`` keeps the size of the tree below."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        top = levels([x.hex() for x in rows["node"].to_pylist()], size, height)[-1][0]
        lists = ([rows[c].to_pylist()] for c in ("id", "node", "received"))
        return pa.table([[rows["tree"][0].as_py()], [rows["block"][0].as_py()], [(size - 1 >> height) + 1], [bytes.fromhex(top)], [size], *lists], schema=_BLOCK)

    dealt = nodes.withColumn("block", F.shiftright("place", height))
    return cut_lineage(dealt.groupBy("tree", "block").applyInArrow(build, _BLOCK_SQL), "merkle-blocks")


def _paths(nodes: DataFrame, height: int) -> DataFrame:
    """For each of ``nodes`` (tree, place, size, node): its path to the root of its tree, and
    the root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("path"), F.lower(F.hex("node")).alias("root"))
    blocks = _blocks(nodes.withColumns({"id": F.lit(None).cast("long"), "received": F.lit(None).cast("binary")}), height)
    above = _paths(blocks.select("tree", "place", "size", "node"), height)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                inside = levels([x.hex() for x in row["nodes"]], row["leaves"], height)
                n = len(row["nodes"])
                places = [(row["place"] << height) + i for i in range(n)]
                yield pa.record_batch([[row["tree"]] * n, places, [siblings(inside, i) + row["path"] for i in range(n)], [row["root"]] * n], schema=_PATH)

    return blocks.select("tree", "place", "leaves", "nodes").join(above, ["tree", "place"]).mapInArrow(extend, "tree string, place long, path array<string>, root string")


def audit_rows(docs: DataFrame, columns: Sequence[str], received: Mapping[str, str], group: str = "lang", key: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """Prove each row of ``docs`` and check the form in which it was received.

    ``columns`` make up a leaf. ``received`` names, for columns that may differ, the column of
    ``docs`` that holds the received value. Rows with one value of ``group`` form a tree, in
    order of ``key``; the trees are ordered by ``group``, null first. Both orders are bytewise.

    Returns doc_id (the key), leaf, subroot (of the group), root (of the table), proof_sha256
    (over the siblings from the leaf to the root), folded_root (the root of the version that the
    received row makes) and verified (whether that is the root).

    A null key comes first in its group. Rows with equal keys are ordered by their leaves, and
    repeated rows are leaves of their own. An empty table gives no rows. Other columns of
    ``docs`` are not read."""
    # Nulls and texts get names that sort as the groups do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaf, other = row_digest(columns), row_digest([received.get(c, c) for c in columns])
    changed = F.lit(False)
    for column, now in received.items():
        changed = changed | ~F.col(column).eqNullSafe(F.col(now))
    leaves = docs.select(tree.alias("tree"), F.col(key).cast("long").alias("id"), leaf.alias("node"), F.when(changed, other).alias("received"), F.monotonically_increasing_id().alias("tie"))
    leaves = cut_lineage(leaves, "merkle-digests")
    blocks = _blocks(_places(leaves, ["id", "node", "tie"]), height)
    inside = cut_lineage(_paths(blocks.select("tree", "place", "size", "node"), height), "merkle-paths")

    subroots = inside.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.unhex("root").alias("node"))
    subroots = cut_lineage(_places(subroots, ["name"]), "merkle-groups")
    outside = _paths(subroots.select("tree", "place", "size", "node"), height)
    outside = subroots.join(outside.drop("tree"), "place").select(F.col("name").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("top"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = levels([x.hex() for x in row["nodes"]], row["leaves"], height)
                above, top, out = row["path"] + row["rest"], nodes[-1][0], []
                shared = copied_top(top, above)  # by every version that leaves this block as it is
                for at, (doc_id, leaf, other) in enumerate(zip(row["ids"], nodes[0], row["received"])):
                    path = siblings(nodes, at)
                    version = copied_top(other.hex() if other is not None else leaf, path)
                    folded = shared if version == top else copied_top(version, above)
                    out.append((doc_id, leaf, row["root"], row["top"], _hash("".join(path + above)), folded, folded == row["top"]))
                yield pa.record_batch([list(c) for c in zip(*out)], schema=_PROOF)

    known = blocks.select("tree", "place", "leaves", "ids", "nodes", "received").join(inside, ["tree", "place"]).join(outside, "tree")
    return known.mapInArrow(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
