"""Find word passages that also occur in an earlier document, over any number of them.

Documents are dealt into blocks of about a thousand. A block first sends one entry for
each distinct *mark* it holds. Marks are hashes chosen by content alone, so a passage
that occurs twice brings the same marks both times. Entries meet by hash in buckets,
which sort them, compare neighbours and tell each block which of its marks other
documents share. Only passages all of whose marks are shared can be repeated; for those
the block sends one entry per distinct passage, and learns in the same way which of them
begin in a document with a smaller id.

A passage that stands in a third of all documents is one entry for each block, however
many documents of the block hold it, so no bucket grows with a hot passage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, runs_of, whole, words

BLOCK_ROWS = 1000
LAST = np.iinfo(np.int64).max
Marks = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]

_REQUEST = "bucket long, block long, keys binary, owners binary"
_ANSWER = "block long, keys binary"
_REQUEST_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("owners", pa.binary())])
_ANSWER_ARROW = pa.schema([("block", pa.int64()), ("keys", pa.binary())])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte place, so that places which are all zero compress away."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def smallest_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the smallest and the largest owner of each."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if not len(at):
        return keys, owners, owners
    return keys[at], np.minimum.reduceat(owners, at), np.maximum.reduceat(owners, at)


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of the values are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def requests(block: int, buckets: int, keys: np.ndarray, owners: np.ndarray) -> pa.Table:
    """One row for each bucket that gets some of the ordered keys."""
    place = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    cut = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(cut[1:], len(keys))
    return pa.table(
        [place[cut].astype(np.int64), np.full(len(cut), block, np.int64), pa.array([pack_sorted(keys[a:b]) for a, b in zip(cut, ends)], pa.binary()), pa.array([pack(owners[a:b]) for a, b in zip(cut, ends)], pa.binary())],
        schema=_REQUEST_ARROW,
    )


def _meet(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All entries of a bucket, sorted: sender, key, owner, and where each key begins."""
    keys = [unpack_sorted(x) for x in rows["keys"].to_pylist()]
    sender = np.repeat(rows["block"].to_numpy(), [len(k) for k in keys])
    key = np.concatenate(keys)
    owner = np.concatenate([unpack(x, np.int64) for x in rows["owners"].to_pylist()])
    order = np.argsort(key, kind="stable")
    sender, key, owner = sender[order], key[order], owner[order]
    return sender, key, owner, np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))


def _answers(sender: np.ndarray, key: np.ndarray) -> pa.Table:
    order = np.argsort(sender, kind="stable")
    sender, key = sender[order], key[order]
    cut = np.flatnonzero(np.concatenate(([True], sender[1:] != sender[:-1]))) if len(sender) else np.zeros(0, np.int64)
    ends = np.append(cut[1:], len(sender))
    return pa.table([sender[cut], pa.array([pack_sorted(key[a:b]) for a, b in zip(cut, ends)], pa.binary())], schema=_ANSWER_ARROW)


def answer_shared(rows: pa.Table) -> pa.Table:
    """Tell each block which of its keys more than one document holds. An owner of 1
    means that the block alone has several."""
    sender, key, owner, at = _meet(rows)
    size = np.diff(np.append(at, len(key)))
    return _answers(*(x[np.repeat((size > 1) | (np.maximum.reduceat(owner, at) > 0), size)] for x in (sender, key)))


def answer_earlier(rows: pa.Table) -> pa.Table:
    """Tell each block which of its keys another block holds in an earlier document."""
    sender, key, owner, at = _meet(rows)
    late = owner > np.repeat(np.minimum.reduceat(owner, at), np.diff(np.append(at, len(key))))
    return _answers(sender[late], key[late])


def _known(rows: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack_sorted(x) for x in rows["keys"].to_pylist())]))


def _spread(n: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each of n places: whether one of the ranges [low, high) covers it."""
    change = np.bincount(low, minlength=n + 1)[: n + 1] - np.bincount(high, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0


def rewrite(found: Words, gone: np.ndarray, single_spaces: bool) -> pa.Array:
    """The texts without the words that are gone. Either the rest keeps its spacing, and
    a lost word takes the white space after it along, or one space joins all words."""
    if single_spaces:
        begins, ends, of = found.starts[~gone], found.ends[~gone], found.text_of[~gone]
        size = ends - begins + 1
        total = np.concatenate(([0], np.cumsum(size)))
        source = np.arange(total[-1]) + np.repeat(begins - total[:-1], size)
        out = np.append(found.raw, np.uint8(32))[source]
        out[total[1:] - 1] = 32
        last = np.flatnonzero(np.diff(of, append=-1)) if len(of) else np.zeros(0, np.int64)
        keep = np.ones(len(out), bool)
        keep[total[last + 1] - 1] = False
        lengths = np.bincount(of, weights=size, minlength=len(found.first) - 1).astype(np.int64)
        lengths = lengths - (lengths > 0)
        out = out[keep]
    else:
        n, at = len(found.raw), np.flatnonzero(gone)
        stop = found.offsets[1:][found.text_of[at]]
        after = np.append(found.starts, n)[at + 1]
        keep = ~_spread(n, found.starts[at], np.minimum(after, stop))
        out = found.raw[keep]
        lengths = np.diff(np.concatenate(([0], np.cumsum(keep)))[found.offsets]) if n else np.zeros(len(found.offsets) - 1, np.int64)
    where = np.concatenate(([0], np.cumsum(lengths)))
    wide = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(where.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(out)))
    return wide.cast(pa.string())


def without_earlier_passages(docs: DataFrame, size: int, marks: Marks, single_spaces: bool) -> DataFrame:
    """``docs`` (doc_id, text, any others) with ``text`` cut: each word covered by a
    passage of ``size`` words that also starts in a document with a smaller doc_id is
    removed. Passages are judged on the texts as given.

    ``marks`` returns the hashes of a column's marks and, for each, the range of passage
    starts [low, high) for which it is decided by the passage's own words.

    Adds n_words and n_removed (columns of those names are replaced). A null text has no
    words and stays null. A null doc_id counts as later than all others. Rows with one
    doc_id don't affect each other.
    """
    docs = docs.drop("n_words", "n_removed")
    block = free_name(docs, "block")
    blocks = docs.count() // BLOCK_ROWS + 1
    buckets = blocks // 2 + 1
    dealt = docs.withColumn(block, F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def owner_of(rows: pa.Table, found: Words) -> np.ndarray:
        return rows["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy()[found.text_of]

    def send_marks(rows: pa.Table) -> pa.Table:
        found = words(rows["text"])
        hashes, low, _ = marks(found)
        keys, first, last = smallest_owner(hashes, owner_of(rows, found)[low] if len(low) else np.zeros(0, np.int64))
        return requests(rows[block][0].as_py(), buckets, keys, (last > first).astype(np.int64))

    def send_passages(rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return _REQUEST_ARROW.empty_table()
        found = words(rows["text"])
        hashes, low, high = marks(found)
        alone = ~member(hashes, _known(shared))
        passages = runs_of(found.hashes, size)
        may = whole(found, size) & ~_spread(len(passages), np.minimum(low[alone], len(passages)), np.minimum(high[alone], len(passages)))
        keys, first, _ = smallest_owner(passages[may], owner_of(rows, found)[: len(passages)][may])
        return requests(rows[block][0].as_py(), buckets, keys, first)

    def cut(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return rows.drop_columns([block]).append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64()))
        found = words(rows["text"])
        passages, inside = runs_of(found.hashes, size), whole(found, size)
        owner = owner_of(rows, found)[: len(passages)]
        keys, first, _ = smallest_owner(passages[inside], owner[inside])
        again = np.zeros(len(passages), bool)
        again[inside] = member(passages[inside], _known(earlier)) | (owner[inside] > first[np.searchsorted(keys, passages[inside])])
        at = np.flatnonzero(again)
        gone = _spread(len(found.hashes), at, at + size)
        text = rewrite(found, gone, single_spaces)
        if rows["text"].null_count:
            text = pa.compute.if_else(rows["text"].combine_chunks().is_null(), None, text)
        out = rows.set_column(rows.schema.get_field_index("text"), "text", text).drop_columns([block])
        removed = np.bincount(found.text_of[gone], minlength=rows.num_rows).astype(np.int64)
        return out.append_column("n_words", pa.array(found.counts.astype(np.int64))).append_column("n_removed", pa.array(removed))

    shared = dealt.groupBy(block).applyInArrow(send_marks, _REQUEST).groupBy("bucket").applyInArrow(answer_shared, _ANSWER)
    passages = dealt.groupBy(block).cogroup(shared.groupBy("block")).applyInArrow(send_passages, _REQUEST)
    earlier = passages.groupBy("bucket").applyInArrow(answer_earlier, _ANSWER)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return dealt.groupBy(block).cogroup(earlier.groupBy("block")).applyInArrow(cut, f"{kinds}, n_words long, n_removed long")
