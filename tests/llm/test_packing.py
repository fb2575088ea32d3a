import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm.packing import Encoder, pack, plan_packing, token_pieces, tokenizer_file

TEXTS = [
    "Hello there,  it's 12 o'clock!\n\n  Done ", None, "", " ", "naïve café – 日本語  x", "<|endoftext|> a", "tab\tand\x1cmore\x85", "word " * 5000, "a" * 9000, "Ünter ǅ ß",
]  # made up for the test


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece string")
    got = defaultdict(list)
    for r in token_pieces(docs, tokenizer_file(), 64).orderBy("doc_id", "piece").collect():
        got[r.doc_id].append(r)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert sum(r.length for r in got[i]) == len(ids) and all(r.length == 64 for r in got[i][1:])
        for r in got[i]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_and_wastes_little(seed):
    rng = random.Random(seed)
    lengths = Counter(min(256, int(rng.lognormvariate(4, 1)) + 1) for _ in range(3000))
    plan, used = plan_packing(dict(lengths), 256), Counter()
    for members, n in plan:
        assert sum(members) <= 256
        for x in members:
            used[x] += n
    assert used == lengths
    assert sum(n for _, n in plan) <= sum(k * v for k, v in lengths.items()) / 256 * 1.01 + 1


def test_sequences_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.packing._SLOT_ROWS", 50)
    docs = spark.createDataFrame([(i % 90, "w " * (i * 7 % 130)) for i in range(400)] + [(None, "x")], "doc_id long, text string")
    rows = pack(token_pieces(docs, tokenizer_file(), 100), 100).collect()
    assert len(rows) == token_pieces(docs, tokenizer_file(), 100).count()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert pack(token_pieces(docs.limit(0), tokenizer_file())).count() == 0


def test_words_encode_as_their_whole_text():
    # Made-up strings of characters that tokenizers and Python may class differently.
    letters = [" ", " ", "\n", "a", "b", "'s", "é", "1", "½", "!", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "​", "᠎", "中", "́", "<|endoftext|>"]
    rng, encoder = random.Random(5), Encoder(tokenizer_file())
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 9)))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == whole, repr(text)
