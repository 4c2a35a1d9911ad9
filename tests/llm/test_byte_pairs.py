"""Byte-level BPE against plain merging, one pair at a time, and against the tiktoken library."""

import base64
import os
import random

import pytest
import tiktoken

from tidyfeed.llm.byte_pairs import PATTERN, build_vocabulary, decode_ids, encode_pieces, encode_texts, read_vocabulary

SIGNS = [*"ab1'.,\n\t\x1c\x85 　²½ßé中😀st", *[" "] * 8, "'s", "'ll", "don't", "the"]


def merged_by_hand(ranks, piece):
    parts = [bytes([b]) for b in piece]
    while piece not in ranks:
        best = min(((ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks), default=None)
        if best is None:
            return [ranks[p] for p in parts]
        parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
    return [ranks[piece]]


def test_any_ranks():
    """Ranks made up at random, so that merged pairs often come before older ones."""
    rnd = random.Random(3)
    for _ in range(30):
        tokens = {bytes([b]) for b in range(256)} | {bytes(rnd.choices(b"abc", k=rnd.randint(2, 5))) for _ in range(40)}
        ranks = dict(zip(sorted(tokens), rnd.sample(range(len(tokens)), len(tokens)), strict=True))
        pieces = [bytes(rnd.choices(b"abc", k=rnd.randint(1, 30))) for _ in range(100)]
        got, first = encode_pieces(build_vocabulary(ranks), pieces)
        assert [list(got[a:b]) for a, b in zip(first, first[1:])] == [merged_by_hand(ranks, p) for p in pieces]


def test_missing_byte():
    with pytest.raises(ValueError, match="single byte"):
        build_vocabulary({b"a": 0})


def test_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(1)
    texts = ["".join(rnd.choices(SIGNS, k=rnd.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "same", "same", "x" * 20_000, "acgt" * 5_000, " " * 70_001 + "a", "plain words " * 9_000]
    rows = spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], "doc_id int, text string, ids string, decoded string")
    vocabulary = read_vocabulary(path)
    out = decode_ids(encode_texts(rows, vocabulary), vocabulary)
    assert sorted(out.columns) == ["decoded", "doc_id", "ids", "text"]
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].ids == library.encode_ordinary(text or ""), text
        assert got[i].decoded == (text or "").encode()
    assert encode_texts(rows.limit(0), vocabulary).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert bytes(decode_ids(nothing, vocabulary).first().decoded) == b""
