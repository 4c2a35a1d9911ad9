"""Byte-level BPE encoding and decoding of whole texts.

A batch's distinct pieces (words with their leading space, numbers, signs) are
laid out as padded matrices of tokens, one for each range of lengths, and all
rows are merged together: each round every row merges its leftmost pair of the
lowest rank.  A hash table in two NumPy arrays gives the rank of a pair, and
rows close up when they are done.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tidyfeed.llm import text as T

#: How the public byte-level vocabularies cut a text before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
BETWEEN = re.compile(r" (?<=\S )(?=\S)")
DOUBLE = re.compile(r"\s\s")
#: The rank of a pair that is no token.
NONE = np.int32(2**31 - 1)
_FREE = np.uint64(2**64 - 1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Tokens in one matrix.
CELLS = 1 << 18
#: Letters of distinct parts after which a task forgets them.
REMEMBERED = 2 << 20
#: Bytes of text, and tokens, worked on at once; arrays about them take some fifty times as much.
PIECE = 1 << 20


class Vocabulary(NamedTuple):
    """Tokens as ``data[start[id]:start[id + 1]]`` and, in a hash table, the token that each pair of tokens makes."""

    data: np.ndarray
    start: np.ndarray
    of_byte: np.ndarray
    keys: np.ndarray
    made: np.ndarray
    #: Tokens that merging does not reach; a piece equal to one is that token.
    whole: dict[bytes, int]


def _slot(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return ((keys * _SPREAD) >> np.uint64(65 - len(table).bit_length())).astype(np.int64)


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """A vocabulary from each token's bytes and rank; all 256 single bytes must be there."""
    if any(bytes([b]) not in ranks for b in range(256)):
        raise ValueError("a single byte is missing in the vocabulary")
    token = [b""] * (max(ranks.values()) + 1)
    for content, rank in ranks.items():
        token[rank] = content
    pairs = np.array([(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                      if t[:i] in ranks and t[i:] in ranks], np.uint64).reshape(-1, 3)
    key = pairs[:, 0] << np.uint64(32) | pairs[:, 1]
    keys = np.full(1 << (4 * len(key) + 4).bit_length(), _FREE)
    made = np.full(len(keys), NONE)
    at, left = _slot(key, keys), np.arange(len(key))
    while len(left):
        free = left[keys[at[left]] == _FREE]
        keys[at[free]], made[at[free]] = key[free], pairs[free, 2]
        left = left[keys[at[left]] != key[left]]
        at[left] = (at[left] + 1) % len(keys)
    lengths = np.array([len(t) for t in token])
    found = Vocabulary(np.frombuffer(b"".join(token), np.uint8), np.concatenate([[0], np.cumsum(lengths)]),
                       np.array([ranks[bytes([b])] for b in range(256)], np.int32), keys, made, {})
    content = list(ranks)
    tokens, first = encode_pieces(found, content)
    unreached = [t for t, n in zip(content, np.diff(first), strict=True) if n > 1]
    return found._replace(whole={t: ranks[t] for t in unreached})


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``.tiktoken`` file: a token in Base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return build_vocabulary({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})


def pair_ranks(v: Vocabulary, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The token made of ``a`` and ``b``, which is also the pair's rank; ``NONE`` if there is none or b is -1."""
    key = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
    at = _slot(key, v.keys)
    todo = np.flatnonzero((v.keys[at] != key) & (v.keys[at] != _FREE))
    while len(todo):
        at[todo] = (at[todo] + 1) % len(v.keys)
        todo = todo[(v.keys[at[todo]] != key[todo]) & (v.keys[at[todo]] != _FREE)]
    return np.where(b < 0, NONE, v.made[at])


def merge_rows(v: Vocabulary, tokens: np.ndarray) -> np.ndarray:
    """Merge every row of the matrix to its end; -1 pads the rows and marks tokens merged into the one before.

    Rows are lists linked by position, so that a round touches only the merged
    tokens and their neighbours.  Other occurrences of the pair that a row
    merges would be merged in its next rounds; they join in at once, unless a
    new pair would come before them.
    """
    # A free column on either side ends the lists.
    width = tokens.shape[1] + 2
    matrix = np.full((len(tokens), width), -1, np.int32)
    matrix[:, 1:-1] = tokens
    token = matrix.ravel()
    after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
    before[::width] = np.arange(0, len(token), width)
    rank = np.full(len(token), NONE)
    rank[:-1] = pair_ranks(v, token[:-1], token[1:])
    while True:
        lowest = rank.reshape(matrix.shape).min(axis=1)
        hit = np.flatnonzero((rank.reshape(matrix.shape) == lowest[:, None]) & (lowest < NONE)[:, None])
        if not len(hit):
            return matrix[:, 1:-1]
        # In a run such as "aaaa" every other pair is free.
        at = np.arange(len(hit))
        begins = np.concatenate([[True], before[hit[1:]] != hit[:-1]])
        hit = hit[(at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0]
        row = hit // width
        many = np.concatenate([[False], row[1:] == row[:-1]])
        if many.any():
            low, left = lowest[row], token[hit]
            new = np.minimum(pair_ranks(v, low, left), pair_ranks(v, low, low))
            new = np.minimum(new, pair_ranks(v, low, token[after[after[hit]]]))
            new = np.minimum(new, pair_ranks(v, token[before[hit]], low))
            early = np.zeros(len(matrix), bool)
            early[row[new < low]] = True
            hit = hit[~(many & early[row])]
        right = after[hit]
        token[hit], token[right], rank[right] = lowest[hit // width], -1, NONE
        after[hit] = after[right]
        before[after[hit]] = hit
        rank[hit] = pair_ranks(v, token[hit], token[after[hit]])
        left = before[hit]
        rank[left] = pair_ranks(v, token[left], token[hit])


def spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``start[i]`` up to ``start[i] + length[i]``, for one i after the other."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def encode_pieces(v: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all pieces end to end, and where each piece's tokens begin."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    start = np.cumsum(length) - length
    order = np.argsort(length, kind="stable")
    order = order[length[order] > 0]
    parts = []
    while len(order):
        widest = 1 << int(length[order[0]] - 1).bit_length()
        n = max(1, min(np.searchsorted(length[order], widest, "right"), CELLS // widest))
        these, order = order[:n], order[n:]
        at = np.arange(length[these[-1]])
        inside = at < length[these, None]
        tokens = np.full(inside.shape, -1, np.int32)
        tokens[inside] = v.of_byte[data[spans(start[these], length[these])]]
        if v.whole:
            for row, piece in enumerate(these):
                if pieces[piece] in v.whole:
                    tokens[row] = -1
                    tokens[row, 0] = v.whole[pieces[piece]]
        done = merge_rows(v, tokens)
        parts.append((these, done[done >= 0], (done >= 0).sum(axis=1)))
    count = np.zeros(len(pieces), np.int64)
    for which, _, n in parts:
        count[which] = n
    first = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(first[-1], np.int32)
    for which, tokens, n in parts:
        out[spans(first[which], n)] = tokens
    return out, first


class Parts(dict):
    """Numbers parts of texts in the order of their first use and keeps their tokens for the next texts of the task.

    A space between two other signs always begins a piece, so the parts between
    such spaces are encoded on their own, with their space in front.  Only a
    text's first part has none; its key is a tuple.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.letters = vocabulary, 0
        self.tokens, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __missing__(self, part: str | tuple[str]) -> int:
        self[part] = len(self)
        self.letters += len(part)
        return self[part]

    def of_text(self, text: str) -> np.ndarray:
        start, *more = BETWEEN.split(text) if DOUBLE.search(f" {text} ") else text.split(" ")
        return np.fromiter(map(self.__getitem__, [(start,), *more]), np.int64, len(more) + 1)

    def encode_new(self) -> None:
        """Find the tokens of the parts that were numbered since the last call."""
        pieces, ends = [], []
        for part in islice(self, len(self.first) - 1, None):
            if isinstance(part, tuple):
                pieces += PATTERN.findall(part[0])
            elif part.isascii() and part.isalpha():
                pieces.append(" " + part)
            else:
                pieces += PATTERN.findall(" " + part)
            ends.append(len(pieces))
        tokens, first = encode_pieces(self.vocabulary, [p.encode() for p in pieces])
        self.first = np.concatenate([self.first, first[np.array(ends, int)] + self.first[-1]])
        self.tokens = np.concatenate([self.tokens, tokens])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids``, the tokens of each whole ``text``, without special tokens.

    Null and empty texts have no tokens.  Rows stay as they are, repeated ones
    too; an input column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Parts(shared.value)
        for b in T.pieces(batches, "text", PIECE):
            if known.letters > REMEMBERED:
                known = Parts(shared.value)
            texts = [known.of_text(t.as_py() or "") for t in b.column("text")]
            known.encode_new()
            used = np.concatenate(texts)
            count = np.diff(known.first)[used]
            ends = np.concatenate([[0], np.cumsum(count)])[np.cumsum([0, *map(len, texts)])]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(known.tokens[spans(known.first[used], count)]))
            yield pa.RecordBatch.from_arrays([*b.columns, ids], [*b.schema.names, "ids"])

    own = docs.select(*[c for c in docs.columns if c.lower() != "ids"])
    return own.mapInArrow(run, StructType([*own.schema.fields]).add("ids", ArrayType(IntegerType())))


def decode_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the tokens in ``ids`` stand for; no bytes for null.

    An id without a token is an error.  An input column named ``decoded`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            tokens = np.cumsum(pa.compute.list_value_length(b.column("ids")).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(tokens // PIECE)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
                yield b.slice(lo, hi - lo)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, size = shared.value, np.diff(shared.value.start)
        for b in in_pieces(batches):
            ids = b.column("ids").fill_null([]) if b.column("ids").null_count else b.column("ids")
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(flat) and (flat.min() < 0 or flat.max() >= len(size) or not size[flat].all()):
                raise ValueError("an id without a token")
            first = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(size[flat])])[first]
            decoded = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(v.data[spans(v.start[flat], size[flat])])])
            yield pa.RecordBatch.from_arrays([*b.columns, decoded], [*b.schema.names, "decoded"])

    own = docs.select(*[c for c in docs.columns if c.lower() != "decoded"])
    return own.mapInArrow(run, StructType([*own.schema.fields]).add("decoded", BinaryType()))
