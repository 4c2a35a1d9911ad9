"""Numbers of tokens a unigram tokenizer would make of each text, without making them.

An Aho-Corasick automaton lists all vocabulary pieces in a word at once, and
dynamic programming over its letters (Viterbi) keeps only the best score so
far and its number of pieces.  No piece reaches over the beginning of a word,
so words are counted on their own and remembered.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

SPACE = "▁"
#: Longer words, such as whole texts without spaces, are not remembered.
LONGEST = 64
#: What an unknown character scores below the worst piece.
UNKNOWN = 10.0


def unigram_vocabulary(path: str) -> dict[str, float]:
    """Pieces and log-probabilities of a SentencePiece model file.

    A BPE model has merge ranks instead of probabilities; Zipf's law turns the
    rank r into log(1 / (r + 1)).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    own = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    ranked = all(s == int(s) for s in own.values())
    return {p: -math.log(1 - s) for p, s in own.items()} if ranked else own


class WordCounter(dict):
    """Pieces of each word, worked out once for words of up to ``LONGEST`` letters; at most ``most`` are remembered."""

    def __init__(self, vocabulary: dict[str, float], byte_fallback: bool, most: int = 500_000):
        import ahocorasick

        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown, self.bytes, self.most = min(vocabulary.values()) - UNKNOWN, byte_fallback, most

    def __missing__(self, word: str) -> int:
        n = len(word)
        score, count, open_ = array("d", bytes(8 * n + 8)), array("q", bytes(8 * n + 8)), bytearray(n + 1)
        matches = self.pieces.iter(word)
        match = next(matches, None)
        for end in range(n):
            # Longest piece first; a later one must be strictly better.
            best, length = None, 0
            while match and match[0] == end:
                length, own = match[1]
                at = end + 1 - length
                if best is None or score[at] + own > best:
                    best, pieces = score[at] + own, count[at] + 1
                match = next(matches, None)
            if length != 1 and (best is None or score[end] + self.unknown > best):
                best = score[end] + self.unknown
                pieces = count[end] + (len(word[end].encode("utf-8", "replace")) if self.bytes else not open_[end])
                open_[end + 1] = True
            score[end + 1], count[end + 1] = best, pieces
        if n > LONGEST:
            return count[n]
        if len(self) >= self.most:
            self.clear()
        self[word] = count[n]
        return count[n]


def count_tokens(docs: DataFrame, vocabulary: dict[str, float], byte_fallback: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of ``text`` under a unigram vocabulary.

    A space comes before the text, and spaces are the sign U+2581 of the
    vocabulary.  Among equally good splits the one whose last piece is longest
    wins, at every position.  A character without a piece becomes its UTF-8
    bytes, or without ``byte_fallback`` one unknown token for each run of such
    characters.  Null and empty texts have no tokens.  An input column named
    ``n_tokens`` is replaced.
    """
    if not vocabulary:
        raise ValueError("the vocabulary is empty")
    if any(SPACE in p.lstrip(SPACE) for p in vocabulary):
        raise ValueError("a piece reaches over the beginning of a word")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounter(shared.value, byte_fallback)
        for b in batches:
            counts = []
            for text in b.column("text"):
                text = text.as_py()
                marked = SPACE + text.replace(" ", SPACE) if text else ""
                if SPACE * 2 in marked:
                    parts = re.findall(f"{SPACE}+[^{SPACE}]*", marked)
                else:
                    parts = [SPACE + w for w in marked.split(SPACE)[1:]]
                counts.append(sum(map(words.__getitem__, parts)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(counts, pa.int64())], [*b.schema.names, "n_tokens"])

    own = docs.select(*[c for c in docs.columns if c.lower() != "n_tokens"])
    return own.mapInArrow(run, StructType([*own.schema.fields]).add("n_tokens", LongType()))
