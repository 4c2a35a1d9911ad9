"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three neighbouring letters are
bound into one vector: the first letter's vector is rotated by two places, the
second's by one, and the three are multiplied.  A text is the sum (the bundle)
of its trigrams' vectors, a language the sum over its training texts, and a
text belongs to the language with the largest cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm import text as T

DIMENSIONS = 1024
CLASSES = 64
#: Bytes of text looked at together; arrays about them take some eighty times as much.
PIECE = 1 << 20
#: Trigram vectors built at once.
VECTORS = 2048


@cache
def letter_classes() -> np.ndarray:
    """Class of each code point: 0 for all but letters, 1-26 for a-z, 27-63 shared by the other letters."""
    table = np.zeros(sys.maxunicode + 1, np.int32)
    for point in range(sys.maxunicode + 1):
        letter = chr(point)
        if letter.isalpha():
            small = ord(letter.lower()[0])
            table[point] = small - 96 if 97 <= small <= 122 else 27 + small % 37
    return table


@cache
def pair_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The bound vector of each pair of letters, ready for a third, and each letter's own."""
    letters = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return (np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]).reshape(-1, DIMENSIONS), letters


def bundled(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each row of ``counts``, the sum of the vectors of the trigrams ``codes``, so often each.

    Vectors are built from those of the letters, some at a time: a table of all
    trigrams would take 256 MB in every worker.
    """
    pairs, letters = pair_vectors()
    out = np.zeros((len(counts), DIMENSIONS), np.float32)
    for lo in range(0, len(codes), VECTORS):
        some = codes[lo:lo + VECTORS]
        out += counts[:, lo:lo + VECTORS].astype(np.float32) @ (pairs[some // CLASSES] * letters[some % CLASSES]).astype(np.float32)
    return out


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams that hold a letter, and the row of each; runs of other signs count as one."""
    data, offsets = T.text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    row = np.repeat(np.arange(len(column)), np.diff(starts))
    kind = letter_classes()[points]
    keep = np.ones(len(kind), bool)
    keep[1:] = (kind[1:] > 0) | (kind[:-1] > 0) | (row[1:] != row[:-1])
    kind, row = kind[keep], row[keep]
    # A gap before the first and after the last letter of each text.
    n = len(kind)
    same = lambda a: np.where((np.arange(n) + a >= 0) & (np.arange(n) + a < n) & (
        row[np.clip(np.arange(n) + a, 0, max(n - 1, 0))] == row), kind[np.clip(np.arange(n) + a, 0, max(n - 1, 0))], 0)
    before, after = same(-1), same(1)
    code = (before * CLASSES + kind) * CLASSES + after
    return code[kind > 0], row[kind > 0]


def bundles(code: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The summed trigram vectors of each row; ``row`` is sorted."""
    out = np.zeros((rows, DIMENSIONS), np.float32)
    for lo in range(0, rows, 64):
        x, y = np.searchsorted(row, [lo, lo + 64])
        n = min(64, rows - lo)
        seen, at = np.unique(code[x:y], return_inverse=True)
        out[lo:lo + n] = bundled(np.bincount((row[x:y] - lo) * len(seen) + at, minlength=n * len(seen)).reshape(n, -1), seen)
    return out


def language_profiles(docs: DataFrame, most_languages: int = 1000) -> dict[str, np.ndarray]:
    """The unit vector of each language in ``lang``, from all rows with a text and a language.

    One vector for each language comes to the driver; more than
    ``most_languages`` languages are refused, since then ``lang`` holds
    something else.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for b in T.pieces(batches, "text", PIECE):
            code, row = trigrams(b.column("text"))
            names = b.column("lang").dictionary_encode()
            of = names.indices.to_numpy()[row]
            order = np.argsort(of, kind="stable")
            vectors = bundles(code[order], of[order], len(names.dictionary)).astype(float)
            for name, vector in zip(names.dictionary.to_pylist(), vectors, strict=True):
                total[name] = total.get(name, 0) + vector
            if len(total) > most_languages:
                raise ValueError(f"more than {most_languages} languages to learn")
        for name, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                                              pa.array(vector, pa.float64())], ["lang", "at", "value"])

    found = docs.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        run, "lang string, at int, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    rows = found.limit(most_languages * DIMENSIONS + 1).toPandas()
    if len(rows) > most_languages * DIMENSIONS:
        raise ValueError(f"more than {most_languages} languages to learn")
    vectors = {name: g.sort_values("at")["value"].to_numpy() for name, g in rows.groupby("lang")}
    return {name: v / np.linalg.norm(v) for name, v in sorted(vectors.items()) if np.linalg.norm(v) > 0}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1).

    Only ``text`` is looked at, to its end.  A text that is null or has no
    letters is ``und`` with score 0, and so is every text if nothing was
    learned; equal cosines go to the first language by name.  Input columns
    named ``lang_pred`` or ``score`` are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    names = [*profiles, "und"]
    matrix = np.array(list(profiles.values()), np.float32).reshape(len(profiles), DIMENSIONS).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text", PIECE):
            code, row = trigrams(b.column("text"))
            vectors = bundles(code, row, b.num_rows)
            length = np.linalg.norm(vectors, axis=1)
            if len(profiles):
                cosine = vectors @ matrix / np.maximum(length, 1e-9)[:, None]
                best = np.where(length > 0, cosine.argmax(axis=1), len(profiles))
                score = np.where(length > 0, cosine.max(axis=1), 0).clip(0, 1)
            else:
                best, score = np.zeros(b.num_rows, int), np.zeros(b.num_rows)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(names).take(pa.array(best)), pa.array(
                score.astype(float))], [*b.schema.names, "lang_pred", "score"])

    from pyspark.sql.types import DoubleType, StringType, StructType
    own = docs.select(*columns)
    return own.mapInArrow(run, StructType([*own.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType()))
