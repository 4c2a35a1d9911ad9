"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

Every document becomes the set of its distinct word shingles.  128 MinHash
samples of the set, in bands of four, are bucket keys that bring similar
documents together.  More samples, the smallest hash in each of 2,048 ranges,
are folded into a parity bitmap (an odd sketch): one XOR and a population count
of two bitmaps estimate how alike the sets are.  Pairs that pass the estimate
are confirmed on the full sets.

Documents with one shingle set count as one until the end, so thousands of
copies cost one row each.  A bucket first links its members to its first document;
only members still in different components are then compared, first with a
part of the others and then, where that has not joined them, with the rest.
The sketch test is part of the join's condition, so that a large group of near
copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.llm import text as T
from tidyfeed.operators.graph import connected_components
from tidyfeed.session import materialize

SAMPLES, BAND = 128, 4
#: Ranges that the odd sketch takes a sample from, and its bits.
RANGES, BITS = 2048, 2048
#: One of so many members of a bucket is compared with all others first, then more, then the rest.
PARTS = (128, 16, 1)
_seeds = T.mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)
_ADD, _TIMES = _seeds[:SAMPLES, None], _seeds[SAMPLES:, None] | np.uint32(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles; a shorter text is one shingle."""
    w = T.words(column, lower=True)
    h = T.word_hashes(w)
    rolled = T.window_hashes(h, size)
    for lo, hi in zip(w.first[:-1], w.first[1:], strict=True):
        yield np.unique(rolled[lo:hi - size + 1] if hi - lo >= size else T.window_hashes(h[lo:hi], max(1, hi - lo)))


def minhashes(values: np.ndarray) -> np.ndarray:
    """The smallest of the set's values under each of the 128 hash functions."""
    low = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):
        part = (values[i:i + 1024] >> np.uint64(32)).astype(np.uint32)
        np.minimum(low, ((part ^ _ADD) * _TIMES).min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """A bucket key for each band of four samples; ``low`` has a row for each document."""
    bands = low.reshape(len(low), -1, BAND).astype(np.uint64)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND):
        key = T.mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return key.view(np.int64)


def odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity bitmaps of the smallest value of each set in each range, as 64-bit words."""
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = of * RANGES + (values >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))
    at = of[least] * BITS + (T.mix(values[least]) % np.uint64(BITS)).astype(np.int64)
    odd = (np.bincount(at, minlength=len(sets) * BITS) & 1).astype(np.uint8).reshape(len(sets), BITS)
    return np.packbits(odd, axis=1).view(np.int64)


def may_reach(threshold: float, sigmas: float = 4.5) -> Column:
    """Whether sketches ``sa`` and ``sb`` of sets of ``na`` and ``nb`` values allow a similarity of ``threshold``.

    The bound is the expected population count at the threshold, from how many
    ranges the values fill, plus ``sigmas`` deviations for what sampling and
    colliding bits may add.
    """
    union = (F.col("na") + F.col("nb")) / (1 + threshold)
    load, part = union / RANGES, (1 + threshold) / 2
    filled = RANGES * (1 - F.exp(-load))
    single = RANGES * (F.exp(-load * part) - F.exp(-load)) / (1 - part)
    differ = (1 - threshold) * (2 * filled - single)
    noise = F.sqrt(4 * threshold * (1 - threshold) * filled * (1 - filled / union) + 2 * differ * differ / BITS)
    odd = reduce(lambda x, y: x + y, (F.bit_count(F.col("sa")[i].bitwiseXOR(F.col("sb")[i])) for i in range(BITS // 64)))
    return odd <= BITS / 2 * (1 - F.exp(-2 * differ / BITS)) + sigmas * noise + 2


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text"):
            sets = list(shingle_sets(b.column("text"), size))
            low = np.stack([minhashes(s) for s in sets])
            digest = [(int(s.sum()), int(T.mix(s).sum())) if len(s) else (0, 0) for s in sets]
            wide = lambda m: pa.ListArray.from_arrays(np.arange(len(m) + 1, dtype=np.int32) * m.shape[1], m.ravel())
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array([d[k] for d in digest], np.uint64).view(np.int64)) for k in (0, 1)),
                wide(band_keys(low)), wide(odd_sketches(sets))], ["doc_id", "n_shingles", "d1", "d2", "keys", "sketch"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in T.pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(
                [s.tobytes() for s in shingle_sets(b.column("text"), size)], pa.binary())], ["doc_id", "shingles"])
    return run


def _confirm(threshold: float):
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keep = []
            for x, y in zip(b.column("sa"), b.column("sb"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their shingle sets,
    in whole percent of ``threshold``, reaches it; ``component_id`` is the
    smallest ``doc_id`` that links reach and ``kept`` marks that document.

    Null or blank texts have no shingles and stay alone; a row without
    ``doc_id`` is counted but neither linked nor grouped (``component_id`` null,
    kept).  Rows that repeat an id share its component.  Other columns are
    ignored.  A pair at the threshold shares no bucket with probability 5e-8.
    """
    own = docs.select("doc_id", "text")
    feats = materialize(own.mapInArrow(
        _features(shingle_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, d1 long, d2 long, "
        "keys array<long>, sketch array<long>"), "shingle-features")
    usable = feats.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(usable.groupBy("d1", "d2", "n_shingles").agg(
        F.min(F.struct("doc_id", "keys", "sketch")).alias("r")).select("d1", "d2", "n_shingles", "r.*"),
        "shingle-classes")
    bands = classes.select("doc_id", F.explode("keys").alias("key"))
    shared = materialize(bands.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("leader")).where("n > 1"),
                         "shared-buckets")
    members = materialize(bands.join(shared, "key"), "bucket-members")
    near = may_reach(threshold)

    def side(of: DataFrame, name: str, value: str, *more: str) -> DataFrame:
        return of.select(F.col("doc_id").alias(name), F.col(value).alias(f"s{name}"), *(
            F.col(m).alias(f"{m[0]}{name}") for m in more))

    sets = materialize(own.join(members.select("doc_id").distinct(), "doc_id").mapInArrow(
        _sets(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return pairs.join(side(sets, "a", "shingles"), "a").join(side(sets, "b", "shingles"), "b").mapInArrow(
            _confirm(threshold), pairs.select("a", "b").schema)

    led = members.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    led = led.join(side(classes, "a", "sketch", "n_shingles"), "a").join(
        side(classes, "b", "sketch", "n_shingles"), "b").where(near).select("a", "b")
    links = materialize(confirmed(led), "links")
    found = connected_components(links)

    turn = lambda x: F.coalesce(*[F.when(F.pmod(F.xxhash64(x), F.lit(p)) == 0, F.lit(i)) for i, p in enumerate(PARTS)])
    for i in range(len(PARTS)):
        pick = (turn("a") == i) & ((turn("b") > i) | ((turn("b") == i) & (F.col("a") < F.col("b"))))
        placed = members.select("key", "doc_id").join(
            found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "key", "doc_id", F.coalesce("component", "doc_id").alias("c"))
        apart = placed.groupBy("key").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi").select("key")
        still = materialize(placed.join(apart, "key").join(
            classes.select("doc_id", "n_shingles", "sketch", "keys"), "doc_id"), "open-buckets")
        left, right = (still.select(
            F.col("key").alias(f"k{k}"), F.col("doc_id").alias(k), F.col("c").alias(f"c{k}"), F.col("sketch").alias(f"s{k}"),
            F.col("n_shingles").alias(f"n{k}"), F.col("keys").alias(f"keys_{k}")) for k in "ab")
        # A pair counts in the first bucket that it shares.
        band = F.array_position("keys_a", F.col("ka")).cast("int") - 1
        new = ~F.arrays_overlap(F.slice("keys_a", 1, band), F.slice("keys_b", 1, band))
        pairs = left.join(right, (F.col("ka") == F.col("kb")) & (F.col("ca") != F.col("cb")) & pick & near & new).select("a", "b")
        more = materialize(confirmed(pairs), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            found = connected_components(links)

    grouped = classes.select("d1", "d2", "n_shingles", F.col("doc_id").alias("node")).join(
        found, "node", "left").select("d1", "d2", "n_shingles", F.coalesce("component", "node").alias("component"))
    return feats.drop("keys", "sketch").join(grouped, ["d1", "d2", "n_shingles"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
