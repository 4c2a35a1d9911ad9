"""Near-duplicate detection over word sets: MinHash signatures, banding, exact check.

Grouping, banding, candidate joins and the exact check are DataFrame
operations; only the permutation step runs in Python, on Arrow batches:

1. Each text becomes the set of its lower-cased words (split on any Unicode
   white space).  Texts with identical sets are collapsed to one set, named by
   the smallest id holding it, with a ``min`` aggregate over a short key that
   combines on the map side, so a text copied by a third of all posts costs one
   row per task.
2. Each distinct set gets ``bands * rows`` MinHash values.  Every word is
   hashed once in the JVM (``xxhash64``); an Arrow-batched pandas UDF then
   applies ``bands * rows`` fixed 64-bit permutations (multiply-add by an odd
   constant, then a xor-shift-multiply mix) to all word hashes of a batch at
   once and takes the minimum per set with ``numpy.minimum.reduceat``.
3. Sets agreeing on all ``rows`` values of some band share a bucket; sets in a
   common bucket are candidates.  A pair of Jaccard similarity ``s`` becomes a
   candidate with probability ``1 - (1 - s**rows)**bands`` (0.998 at 0.8 for
   the defaults, 0.27 at 0.5).
   Buckets that hold a single set, which nearly all do, are left out first.
   Pairs whose sizes or hashed words already differ too much are dropped there.
4. Every candidate is checked with the exact Jaccard similarity of the two
   sets, so no returned pair is below the threshold.
5. Set pairs are expanded back to the ids holding each set; ids holding the
   same set pair up with similarity 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import materialize

WHITE_SPACE = r"(?U)\s+"


def word_set(text: Column, white_space: str = WHITE_SPACE) -> Column:
    """Distinct lower-cased words of ``text``, sorted, split on Unicode white space by default."""
    words = F.filter(F.split(F.lower(text), white_space), lambda w: w != F.lit(""))
    return F.array_sort(F.array_distinct(words))


PERMUTATION_SEED = 20230301
MAX_HASHES = 512
_rng = np.random.default_rng(PERMUTATION_SEED)
# Odd multipliers and offsets of the 64-bit permutations, one pair per MinHash value.
_MULT = _rng.integers(0, 2**63, size=MAX_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _rng.integers(0, 2**63, size=MAX_HASHES, dtype=np.uint64)


def _permuted_minima(word_hashes: pd.Series, num_hashes: int) -> pd.Series:
    lengths = np.fromiter((len(a) for a in word_hashes), dtype=np.int64, count=len(word_hashes))
    if lengths.sum() == 0:
        return pd.Series([[] for _ in range(len(word_hashes))])
    flat = np.concatenate([np.asarray(a, dtype=np.int64) for a in word_hashes]).view(np.uint64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    out = np.empty((len(word_hashes), num_hashes), dtype=np.int64)
    nonempty = lengths > 0
    with np.errstate(over="ignore"):
        for i in range(num_hashes):
            x = flat * _MULT[i] + _ADD[i]
            x ^= x >> np.uint64(31)
            x *= np.uint64(0x94D049BB133111EB)
            x ^= x >> np.uint64(29)
            mins = np.minimum.reduceat(x, starts[nonempty])
            out[nonempty, i] = mins.view(np.int64)
    out[~nonempty] = 0
    return pd.Series(list(out))


def minhash_signature(words: Column, num_hashes: int) -> Column:
    """``num_hashes`` MinHash values of a non-empty word array, one per fixed 64-bit permutation."""
    if num_hashes > MAX_HASHES:
        raise ValueError(f"at most {MAX_HASHES} hashes")

    @F.pandas_udf("array<bigint>")
    def signature(word_hashes: pd.Series) -> pd.Series:
        return _permuted_minima(word_hashes, num_hashes)

    return signature(F.transform(words, lambda w: F.xxhash64(w)))


def band_keys(signature: Column, bands: int, rows: int) -> Column:
    """One bucket key per band: the hash of the band number and its ``rows`` values."""
    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                       lambda j: F.xxhash64(j, F.slice(signature, j * rows + 1, rows)))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def word_bits(words: Column) -> Column:
    """64 bits, each telling whether an odd number of ``words`` falls on it.

    Every word that only one of two sets holds turns over one bit, so the bits
    of two sets differ in no more places than the sets differ in words.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(w).bitwiseAND(F.lit(63)).cast("int"))))


def shared_buckets(sets: DataFrame, bands: int = 20, rows: int = 6) -> DataFrame:
    """``(bucket, set_id)`` of every set that meets another one in a bucket.

    Each set lies in ``bands`` buckets, nearly all of which hold nothing else.
    Their rows are moved once, with no more than these two columns.
    """
    signed = sets.select("set_id", minhash_signature(F.col("words"), bands * rows).alias("sig"))
    buckets = signed.select("set_id", F.explode(band_keys(F.col("sig"), bands, rows)).alias("bucket"))
    ordered = Window.partitionBy("bucket").orderBy("set_id")
    return buckets.select("bucket", "set_id", F.coalesce(F.lag("set_id").over(ordered), F.lead("set_id").over(ordered)).alias(
        "_other")).where(F.col("_other").isNotNull()).select("bucket", "set_id")


def candidate_pairs(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 6) -> DataFrame:
    """``(set_a, set_b)`` for ``set_a < set_b`` that share a bucket and may reach ``threshold``.

    Sets of few common words meet in buckets very often, and such pairs grow
    with the square of the input.  Sizes and :func:`word_bits` of the sets that
    meet rule most of them out before they are stored or sent anywhere.  No
    pair that reaches ``threshold`` is ruled out.
    """
    traits = sets.select("set_id", F.size("words").alias("n"), word_bits(F.col("words")).alias("bits"))
    met = shared_buckets(sets, bands, rows).join(traits, "set_id")
    side = lambda s: met.select("bucket", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "n", "bits")])
    # Words in one set only, for sets that are just similar enough.
    most = (F.col("n_a") + F.col("n_b")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    return (side("a").join(side("b"), "bucket")
            .where((F.col("set_id_a") < F.col("set_id_b")) & (F.abs(F.col("n_a") - F.col("n_b")) <= most)
                   & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= most))
            .select(F.col("set_id_a").alias("set_a"), F.col("set_id_b").alias("set_b")).distinct())


def similar_sets(sets: DataFrame, threshold: float, bands: int = 20, rows: int = 6) -> DataFrame:
    """``(set_a, set_b, similarity)`` for ``set_a < set_b`` with Jaccard >= ``threshold``.

    ``sets`` has a unique ``set_id`` and distinct, non-empty ``words`` in each
    row; it is read several times, so pass a stored table.
    """
    pairs = materialize(candidate_pairs(sets, threshold, bands, rows), "candidate-pairs")
    # Stored, so that their number is known and the words of all other sets stay where they are.
    paired = materialize(pairs.select(F.explode(F.array("set_a", "set_b")).alias("set_id")).distinct(), "paired-sets")
    words = materialize(sets.select("set_id", "words").join(paired, "set_id", "left_semi"), "paired-words")
    return (pairs
            .join(words.select(F.col("set_id").alias("set_a"), F.col("words").alias("words_a")), "set_a")
            .join(words.select(F.col("set_id").alias("set_b"), F.col("words").alias("words_b")), "set_b")
            .select("set_a", "set_b", jaccard(F.col("words_a"), F.col("words_b")).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, min_words: int = 5,
                         bands: int = 20, rows: int = 6) -> DataFrame:
    """``(id_a, id_b, similarity)`` for ``id_a < id_b`` whose word sets have Jaccard >= ``threshold``.

    ``docs`` has columns ``id`` (unique) and ``text``.  Texts with fewer than
    ``min_words`` distinct words take no part.
    """
    worded = materialize(docs.select("id", word_set(F.col("text")).alias("words")), "word-sets")
    return near_duplicate_word_sets(worded, threshold, min_words, bands, rows)


def near_duplicate_word_sets(worded: DataFrame, threshold: float = 0.8, min_words: int = 5,
                             bands: int = 20, rows: int = 6) -> DataFrame:
    """:func:`near_duplicate_pairs` of texts given as ``id`` and ``words`` (from :func:`word_set`).

    ``worded`` is read several times, so its words should be stored.
    """
    worded = worded.where(F.size("words") >= min_words)
    # Half of a SHA-256 stands for the words, so that only short rows are grouped.
    text_key = F.substring(F.unhex(F.sha2(F.array_join("words", " "), 256)), 1, 16)
    keyed = worded.select("id", text_key.alias("text_key"))
    groups = keyed.groupBy("text_key").agg(F.min("id").alias("set_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Posts whose words others have too; every other post is a set of its own.
    copies = materialize(keyed.join(groups, "text_key").select("set_id", "id"), "word-set-copies")
    sets = materialize(worded.join(copies.where("id > set_id").select("id"), "id", "left_anti").select(
        F.col("id").alias("set_id"), "words"), "distinct-word-sets")

    holders = lambda s, name: copies.select(F.col("set_id").alias(s), F.col("id").alias(name))
    x, y = F.coalesce("x", "set_a"), F.coalesce("y", "set_b")
    across = (similar_sets(sets, threshold, bands, rows)
              .join(holders("set_a", "x"), "set_a", "left").join(holders("set_b", "y"), "set_b", "left")
              .select(F.least(x, y).alias("id_a"), F.greatest(x, y).alias("id_b"), "similarity"))
    within = (copies.select("set_id", F.col("id").alias("id_a"))
              .join(copies.select("set_id", F.col("id").alias("id_b")), "set_id")
              .where(F.col("id_a") < F.col("id_b"))
              .select("id_a", "id_b", F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
