"""Benchmark passages in training text, found by spaced-seed hashing.

A seed is two runs of words, often with a gap that is ignored, so a changed
word between them does not hide a copied passage.  Every seed of every
benchmark item is looked up at every word of every document; around a hit the
two texts are laid side by side and enough of the aligned words must agree.
The masks are chosen so that, wherever a fifth of a passage's words are
changed, one of them still fits between the changes.
Everything is a column expression: the documents are read once, and only hits
leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import materialize

#: Words in the first run, in the second, and ignored between them.  These find 13 words of which any two are changed.
MASKS = [(2, 4, 1), (4, 2, 3)]
#: For items under 13 words: any two changes in 10 words, any one in 8, and five words as they are.
SHORT_MASKS = [(3, 2, 0), (2, 3, 1), (3, 2, 4)]
#: Items under so many words must agree in all of them; under five words, with the whole document.
EXACT, WHOLE = 8, 5


def word_codes(text: Column) -> Column:
    """Hashes of the lower-case words of letters and digits; none for a null text."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(found, ""), lambda w: F.xxhash64(w))


def _pairs(x: Column, y: Column, apart: int) -> Column:
    """Hash of each value of ``x`` with the value of ``y`` that lies ``apart`` places on."""
    n = F.greatest(F.least(F.size(x), F.size(y) - apart), F.lit(0))
    return F.zip_with(F.slice(x, 1, n), F.slice(y, apart + 1, n), lambda a, b: F.xxhash64(a, b))


def _seeds(table: DataFrame, masks: list[tuple[int, int, int]], *keep: str) -> DataFrame:
    """A row for each seed: its hash and the place of its first word.  A text under five words is one seed."""
    runs = table.withColumn("_2", _pairs(F.col("codes"), F.col("codes"), 1)).withColumn(
        "_3", _pairs(F.col("_2"), F.col("codes"), 2)).withColumn("_4", _pairs(F.col("_2"), F.col("_2"), 2))
    whole = F.when(F.size("codes").between(1, WHOLE - 1), F.array(F.xxhash64("codes"))).otherwise(F.array().cast("array<long>"))
    every = F.array(whole, *[_pairs(F.col(f"_{a}"), F.col(f"_{b}"), a + gap) for a, b, gap in masks])
    return runs.select(*keep, F.posexplode(every).alias("mask", "_of_mask")).select(
        *keep, "mask", F.posexplode("_of_mask").alias("at", "seed"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, overlap: int = 13, agree: float = 0.8,
                            most_seeds: int = 1_000_000) -> DataFrame:
    """``doc_id, code, item_id, start, words_in_common``: documents that hold passages of benchmark items.

    A passage counts if ``overlap`` aligned words (the whole item, if shorter)
    agree in at least ``agree`` of them, whatever their case and punctuation.
    ``start`` is the word of the document where the item would begin (negative
    if its beginning is cut off); one row for each document, item and start,
    with the hash ``code`` of the document's text.

    No such passage is missed with the given ``overlap`` and ``agree``.  Items
    under eight words must agree in every word, and those under five words,
    which chance would find anywhere, only match a document that is no longer.

    Null texts and ids are allowed: a null text holds nothing, nor does an item
    without words.
    Items are broadcast, at most ``most_seeds`` seeds at a time; a larger
    benchmark takes one pass over the documents for each such part.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", word_codes(F.col("text")).alias("item")).where(
        F.size("item") > 0)
    words, shortest = items.agg(F.sum(F.size("item")), F.min(F.size("item"))).first()
    masks = MASKS + SHORT_MASKS if (shortest or overlap) < overlap else MASKS
    parts = max(1, -(-(words or 0) * len(masks) // most_seeds))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("code"), "text")
    seeds = _seeds(texts.withColumn("codes", word_codes(F.col("text"))), masks, "doc_id", "code")
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(parts)) == part) if parts > 1 else items
        known = _seeds(own.withColumn("codes", F.col("item")), masks, "item_id").withColumnRenamed("at", "item_at")
        hits = materialize(seeds.join(F.broadcast(known), ["mask", "seed"]).select(
            "doc_id", "code", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct(), "seed-hits")
        one = _verified(hits, texts, own, overlap, agree)
        found = one if found is None else found.unionByName(one)
    return found


def _verified(hits: DataFrame, texts: DataFrame, items: DataFrame, overlap: int, agree: float) -> DataFrame:
    """Alignments of a document with an item in which enough words agree somewhere."""
    whole = texts.select("code", "text").join(hits.select("code").distinct(), "code").groupBy("code").agg(
        F.first("text").alias("text")).select("code", word_codes(F.col("text")).alias("codes"))
    pairs = hits.select("code", "item_id", "start").distinct().join(whole, "code").join(F.broadcast(items), "item_id")
    low = F.greatest(-F.col("start"), F.lit(0))
    length = F.least(F.size("item"), F.size("codes") - F.col("start")) - low
    same = F.zip_with(F.slice("item", low + 1, length), F.slice("codes", F.col("start") + low + 1, length),
                      lambda x, y: (x == y).cast("int"))
    need = F.least(F.lit(overlap), F.size("item"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("same") - F.col("need") + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("same", i, F.col("need")), F.lit(0), lambda a, b: a + b)))
    agreed = pairs.select("code", "item_id", "start", need.alias("need"), same.alias("same")).withColumn(
        "words_in_common", best).where(F.col("words_in_common") >= F.when(
        F.col("need") < EXACT, F.col("need")).otherwise(F.ceil(F.col("need") * agree))).select(
        "code", "item_id", "start", "words_in_common")
    return hits.join(agreed, ["code", "item_id", "start"]).select("doc_id", "code", "item_id", "start", "words_in_common")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns and other rows stay as they are."""
    found = find_benchmark_passages(docs, benchmark).select("code").distinct()
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("code"))
    return whole.join(found, "code", "left_anti").select("row.*")
