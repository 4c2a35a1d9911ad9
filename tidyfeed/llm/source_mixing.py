"""A training mix of sources at target weights, drawn in fixed-length blocks of words.

The words of a source lie end to end and are cut into blocks of one length.
Each source needs so many slots in the mix that its target is met; every slot
draws its output shard, which makes the sources' counts in a shard multinomial
while each source's total stays exact.  A source's slots are mapped to its
blocks by a pseudorandom permutation of their indexes (another one each time
round, if the target is above the source's size) and joined with them by
index.  Nothing depends on the order of rows, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are laid end to end in parts of about this many rows.
PART_ROWS = 1000
#: Slots that one task lists at a time.
LISTED = 100_000
#: Rounds of swaps in a permutation of indexes.
SWAPS = 8


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, n, source_size, target`` from ``source, source_size``.

    Sources by code point, null last, take the repeating ``weights`` of
    ``share`` times all words.  A target stops at ``most`` times its source's
    size; what is over goes to the others by weight until none is above.
    """
    rated = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn(
        "weight", F.array(*map(F.lit, weights))[F.pmod(F.col("n") - 1, F.lit(len(weights)))].cast("double")).withColumn(
        "full", F.col("source_size") * most).withColumn("room", F.col("full") / F.col("weight"))
    # Sources with the least room for their weight fill up first; the rest share one level of words per weight.
    filling = Window.orderBy("room", "n")
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    level = (share * F.sum("source_size").over(filling.rowsBetween(first, last))
             - F.coalesce(F.sum("full").over(filling.rowsBetween(first, -1)), F.lit(0.0))
             ) / F.sum("weight").over(filling.rowsBetween(0, last))
    common = F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), ignorenulls=True).over(
        filling.rowsBetween(first, 0))
    return rated.withColumn("level", level).withColumn("common", common).select(
        "source", "n", "source_size", F.coalesce(F.col("common") * F.col("weight"), F.col("full")).alias("target"))


def _laid_out(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` with ``begin``, the place of a document's first word among the words of its source.

    Running sums inside hashed parts plus the parts' own totals, so a source
    with most of the rows is spread over many tasks.
    """
    placed = docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "code"), F.lit(max(1, rows // PART_ROWS))))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("n", "part").agg(F.sum("size").alias("total")).select("n", "part", F.coalesce(
        F.sum("total").over(before(Window.partitionBy("n").orderBy("part"))), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("size").over(before(Window.partitionBy("n", "part").orderBy("doc_id", "code"))), F.lit(0))
    return placed.withColumn("inside", inside).join(totals, ["n", "part"]).withColumn(
        "begin", F.col("offset") + F.col("inside")).drop("part", "inside", "offset")


def permuted(slots: DataFrame, seed: int) -> DataFrame:
    """``slots`` with ``block``, the ``index``-th of ``blocks`` in pseudorandom order; every ``turn`` has an order of its own.

    Each round pairs the indexes by a drawn sum and swaps a pair if its own
    draw says so, which is a permutation for any number of blocks.
    """
    def swapped(at: Column, swap: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64("n", "turn", swap), F.col("blocks")) - at, F.col("blocks"))
        return F.when(F.xxhash64(F.greatest(at, other), "n", "turn", swap) % 2 == 0, at).otherwise(other)

    # A fold: as columns on top of each other, the rounds would double the plan each time.
    swaps = F.array(*[F.lit(seed * SWAPS + i) for i in range(SWAPS)])
    return slots.withColumn("block", F.coalesce(F.aggregate(swaps, F.col("index"), swapped), F.lit(0)))


def mix_slots(plan: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """``n, block, shard, place``: every slot of the mix, from ``n, blocks, wanted`` of each source.

    ``place`` orders the blocks of a shard.
    """
    total = plan.agg(F.coalesce(F.sum("wanted"), F.lit(0))).first()[0]
    stretches = plan.where("wanted > 0").select(
        "n", "blocks", "wanted", F.explode(F.sequence(F.lit(0), F.col("wanted") - 1, F.lit(LISTED))).alias("lo"))
    slots = stretches.repartition(max(1, min(10_000, total // LISTED)), "n", "lo").select("n", "blocks", F.explode(
        F.sequence("lo", F.least(F.col("lo") + LISTED, "wanted") - 1)).alias("slot"))
    turns = slots.withColumn("index", F.col("slot") % F.col("blocks")).withColumn("turn", F.expr("slot div blocks"))
    draw = F.xxhash64("n", "slot", F.lit(seed))
    return permuted(turns, seed).select("n", "block", F.pmod(draw, F.lit(max(1, -(-total // shard_blocks)))).alias("shard"),
                                         F.xxhash64(draw).alias("place"))


def _prepared(docs: DataFrame, block_words: int, options: dict) -> tuple[DataFrame, DataFrame]:
    """Sized documents at their place in their source, and the plan of each source."""
    sized = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("code"), F.coalesce(
        F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), F.lit(0)).cast("long").alias("size")), "sized-documents")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **options)
    length = F.greatest(F.least(F.lit(block_words), F.floor(F.col("source_size") / 64)), F.lit(1)).cast("long")
    plan = materialize(targets.withColumn("length", length).withColumn(
        "blocks", F.ceil(F.col("source_size") / F.col("length"))).withColumn("wanted", F.coalesce(F.round(
            F.col("target") * F.col("blocks") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long")), "mix-plan")
    known = sized.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return materialize(_laid_out(known, sized.count()), "placed-documents"), plan


def _pieces(placed: DataFrame, *keep: str) -> DataFrame:
    """The part of each document in each block it touches: ``skip`` words on, ``words`` long."""
    last = F.col("begin") + F.col("size")
    return placed.where("size > 0").select(*keep, "n", "begin", "size", "length", F.explode(F.sequence(
        F.floor(F.col("begin") / F.col("length")), F.floor((last - 1) / F.col("length")))).alias("block")).withColumn(
        "skip", F.greatest(F.col("block") * F.col("length") - F.col("begin"), F.lit(0))).withColumn(
        "words", F.least((F.col("block") + 1) * F.col("length"), last) - F.col("begin") - F.col("skip"))


def words_taken(docs: DataFrame, block_words: int = 64, seed: int = 1, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``size`` is the document's number of words, ``target`` what the mix wants
    of its source and ``taken`` what it takes of the document, repeats counted.
    ``options`` are those of :func:`source_targets`.  A source's blocks hold
    ``block_words`` words, less in sources of under 64 blocks.  Null texts have
    no words and give none; a null source is a source; rows may repeat.
    """
    placed, plan = _prepared(docs, block_words, options)
    # Blocks and documents are as many as the input has: merged, neither side is ever held whole.
    times = mix_slots(plan, 1024, seed).groupBy("n", "block").agg(F.count("*").alias("times"))
    given = _pieces(placed).join(times.hint("merge"), ["n", "block"]).groupBy("n", "begin").agg(
        F.sum(F.col("words") * F.col("times")).alias("taken"))
    own = ["doc_id", "size", "source_size", "target"]
    return placed.where("size > 0").join(given.hint("merge"), ["n", "begin"], "left").select(
        *own, F.coalesce("taken", F.lit(0)).alias("taken")).unionByName(
        placed.where("size = 0").select(*own, F.lit(0).cast("long").alias("taken")))


def mixed_blocks(docs: DataFrame, block_words: int = 1024, shard_blocks: int = 1024, seed: int = 1, **options) -> DataFrame:
    """The mix itself: ``shard, place, part, source, doc_id, text``.

    A block is the rows of one ``shard`` and ``place`` in order of ``part``;
    its words are one space apart.  Sizes, targets and odd rows are as in
    :func:`words_taken`.
    """
    placed, plan = _prepared(docs, block_words, options)
    # Both sides have one hashed key, so the texts move once; a repeated row stands once for each place it has.
    own = docs.where(F.col("text").isNotNull()).select(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("code"), "text").dropDuplicates(["id", "code"])
    texts = placed.withColumn("id", F.xxhash64("doc_id")).join(own.hint("merge"), ["id", "code"]).withColumn(
        "w", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    pieces = _pieces(texts, "doc_id", "source", "w").select(
        "n", "block", "doc_id", "source", F.col("begin").alias("part"),
        F.array_join(F.slice("w", F.col("skip").cast("int") + 1, F.col("words").cast("int")), " ").alias("text"))
    return pieces.join(mix_slots(plan, shard_blocks, seed).hint("merge"), ["n", "block"]).select(
        "shard", "place", "part", "source", "doc_id", "text")
