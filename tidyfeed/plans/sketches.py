"""Approximate reports with bounded memory per group and a stated error.

* distinct counts use HyperLogLog sketches (``lgConfigK`` 16: relative
  standard error about 0.4%, so a 2% bound holds at about five standard
  errors); sketches merge across partitions, so nothing per author is shuffled;
* quantiles use ``percentile_approx`` with accuracy 10,000, a rank error of
  at most 0.01% of the group size;
* heavy hitters come from a frequent-items sketch of 10,000 tracked tags, whose
  counts are off by at most about 0.02% of all uses;
* near-duplicate posts use MinHash banding to find candidates and check each
  candidate exactly, so only recall is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.scalars import utc_day
from tidyfeed.operators.dedup import later_copies
from tidyfeed.operators.minhash import near_duplicate_word_sets, word_set
from tidyfeed.plans import staging
from tidyfeed.plans.tables import FeedModel
from tidyfeed.session import materialize

HLL_LG_K = 16
QUANTILE_ACCURACY = 10000
TRACKED_TAGS = 10000


def _distinct_estimate(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_daily_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting authors per UTC day of creation."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    return m.conversations.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        _distinct_estimate("author_id").alias("authors"))


def approx_hashtag_reach(spark: SparkSession, tables_dir: str, min_uses: int = 1000) -> DataFrame:
    """Estimated distinct authors reached by each tag with at least ``min_uses`` uses (exact)."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    convs = m.conversations.select(F.col("id").alias("conversation_id"), "author_id")
    uses = m.conversation_hashtags.where(F.col("hashtag_id").isNotNull()).join(convs, "conversation_id")
    return (uses.groupBy("hashtag_id")
            .agg(F.count(F.lit(1)).alias("uses"), _distinct_estimate("author_id").alias("authors"))
            .where(F.col("uses") >= min_uses))


def approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per language (exact n)."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    q = F.percentile_approx("like_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = m.conversations.groupBy("language").agg(F.count("like_count").alias("n"), q.alias("_q"))
    return out.select("language", "n", *[F.col("_q")[i].cast("int").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_hashtags(spark: SparkSession, tables_dir: str, report: float = 0.005,
                        exclude: float = 0.0025) -> DataFrame:
    """Heavy-hitter tags: every tag with at least ``report`` of all uses, none below ``exclude``.

    Tags are counted in a frequent-items sketch, whose size does not depend on
    how many tags there are; the threshold sits midway between the two bounds.
    Only uses of the reported tags are then read for their dictionary ids.
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    uses = m.posts.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    # No more than 1 / exclude tags can reach the lower bound.
    most = F.expr(f"approx_top_k(tag, {round(1 / exclude)}, {TRACKED_TAGS})")
    heavy = uses.agg(F.count(F.lit(1)).alias("total"), most.alias("_top")).select("total", F.inline("_top")).where(
        F.col("count") >= (report + exclude) / 2 * F.col("total")).select(F.col("item").alias("tag"), F.col("count").alias("uses"))
    return m.hashtag_uses.join(F.broadcast(heavy), "tag").groupBy("tag", "uses").agg(
        F.min("id").alias("hashtag_id")).select("hashtag_id", "tag", "uses")


def near_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different posts whose word sets have Jaccard similarity of at least 0.8.

    Words are the lower-cased, white-space separated words of the content;
    posts with fewer than five distinct words take no part.  Finds copied and
    lightly edited posts (spam waves, copy-paste campaigns).
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    lines = materialize(staging.post_texts(m.staged_posts).select("seq", "id", word_set(F.col("content")).alias("words")),
                        "post-words")
    # Stored, so that their number is known and the words of the other lines stay where they are.
    later = materialize(later_copies(lines, "id", "seq"), "later-lines")
    return near_duplicate_word_sets(lines.join(later, "seq", "left_anti").select("id", "words"), threshold=0.8, min_words=5)
