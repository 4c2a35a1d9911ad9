"""Posts that carry the same text, over the main and the partner feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.dedup import first_per_key
from tidyfeed.operators.minhash import similar_sets, word_set
from tidyfeed.plans.tables import FeedModel
from tidyfeed.session import materialize, new_run_dir
from tidyfeed.sources import feeds


def posts_of_both_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """``id, author_id, content`` of each post of two sets of records; one in both is as ``first`` has it."""
    part = lambda records, place: records.select("id", F.lit(place).alias("feed"), "seq", "author_id", "content")
    return first_per_key(part(first, 0).unionByName(part(second, 1)), ["id"], ["feed", "seq"], ["author_id", "content"])


def group_copies(posts: DataFrame, min_words: int = 5) -> tuple[DataFrame, DataFrame]:
    """Posts with their group, and the distinct word sets (``set_id, words``), one for each group.

    Posts with equal sets of lower-cased words form a group named by its
    smallest id, so each copy costs one row however often a text was copied.
    Posts of fewer than ``min_words`` distinct words take no part.  The first
    result has ``id, group_id, group_posts, group_authors`` of posts with copies.
    """
    # ASCII white space only: other white space is part of a word.
    words = word_set(F.col("content"), r"[ \t\n\x0B\f\r]+")
    worded = materialize(posts.select("id", "author_id", words.alias("words")).where(F.size("words") >= min_words).select(
        "*", F.sha2(F.array_join("words", " "), 256).alias("text_key")), "post-words")
    # Counted by author first, so that a text copied very often is spread over its authors.
    groups = worded.groupBy("text_key", "author_id").agg(F.min("id").alias("least"), F.count("*").alias("n")).groupBy(
        "text_key").agg(F.min("least").alias("group_id"), F.sum("n").alias("group_posts"),
                        F.count("*").alias("group_authors"))
    groups = materialize(groups, "text-groups")
    copied = worded.select("id", "text_key").join(groups.where("group_posts > 1"), "text_key").select(
        "id", "group_id", "group_posts", "group_authors")
    sets = worded.join(groups.select(F.col("group_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("set_id"), "words")
    return copied, sets


def copied_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose text others carry too, with the size of their group and how many authors spread it.

    Pairs of groups whose word sets are nearly the same (Jaccard similarity of
    0.8 or more) are written beside it as ``group_a, group_b, similarity``.
    """
    own = FeedModel.from_dir(spark, tables_dir, with_authors=False).posts
    partner = FeedModel(feeds.read_partner_lines(spark, tables_dir)).posts
    copied, sets = group_copies(posts_of_both_feeds(own, partner))
    similar_sets(materialize(sets, "group-words"), threshold=0.8).select(
        F.col("set_a").alias("group_a"), F.col("set_b").alias("group_b"), "similarity").write.parquet(
        new_run_dir(spark, "near-copy-pairs"))
    return copied
