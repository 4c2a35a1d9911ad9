"""Thread and network structure of the posts: reply threads, linked clusters, influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.dedup import first_per_key
from tidyfeed.operators.graph import (connected_components, core_numbers, label_propagation, pagerank, tree_sizes,
                                     triangle_counts, walk_to_roots)
from tidyfeed.plans.reports import fold_tag, interaction_edges, pairs_within_posts
from tidyfeed.plans.tables import FeedModel
from tidyfeed.session import materialize


def reply_parents(m: FeedModel) -> DataFrame:
    """``(node, parent)``: the target of each post's first ``replied_to`` reference, the one with the smallest id."""
    replies = m.conversation_references.where(F.col("type") == "replied_to")
    return first_per_key(replies, ["conversation_id"], ["id"], ["parent_id"]).select(
        F.col("conversation_id").alias("node"), F.col("parent_id").alias("parent"))


def reply_threads(m: FeedModel) -> DataFrame:
    """``(id, root_id, depth)`` for every conversation along its reply chain; quotes and retweets do not count."""
    walked = walk_to_roots(m.conversations.select(F.col("id").alias("node")), reply_parents(m))
    return walked.select(F.col("node").alias("id"), F.col("root").alias("root_id"),
                         F.col("depth").cast("int").alias("depth"))


def thread_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every post, the root of its reply chain and its depth in that thread."""
    return reply_threads(FeedModel.from_dir(spark, tables_dir, with_authors=False))


def thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply thread with at least one reply: posts, authors, deepest level and time span."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    members = reply_threads(m).join(m.conversations.select("id", "author_id", "created_at"), "id")
    return (members.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors"),
        F.max("depth").alias("max_depth"), F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"))
        .where(F.col("posts") >= 2))


def tree_shapes(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Per tree of two or more posts: mean distance of its posts, deepest and widest level.

    An edge lies on the path of every pair that it separates, so the sizes of
    the subtrees below the edges give the sum of all distances.
    """
    parents = materialize(parents, "reply-parents")
    roots = materialize(walk_to_roots(nodes, parents).select("node", F.col("root").alias("root_id")), "thread-roots")
    # A root's own edge leads to itself or closes a loop.
    tree = tree_sizes(nodes, parents.join(roots.where("node <> root_id"), "node", "left_semi"))
    below = F.when(F.col("depth") > 0, F.col("size").cast("double")).otherwise(0.0)
    levels = tree.join(roots, "node").groupBy("root_id", "depth").agg(
        F.count(F.lit(1)).alias("width"), F.sum(below).alias("sizes"), F.sum(below * below).alias("squares"))
    n = F.sum("width")
    return levels.groupBy("root_id").agg(
        n.alias("posts"), (2 * (n * F.sum("sizes") - F.sum("squares")) / F.nullif(n * (n - 1.0), F.lit(0.0))).alias("mean_distance"),
        F.max("depth").alias("max_distance"), F.max("width").alias("widest_level")).where("posts >= 2")


def cascade_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each reply thread spread step by step or from one post."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    return tree_shapes(m.conversations.select(F.col("id").alias("node")), reply_parents(m))


def author_contacts(m: FeedModel) -> DataFrame:
    """``(a, b)``: authors one of whom replied to, quoted or retweeted the other."""
    return interaction_edges(m).select(F.col("source_author").alias("a"), F.col("target_author").alias("b"))


def author_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each author sits in the core of the interaction graph."""
    cores = core_numbers(author_contacts(FeedModel.from_dir(spark, tables_dir, with_authors=False)))
    return cores.select(F.col("node").alias("author_id"), "neighbours", F.col("core").cast("int").alias("core"))


def author_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed triangles around each author, and their share of all pairs of neighbours."""
    found = triangle_counts(author_contacts(FeedModel.from_dir(spark, tables_dir, with_authors=False)))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select(F.col("node").alias("author_id"), "neighbours", "triangles",
                        (F.col("triangles") / F.when(pairs > 0, pairs)).alias("clustering"))


def conversation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts linked by any reference, grouped into clusters of two or more posts."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    edges = m.conversation_references.select(F.col("conversation_id").alias("a"), F.col("parent_id").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("component_id"), "size")


def author_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every author over the reply, quote and retweet graph between authors."""
    m = FeedModel.from_dir(spark, tables_dir, with_authors=True)
    weighted = (interaction_edges(m).where(F.col("source_author") != F.col("target_author"))
                .groupBy(F.col("source_author").alias("src"), F.col("target_author").alias("dst"))
                .agg(F.sum("edges").cast("double").alias("weight")))
    nodes = m.authors.select(F.col("id").alias("node"))
    ranks = pagerank(nodes, weighted)
    return ranks.select(F.col("node").alias("author_id"), "rank")


def hashtag_topic_clusters(spark: SparkSession, tables_dir: str, min_posts: int = 2) -> DataFrame:
    """Hashtags grouped into topics by label propagation over their co-occurrence graph.

    Case and Unicode variants of a tag are one node (named by the smallest
    dictionary id among them).  Two nodes are linked when they appear together
    in at least ``min_posts`` posts, weighted by the cosine of their post sets,
    ``together / sqrt(posts_a * posts_b)``, so a very popular tag does not pull
    every tag it happens to meet into its topic.  Returns every dictionary tag
    whose node has a link: its topic (the smallest node id of the topic), the
    number of nodes in the topic and the topic's most used tag.
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    tags = m.hashtags.where(F.col("tag").isNotNull()).select(
        F.col("id").alias("hashtag_id"), "tag", fold_tag("tag").alias("folded"))
    # Both are read several times below; each is computed once and stored.
    nodes = materialize(tags.join(tags.groupBy("folded").agg(F.min("hashtag_id").alias("node")), "folded"),
                        "tag-nodes")
    uses = materialize(m.conversation_hashtags.where(F.col("hashtag_id").isNotNull())
                       .join(nodes.select("hashtag_id", "node"), "hashtag_id")
                       .select("conversation_id", "node").distinct(), "tag-node-uses")
    posts = uses.groupBy("node").agg(F.count(F.lit(1)).alias("posts"))
    pairs = pairs_within_posts(uses, "node", min_posts, "a", "b").withColumnRenamed("posts", "together")
    weighted = (pairs.join(posts.select(F.col("node").alias("a"), F.col("posts").alias("posts_a")), "a")
                .join(posts.select(F.col("node").alias("b"), F.col("posts").alias("posts_b")), "b")
                .select("a", "b", (F.col("together") / F.sqrt(F.col("posts_a") * F.col("posts_b"))).alias("weight")))
    labels = label_propagation(weighted).join(posts, "node")
    topics = labels.groupBy("community").agg(
        F.count(F.lit(1)).alias("topic_size"),
        F.min_by("node", F.struct(F.negative("posts"), F.col("node"))).alias("lead"))
    lead_tag = nodes.groupBy(F.col("node").alias("lead")).agg(F.min("folded").alias("topic_tag"))
    return (nodes.join(labels.select("node", "community", "posts"), "node")
            .join(topics.join(lead_tag, "lead"), "community")
            .select("hashtag_id", "tag", F.col("community").alias("topic_id"),
                    F.col("topic_size").cast("int").alias("topic_size"), "topic_tag",
                    F.col("posts").alias("node_posts")))
