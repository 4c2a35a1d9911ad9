"""The ten normalized tables, derived lazily from the post and author feeds.

:class:`FeedModel` holds the two staged feeds and exposes every table as a
lazily built DataFrame, so a report that needs three tables only plans
those three.  The rules are:

* a post or author id takes its first usable line (smallest ``seq``); later
  lines never fill its NULLs;
* child rows (annotations, links, references, context annotations, hashtag
  uses) come from every usable line, losing duplicates included, and are
  numbered 1..n by (seq, position in the array);
* links longer than 2,048 characters are dropped before numbering, dangling
  references after it, so link ids have no gaps and reference ids do;
* domain and entity rows take their first occurrence; hashtags become a
  dictionary keyed by the id of each tag's first use, NULL tags never merge;
* every posting author without a usable line gets an id-only stub row.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.dedup import drop_later_copies, first_per_key
from tidyfeed.operators.keys import dictionary_by_first_use, missing_keys, resolve_to_dictionary
from tidyfeed.operators.ordering import DEFAULT_BUCKET_LINES, explode_numbered, with_arrival_offsets
from tidyfeed.plans import staging
from tidyfeed.session import materialize
from tidyfeed.sources import feeds

TABLE_NAMES = [
    "authors", "conversations", "annotations", "links", "conversation_references",
    "context_annotations", "context_domains", "context_entities", "conversation_hashtags", "hashtags",
]

CONVERSATION_COLUMNS = ["id", "author_id", "content", "possibly_sensitive", "language", "source",
                        "retweet_count", "reply_count", "like_count", "quote_count", "created_at"]
AUTHOR_COLUMNS = ["id", "name", "username", "description", "follower_count", "following_count",
                  "tweet_count", "listed_count"]

# Child arrays of a post and the key each child kind is numbered under.
CHILD_ARRAYS = {"annotations": "annotations", "links": "urls", "references": "refs",
                "context": "ctx", "hashtags": "tags"}


def array_size(c: str) -> Column:
    """Elements of an array column, 0 for NULL."""
    return F.when(F.col(c).isNotNull(), F.size(c)).otherwise(F.lit(0))


class FeedModel:
    """Lazily built normalized tables of one post feed and (optionally) one author feed."""

    def __init__(self, post_lines: DataFrame | None, author_lines: DataFrame | None = None,
                 bucket_lines: int = DEFAULT_BUCKET_LINES, stage_once: bool = True):
        self.post_lines = post_lines
        self.author_lines = author_lines
        self.bucket_lines = bucket_lines
        self.stage_once = stage_once

    def _staged(self, df: DataFrame) -> DataFrame:
        """Typed records, parsed once and stored when ``stage_once`` (every table reads them)."""
        return materialize(df, "staged") if self.stage_once else df

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, with_authors: bool = True) -> "FeedModel":
        authors = feeds.read_author_lines(spark, tables_dir) if with_authors else None
        return cls(feeds.read_post_lines(spark, tables_dir), authors)

    @classmethod
    def from_records(cls, posts: DataFrame | None, author_records: DataFrame | None,
                     bucket_lines: int = DEFAULT_BUCKET_LINES, numbered: DataFrame | None = None) -> "FeedModel":
        """A model over already extracted records (for example, staged Parquet files) and, if stored, ``numbered``."""
        model = cls(None, None, bucket_lines)
        if posts is not None:
            model.__dict__["posts"] = posts
        if author_records is not None:
            model.__dict__["author_records"] = author_records
        if numbered is not None:
            model.__dict__["numbered"] = numbered
        return model

    # staged feeds ---------------------------------------------------------------
    @cached_property
    def staged_posts(self) -> DataFrame:
        if self.post_lines is None:
            raise ValueError("this model was built without a post feed")
        return staging.stage_posts(self.post_lines)

    @cached_property
    def staged_authors(self) -> DataFrame:
        if self.author_lines is None:
            raise ValueError("this model was built without an author feed")
        return staging.stage_authors(self.author_lines)

    @cached_property
    def posts(self) -> DataFrame:
        """One typed row per usable post line, copies included."""
        return self._staged(staging.post_records(self.staged_posts))

    @cached_property
    def author_records(self) -> DataFrame:
        """One typed row per usable author line, copies included."""
        return self._staged(staging.author_records(self.staged_authors))

    # posts and their children ---------------------------------------------------------
    @cached_property
    def conversations(self) -> DataFrame:
        return drop_later_copies(self.posts, "id", "seq").select(*CONVERSATION_COLUMNS)

    @cached_property
    def post_ids(self) -> DataFrame:
        """Ids of build_conversations, read straight from the usable lines."""
        return self.posts.select("id")

    @cached_property
    def numbered(self) -> DataFrame:
        """Usable lines with each child kind's numbering base (children on earlier lines)."""
        lines = self.posts.select("seq", F.col("id").alias("conversation_id"), *CHILD_ARRAYS.values())
        return with_arrival_offsets(lines, {k: array_size(a) for k, a in CHILD_ARRAYS.items()},
                                    bucket_lines=self.bucket_lines)

    def _children(self, kind: str) -> DataFrame:
        return explode_numbered(self.numbered, CHILD_ARRAYS[kind], f"{kind}_base",
                                keep=["seq", "conversation_id"], element_alias="e")

    @cached_property
    def annotations(self) -> DataFrame:
        return self._children("annotations").select(
            "id", "conversation_id", F.col("e.value").alias("value"), F.col("e.type").alias("type"),
            F.col("e.probability").alias("probability"))

    @cached_property
    def links(self) -> DataFrame:
        return self._children("links").select(
            "id", "conversation_id", F.col("e.url").alias("url"), F.col("e.title").alias("title"),
            F.col("e.description").alias("description"))

    @cached_property
    def staged_references(self) -> DataFrame:
        """Every referenced post of every usable line, numbered before any pruning."""
        return self._children("references").select(
            "id", "conversation_id", F.col("e.parent_id").alias("parent_id"), F.col("e.type").alias("type"))

    @cached_property
    def conversation_references(self) -> DataFrame:
        """Staged references whose parent post was loaded; ids keep their gaps."""
        parents = self.post_ids.select(F.col("id").alias("parent_id"))
        return self.staged_references.join(parents, "parent_id", "left_semi").select(
            "id", "conversation_id", "parent_id", "type")

    @cached_property
    def context_elements(self) -> DataFrame:
        """Every context annotation element with its embedded domain and entity."""
        return self._children("context").select("id", "conversation_id", "seq", "e.*")

    @cached_property
    def context_annotations(self) -> DataFrame:
        return self.context_elements.select(
            "id", "conversation_id", F.col("domain_id").alias("context_domain_id"),
            F.col("entity_id").alias("context_entity_id"))

    def _context_dimension(self, side: str) -> DataFrame:
        rows = self.context_elements.select(
            F.col(f"{side}_id").alias("id"), F.col("id").alias("_use"),
            F.col(f"{side}_name").alias("name"), F.col(f"{side}_description").alias("description"))
        return first_per_key(rows, ["id"], ["_use"], ["name", "description"])

    @cached_property
    def context_domains(self) -> DataFrame:
        return self._context_dimension("domain")

    @cached_property
    def context_entities(self) -> DataFrame:
        return self._context_dimension("entity")

    @cached_property
    def hashtag_uses(self) -> DataFrame:
        """Each hashtag use, numbered, with its tag text still attached."""
        return self._children("hashtags").select("id", "conversation_id", F.col("e").alias("tag"))

    @cached_property
    def hashtags(self) -> DataFrame:
        return dictionary_by_first_use(self.hashtag_uses, "tag")

    @cached_property
    def conversation_hashtags(self) -> DataFrame:
        resolved = resolve_to_dictionary(self.hashtag_uses, self.hashtags, "tag", "hashtag_id")
        return resolved.select("id", "conversation_id", "hashtag_id")

    # authors --------------------------------------------------------------------------
    @cached_property
    def loaded_authors(self) -> DataFrame:
        """First usable line of each author id."""
        return drop_later_copies(self.author_records, "id", "seq").select(*AUTHOR_COLUMNS)

    @cached_property
    def stub_authors(self) -> DataFrame:
        """Posting author ids without a usable author line, as id-only rows."""
        ids = missing_keys(self.conversations, "author_id", self.loaded_authors, "id")
        return ids.select(F.col("author_id").alias("id"),
                          *[F.lit(None).cast(t).alias(c) for c, t in zip(
                              AUTHOR_COLUMNS[1:], ["string"] * 3 + ["int"] * 4)])

    @cached_property
    def authors(self) -> DataFrame:
        return self.loaded_authors.unionByName(self.stub_authors)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def _model(spark: SparkSession, tables_dir: str, with_authors: bool = False) -> FeedModel:
    return FeedModel.from_dir(spark, tables_dir, with_authors=with_authors)


def build_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors: first usable line per id, plus id-only stubs for posting authors without one."""
    return _model(spark, tables_dir, with_authors=True).authors


def build_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations: one typed row per post id from its first usable line."""
    return _model(spark, tables_dir).conversations


def build_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named-entity annotations of every usable line, numbered in arrival order."""
    return _model(spark, tables_dir).annotations


def build_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose URL fits 2,048 characters, numbered without gaps."""
    return _model(spark, tables_dir).links


def build_conversation_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply, quote and retweet edges whose parent post was loaded."""
    return _model(spark, tables_dir).conversation_references


def build_context_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge rows from posts to context domain and entity pairs."""
    return _model(spark, tables_dir).context_annotations


def build_context_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per context domain id; its first embedded occurrence wins."""
    return _model(spark, tables_dir).context_domains


def build_context_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per context entity id; its first embedded occurrence wins."""
    return _model(spark, tables_dir).context_entities


def build_conversation_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag uses pointing to their dictionary entry."""
    return _model(spark, tables_dir).conversation_hashtags


def build_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag dictionary keyed by the id of each tag's first use."""
    return _model(spark, tables_dir).hashtags
