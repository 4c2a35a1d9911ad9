"""The ten normalized tables as one nested document per post, for search indexes and document stores."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.plans.pipeline import TABLE_NAMES, normalize_feeds_to_new_dir
from tidyfeed.plans.tables import AUTHOR_COLUMNS, CONVERSATION_COLUMNS
from tidyfeed.session import materialize, new_run_dir


def _renamed(table: DataFrame, **columns: str) -> DataFrame:
    """The named columns of a table under new names (``new="old"``)."""
    return table.select(*[F.col(old).alias(new) for new, old in columns.items()])


def post_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per conversation with its author and five arrays of child rows in order of their id.

    A post without rows in a child table has an empty array.  Each child table
    is grouped on its own, so arrays never multiply each other.
    """
    tagged = tables["conversation_hashtags"].join(
        _renamed(tables["hashtags"], hashtag_id="id", tag="tag"), "hashtag_id", "left")
    placed = tables["context_annotations"].join(
        _renamed(tables["context_domains"], context_domain_id="id", domain_name="name"), "context_domain_id", "left").join(
        _renamed(tables["context_entities"], context_entity_id="id", entity_name="name"), "context_entity_id", "left")
    children = {
        "annotations": (tables["annotations"], ["id", "value", "type", "probability"]),
        "links": (tables["links"], ["id", "url", "title", "description"]),
        "referenced_posts": (tables["conversation_references"], ["id", "parent_id", "type"]),
        "hashtags": (tagged, ["id", "hashtag_id", "tag"]),
        "contexts": (placed, ["id", "context_domain_id", "domain_name", "context_entity_id", "entity_name"]),
    }
    authors = tables["authors"].select(F.col("id").alias("author_id"), F.struct(*AUTHOR_COLUMNS).alias("author"))
    docs = tables["conversations"].join(authors, "author_id", "left")
    for name, (rows, columns) in children.items():
        arrays = rows.groupBy(F.col("conversation_id").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias(name))
        docs = docs.join(arrays, "id", "left").withColumn(name, _or_empty(name, arrays))
    return docs.select("id", "author", *CONVERSATION_COLUMNS[2:], *children)


def _or_empty(name: str, arrays: DataFrame) -> Column:
    return F.coalesce(F.col(name), F.array().cast(arrays.schema[name].dataType))


def export_post_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the feeds and write one document per post as JSON Lines; returns the documents."""
    root = normalize_feeds_to_new_dir(spark, tables_dir)
    docs = materialize(post_documents({t: spark.read.parquet(os.path.join(root, t)) for t in TABLE_NAMES}), "documents")
    docs.write.option("ignoreNullFields", "false").json(new_run_dir(spark, "documents-json"))
    return docs
