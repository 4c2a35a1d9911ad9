"""Loading jobs: quarantine of unusable lines and insert-only merges into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.operators.keys import absent_from
from tidyfeed.plans import staging
from tidyfeed.plans.tables import AUTHOR_COLUMNS, FeedModel
from tidyfeed.session import new_run_dir
from tidyfeed.sources import feeds


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected lines, with their reason, to a quarantine folder."""
    rejected.write.mode("errorifexists").parquet(path)


def _quarantined(spark: SparkSession, staged: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(spark, purpose)
    write_quarantine(staging.rejects(staged), path)
    return spark.read.parquet(path)


def validate_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every unusable post line with a reason; returns the quarantined rows."""
    staged = staging.stage_posts(feeds.read_post_lines(spark, tables_dir))
    return _quarantined(spark, staged, "quarantine-posts")


def validate_author_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every unusable author line with a reason; returns the quarantined rows."""
    staged = staging.stage_authors(feeds.read_author_lines(spark, tables_dir))
    return _quarantined(spark, staged, "quarantine-authors")


def append_new_authors(spark: SparkSession, store: str, author_lines: DataFrame, loaded_at=None) -> DataFrame:
    """Append the first usable line of every author id that the Parquet table ``store`` lacks; returns the table.

    Nothing stored is updated or deleted, and no stubs are added.  New rows get
    ``loaded_at`` (default: the time of the run).  Merging the same feed twice,
    or a feed in seq-ordered pieces, gives the same ids and values.
    """
    when = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    stored = spark.read.parquet(store)
    incoming = FeedModel(None, author_lines).loaded_authors.withColumn("loaded_at", when)
    absent_from(stored, incoming, "id").select(*stored.columns).write.mode("append").parquet(store)
    return spark.read.schema(stored.schema).parquet(store)


def merge_authors_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors table after inserting the feed's new author ids into a working copy of the stored table."""
    store = new_run_dir(spark, "author-store")
    feeds.read_author_store(spark, tables_dir).select(*AUTHOR_COLUMNS, "loaded_at").write.parquet(store)
    return append_new_authors(spark, store, feeds.read_author_lines(spark, tables_dir))
