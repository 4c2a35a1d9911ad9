"""Keep loaded tables true to what happened to their posts and authors afterwards.

* :func:`take_down` removes posts that are gone, and all that hangs on them;
* :func:`refresh_counters` takes over the counters of the latest look-up;
* :func:`extend_history` keeps every version of an author's profile, and
  :func:`profiles_at` finds the one that held when a post was written;
* :func:`survival_curve` estimates how long posts stay available.

Each takes tables and new lines and gives tables, so a feed may be applied as
a whole or in pieces in ``seq`` order, with the same result.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.operators.dedup import first_per_key
from tidyfeed.plans import staging
from tidyfeed.plans.pipeline import (TABLE_NAMES, Run, in_parallel, normalize_feeds_to_new_dir, published_dir, table_counts)
from tidyfeed.plans.tables import AUTHOR_COLUMNS, CONVERSATION_COLUMNS, FeedModel
from tidyfeed.session import materialize, new_run_dir
from tidyfeed.sources import feeds


def _rechecks(lines: DataFrame) -> DataFrame:
    return staging.recheck_records(staging.stage_rechecks(lines))


# posts taken down -----------------------------------------------------------------------
def gone_posts(recheck_lines: DataFrame) -> DataFrame:
    """Ids of the posts that were gone when they were last looked up."""
    last = _rechecks(recheck_lines).groupBy("id").agg(F.max_by("status", "seq").alias("status"))
    return last.where(F.col("status") == "gone").select("id")


def without_posts(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """The ten tables without the posts ``gone`` (column ``id``) and the rows that need them.

    A tag goes with its last use.  Authors, domains and entities stay.
    """
    def left(table: DataFrame, column: str) -> DataFrame:
        return table.join(gone.select(F.col("id").alias(column)), column, "left_anti").select(table.columns)

    kept = {name: left(table, "conversation_id") if "conversation_id" in table.columns else table
            for name, table in tables.items()}
    kept["conversations"] = left(tables["conversations"], "id")
    kept["conversation_references"] = left(kept["conversation_references"], "parent_id")
    # A use without a tag has a dictionary row of its own, with the use's id.
    used = kept["conversation_hashtags"].select(F.coalesce("hashtag_id", "id").alias("id")).distinct()
    kept["hashtags"] = tables["hashtags"].join(used, "id", "left_semi").select(tables["hashtags"].columns)
    return kept


def take_down(spark: SparkSession, tables_root: str, recheck_lines: DataFrame, target: str) -> DataFrame:
    """Publish the tables of ``tables_root`` again as those of ``target``, without the posts taken down.

    Returns ``table_name, removed_rows, remaining_rows``.  Readers see all ten
    tables or none; a stopped run started again goes on where it stopped.
    """
    final = published_dir(spark, target)
    if not final:
        run = Run(spark, target)
        gone = run.step("gone", lambda: gone_posts(recheck_lines))
        tables = {t: spark.read.parquet(os.path.join(tables_root, t)) for t in TABLE_NAMES}
        kept = without_posts(tables, gone)
        in_parallel({t: (lambda t=t: run.step(f"tables/{t}", lambda: kept[t])) for t in TABLE_NAMES})
        final = run.publish()
    before = table_counts(spark, tables_root)
    after = table_counts(spark, final).withColumnRenamed("row_count", "remaining_rows")
    return before.join(after, "table_name").select(
        "table_name", (F.col("row_count") - F.col("remaining_rows")).alias("removed_rows"), "remaining_rows")


def apply_takedowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the feeds, then publish the tables again without the posts taken down; rows by table."""
    root = normalize_feeds_to_new_dir(spark, tables_dir)
    return take_down(spark, root, feeds.read_recheck_lines(spark, tables_dir), new_run_dir(spark, "after-takedowns"))


# counters -------------------------------------------------------------------------------
def counted_conversations(posts: DataFrame) -> DataFrame:
    """Conversations of usable post records, with ``counted_at``: when their counters were delivered."""
    return first_per_key(posts, ["id"], ["seq"], [*CONVERSATION_COLUMNS[1:], "delivered_at"]).withColumnRenamed(
        "delivered_at", "counted_at")


def refresh_counters(conversations: DataFrame, recheck_lines: DataFrame) -> DataFrame:
    """``conversations`` with the four counters of each post's last look-up, nulls and lower values included.

    Posts that were never found again keep their counters and ``counted_at``.
    """
    news = [*staging.POST_COUNTERS, "delivered_at"]
    latest = _rechecks(recheck_lines).where(F.col("status") == "available").groupBy("id").agg(
        F.max_by(F.struct(*news), "seq").alias("_new"))
    fresh = dict(zip([*staging.POST_COUNTERS, "counted_at"], news, strict=True))
    return conversations.join(latest, "id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{fresh[c]}")).otherwise(F.col(c)).alias(c) if c in fresh else c
        for c in conversations.columns])


def refresh_post_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the conversations table with the counters of the latest look-ups; returns it."""
    posts = FeedModel.from_dir(spark, tables_dir, with_authors=False).posts
    return materialize(refresh_counters(counted_conversations(posts), feeds.read_recheck_lines(spark, tables_dir)),
                       "refreshed-conversations")


# profiles -------------------------------------------------------------------------------
def extend_history(history: DataFrame, author_records: DataFrame) -> DataFrame:
    """Versions of each author's profile: those of ``history``, then those that ``author_records`` begin.

    ``history`` has ``id``, ``version``, the profile columns and ``valid_from``.
    A record begins a version if any profile column differs from the state
    before it; ``valid_to`` is when the next version begins.
    """
    states = history.select(*AUTHOR_COLUMNS, "version", F.lit(None).cast("long").alias("seq"), "valid_from").unionByName(
        author_records.select(*AUTHOR_COLUMNS, F.lit(None).cast("int").alias("version"), "seq",
                              F.col("delivered_at").alias("valid_from")))
    in_order = Window.partitionBy("id").orderBy(F.col("version").asc_nulls_last(), "seq")
    profile = F.struct(*AUTHOR_COLUMNS[1:])
    begun = states.withColumn("_same", profile.eqNullSafe(F.lag(profile).over(in_order))).where("not _same")
    return begun.select(
        "id", F.row_number().over(in_order).alias("version"), *AUTHOR_COLUMNS[1:], "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"))


def author_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each author's profile, from the stored authors through the author feed."""
    stored = feeds.read_author_store(spark, tables_dir).select(
        *AUTHOR_COLUMNS, F.lit(1).alias("version"), F.col("loaded_at").alias("valid_from"))
    return extend_history(stored, FeedModel(None, feeds.read_author_lines(spark, tables_dir)).author_records)


def profiles_at(posts: DataFrame, history: DataFrame) -> DataFrame:
    """``posts`` (``id, author_id, created_at``) with the author's profile of that moment, null if there was none.

    ``history`` comes from :func:`extend_history`.  Only the numbers and times
    of an author's versions meet the posts; the profile is then fetched by its
    number.  So a busy author's posts can be split over many tasks.
    """
    times = history.groupBy(F.col("id").alias("author_id")).agg(
        F.collect_list(F.struct("version", "valid_from", "valid_to")).alias("versions"))
    held = F.array_max(F.filter("versions", lambda v: (v["valid_from"] <= F.col("created_at")) & (
        v["valid_to"].isNull() | (v["valid_to"] > F.col("created_at")))))["version"]
    profiles = history.withColumnRenamed("id", "author_id").drop("valid_to")
    return posts.join(times, "author_id", "left").select("id", "author_id", "created_at", held.alias("version")).join(
        profiles, ["author_id", "version"], "left").select(
        "id", "author_id", "created_at", "version", "valid_from", *AUTHOR_COLUMNS[1:])


def post_author_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post with its author's profile as it was when the post was written."""
    posts = FeedModel.from_dir(spark, tables_dir, with_authors=False).conversations.select("id", "author_id", "created_at")
    return profiles_at(posts, materialize(author_history(spark, tables_dir), "author-history"))


# survival -------------------------------------------------------------------------------
def vanishing_hours(conversations: DataFrame, recheck_lines: DataFrame) -> DataFrame:
    """``low, high, posts``: how many posts vanished after hour ``low`` of their life and by hour ``high``.

    ``high`` is null for posts that were still there at ``low``, when they were
    last looked up.  A post that was gone and came back had not vanished.
    """
    looks = _rechecks(recheck_lines).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "status", "delivered_at"))).alias("looks"))
    there = F.array_max(F.filter("looks", lambda x: x["status"] == "available"))
    gone = F.get(F.filter("looks", lambda x: F.col("there").isNull() | (x["seq"] > F.col("there.seq"))), F.lit(0))
    age = lambda at: F.when(at.isNotNull(), F.greatest((F.unix_micros(at) - F.unix_micros("created_at")) / 3.6e9, F.lit(0.0)))
    seen = conversations.select("id", "created_at").join(looks, "id").withColumn("there", there).withColumn("gone", gone)
    low = F.coalesce(F.floor(age(F.col("there.delivered_at"))), F.lit(0)).cast("int")
    return seen.select(low.alias("low"), F.ceil(age(F.col("gone.delivered_at"))).cast("int").alias("high")).select(
        "low", F.when(F.col("high").isNotNull(), F.greatest("high", F.col("low") + 1)).alias("high")).groupBy("low", "high").agg(
        F.count(F.lit(1)).alias("posts"))


def survival_curve(low: np.ndarray, high: np.ndarray, posts: np.ndarray, within: float = 1e-5) -> np.ndarray:
    """The share of posts still available at each hour that explains best when posts vanished.

    ``high`` is 0 for posts that were still there.  Each hour's share of
    vanished posts is repeatedly set to what the intervals over it give it.  No
    curve can be better by more than ``within`` for each post, in log
    likelihood, once no hour would gain more than that.
    """
    last = int(max(low.max(), high.max()))
    total, end = posts.sum(), np.where(high > 0, high, last + 1)
    # The last place is for posts that outlive all hours; without any, it is empty.
    mass = np.full(last + 1, 1.0 / (last + 1))
    while True:
        sums = np.concatenate([[0.0], np.cumsum(mass)])
        weight = posts / (sums[end] - sums[low])
        gain = np.cumsum(np.bincount(low, weight, last + 2) - np.bincount(end, weight, last + 2))[:last + 1] / total
        if gain.max() <= 1 + within:
            return np.clip(np.concatenate([[1.0], 1 - np.cumsum(mass[:last])]), 0, 1)
        mass *= gain


def post_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of posts still available, by hours since they were written.

    Only the numbers of posts by pair of hours come to the driver, however many
    posts there are.
    """
    posts = FeedModel.from_dir(spark, tables_dir, with_authors=False).conversations
    found = vanishing_hours(posts, feeds.read_recheck_lines(spark, tables_dir)).fillna(0, "high").toPandas()
    curve = survival_curve(*(found[c].to_numpy() for c in ("low", "high", "posts"))) if len(found) else []
    return spark.createDataFrame([(h, float(s)) for h, s in enumerate(curve)], "hour int, available double")
