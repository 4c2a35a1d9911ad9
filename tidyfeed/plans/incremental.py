"""Incremental loading: append one delivery day at a time to the tables built so far.

Each day's usable lines are staged once, then appended:

* posts and authors whose id is not loaded yet (their first usable line wins,
  since earlier days already hold any earlier line);
* every child row of the day's lines, numbered on from where the previous
  day stopped;
* new domains, entities and dictionary tags; hashtag uses are resolved
  against the dictionary as it stands after the day.

A day's rows go to a new ``load_day=<date>`` folder of each table.  Nothing
stored is replaced: a stopped load starts again with a new target.  Independent appends of one day run as concurrent
Spark jobs.

Two tables depend on the whole load and are derived, not appended: the kept
references (an edge may find its parent on a later day) and the id-only
author stubs (an author line may arrive after the first post).  :func:`finish`
writes both after the last day, and every table then equals the one a single full run produces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.scalars import utc_day
from tidyfeed.operators.keys import dictionary_by_first_use, resolve_to_dictionary
from tidyfeed.plans import staging
from tidyfeed.plans.pipeline import in_parallel, path_exists
from tidyfeed.plans.tables import CHILD_ARRAYS, TABLE_NAMES, FeedModel
from tidyfeed.sources import feeds

DAY = "load_day"
CHILD_TABLES = {"annotations": "annotations", "links": "links", "staged_references": "references",
                "context_annotations": "context"}


class DailyTables:
    """Tables under ``<target>/tables`` made of one ``load_day=`` folder per loaded day."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.root = os.path.join(target, "tables")

    def path(self, name: str, day=None) -> str:
        base = os.path.join(self.root, name)
        return base if day is None else os.path.join(base, f"{DAY}={day}")

    def before(self, name: str, day, like: DataFrame) -> DataFrame:
        """Rows appended on days before ``day``."""
        if not path_exists(self.spark, self.path(name)):
            return like.limit(0)
        return self.spark.read.parquet(self.path(name)).where(F.col(DAY) < F.lit(day)).drop(DAY)

    def append(self, name: str, day, df: DataFrame) -> int:
        df.write.parquet(self.path(name, day))
        return self.spark.read.parquet(self.path(name, day)).count()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name)).drop(DAY)


def append_day(spark: SparkSession, target: str, day, post_lines: DataFrame, author_lines: DataFrame,
               offsets: dict[str, int]) -> dict:
    """Append one day's lines to the tables under ``target``; returns the day's counts.

    ``offsets`` holds, per child kind, the number of children on earlier days.
    """
    t = DailyTables(spark, target)
    stage = os.path.join(target, "_stage", f"{DAY}={day}")
    in_parallel({
        "posts": lambda: staging.post_records(staging.stage_posts(post_lines)).write.parquet(
            stage + "/posts"),
        "authors": lambda: staging.author_records(staging.stage_authors(author_lines)).write.parquet(
            stage + "/authors"),
    })
    m = FeedModel.from_records(spark.read.parquet(stage + "/posts"), spark.read.parquet(stage + "/authors"))

    def new_rows(name: str, fresh: DataFrame) -> DataFrame:
        return fresh.join(t.before(name, day, fresh).select("id"), "id", "left_anti")

    def shifted(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumn("id", F.col("id") + F.lit(offsets[kind]))

    uses = shifted(m.hashtag_uses, "hashtags")
    day_tags = dictionary_by_first_use(uses, "tag")
    known_tags = t.before("hashtags", day, day_tags).select("tag").where(F.col("tag").isNotNull())
    new_tags = day_tags.where(F.col("tag").isNull()).unionByName(
        day_tags.where(F.col("tag").isNotNull()).join(known_tags, "tag", "left_anti").select("id", "tag"))
    tasks = {
        "conversations": lambda: t.append("conversations", day, new_rows("conversations", m.conversations)),
        "loaded_authors": lambda: t.append("loaded_authors", day, new_rows("loaded_authors", m.loaded_authors)),
        "context_domains": lambda: t.append("context_domains", day, new_rows("context_domains", m.context_domains)),
        "context_entities": lambda: t.append("context_entities", day,
                                             new_rows("context_entities", m.context_entities)),
        "hashtags": lambda: t.append("hashtags", day, new_tags),
        "_children": lambda: m.posts.agg(*[F.sum(F.when(F.col(a).isNotNull(), F.size(a)).otherwise(0)).alias(k)
                                          for k, a in CHILD_ARRAYS.items()]).first(),
    }
    for name, kind in CHILD_TABLES.items():
        tasks[name] = lambda name=name, kind=kind: t.append(name, day, shifted(getattr(m, name), kind))
    done = in_parallel(tasks)
    dictionary = t.before("hashtags", day, day_tags).unionByName(spark.read.parquet(t.path("hashtags", day)))
    t.append("conversation_hashtags", day, resolve_to_dictionary(uses, dictionary, "tag", "hashtag_id")
             .select("id", "conversation_id", "hashtag_id"))
    for k in CHILD_ARRAYS:
        offsets[k] += int(done["_children"][k] or 0)
    return {"new_conversations": done["conversations"], "new_authors": done["loaded_authors"]}


def finish(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Write the two tables that depend on the whole load, and return all ten as stored."""
    t = DailyTables(spark, target)
    convs = t.read("conversations")
    model = FeedModel.from_records(None, None)
    model.__dict__["conversations"] = convs
    model.__dict__["loaded_authors"] = t.read("loaded_authors")
    references = t.read("staged_references").join(
        convs.select(F.col("id").alias("parent_id")), "parent_id", "left_semi").select(
        "id", "conversation_id", "parent_id", "type")
    in_parallel({"authors": lambda: model.authors.write.parquet(t.path("authors")),
                 "references": lambda: references.write.parquet(t.path("conversation_references"))})
    return {name: t.read(name) for name in TABLE_NAMES}


LOG_SCHEMA = "delivery_date date, new_conversations bigint, new_authors bigint, total_conversations bigint"


def lines_by_day(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """``lines`` stored in ``folder`` with a folder for each UTC day of delivery, ``load_day``.

    A day's lines are then read alone, not looked for among those of all days.
    """
    lines.select(*staging.LINE_COLUMNS, utc_day(F.col("delivered_at")).alias(DAY)).write.partitionBy(DAY).parquet(folder)
    return spark.read.schema(f"{feeds.LINE_SCHEMA}, {DAY} date").parquet(folder)


def load_days(spark: SparkSession, post_lines: DataFrame, author_lines: DataFrame, target: str) -> DataFrame:
    """Load every delivery day in order into a new ``target``; returns one row per day that delivered lines.

    Afterwards ``<target>/tables`` holds all ten tables.

    The list of days (one value per delivery date) is the only thing brought
    to the driver, besides a few counts per day.
    """
    posts = lines_by_day(spark, post_lines, os.path.join(target, "_lines", "posts"))
    authors = lines_by_day(spark, author_lines, os.path.join(target, "_lines", "authors"))
    days = sorted({r[0] for r in posts.select(DAY).union(authors.select(DAY)).distinct().collect()})
    of_day = lambda lines, day: feeds.spread(lines.where(F.col(DAY) == F.lit(day)).drop(DAY))
    offsets = {k: 0 for k in CHILD_ARRAYS}
    log, total = [], 0
    for day in days:
        got = append_day(spark, target, day, of_day(posts, day), of_day(authors, day), offsets)
        total += got["new_conversations"]
        log.append((day, got["new_conversations"], got["new_authors"], total))
    if days:
        finish(spark, target)
    return spark.createDataFrame(log, LOG_SCHEMA)
