"""What spreads through the posts: coordinated links, bursts of hashtags, rising phrases.

All three read the main post feed followed by the feed found by searching for
topics, as one feed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyfeed.functions.scalars import utc_day, utc_hour
from tidyfeed.plans.tables import FeedModel
from tidyfeed.session import materialize
from tidyfeed.sources import feeds


def posts_and_topics(spark: SparkSession, tables_dir: str) -> FeedModel:
    """The tables of both feeds; every line about a topic comes after all others."""
    return FeedModel(feeds.one_after_the_other(
        feeds.read_post_lines(spark, tables_dir), feeds.read_topic_lines(spark, tables_dir)))


# accounts that act together ---------------------------------------------------------------
def shared_together(shares: DataFrame, seconds: int = 60, min_urls: int = 3) -> DataFrame:
    """Pairs of authors who posted at least ``min_urls`` same URLs within ``seconds`` of each other.

    ``shares`` has ``author_id``, ``url`` and ``created_at``.  Time is cut into
    slots of ``seconds``; a post meets those in its own slot and the next, so a
    URL that is shared very often is spread over its slots and never compared
    as a whole.  Authors with fewer than ``min_urls`` URLs cannot be in a pair.
    """
    shares = shares.select("author_id", "url", F.unix_micros("created_at").alias("at")).distinct()
    busy = shares.groupBy("author_id").agg(F.countDistinct("url").alias("urls")).where(F.col("urls") >= min_urls)
    shares = materialize(shares.join(busy, "author_id", "left_semi").withColumn(
        "slot", F.floor(F.col("at") / (seconds * 1_000_000))), "url-shares")
    first = shares.select("url", F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"),
                          F.col("author_id").alias("one"), F.col("at").alias("from"), F.col("slot").alias("own"))
    apart = F.col("at") - F.col("from")
    # Two posts in one slot meet there once, in order of time; equal times in order of author.
    in_order = (F.col("own") < F.col("slot")) | (apart > 0) | ((apart == 0) & (F.col("one") < F.col("author_id")))
    met = first.join(shares, ["url", "slot"]).where(
        (F.col("one") != F.col("author_id")) & (apart <= seconds * 1_000_000) & in_order)
    closest = met.groupBy(F.least("one", "author_id").alias("author_a"), F.greatest("one", "author_id").alias("author_b"),
                          "url").agg(F.min(apart).alias("apart"))
    return closest.groupBy("author_a", "author_b").agg(
        F.count(F.lit(1)).alias("urls"), (F.min("apart") / 1e6).alias("closest_seconds")).where(F.col("urls") >= min_urls)


def coordinated_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of authors who shared three links or more within a minute of each other."""
    m = posts_and_topics(spark, tables_dir)
    posts = m.conversations.select(F.col("id").alias("conversation_id"), "author_id", "created_at")
    return shared_together(m.links.select("conversation_id", "url").join(posts, "conversation_id"))


# bursts -----------------------------------------------------------------------------------
def burst_runs(hours: list[int], uses: list[int], posts: list[int], before: list[int], total: int,
               span: int) -> list[tuple[int, int, int, float]]:
    """``first hour, last hour, uses, weight`` of each burst of one tag.

    Given are the hours in which the tag was used, its uses, all posts of the
    hour and all earlier posts.  A burst hour expects twice the tag's usual
    share.  Two states are followed, calm and burst; entering a burst costs
    ln ``span``.  Hours without the tag only speak against a burst, so it is
    enough to look at them together, between two uses.
    """
    share = sum(uses) / total
    if share >= 0.5:
        return []
    against = math.log((1 - share) / (1 - 2 * share))
    gain = [r * math.log(2) - (d - r) * against for r, d in zip(uses, posts, strict=True)]
    between = [0.0, *(against * (b - a - d) for a, b, d in zip(before, before[1:], posts))]
    # (score, burst hours as a minus, ended bursts) and for a burst its first hour.
    calm, burst = (0.0, 0, None), None
    for i in range(len(hours)):
        stay = None
        if burst:
            (score, quiet, ended), since = burst
            stay = (score - between[i], quiet - (hours[i] - hours[i - 1] - 1), ended), since
            calm = max(calm, (score, quiet, (ended, since, i - 1)), key=lambda s: s[:2])
        enter = (calm[0] - math.log(span), *calm[1:]), i
        if stay:
            enter = max(enter, stay, key=lambda s: s[0][:2])
        (score, quiet, ended), since = enter
        burst = (score + gain[i], quiet - 1, ended), since
    (score, quiet, ended), since = burst
    ended = max(calm, (score, quiet, (ended, since, len(hours) - 1)), key=lambda s: s[:2])[2]
    runs = []
    while ended:
        ended, a, b = ended
        runs.append((hours[a], hours[b], sum(uses[a:b + 1]), sum(gain[a:b + 1]) - sum(between[a + 1:b + 1])))
    return runs[::-1]


def tag_bursts(uses: DataFrame, posts: DataFrame) -> DataFrame:
    """Bursts of each tag in ``uses`` (``conversation_id``, ``tag``), measured against all ``posts`` (``id``, ``created_at``).

    A task holds one tag's hours at a time, at most as many as the feed spans.
    """
    hourly = posts.select("id", (F.unix_seconds(utc_hour(F.col("created_at"))) / 3600).cast("long").alias("hour"))
    by_hour = hourly.groupBy("hour").agg(F.count(F.lit(1)).alias("posts"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # One row an hour, whatever the number of posts.
    by_hour = materialize(by_hour.select("hour", "posts", F.coalesce(F.sum("posts").over(earlier), F.lit(0)).alias("before")), "hours")
    whole = by_hour.agg(F.sum("posts").alias("total"), (F.max("hour") - F.min("hour") + 1).alias("span")).first()
    used = uses.where("tag is not null").select(F.col("conversation_id").alias("id"), "tag").distinct().join(hourly, "id")
    tags = used.groupBy("tag", "hour").agg(F.count(F.lit(1)).alias("uses")).join(by_hour, "hour").groupBy("tag").agg(
        F.array_sort(F.collect_list(F.struct("hour", "uses", "posts", "before"))).alias("h")).select(
        "tag", "h.hour", "h.uses", "h.posts", "h.before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(tag, *burst) for tag, *hours in zip(*(c.to_pylist() for c in b.columns))
                     for burst in burst_runs(*hours, whole.total, whole.span)]
            yield pa.RecordBatch.from_pylist([dict(zip(["tag", "first", "last", "posts", "weight"], f)) for f in found], pa.schema(
                [("tag", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("posts", pa.int64()), ("weight", pa.float64())]))

    return tags.mapInArrow(run, "tag string, first long, last long, posts long, weight double").select(
        "tag", F.timestamp_seconds(F.col("first") * 3600).alias("started_at"),
        F.timestamp_seconds((F.col("last") + 1) * 3600).alias("ended_at"), "posts", "weight")


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hashtag was in a burst, with its posts and weight."""
    m = posts_and_topics(spark, tables_dir)
    return tag_bursts(m.hashtag_uses, m.conversations.select("id", "created_at"))


# phrases ----------------------------------------------------------------------------------
def rising(posts: DataFrame, longest: int = 4, min_posts: int = 10, min_score: float = 15) -> DataFrame:
    """Phrases of 2 to ``longest`` words that a larger share of posts holds than in the week before.

    ``posts`` has ``id``, ``content`` and ``created_at``.  A phrase that enough
    posts of a week hold consists of phrases that do so too.  So each length
    starts from the places where shorter ones were common, in that week or the
    next, and the many rare phrases are never counted.
    """
    day = utc_day(F.col("created_at"))
    words = F.filter(F.split(F.lower("content"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    texts = posts.select("id", F.date_sub(day, F.weekday(day)).alias("week"), words.alias("words"))
    totals = texts.groupBy("week").agg(F.count(F.lit(1)).alias("all"))
    places = texts.where(F.size("words") > 1).select("id", "week", F.expr(
        "transform(sequence(0, size(words) - 2), i -> "
        "struct(i as at, concat_ws(' ', words[i], words[i + 1]) as phrase, words[i + 1] as last))").alias("places"))
    weeks, out = totals.select("week", "all"), None
    for length in range(2, longest + 1):
        places = materialize(places, "phrase-places")
        counts = materialize(places.select("week", F.explode(F.array_distinct("places.phrase")).alias("phrase")).groupBy(
            "week", "phrase").agg(F.count(F.lit(1)).alias("posts")), "phrase-counts")
        common = counts.where(F.col("posts") >= min_posts)
        earlier = counts.select(F.date_add("week", 7).alias("week"), "phrase", F.col("posts").alias("previous_posts"))
        found = common.join(earlier, ["week", "phrase"], "left").fillna(0, "previous_posts")
        out = found if out is None else out.unionByName(found)
        if length < longest:
            kept = common.select(F.explode(F.array("week", F.date_sub("week", 7))).alias("week"), "phrase").distinct()
            places = places.select("id", "week", F.explode("places").alias("p")).select("id", "week", "p.*").join(
                kept, ["week", "phrase"], "left_semi").groupBy("id", "week").agg(
                F.array_sort(F.collect_list(F.struct("at", "phrase", "last"))).alias("p")).where("size(p) > 1").select(
                "id", "week", F.expr(
                    "transform(filter(sequence(0, size(p) - 2), i -> p[i + 1].at = p[i].at + 1), i -> "
                    "struct(p[i].at as at, concat_ws(' ', p[i].phrase, p[i + 1].last) as phrase, p[i + 1].last as last))").alias("places"))
    both = out.join(weeks, "week").join(
        weeks.select(F.date_add("week", 7).alias("week"), F.col("all").alias("all_before")), "week")
    now, then, n, m = (F.col(c).cast("double") for c in ("posts", "previous_posts", "all", "all_before"))
    share = (now + then) / (n + m)
    part = lambda o, e: F.when(o > 0, o * F.log(o / e)).otherwise(0.0)
    score = 2 * (part(now, n * share) + part(then, m * share) + part(n - now, n * (1 - share)) + part(m - then, m * (1 - share)))
    return both.where(now * m > then * n).select("week", "phrase", "posts", "previous_posts", score.alias("score")).where(
        F.col("score") >= min_score)


def rising_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases much more common in one week than in the week before."""
    return rising(posts_and_topics(spark, tables_dir).conversations.select("id", "content", "created_at"))
