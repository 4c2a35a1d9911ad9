"""Reports over the normalized tables: daily dashboards, rankings, distributions.

Each public function takes ``(spark, tables_dir)``, builds the tables it
needs from the feeds in that folder and returns a lazy DataFrame.  All of
them are plain aggregates and joins:

* counts per key aggregate on the map side first, so hot keys (the news
  account, popular tags, the big domains) are reduced before the shuffle;
* per-conversation facts are aggregated to one row per conversation before
  being joined to the conversations, so joins stay one-to-one;
* small per-day totals are joined rather than computed with a window over
  all of a day's rows, which would put a whole day into one task;
* top-k reports sort with ``orderBy(...).limit(k)``, which Spark runs as a
  per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidyfeed.functions.scalars import utc_day, utc_hour
from tidyfeed.plans.tables import FeedModel, array_size
from tidyfeed.session import materialize


def _model(spark: SparkSession, tables_dir: str, with_authors: bool = False) -> FeedModel:
    return FeedModel.from_dir(spark, tables_dir, with_authors=with_authors)


def _day(c: str = "created_at") -> Column:
    return utc_day(F.col(c)).alias("day")


def _ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank (a top-k, not a global sort)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def _share(part: Column, whole: Column) -> Column:
    return (part.cast("double") / whole.cast("double"))


# --- daily dashboards ----------------------------------------------------------------

def daily_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per UTC day: posts, authors, hashtag uses, links, annotations, sensitive share."""
    m = _model(spark, tables_dir)
    per_conv = m.posts.groupBy(F.col("id").alias("conversation_id")).agg(
        *[F.sum(array_size(a)).alias(k) for k, a in (("h", "tags"), ("l", "urls"), ("a", "annotations"))])
    convs = m.conversations.select("id", "author_id", "possibly_sensitive", _day())
    joined = convs.join(per_conv, convs["id"] == per_conv["conversation_id"], "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("author_id").alias("authors"),
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("hashtag_uses"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("long").alias("links"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("annotations"),
        F.avg(F.col("possibly_sensitive").cast("double")).alias("sensitive_share"),
    )


def domain_daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (day, context domain): annotation rows and distinct posts, with the domain name."""
    m = _model(spark, tables_dir)
    convs = m.conversations.select(F.col("id").alias("conversation_id"), _day())
    rows = m.context_annotations.join(convs, "conversation_id")
    counts = rows.groupBy("day", F.col("context_domain_id").alias("domain_id")).agg(
        F.count(F.lit(1)).alias("annotations"), F.countDistinct("conversation_id").alias("posts"))
    names = m.context_domains.select(F.col("id").alias("domain_id"), F.col("name").alias("domain_name"))
    return counts.join(names, "domain_id", "left").select(
        "day", "domain_id", "domain_name", "annotations", "posts")


def hashtag_daily_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (UTC day, dictionary tag): uses and distinct posts."""
    m = _model(spark, tables_dir)
    convs = m.conversations.select(F.col("id").alias("conversation_id"), _day())
    uses = m.conversation_hashtags.where(F.col("hashtag_id").isNotNull()).join(convs, "conversation_id")
    return uses.groupBy("day", "hashtag_id").agg(
        F.count(F.lit(1)).alias("uses"), F.countDistinct("conversation_id").alias("posts"))


def _with_day_share(counts: DataFrame, value: str = "posts") -> DataFrame:
    """Add ``share`` = value / the day's total, joining the (small) per-day totals."""
    totals = counts.groupBy("day").agg(F.sum(value).alias("_day_total"))
    return counts.join(totals, "day").withColumn("share", _share(F.col(value), F.col("_day_total"))).drop("_day_total")


def language_daily_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each exact language value among each day's posts."""
    m = _model(spark, tables_dir)
    counts = m.conversations.groupBy(_day(), "language").agg(F.count(F.lit(1)).alias("posts"))
    return _with_day_share(counts).select("day", "language", "posts", "share")


def dominant_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors holding at least 1% of a day's posts."""
    m = _model(spark, tables_dir)
    counts = m.conversations.groupBy(_day(), "author_id").agg(F.count(F.lit(1)).alias("posts"))
    return _with_day_share(counts).where(F.col("share") >= 0.01).select("day", "author_id", "posts", "share")


def hourly_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and active authors per UTC hour of creation."""
    m = _model(spark, tables_dir)
    return m.conversations.groupBy(utc_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: lines, usable lines, lines over 24 h late and the largest delay."""
    m = _model(spark, tables_dir)
    lines = m.post_lines.groupBy(utc_day(F.col("delivered_at")).alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("lines"))
    delay_hours = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("created_at"))) / F.lit(3.6e9)
    usable = m.posts.groupBy(utc_day(F.col("delivered_at")).alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("usable"),
        F.count_if(delay_hours > 24).alias("late"),
        F.max(delay_hours).alias("max_delay_hours"))
    return lines.join(usable, "delivery_date", "left").select(
        "delivery_date", "lines", F.coalesce("usable", F.lit(0)).alias("usable"),
        F.coalesce("late", F.lit(0)).alias("late"), "max_delay_hours")


# --- per-value breakdowns ---------------------------------------------------------------

def sensitive_share_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return m.conversations.groupBy("language").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("possibly_sensitive").alias("sensitive")
    ).withColumn("share", _share(F.col("sensitive"), F.col("posts")))


def source_app_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client application: posts, distinct authors and sensitive share."""
    m = _model(spark, tables_dir)
    return m.conversations.groupBy("source").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("author_id").alias("authors"),
        F.avg(F.col("possibly_sensitive").cast("double")).alias("sensitive_share"))


def annotation_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per annotation type: rows, distinct values, mean and largest probability."""
    m = _model(spark, tables_dir)
    return m.annotations.groupBy("type").agg(
        F.count(F.lit(1)).alias("annotations"), F.countDistinct("value").alias("distinct_values"),
        F.avg(F.col("probability").cast("double")).alias("avg_probability"),
        F.max("probability").alias("max_probability"))


def link_host(url: Column) -> Column:
    """Lower-cased host: text after '://' up to '/', '?', '#', ':' or the end."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))


def link_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web host: links and distinct linking posts."""
    m = _model(spark, tables_dir)
    return m.links.groupBy(link_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("conversation_id").alias("posts"))


def reference_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference type: staged edges, edges kept and edges dropped as dangling."""
    m = _model(spark, tables_dir)
    parents = m.conversations.select(F.col("id").alias("parent_id"), F.lit(True).alias("_kept"))
    marked = m.staged_references.join(parents, "parent_id", "left")
    return marked.groupBy("type").agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(F.col("_kept").isNotNull()).alias("kept")
    ).withColumn("dangling", F.col("staged") - F.col("kept"))


def follower_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded authors by order of magnitude of followers (NULL followers in their own bucket)."""
    m = _model(spark, tables_dir, with_authors=True)
    bucket = F.floor(F.log10(F.col("follower_count").cast("bigint") + 1)).cast("int")
    return m.loaded_authors.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("authors"), F.min("follower_count").alias("min_followers"),
        F.max("follower_count").alias("max_followers"))


def like_percentiles_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of likes per language."""
    m = _model(spark, tables_dir)
    return m.conversations.groupBy("language").agg(
        F.count("like_count").alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY like_count)").cast("int").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY like_count)").cast("int").alias("p90"))


# --- authors --------------------------------------------------------------------------

def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting author: posts, first and last post, likes, retweets and whether a profile exists."""
    m = _model(spark, tables_dir, with_authors=True)
    per_author = m.conversations.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
        F.coalesce(F.sum("like_count"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("long").alias("retweets"))
    profiles = m.loaded_authors.select(F.col("id").alias("author_id"), F.lit(True).alias("_p"))
    return per_author.join(profiles, "author_id", "left").select(
        *per_author.columns, F.col("_p").isNotNull().alias("has_profile"))


def top_authors_by_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 authors whose posts drew the most likes, retweets and quotes together."""
    m = _model(spark, tables_dir, with_authors=True)
    engagement = sum(F.coalesce(F.col(c), F.lit(0)).cast("long")
                     for c in ["like_count", "retweet_count", "quote_count"])
    per_author = m.conversations.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.sum(engagement).alias("engagement"))
    top = _ranked(per_author, [F.col("engagement").desc(), F.col("author_id").asc()], 50)
    names = m.loaded_authors.select(F.col("id").alias("author_id"), "username")
    return top.join(names, "author_id", "left").select("rank", "author_id", "username", "posts", "engagement")


def missing_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting authors the author feed never delivered, with their number of posts."""
    m = _model(spark, tables_dir, with_authors=True)
    loaded = m.loaded_authors.select(F.col("id").alias("author_id"))
    posting = m.conversations.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    return posting.join(loaded, "author_id", "left_anti")


# --- rankings --------------------------------------------------------------------------

def top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 tags used in the most distinct posts, with their distinct authors."""
    m = _model(spark, tables_dir)
    convs = m.conversations.select(F.col("id").alias("conversation_id"), "author_id")
    uses = m.conversation_hashtags.where(F.col("hashtag_id").isNotNull()).join(convs, "conversation_id")
    per_tag = uses.groupBy("hashtag_id").agg(
        F.countDistinct("conversation_id").alias("posts"), F.countDistinct("author_id").alias("authors"))
    tags = m.hashtags.where(F.col("tag").isNotNull()).select(F.col("id").alias("hashtag_id"), "tag")
    named = per_tag.join(tags, "hashtag_id")
    top = _ranked(named, [F.col("posts").desc(), F.col("tag").asc()], 100)
    return top.select("rank", "hashtag_id", "tag", "posts", "authors")


def link_url_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 URLs shared in the most distinct posts."""
    m = _model(spark, tables_dir)
    per_url = m.links.groupBy("url").agg(F.countDistinct("conversation_id").alias("posts"))
    return _ranked(per_url, [F.col("posts").desc(), F.col("url").asc()], 100).select("rank", "url", "posts")


def most_referenced_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 loaded posts most often replied to, quoted or retweeted within the feed."""
    m = _model(spark, tables_dir)
    convs = m.conversations.select(F.col("id").alias("conversation_id"), "author_id")
    refs = m.conversation_references.join(convs, "conversation_id")
    per_parent = refs.groupBy(F.col("parent_id").alias("id")).agg(
        F.countDistinct("conversation_id").alias("references"),
        F.countDistinct("author_id").alias("referrers"))
    top = _ranked(per_parent, [F.col("references").desc(), F.col("id").asc()], 100)
    parents = m.conversations.select("id", "author_id")
    return top.join(parents, "id").select("rank", "id", "author_id", "references", "referrers")


def top_entities_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each context domain, the 20 entities attached to the most distinct posts."""
    m = _model(spark, tables_dir)
    pairs = m.context_annotations.groupBy(
        F.col("context_domain_id").alias("domain_id"), F.col("context_entity_id").alias("entity_id")
    ).agg(F.countDistinct("conversation_id").alias("posts"))
    # row_number() <= k lets Spark keep only the top k per domain before the shuffle.
    w = Window.partitionBy("domain_id").orderBy(F.col("posts").desc(), F.col("entity_id").asc())
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20)
    names = m.context_entities.select(F.col("id").alias("entity_id"), F.col("name").alias("entity_name"))
    return top.join(names, "entity_id", "left").select("domain_id", "rank", "entity_id", "entity_name", "posts")


# --- co-occurrence -----------------------------------------------------------------------

def pairs_within_posts(items: DataFrame, item: str, min_posts: int, a: str, b: str) -> DataFrame:
    """Unordered pairs of distinct items sharing at least ``min_posts`` posts.

    Pairs are formed inside one post only, from that post's own distinct items,
    so the work per post is bounded by the size of the post, not by how
    popular an item is; the pair counts are then a partial aggregate.
    """
    distinct = items.select("conversation_id", item).distinct()
    left = distinct.select("conversation_id", F.col(item).alias(a))
    right = distinct.select("conversation_id", F.col(item).alias(b))
    pairs = left.join(right, "conversation_id").where(F.col(a) < F.col(b))
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= min_posts)


def entity_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of context entities attached to the same posts at least five times."""
    m = _model(spark, tables_dir)
    return pairs_within_posts(m.context_annotations, "context_entity_id", 5, "entity_a", "entity_b")


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of dictionary tags used together in at least three posts."""
    m = _model(spark, tables_dir)
    uses = m.conversation_hashtags.where(F.col("hashtag_id").isNotNull())
    return pairs_within_posts(uses, "hashtag_id", 3, "hashtag_a", "hashtag_b")


# --- graph-shaped summaries --------------------------------------------------------------

def author_interaction_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed author-to-author edge counts per reference type."""
    m = _model(spark, tables_dir)
    return interaction_edges(m)


def interaction_edges(m: FeedModel) -> DataFrame:
    src = m.conversations.select(F.col("id").alias("conversation_id"), F.col("author_id").alias("source_author"))
    dst = m.conversations.select(F.col("id").alias("parent_id"), F.col("author_id").alias("target_author"))
    edges = m.conversation_references.join(src, "conversation_id").join(dst, "parent_id")
    return edges.groupBy("source_author", "target_author", "type").agg(F.count(F.lit(1)).alias("edges"))


def observed_vs_reported_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies seen in the feed against the reply count each replied-to post reports."""
    m = _model(spark, tables_dir)
    seen = (m.conversation_references.where(F.col("type") == "replied_to")
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.countDistinct("conversation_id").alias("observed_replies")))
    reported = m.conversations.select("id", F.col("reply_count").alias("reported_replies"))
    return seen.join(reported, "id").select(
        "id", "observed_replies", "reported_replies",
        (F.col("reported_replies").cast("long") - F.col("observed_replies")).alias("gap"))


# --- feed quality ---------------------------------------------------------------------------

def duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids on two or more usable lines: copies, the winning seq and distinct line texts."""
    m = _model(spark, tables_dir)
    from tidyfeed.plans.staging import usable_keys
    lines = usable_keys(m.staged_posts)
    return (lines.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
        F.countDistinct("line").alias("versions"))
        .where(F.col("copies") >= 2))


def context_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain and entity ids described with more than one name, and the name that was kept."""
    m = _model(spark, tables_dir)
    out = []
    for kind, dim in (("domain", m.context_domains), ("entity", m.context_entities)):
        stats = m.context_elements.groupBy(F.col(f"{kind}_id").alias("id")).agg(
            F.countDistinct(f"{kind}_name").alias("names"), F.count(F.lit(1)).alias("occurrences"))
        conflicts = stats.where(F.col("names") >= 2).join(
            dim.select("id", F.col("name").alias("kept_name")), "id")
        out.append(conflicts.select(F.lit(kind).alias("kind"), "id", "names", "kept_name", "occurrences"))
    return out[0].unionByName(out[1])


@F.pandas_udf(StringType())
def fold_tag(tags: pd.Series) -> pd.Series:
    """Unicode NFC normalization followed by full lower-case mapping."""
    return tags.str.normalize("NFC").str.lower()


def name_key(name: str) -> Column:
    """What two spellings of a name have in common: no case, Unicode form or spare white space; null for none."""
    return F.nullif(F.trim(F.regexp_replace(fold_tag(name), r"[\x20\x09-\x0D]+", " ")), F.lit(""))


def linked_annotations(m: FeedModel) -> DataFrame:
    """Annotations with the context entity of that name, and how many entities have it.

    Of several the one attached to the most posts counts, then the smallest id.
    """
    posts = m.context_annotations.groupBy(F.col("context_entity_id").alias("id")).agg(
        F.countDistinct("conversation_id").alias("posts"))
    named = m.context_entities.select("id", name_key("name").alias("key")).join(posts, "id", "left").groupBy("key").agg(
        F.min(F.struct(F.negative("posts"), "id"))["id"].alias("entity_id"), F.count(F.lit(1)).alias("candidates"))
    return m.annotations.withColumn("key", name_key("value")).join(named, "key", "left").fillna(0, "candidates").drop("key")


def resolve_annotation_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the annotations table with the entity that each annotation names; returns the links."""
    return materialize(linked_annotations(_model(spark, tables_dir)), "linked-annotations").select(
        "id", "conversation_id", "value", "entity_id", "candidates")


def hashtag_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags that differ only in case or Unicode composition, grouped by their folded form."""
    m = _model(spark, tables_dir)
    uses = m.conversation_hashtags.where(F.col("hashtag_id").isNotNull()).groupBy(
        F.col("hashtag_id").alias("id")).agg(F.count(F.lit(1)).alias("uses"))
    tags = m.hashtags.where(F.col("tag").isNotNull()).join(uses, "id", "left")
    return tags.groupBy(fold_tag("tag").alias("folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.coalesce(F.sum("uses"), F.lit(0)).cast("long").alias("uses"),
        F.min("id").alias("first_id")).where(F.col("variants") >= 2)


def author_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author both stored and in the feed: the profile columns whose values differ."""
    from tidyfeed.sources.feeds import read_author_store
    m = _model(spark, tables_dir, with_authors=True)
    cols = ["name", "username", "description", "follower_count", "following_count", "tweet_count", "listed_count"]
    store = read_author_store(spark, tables_dir).select("id", *[F.col(c).alias(f"s_{c}") for c in cols])
    both = m.loaded_authors.join(store, "id")
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in cols]),
                       lambda x: x.isNotNull())
    return both.select("id", changed.alias("changed")).where(F.size("changed") > 0)


def staged_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the staged rows that would break a primary, unique or foreign key, by constraint."""
    from tidyfeed.operators.checks import check_foreign_key, check_primary_key, check_unique, union_all
    m = _model(spark, tables_dir)
    return union_all([
        check_primary_key(m.posts.select("id"), "id", "pk_conversations"),
        check_primary_key(m.context_elements.select(F.col("domain_id").alias("id")), "id", "pk_context_domains"),
        check_primary_key(m.context_elements.select(F.col("entity_id").alias("id")), "id", "pk_context_entities"),
        check_unique(m.hashtag_uses, "tag", "unique_tag"),
        check_foreign_key(m.staged_references, "parent_id", m.conversations, "id", "fk_parent"),
    ])


def feed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file of either feed: lines, blank, unusable, repeated texts and repeated ids."""
    from tidyfeed.plans.staging import BLANK, usable_keys
    m = _model(spark, tables_dir, with_authors=True)
    out = []
    for staged in (m.staged_posts, m.staged_authors):
        counts = staged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason") == BLANK).alias("blank"),
            F.count_if(F.col("reason").isNotNull() & (F.col("reason") != BLANK)).alias("unusable"))
        out.append((counts, _repeats(usable_keys(staged))))
    frames = []
    for counts, repeats in out:
        frames.append(counts.join(repeats, "source_file", "left").select(
            "source_file", "lines", "blank", "unusable",
            F.coalesce("repeated_text", F.lit(0)).alias("repeated_text"),
            F.coalesce("repeated_id", F.lit(0)).alias("repeated_id")))
    return frames[0].unionByName(frames[1])


def _repeats(lines: DataFrame) -> DataFrame:
    """Per file: usable lines repeating an earlier line's text, and lines repeating an earlier id
    with a different text.

    For each id, the first seq of every distinct text is computed; a line has an
    earlier line with the same id and a different text exactly when its text is
    not the id's first text, or when the second-earliest text started before it.
    """
    first_text_seq = lines.groupBy("line").agg(F.min("seq").alias("_text_first"))
    per_id_text = lines.groupBy("id", "line").agg(F.min("seq").alias("_s"))
    firsts = per_id_text.groupBy("id").agg(
        F.min("_s").alias("_m1"), F.min_by("line", "_s").alias("_first_line"))
    seconds = (per_id_text.join(firsts, "id").where(F.col("_s") > F.col("_m1"))
               .groupBy("id").agg(F.min("_s").alias("_m2")))
    firsts = firsts.join(seconds, "id", "left")
    marked = (lines.join(first_text_seq, "line").join(firsts, "id")
              .select("source_file",
                      (F.col("seq") > F.col("_text_first")).alias("rt"),
                      ((F.col("line") != F.col("_first_line"))
                       | (F.coalesce(F.col("_m2"), F.col("seq")) < F.col("seq"))).alias("ri")))
    return marked.groupBy("source_file").agg(
        F.count_if("rt").alias("repeated_text"), F.count_if("ri").alias("repeated_id"))
