"""Learned models over the posts, trained and applied as Spark ML pipelines.

Features are built with column expressions and hashed into fixed-width
vectors, so a model's size depends on its settings, not on the data; training
is a distributed aggregate (Naive Bayes counts, gradient steps) and scoring is
a map over the posts.  Hold-out splits are by post id, so a run is
reproducible and a post never sits on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.plans.tables import FeedModel

HASH_FEATURES = 1 << 16
# Words plus their endings need more slots to keep rare words from colliding.
TEXT_FLAG_FEATURES = 1 << 18


def held_out(id_col: str = "id") -> Column:
    """The evaluation side of the split: posts whose id ends in 0."""
    return F.pmod(F.col(id_col), F.lit(10)) == 0


def content_words(text: Column) -> Column:
    """Lower-cased white-space separated words, without links, mentions, tags and the retweet mark."""
    words = F.split(F.lower(text), r"(?U)\s+")
    return F.filter(words, lambda w: (w != F.lit("")) & (w != F.lit("rt")) & ~w.rlike(r"^(https?://|@|#)"))


def word_endings(words: Column, lengths: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Tokens for the last ``n`` characters of every longer word, marked by ``n``.

    Endings let a model carry what it learned about one word to rare words of
    the same form, which whole-word features cannot.
    """
    def ending(n: int) -> Column:
        longer = F.filter(words, lambda w: F.length(w) > n)
        return F.transform(longer, lambda w: F.concat(F.lit(f"~{n}:"), F.substring(w, -n, n)))

    return F.concat(*[ending(n) for n in lengths])


def sensitive_post_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a held-out post is flagged possibly sensitive, from the words of its text.

    Features are the presence of each word and of each word's last one, two
    and three characters, hashed into ``TEXT_FLAG_FEATURES`` slots; a logistic
    regression (L2, unstandardized: features are 0/1 already) is trained on
    the posts outside the hold-out.  Returns
    ``(id, score, predicted)`` for every held-out post, ``predicted`` being
    ``score >= 0.5``.  Author, language, tags, entities and link hosts were
    tried and carry no signal beyond the text.
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    words = content_words(F.col("content"))
    posts = m.conversations.select("id", F.col("possibly_sensitive").cast("double").alias("label"),
                                   F.concat(words, word_endings(words)).alias("tokens"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=TEXT_FLAG_FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, standardization=False,
                           maxIter=100),
    ])
    model = pipeline.fit(posts.where(~held_out()))
    scored = model.transform(posts.where(held_out()).drop("label"))
    score = vector_to_array("probability")[1]
    return scored.select("id", score.alias("score"), (score >= 0.5).alias("predicted"))


def language_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of held-out posts and of posts marked undetermined, from the words of their text.

    A multinomial Naive Bayes over hashed words is trained on labelled posts
    outside the hold-out (the label is the language code without trailing
    spaces, ``und`` excluded).  Returns ``(id, predicted_language)`` for every
    held-out post and every undetermined post.
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=False)
    posts = m.conversations.select("id", F.rtrim("language").alias("language"),
                                   content_words(F.col("content")).alias("words"))
    labelled = posts.where(F.col("language") != "und")
    train = labelled.where(~held_out())
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASH_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.1),
        IndexToString(inputCol="prediction", outputCol="predicted_language", labels=indexer.labels),
    ])
    model = pipeline.fit(indexer.transform(train))
    scored = posts.where(held_out() | (F.col("language") == "und"))
    return model.transform(scored).select("id", "predicted_language")


POST_COUNTS = ["like_count", "retweet_count", "reply_count", "quote_count"]
AUTHOR_COUNTS = ["follower_count", "following_count", "tweet_count", "listed_count"]


def post_snapshots(m: FeedModel) -> DataFrame:
    """Per post: counters of its first usable line, like count of its last one, and the line count.

    One aggregate keyed by post id; ``min``/``max`` of a struct led by ``seq``
    pick the first and last line and combine on the map side.
    """
    lines = m.posts.select("id", "seq", "author_id", "created_at", "delivered_at", *POST_COUNTS)
    snap = F.struct("seq", "author_id", "created_at", "delivered_at", *POST_COUNTS)
    per_post = lines.groupBy("id").agg(F.min(snap).alias("first"), F.max(F.struct("seq", "like_count")).alias("last"),
                                       F.count(F.lit(1)).alias("snapshots"))
    return per_post.select(
        "id", "snapshots", F.col("first.author_id").alias("author_id"),
        ((F.unix_micros(F.col("first.delivered_at")) - F.unix_micros(F.col("first.created_at"))) / 3.6e9)
        .alias("age_hours"),
        *[F.col(f"first.{c}").alias(f"first_{c}") for c in POST_COUNTS],
        F.col("last.like_count").alias("final_like_count"))


def _log_count(c: Column) -> Column:
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def engagement_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of every post's final like count from its first snapshot and its author.

    Posts delivered more than once show how likes grow between the first and
    the last delivered snapshot.  A gradient-boosted tree regressor learns the
    log of the last like count from the logs of the first snapshot's four
    counters, the post's age at first delivery and the author's four counters
    (zero for authors without a usable line), on such posts outside the
    hold-out.  Returns, for every post, the first and last observed like
    counts, the number of snapshots and ``predicted_like_count``.  Later
    snapshots may report fewer likes than earlier ones, so the forecast is not
    held above the first count.
    """
    m = FeedModel.from_dir(spark, tables_dir, with_authors=True)
    authors = m.authors.select(F.col("id").alias("author_id"), *AUTHOR_COUNTS)
    posts = post_snapshots(m).join(authors, "author_id", "left")
    inputs = ([_log_count(F.col(f"first_{c}")).alias(f"x_{c}") for c in POST_COUNTS]
              + [_log_count(F.col("age_hours")).alias("x_age")]
              + [_log_count(F.col(c)).alias(f"x_{c}") for c in AUTHOR_COUNTS])
    names = [f"x_{c}" for c in POST_COUNTS] + ["x_age"] + [f"x_{c}" for c in AUTHOR_COUNTS]
    table = posts.select("id", "snapshots", "first_like_count", "final_like_count", *inputs,
                         _log_count(F.col("final_like_count")).alias("label"))
    train = table.where((F.col("snapshots") > 1) & F.col("final_like_count").isNotNull() & ~held_out())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40, seed=7),
    ])
    model = pipeline.fit(train)
    forecast = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(table.drop("label")).select(
        "id", "first_like_count", "final_like_count", "snapshots",
        F.round(forecast, 1).alias("predicted_like_count"))
