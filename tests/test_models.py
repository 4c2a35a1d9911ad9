"""Learned models reach their quality bars on held-out posts of the sf0.01 tables."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tidyfeed.plans import models
from tidyfeed.plans.tables import FeedModel


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def posts(spark, sf):
    return FeedModel.from_dir(spark, sf, with_authors=False).conversations.select(
        "id", F.rtrim("language").alias("language"), F.col("possibly_sensitive").cast("double").alias("label"))


def test_language_identifier(spark, sf, posts):
    got = models.language_identifier(spark, sf).cache()
    expected = posts.where((F.pmod("id", F.lit(10)) == 0) | (F.col("language") == "und")).select("id")
    assert got.count() == got.select("id").distinct().count()
    assert got.select("id").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select("id")).count() == 0
    trained = {r[0] for r in posts.where((F.pmod("id", F.lit(10)) != 0) & (F.col("language") != "und"))
               .select("language").distinct().collect()}
    assert {r[0] for r in got.select("predicted_language").distinct().collect()} <= trained
    checked = got.join(posts, "id").where(F.col("language") != "und")
    accuracy = checked.agg(F.avg((F.col("language") == F.col("predicted_language")).cast("double"))).first()[0]
    assert accuracy >= 0.9


def test_sensitive_post_classifier(spark, sf, posts):
    got = models.sensitive_post_classifier(spark, sf).cache()
    held = posts.where(F.pmod("id", F.lit(10)) == 0)
    assert got.count() == held.count() == got.select("id").distinct().count()
    assert got.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert got.where(F.col("predicted") != (F.col("score") >= 0.5)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(got.join(held, "id"))
    assert auc >= 0.85


def test_word_endings(spark):
    row = spark.createDataFrame([(["catx", "ab"],)], "w array<string>").select(
        models.word_endings(F.col("w")).alias("e")).first()
    assert row.e == ["~1:x", "~1:b", "~2:tx", "~3:atx"]


def test_engagement_forecast(spark, sf):
    got = models.engagement_forecast(spark, sf).cache()
    conversations = FeedModel.from_dir(spark, sf, with_authors=False).conversations
    assert got.count() == conversations.count() == got.select("id").distinct().count()
    assert got.where(F.col("predicted_like_count").isNull() | (F.col("predicted_like_count") < 0)).count() == 0
    first = conversations.select("id", F.col("like_count").alias("like_count"))
    assert got.join(first, "id").where(~F.col("first_like_count").eqNullSafe(F.col("like_count"))).count() == 0
    assert got.where(F.col("snapshots") > 1).count() > 0
