"""Stored intermediate tables."""

import os

from tidyfeed.session import materialize, materialize_alone


def folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_only_tables_stored_on_the_way_are_deleted(spark):
    older, inner = materialize(spark.range(3)), []

    def build():
        inner.append(materialize(spark.range(5)))
        inner.append(materialize(inner[0].where("id > 1")))
        return inner[1].join(older, "id")

    folders = lambda: [os.path.exists(f) for f in made]
    result = materialize_alone(spark, build)
    made = [folder(older), folder(result)]
    assert folders() == [True, True]
    assert [r.id for r in result.collect()] == [2]
    assert not any(os.path.exists(f.removeprefix("file://")) for df in inner for f in df.inputFiles())


def test_stored_texts_are_small(spark):
    texts = spark.range(20_000).selectExpr("id", "sha2(string(id % 5000), 256) as text")
    assert all(f.endswith(".zstd.parquet") for f in materialize(texts).inputFiles())
