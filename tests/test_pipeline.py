"""The whole job: publish all tables or none, resume after a stop, and the daily loader."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.fixtures import AUTHOR_LINES, POST_LINES, line_frame
from tidyfeed.plans.incremental import lines_by_day
from tidyfeed.plans.tables import FeedModel


def rows(df):
    return sorted(tuple(str(v) if v.__class__.__name__ == "Decimal" else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def feeds(spark):
    return line_frame(spark, POST_LINES), line_frame(spark, AUTHOR_LINES)


def test_conversations_are_not_sorted_for_their_first_copy(spark, feeds):
    plan = FeedModel(*feeds).conversations._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_a_day_reads_only_its_own_files(spark, feeds):
    days = [dt.datetime(2022, 3, d) for d in (2, 3, 3)]
    lines = spark.createDataFrame([(i, "f", d, "{}") for i, d in enumerate(days)],
                                  "seq bigint, source_file string, delivered_at timestamp, line string")
    stored = lines_by_day(spark, lines, os.path.join(tempfile.mkdtemp(prefix="run-"), "lines"))
    third = stored.where(F.col("load_day") == F.lit(dt.date(2022, 3, 3)))
    assert sorted(r.seq for r in third.collect()) == [1, 2]
    assert "PartitionFilters: [isnotnull(load_day" in third._jdf.queryExecution().executedPlan().toString()
