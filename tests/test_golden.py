"""The ten tables of a small hand-checked feed, covering every tricky loading rule."""

from decimal import Decimal

import pytest

from tests.fixtures import AUTHOR_LINES, EXPECTED, POST_LINES, line_frame
from tidyfeed.plans.tables import TABLE_NAMES, FeedModel


def normalize(row):
    return tuple(str(v) if isinstance(v, Decimal) else v for v in row)


@pytest.fixture(scope="module")
def model(spark):
    return FeedModel(line_frame(spark, POST_LINES), line_frame(spark, AUTHOR_LINES), bucket_lines=2)


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_table_matches(model, table):
    got = sorted(normalize(r) for r in getattr(model, table).collect())
    assert got == sorted(EXPECTED[table])


def test_bucket_size_does_not_change_ids(spark):
    posts = line_frame(spark, POST_LINES)
    small = FeedModel(posts, bucket_lines=1).conversation_hashtags.collect()
    large = FeedModel(posts, bucket_lines=1 << 20).conversation_hashtags.collect()
    assert sorted(small) == sorted(large)
