"""Line validation: every broken rule is reported, and near-misses still load.

All records are made up for the tests.
"""

import json
from decimal import Decimal

import pytest

from tests.fixtures import AUTHOR_LINES, POST_LINES, line_frame
from tidyfeed.plans import staging
from tidyfeed.plans.tables import FeedModel

GOOD_POST = json.loads(POST_LINES[0])
GOOD_AUTHOR = json.loads(AUTHOR_LINES[1])


def post_with(change):
    obj = json.loads(json.dumps(GOOD_POST))
    change(obj)
    return json.dumps(obj, ensure_ascii=False)


def author_with(change):
    obj = json.loads(json.dumps(GOOD_AUTHOR))
    change(obj)
    return json.dumps(obj, ensure_ascii=False)


BAD_POSTS = {
    "cut off": POST_LINES[0][:80],
    "null line": "null",
    "trailing text": POST_LINES[0] + " x",
    "two objects": POST_LINES[0] + " " + POST_LINES[0],
    "closed early": POST_LINES[0] + ",0],{}",
    "id with a fraction": post_with(lambda o: o.update(id=7.0)),
    "like_count with a fraction": post_with(lambda o: o["public_metrics"].update(like_count=7.0)),
    "duplicate key": POST_LINES[0][:-1] + ',"id":"5"}',
    "id not a number": post_with(lambda o: o.update(id="abc")),
    "id too large": post_with(lambda o: o.update(id="9223372036854775808")),
    "like_count over 32 bits": post_with(lambda o: o["public_metrics"].update(like_count=2147483648)),
    "like_count key missing": post_with(lambda o: o["public_metrics"].pop("like_count")),
    "probability rounds past 9.999": post_with(lambda o: o["entities"]["annotations"][0].update(probability=9.9995)),
    "probability as text": post_with(lambda o: o["entities"]["annotations"][0].update(probability="0.5")),
    "bad created_at": post_with(lambda o: o.update(created_at="x")),
    "created_at without zone": post_with(lambda o: o.update(created_at="2022-03-01T05:00:00")),
    "text null": post_with(lambda o: o.update(text=None)),
    "text missing": post_with(lambda o: o.pop("text")),
    "lang too long": post_with(lambda o: o.update(lang="engl")),
    "text with NUL": post_with(lambda o: o.update(text="a\x00b")),
    "entities null": post_with(lambda o: o.update(entities=None)),
    "hashtags null": post_with(lambda o: o["entities"].update(hashtags=None)),
    "link without url": post_with(lambda o: o["entities"]["urls"][0].pop("expanded_url")),
    "hashtag without tag key": post_with(lambda o: o["entities"]["hashtags"].append({})),
    "possibly_sensitive as text": post_with(lambda o: o.update(possibly_sensitive="false")),
    "domain name missing": post_with(lambda o: o["context_annotations"][0]["domain"].pop("name")),
    "reference type too long": post_with(lambda o: o["referenced_tweets"][0].update(type="x" * 21)),
}

BAD_AUTHORS = {
    "username key missing": author_with(lambda o: o.pop("username")),
    "name null": author_with(lambda o: o.update(name=None)),
    "id abc": author_with(lambda o: o.update(id="abc")),
    "counter over 32 bits": author_with(lambda o: o["public_metrics"].update(listed_count=2147483648)),
    "public_metrics null": author_with(lambda o: o.update(public_metrics=None)),
    "name too long": author_with(lambda o: o.update(name="n" * 256)),
}


@pytest.mark.parametrize("case", sorted(BAD_POSTS))
def test_bad_post_line_is_rejected(spark, case):
    staged = staging.stage_posts(line_frame(spark, [BAD_POSTS[case], POST_LINES[4]]))
    rejected = staging.rejects(staged).collect()
    assert [r.seq for r in rejected] == [0]
    assert rejected[0].reason


@pytest.mark.parametrize("case", sorted(BAD_AUTHORS))
def test_bad_author_line_is_rejected(spark, case):
    staged = staging.stage_authors(line_frame(spark, [BAD_AUTHORS[case], AUTHOR_LINES[1]]))
    assert [r.seq for r in staging.rejects(staged).collect()] == [0]


def test_blank_lines_are_skipped_not_reported(spark):
    staged = staging.stage_posts(line_frame(spark, ["", "   ", "\t", POST_LINES[4]]))
    assert staging.rejects(staged).count() == 0
    assert staging.post_records(staged).count() == 1


def test_near_misses_load(spark):
    lines = [
        post_with(lambda o: o["entities"]["annotations"][0].update(probability=1.5)),
        post_with(lambda o: o.update(id="200", lang="en    ")),
        post_with(lambda o: o.update(id=201, author_id=7, like_count=None)),
        post_with(lambda o: o["entities"]["hashtags"].append({"tag": None})),
    ]
    model = FeedModel(line_frame(spark, lines))
    assert staging.rejects(model.staged_posts).count() == 0
    probs = {r.probability for r in model.annotations.collect()}
    assert Decimal("1.500") in probs
    langs = {r.id: r.language for r in model.conversations.collect()}
    assert langs[200] == "en "
    assert 201 in langs


def test_empty_feeds_give_empty_tables(spark):
    empty = line_frame(spark, [])
    model = FeedModel(empty, empty)
    for name, table in model.tables().items():
        assert table.count() == 0, name
