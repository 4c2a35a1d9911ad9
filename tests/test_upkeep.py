"""Takedowns, refreshed counters, profile history, nested documents, copied texts and delivery checks.

All posts, authors and notices are made up for the tests; expected rows were worked out by hand.
"""

import json
import tempfile

import numpy as np
import pytest

from tests.fixtures import AUTHOR_LINES, EXPECTED, POST_LINES, line_frame, ts
from tidyfeed.plans import copies, documents, upkeep
from tidyfeed.plans.tables import AUTHOR_COLUMNS, TABLE_NAMES, FeedModel


def notice(post, status, likes=None, **more):
    metrics = {"public_metrics": {"retweet_count": 7, "reply_count": 7, "like_count": likes, "quote_count": "7"}}
    return json.dumps({"id": post, "status": status, **(metrics if status == "available" else {}), **more})


NOTICES = [
    notice("100", "gone"), notice("101", "gone"), notice("100", "available", 1), notice("101", "lost"),
    notice("555", "gone"), notice("102", "available", 9), notice("102", "available"), "", "null",
    '{"id":"102","status":"available","public_metrics":null}', notice("7.5", "gone"), notice("103", "available", 2**31),
]


@pytest.fixture(scope="module")
def tables(spark):
    """The ten tables of the shared example feeds, written to a folder."""
    root = tempfile.mkdtemp(prefix="tables-")
    model = FeedModel(line_frame(spark, POST_LINES), line_frame(spark, AUTHOR_LINES))
    for name, table in model.tables().items():
        table.write.parquet(f"{root}/{name}")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, str(v)) for v in r])


def test_references_to_gone_posts_leave(spark, tables):
    loaded = {t: spark.read.parquet(f"{tables}/{t}") for t in TABLE_NAMES}
    kept = upkeep.without_posts(loaded, spark.createDataFrame([(102,)], "id bigint"))
    assert rows(kept["conversation_references"]) == [(3, 101, 100, "quoted")]
    assert rows(kept["hashtags"]) == [r for r in EXPECTED["hashtags"] if r[0] != 8]


def test_counters_follow_the_last_look_up(spark):
    notices = line_frame(spark, NOTICES, delivered="2022-03-09 00:00:00")
    before = upkeep.counted_conversations(FeedModel(line_frame(spark, POST_LINES)).posts)
    after = upkeep.refresh_counters(before, notices)
    old, new = ts("2022-03-02 00:00:00"), ts("2022-03-09 00:00:00")
    assert [(r.id, r.retweet_count, r.like_count, r.quote_count, r.counted_at) for r in after.orderBy("id").collect()] == [
        (100, 7, 1, 7, new), (101, 0, 0, 0, old), (102, 7, None, 7, new), (103, 0, 0, 0, old)]
    kept = [c for c in before.columns if not c.endswith(("_count", "counted_at"))]
    assert rows(after.select(kept)) == rows(before.select(kept))
    pieces = upkeep.refresh_counters(upkeep.refresh_counters(before, notices.where("seq < 6")), notices.where("seq >= 6"))
    assert rows(pieces) == rows(after) == rows(upkeep.refresh_counters(after, notices))


def test_history_has_a_version_for_each_change(spark):
    person = lambda name, likes=None: json.dumps({"id": "5", "name": name, "username": None, "description": None, "public_metrics": {
        "followers_count": likes, "following_count": 0, "tweet_count": 0, "listed_count": 0}})
    lines = line_frame(spark, [person("Al"), person("Al"), person("Al", 1), person("al", 1), person("Al"), AUTHOR_LINES[1]])
    stored = spark.createDataFrame(
        [(5, "Al", None, "null", None, 0, 0, 0, 1, ts("2022-01-01 00:00:00"))],
        "id bigint, name string, username string, description string, follower_count int, following_count int, "
        "tweet_count int, listed_count int, version int, valid_from timestamp")
    records = FeedModel(None, lines).author_records
    history = upkeep.extend_history(stored, records)
    old, new = ts("2022-01-01 00:00:00"), ts("2022-03-02 00:00:00")
    assert [(r.id, r.version, r.name, r.follower_count, r.valid_from, r.valid_to)
            for r in history.orderBy("id", "version").collect()] == [
        (2, 1, "Bo", 1, new, None), (5, 1, "Al", None, old, new), (5, 2, "Al", 1, new, new), (5, 3, "al", 1, new, new),
        (5, 4, "Al", None, new, None)]
    pieces = upkeep.extend_history(upkeep.extend_history(stored, records.where("seq < 3")), records.where("seq >= 3"))
    assert rows(pieces) == rows(history)


def test_documents_hold_every_child_row_once(spark, tables):
    loaded = {t: spark.read.parquet(f"{tables}/{t}") for t in TABLE_NAMES}
    docs = {d.id: d for d in documents.post_documents(loaded).collect()}
    assert sorted(docs) == [100, 101, 102, 103]
    assert [tuple(h) for h in docs[100].hashtags] == [
        (1, 1, "spark"), (2, 2, "Spark"), (3, 1, "spark"), (6, 1, "spark"), (7, 7, "late")]
    assert [tuple(h) for h in docs[102].hashtags] == [(8, None, None)]
    assert [tuple(c) for c in docs[102].contexts] == [(3, 11, "Brand", 500, "Ada")]
    assert docs[103].links == docs[103].contexts == docs[103].hashtags == docs[103].annotations == []
    assert tuple(docs[101].author) == (9, *[None] * (len(AUTHOR_COLUMNS) - 1))
    for array, table in {"links": "links", "referenced_posts": "conversation_references", "annotations": "annotations"}.items():
        flat = [(row[0], d.id, *map(str, row[1:])) for d in docs.values() for row in d[array]]
        assert sorted(flat) == [(r[0], r[1], *map(str, r[2:])) for r in EXPECTED[table]]


def test_equal_word_sets_form_groups(spark):
    posts = spark.createDataFrame([
        (9, 1, "one two three four five six seven eight nine ten"), (3, 1, "Ten nine EIGHT seven six\tfive four three two one one"),
        (4, 2, "one  two three four five six seven eight nine ten\n"), (2, 3, "one two three four five six seven eight nine"),
        (5, 4, "one two three four five six"), (6, 4, "a b c d"), (7, 4, "a b c d"), (8, 4, "")],
        "id bigint, author_id bigint, content string")
    copied, sets = copies.group_copies(posts)
    assert rows(copied) == [(3, 3, 3, 2), (4, 3, 3, 2), (9, 3, 3, 2)]
    assert rows(sets.select("set_id")) == [(2,), (3,), (5,)]
    assert rows(copies.similar_sets(sets, 0.8)) == [(2, 3, 0.9)]


def test_profiles_of_the_moment(spark):
    day = lambda n: ts(f"2022-01-{n:02d} 00:00:00")
    version = lambda author, n, start, end, name: (author, n, name, None, "d", n, None, 0, 0, start, end)
    history = spark.createDataFrame([
        version(1, 1, day(5), day(9), "first"), version(1, 2, day(9), day(9), "never"), version(1, 3, day(9), None, "last"),
        version(2, 1, day(5), day(8), None), version(2, 2, day(4), None, "overlaps")],
        "id long, version int, name string, username string, description string, follower_count int, following_count int, "
        "tweet_count int, listed_count int, valid_from timestamp, valid_to timestamp")
    posts = spark.createDataFrame([(10, 1, day(4)), (11, 1, day(5)), (12, 1, day(9)), (13, 2, day(6)), (14, 2, day(7)), (15, 3, day(7)), (16, 2, day(5))],
                                  "id long, author_id long, created_at timestamp")
    got = {r.id: (r.version, r.valid_from, r.name) for r in upkeep.profiles_at(posts, history).collect()}
    nobody, both = (None, None, None), (2, day(4), "overlaps")
    assert got == {10: nobody, 11: (1, day(5), "first"), 12: (3, day(9), "last"), 13: both, 14: both, 15: nobody, 16: both}


def test_hours_in_which_posts_vanished(spark):
    looks = [(1, "available", 2), (1, "gone", 5), (1, "gone", 7), (2, "gone", 3), (2, "available", 4), (3, "gone", 6), (4, "available", 1),
             (4, "gone", 1), (5, "available", 9), (6, "gone", -3)]
    lines = spark.createDataFrame(
        [(i, "recheck", ts(f"2022-01-02 {10 + at:02d}:30:00"), notice(str(post), status, 1)) for i, (post, status, at) in enumerate(looks)],
        "seq bigint, source_file string, delivered_at timestamp, line string")
    posts = spark.createDataFrame([(i, ts("2022-01-02 10:00:00")) for i in range(1, 8)], "id long, created_at timestamp")
    got = {(r.low, r.high): r.posts for r in upkeep.vanishing_hours(posts, lines).collect()}
    assert got == {(2, 6): 1, (4, None): 1, (0, 7): 1, (1, 2): 1, (9, None): 1, (0, 1): 1}


def test_survival_curve_is_the_best():
    """Against many other curves near and far, and against shares that follow directly when hours don't overlap."""
    rng = np.random.default_rng(3)
    low = rng.integers(0, 12, 60)
    high = np.where(rng.random(60) < 0.4, 0, low + rng.integers(1, 6, 60))
    posts = rng.integers(1, 9, 60)
    curve = upkeep.survival_curve(low, high, posts)
    assert curve[0] == 1 and (np.diff(curve) <= 1e-12).all() and curve.min() >= 0

    def fit(c):
        return (posts * np.log(np.maximum(c[low] - np.where(high > 0, c[high], 0), 1e-300))).sum() / posts.sum()

    for size in (1e-3, 0.05, 1):
        for _ in range(500):
            drops = np.append(-np.diff(curve), curve[-1]) * (1 - size) + size * rng.dirichlet(np.full(len(curve), 0.3))
            assert fit(1 - np.concatenate([[0], np.cumsum(drops)[:-1]])) <= fit(curve) + 1e-5
    assert upkeep.survival_curve(np.array([0, 1, 2]), np.array([1, 2, 0]), np.array([1, 1, 2])) == pytest.approx([1, 0.75, 0.5], abs=1e-3)
