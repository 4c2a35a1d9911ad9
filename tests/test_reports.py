"""Reports over small hand-written feeds, with rows worked out by hand from the loading rules.

All posts and authors are made up for the tests.  The session runs in a zone
behind UTC, so a report that took local days would move the early posts.
"""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest

from tests.fixtures import AUTHOR_LINES, POST_LINES, URL2048, line_frame, ts
from tidyfeed.plans import loading, reports, sketches
from tidyfeed.plans.tables import FeedModel

MOST = 2**31 - 1
DAY = dt.date(2022, 3, 1)
BIG_AUTHOR = json.dumps({"id": "7", "name": "Ed", "username": "ed", "description": "", "public_metrics": {
    "followers_count": MOST, "following_count": 0, "tweet_count": 0, "listed_count": 0}})
STORE = [(1, "Ann", "ann", '"say \\"hi\\"\\nčau"', 11, 2, 30, 0, ts("2022-01-01 00:00:00")),
         (2, "Bo", "bo", '""', 1, 1, 1, 1, ts("2022-01-01 00:00:00"))]
STORE_SCHEMA = ("id bigint, name string, username string, description string, follower_count int, following_count int, "
                "tweet_count int, listed_count int, loaded_at timestamp")


def written(spark, posts, authors):
    folder = tempfile.mkdtemp(prefix="feeds-")
    line_frame(spark, posts).write.parquet(f"{folder}/post_lines.parquet")
    line_frame(spark, authors, source="authors/0").write.parquet(f"{folder}/author_lines.parquet")
    spark.createDataFrame(STORE, STORE_SCHEMA).write.parquet(f"{folder}/author_store.parquet")
    return folder


@pytest.fixture(scope="module", autouse=True)
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture(scope="module")
def feed(spark, zone):
    return written(spark, POST_LINES, [*AUTHOR_LINES, BIG_AUTHOR])


@pytest.fixture(scope="module")
def thread(spark, zone):
    """Five posts about the same two entities; three share two tags and two of those reply to the first."""
    posts = []
    for i in range(1, 6):
        post = json.loads(POST_LINES[4]) | {"id": str(i), "context_annotations": [
            {"domain": {"id": "10", "name": "Person"}, "entity": {"id": str(e), "name": "Ada"}} for e in (500, 501, 500)]}
        post["public_metrics"]["reply_count"] = 5
        if i <= 3:
            post["entities"] = {"hashtags": [{"tag": "a"}, {"tag": "b"}, {"tag": "a"}]}
        if i in (2, 3):
            post["referenced_tweets"] = [{"id": "1", "type": "replied_to"}]
        posts.append(json.dumps(post))
    return written(spark, posts, AUTHOR_LINES)


def at(hour):
    return ts(f"2022-03-01 {hour:02}:00:00")


EXPECTED = {
    reports.daily_feed_summary: [(DAY, 4, 4, 8, 2, 2, 0.25)],
    reports.domain_daily_trends: [(DAY, 10, "Person", 2, 2), (DAY, 11, "Brand", 1, 1)],
    reports.hashtag_daily_uses: [(DAY, 1, 3, 1), (DAY, 2, 1, 1), (DAY, 5, 1, 1), (DAY, 7, 1, 1)],
    reports.language_daily_mix: [(DAY, "en", 2, 0.5), (DAY, "sk", 1, 0.25), (DAY, "und", 1, 0.25)],
    reports.dominant_accounts_daily: [(DAY, a, 1, 0.25) for a in (1, 2, 3, 9)],
    reports.hourly_post_volume: [(at(h), 1, 1) for h in (5, 6, 7, 8)],
    reports.late_arrival_report: [(dt.date(2022, 3, 2), 5, 5, 0, 20.0)],
    reports.sensitive_share_by_language: [("en", 2, 0, 0.0), ("sk", 1, 0, 0.0), ("und", 1, 1, 1.0)],
    reports.source_app_usage: [("app", 1, 1, 1.0), ("web", 3, 3, 0.0)],
    reports.annotation_type_stats: [("Place", 2, 2, 0.7505, Decimal("1.000"))],
    reports.link_host_counts: [("example.com", 2, 2)],
    reports.reference_type_counts: [("quoted", 2, 2, 0), ("replied_to", 1, 0, 1), ("retweeted", 1, 1, 0)],
    reports.follower_distribution: [(None, 1, None, None), (0, 2, 1, 4), (1, 1, 10, 10), (9, 1, MOST, MOST)],
    reports.like_percentiles_by_language: [("en", 2, 0, 3), ("sk", 0, None, None), ("und", 1, 0, 0)],
    reports.author_activity: [(1, 1, at(5), at(5), 3, 1, True), (2, 1, at(7), at(7), 0, 0, True),
                              (3, 1, at(8), at(8), 0, 0, True), (9, 1, at(6), at(6), 0, 0, False)],
    reports.top_authors_by_engagement: [(1, 1, "ann", 1, 8), (2, 2, "bo", 1, 0), (3, 3, None, 1, 0), (4, 9, None, 1, 0)],
    reports.missing_author_ids: [(9, 1)],
    reports.top_hashtags: [(1, 2, "Spark", 1, 1), (2, 5, "etl", 1, 1), (3, 7, "late", 1, 1), (4, 1, "spark", 1, 1)],
    reports.link_url_popularity: [(1, "https://example.com/a", 1), (2, URL2048, 1)],
    reports.most_referenced_posts: [(1, 102, 2, 2, 2), (2, 100, 1, 1, 1)],
    reports.top_entities_per_domain: [(10, 1, 500, "Ada", 1), (10, 2, 501, "Bob", 1), (11, 1, 500, "Ada", 1)],
    reports.author_interaction_graph: [(1, 2, "quoted", 1), (2, 2, "retweeted", 1), (9, 1, "quoted", 1)],
    reports.duplicate_post_report: [(100, 2, 0, 2)],
    reports.context_name_conflicts: [("domain", 10, 2, "Person", 2), ("entity", 500, 2, "Ada", 2)],
    reports.hashtag_variant_groups: [("spark", 2, 4, 1)],
    reports.author_profile_changes: [(1, ["follower_count"])],
    reports.staged_constraint_violations: [
        ("fk_parent", "999", 1), ("pk_context_domains", "10", 2), ("pk_context_entities", "500", 2),
        ("pk_conversations", "100", 2), ("unique_tag", "spark", 3)],
    reports.feed_file_report: [("authors/0", 6, 0, 0, 0, 1), ("feed/batch-0.jsonl.gz", 5, 0, 0, 0, 1)],
    sketches.approx_daily_distinct_authors: [(DAY, 4)],
    sketches.approx_top_hashtags: [(1, "spark", 3), (2, "Spark", 1), (5, "etl", 1), (7, "late", 1)],
}
THREAD = {
    reports.entity_cooccurrence: [(500, 501, 5)],
    reports.hashtag_cooccurrence: [(1, 2, 3)],
    reports.observed_vs_reported_replies: [(1, 2, 5, 3)],
}


@pytest.fixture(scope="module")
def models(spark, feed, thread):
    """One model for each feed, so that all reports share its parsed lines."""
    return {folder: FeedModel.from_dir(spark, folder) for folder in (feed, thread)}


@pytest.fixture
def shared(monkeypatch, models):
    monkeypatch.setattr(FeedModel, "from_dir", lambda spark, folder, with_authors=True: models[folder])


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=lambda r: [(v is not None, v) for v in r])


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_report(spark, shared, feed, report):
    assert rows(report(spark, feed)) == EXPECTED[report]


@pytest.mark.parametrize("report", THREAD, ids=lambda r: r.__name__)
def test_report_over_a_thread(spark, shared, thread, report):
    assert rows(report(spark, thread)) == THREAD[report]


def test_new_authors_are_appended_once(spark, feed):
    store = tempfile.mkdtemp(prefix="store-") + "/authors"
    spark.createDataFrame(STORE, STORE_SCHEMA).write.parquet(store)
    lines = line_frame(spark, AUTHOR_LINES)
    loading.append_new_authors(spark, store, lines.where("seq < 4"), "2022-05-01")
    loading.append_new_authors(spark, store, lines.where("seq >= 4"), "2022-05-01")
    merged = rows(loading.append_new_authors(spark, store, lines))
    assert merged == rows(spark.read.parquet(store))
    assert [r for r in merged if r[0] < 3] == STORE
    assert [r[:-1] for r in merged if r[0] >= 3] == [
        (3, "Cy", None, "null", None, 0, 0, 0), (9007199254740993, "Di", "di", '"a\\u0000b\\u001f"', 4, 4, 4, 4)]
    assert {r[0] for r in rows(loading.merge_authors_into_store(spark, feed))} == {1, 2, 3, 7, 9007199254740993}
