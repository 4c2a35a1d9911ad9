"""Small hand-written feeds with their expected tables.

Every record here is made up for the tests.  Expected values were worked out
by hand from the loading rules, not produced by the code under test.
"""

import datetime as dt

URL2048 = "https://example.com/" + "x" * (2048 - len("https://example.com/"))
URL2049 = "https://example.com/" + "x" * (2049 - len("https://example.com/"))

AUTHOR_LINES = [
    '{"id":"1","name":"An\\u0000n","username":"ann","description":"say \\"hi\\"\\nčau","public_metrics":{"followers_count":10,"following_count":2,"tweet_count":30,"listed_count":0}}',
    '{"id":"2","name":"Bo","username":"bo","description":"","public_metrics":{"followers_count":1,"following_count":1,"tweet_count":1,"listed_count":1}}',
    '{"id":"1","name":"Ann again","username":"ann2","description":"loses","public_metrics":{"followers_count":99,"following_count":9,"tweet_count":9,"listed_count":9}}',
    '{"id":3,"name":"Cy","username":null,"description":null,"public_metrics":{"followers_count":null,"following_count":0,"tweet_count":0,"listed_count":0}}',
    '{"id":"9007199254740993","name":"Di","username":"di","description":"a\\u0000b\\u001f","ignored":true,"public_metrics":{"followers_count":4,"following_count":4,"tweet_count":4,"listed_count":4}}',
]

POST_LINES = [
    '{"id":"100","author_id":"1","text":"first","possibly_sensitive":false,"lang":"en","source":"web","created_at":"2022-03-01T05:00:00.000Z","public_metrics":{"retweet_count":1,"reply_count":2,"like_count":3,"quote_count":4},"context_annotations":[{"domain":{"id":"10","name":"Person"},"entity":{"id":"500","name":"Ada","description":"first"}}],"entities":{"hashtags":[{"tag":"spark"},{"tag":"Spark"},{"tag":"spark"}],"annotations":[{"normalized_text":"Paris","type":"Place","probability":0.5005}],"urls":[{"expanded_url":"https://example.com/a","title":"A"}]},"referenced_tweets":[{"id":"102","type":"quoted"}]}',
    '{"id":"101","author_id":"9","text":"orphan","possibly_sensitive":true,"lang":"und","source":"app","created_at":"2022-03-01T06:00:00.000Z","public_metrics":{"retweet_count":0,"reply_count":0,"like_count":0,"quote_count":0},"context_annotations":[{"domain":{"id":"10","name":"People","description":"later"},"entity":{"id":"501","name":"Bob"}}],"entities":{"hashtags":[{"tag":null},{"tag":"etl"}],"urls":[{"expanded_url":"URL2049"},{"expanded_url":"URL2048","description":"d"}]},"referenced_tweets":[{"id":"999","type":"replied_to"},{"id":"100","type":"quoted"}]}'
    .replace("URL2049", URL2049).replace("URL2048", URL2048),
    '{"id":"100","author_id":"8","text":"loses","possibly_sensitive":false,"lang":"en","source":"web","created_at":"2022-03-01T04:00:00.000Z","public_metrics":{"retweet_count":9,"reply_count":9,"like_count":9,"quote_count":9},"entities":{"hashtags":[{"tag":"spark"},{"tag":"late"}],"annotations":[{"normalized_text":"Rome","type":"Place","probability":0.9995}]}}',
    '{"id":"102","author_id":"2","text":"self","possibly_sensitive":false,"lang":"sk","source":"web","created_at":"2022-03-01T09:00:00+02:00","public_metrics":{"retweet_count":0,"reply_count":0,"like_count":null,"quote_count":0},"context_annotations":[{"domain":{"id":"11","name":"Brand","description":"brands"},"entity":{"id":"500","name":"Ada L."}}],"entities":{"hashtags":[{"tag":null}],"urls":[]},"referenced_tweets":[{"id":"102","type":"retweeted"}]}',
    '{"id":"103","author_id":"3","text":"bare","possibly_sensitive":false,"lang":"en","source":"web","created_at":"2022-03-01T08:00:00.000Z","public_metrics":{"retweet_count":0,"reply_count":0,"like_count":0,"quote_count":0}}',
]


def ts(s):
    return dt.datetime.fromisoformat(s)


EXPECTED = {
    "authors": [
        (1, "Ann", "ann", '"say \\"hi\\"\\nčau"', 10, 2, 30, 0),
        (2, "Bo", "bo", '""', 1, 1, 1, 1),
        (3, "Cy", None, "null", None, 0, 0, 0),
        (9, None, None, None, None, None, None, None),
        (9007199254740993, "Di", "di", '"a\\u0000b\\u001f"', 4, 4, 4, 4),
    ],
    "conversations": [
        (100, 1, "first", False, "en", "web", 1, 2, 3, 4, ts("2022-03-01 05:00:00")),
        (101, 9, "orphan", True, "und", "app", 0, 0, 0, 0, ts("2022-03-01 06:00:00")),
        (102, 2, "self", False, "sk", "web", 0, 0, None, 0, ts("2022-03-01 07:00:00")),
        (103, 3, "bare", False, "en", "web", 0, 0, 0, 0, ts("2022-03-01 08:00:00")),
    ],
    "annotations": [(1, 100, "Paris", "Place", "0.501"), (2, 100, "Rome", "Place", "1.000")],
    "links": [(1, 100, "https://example.com/a", "A", None), (2, 101, URL2048, None, "d")],
    "conversation_references": [(1, 100, 102, "quoted"), (3, 101, 100, "quoted"), (4, 102, 102, "retweeted")],
    "context_annotations": [(1, 100, 10, 500), (2, 101, 10, 501), (3, 102, 11, 500)],
    "context_domains": [(10, "Person", None), (11, "Brand", "brands")],
    "context_entities": [(500, "Ada", "first"), (501, "Bob", None)],
    "conversation_hashtags": [
        (1, 100, 1), (2, 100, 2), (3, 100, 1), (4, 101, None),
        (5, 101, 5), (6, 100, 1), (7, 100, 7), (8, 102, None),
    ],
    "hashtags": [(1, "spark"), (2, "Spark"), (4, None), (5, "etl"), (7, "late"), (8, None)],
}


def line_frame(spark, lines, first_seq=0, source="feed/batch-0.jsonl.gz",
               delivered="2022-03-02 00:00:00"):
    rows = [(first_seq + i, source, ts(delivered), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, source_file string, delivered_at timestamp, line string")
