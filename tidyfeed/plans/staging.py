"""Validate feed lines and extract typed records from the usable ones.

A feed is a DataFrame of lines with ``seq`` (arrival order), ``source_file``,
``delivered_at`` and ``line``.  :func:`stage_posts` and :func:`stage_authors`
parse each line once and attach ``reason``: NULL for a usable line, otherwise
a short label naming the first rule it breaks.  Blank lines get the reason
``blank`` and are never reported as rejects.

Usable lines are then turned into typed rows by :func:`post_records` and
:func:`author_records`.  Parsing happens in one projection; checking and
extraction happen together in one generator that emits zero or one record per
line.  A plain ``where(reason IS NULL)`` would let the optimizer push the
filter below the parse and substitute the parse into every one of the rules,
parsing each line dozens of times; the generator keeps it to one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.functions import json_values as J
from tidyfeed.functions.scalars import json_encode_variant, strip_nul

LINE_COLUMNS = ["seq", "source_file", "delivered_at", "line"]
BLANK = "blank"

POST_COUNTERS = ["retweet_count", "reply_count", "like_count", "quote_count"]
AUTHOR_COUNTERS = ["followers_count", "following_count", "tweet_count", "listed_count"]
AUTHOR_COUNTER_COLUMNS = ["follower_count", "following_count", "tweet_count", "listed_count"]

# varchar limits of the target tables
NAME_LIMIT = 255
LANG_LIMIT = 3
URL_LIMIT = 2048
REF_TYPE_LIMIT = 20


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Label of the first rule whose ``broken`` condition holds, NULL if none does."""
    out = None
    for label, broken in rules:
        cond = F.coalesce(broken, F.lit(True))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _any(arr: Column, broken) -> Column:
    """True when some element breaks a rule; an absent array breaks nothing."""
    return F.coalesce(F.exists(arr, lambda e: F.coalesce(broken(e), F.lit(True))), F.lit(False))


def _group_broken(v: Column, path: str, kind_ok: Column) -> Column:
    """An optional group that is present must be non-null and of the right JSON kind."""
    return J.present(v, path) & ~F.coalesce(kind_ok, F.lit(False))


def _ctx_element_broken(e: Column) -> Column:
    bad = F.lit(False)
    for side in ("domain", "entity"):
        bad = (
            bad
            | J.integer_value(e, f"$.{side}.id", "bigint").isNull()
            | ~F.coalesce(J.filled(e, f"$.{side}.name"), F.lit(False))
            | ~J.fits(J.text_value(e, f"$.{side}.name"), NAME_LIMIT)
        )
    return bad


def _annotation_broken(e: Column) -> Column:
    return (
        ~F.coalesce(J.filled(e, "$.normalized_text"), F.lit(False))
        | ~F.coalesce(J.filled(e, "$.type"), F.lit(False))
        | ~F.coalesce(J.is_number(e, "$.probability"), F.lit(False))
        | J.rounded_decimal(e, "$.probability", 3, 4).isNull()
    )


def _reference_broken(e: Column) -> Column:
    return (
        J.integer_value(e, "$.id", "bigint").isNull()
        | ~F.coalesce(J.filled(e, "$.type"), F.lit(False))
        | ~J.fits(J.text_value(e, "$.type"), REF_TYPE_LIMIT)
    )


def _parsed(lines: DataFrame) -> DataFrame:
    """Lines with ``_obj``; the parse is its own column so it is evaluated once per line."""
    wrapped = lines.select(*LINE_COLUMNS, J.wrap_line(F.col("line")).alias("_wrapped"))
    return wrapped.select(*LINE_COLUMNS, J.parse_object(F.col("line"), F.col("_wrapped")).alias("_obj"))


def post_rules(v: Column) -> list[tuple[str, Column]]:
    """Usability rules of a post object, in reporting order."""
    required = ["id", "author_id", "text", "possibly_sensitive", "lang", "source", "created_at",
                "public_metrics"]
    missing = F.lit(False)
    for k in required:
        missing = missing | ~J.present(v, f"$.{k}")
    for k in POST_COUNTERS:
        missing = missing | ~J.present(v, f"$.public_metrics.{k}")
    nulls = F.lit(False)
    for k in required:
        nulls = nulls | J.json_null(v, f"$.{k}")
    counters = F.lit(False)
    for k in POST_COUNTERS:
        counters = counters | ~J.integer_ok(v, f"$.public_metrics.{k}", "int", nullable=True)
    ctx = J.array_of(v, "$.context_annotations")
    tags = J.array_of(v, "$.entities.hashtags")
    anns = J.array_of(v, "$.entities.annotations")
    urls = J.array_of(v, "$.entities.urls")
    refs = J.array_of(v, "$.referenced_tweets")
    return [
        ("not one JSON object", v.isNull()),
        ("required key missing", missing),
        ("required value null", nulls),
        ("public_metrics not an object", ~J.is_object(v, "$.public_metrics")),
        ("id not a 64-bit integer", J.integer_value(v, "$.id", "bigint").isNull()),
        ("author_id not a 64-bit integer", J.integer_value(v, "$.author_id", "bigint").isNull()),
        ("counter not a 32-bit integer", counters),
        ("possibly_sensitive not a boolean", ~J.is_boolean(v, "$.possibly_sensitive")),
        ("created_at not an instant", J.instant(v, "$.created_at").isNull()),
        ("lang longer than 3", ~J.fits(J.text_value(v, "$.lang"), LANG_LIMIT)),
        ("text holds U+0000", F.contains(J.text_value(v, "$.text"), F.lit("\x00"))),
        ("context_annotations null or not an array",
         _group_broken(v, "$.context_annotations", J.is_array(v, "$.context_annotations"))),
        ("entities null or not an object", _group_broken(v, "$.entities", J.is_object(v, "$.entities"))),
        ("entities.hashtags null or not an array",
         _group_broken(v, "$.entities.hashtags", J.is_array(v, "$.entities.hashtags"))),
        ("entities.annotations null or not an array",
         _group_broken(v, "$.entities.annotations", J.is_array(v, "$.entities.annotations"))),
        ("entities.urls null or not an array",
         _group_broken(v, "$.entities.urls", J.is_array(v, "$.entities.urls"))),
        ("referenced_tweets null or not an array",
         _group_broken(v, "$.referenced_tweets", J.is_array(v, "$.referenced_tweets"))),
        ("bad context annotation", _any(ctx, _ctx_element_broken)),
        ("hashtag without tag key", _any(tags, lambda e: ~J.present(e, "$.tag"))),
        ("bad annotation", _any(anns, _annotation_broken)),
        ("link without expanded_url", _any(urls, lambda e: ~F.coalesce(J.filled(e, "$.expanded_url"), F.lit(False)))),
        ("bad referenced tweet", _any(refs, _reference_broken)),
    ]


def author_rules(v: Column) -> list[tuple[str, Column]]:
    """Usability rules of an author object, in reporting order."""
    missing = F.lit(False)
    for k in ["id", "name", "username", "description", "public_metrics"]:
        missing = missing | ~J.present(v, f"$.{k}")
    for k in AUTHOR_COUNTERS:
        missing = missing | ~J.present(v, f"$.public_metrics.{k}")
    nulls = J.json_null(v, "$.id") | J.json_null(v, "$.name") | J.json_null(v, "$.public_metrics")
    counters = F.lit(False)
    for k in AUTHOR_COUNTERS:
        counters = counters | ~J.integer_ok(v, f"$.public_metrics.{k}", "int", nullable=True)
    username_ok = J.json_null(v, "$.username") | J.fits(J.text_value(v, "$.username"), NAME_LIMIT)
    return [
        ("not one JSON object", v.isNull()),
        ("public_metrics null", J.json_null(v, "$.public_metrics")),
        ("required key missing", missing),
        ("required value null", nulls),
        ("public_metrics not an object", ~J.is_object(v, "$.public_metrics")),
        ("id not a 64-bit integer", J.integer_value(v, "$.id", "bigint").isNull()),
        ("counter not a 32-bit integer", counters),
        ("name longer than 255", ~J.fits(strip_nul(J.text_value(v, "$.name")), NAME_LIMIT)),
        ("username longer than 255", ~username_ok),
    ]


def recheck_rules(v: Column) -> list[tuple[str, Column]]:
    """Usability rules of a notice about a post that was looked up again."""
    status = J.text_value(v, "$.status")
    counters = F.lit(True)
    for k in POST_COUNTERS:
        counters = counters & J.integer_ok(v, f"$.public_metrics.{k}", "int", nullable=True)
    return [
        ("not one JSON object", v.isNull()),
        ("id not a 64-bit integer", J.integer_value(v, "$.id", "bigint").isNull()),
        ("status neither available nor gone", ~(J.is_string(v, "$.status") & status.isin("available", "gone"))),
        ("counter not a 32-bit integer", (status == "available") & ~counters),
    ]


def _stage(lines: DataFrame, rules) -> DataFrame:
    parsed = _parsed(lines)
    v = F.col("_obj")
    reason = F.when(J.is_blank(F.col("line")), F.lit(BLANK)).otherwise(_first_failure(rules(v)))
    return parsed.withColumn("reason", reason)


def stage_posts(lines: DataFrame) -> DataFrame:
    """Post lines with their parsed object ``_obj`` and ``reason`` (NULL when usable)."""
    return _stage(lines, post_rules)


def stage_authors(lines: DataFrame) -> DataFrame:
    """Author lines with their parsed object ``_obj`` and ``reason`` (NULL when usable)."""
    return _stage(lines, author_rules)


def stage_rechecks(lines: DataFrame) -> DataFrame:
    """Recheck lines with their parsed object ``_obj`` and ``reason`` (NULL when usable)."""
    return _stage(lines, recheck_rules)


def _emit_when(condition: Column, fields: list[Column]) -> Column:
    """Generator input: a one-element array of ``fields`` when ``condition`` holds, else NULL."""
    return F.inline(F.when(condition, F.array(F.struct(*fields))))


def rejects(staged: DataFrame) -> DataFrame:
    """Unusable, non-blank lines with the reason they were rejected."""
    reason = F.col("reason")
    return staged.select(_emit_when(reason.isNotNull() & (reason != BLANK),
                                    [F.col(c) for c in LINE_COLUMNS] + [reason]))


def usable_keys(staged: DataFrame) -> DataFrame:
    """The four line columns and the object's ``id`` of usable lines."""
    return staged.select(_emit_when(F.col("reason").isNull(), [F.col(c) for c in LINE_COLUMNS] + [
        J.checked_integer(F.col("_obj"), "$.id", "bigint").alias("id")]))


def post_texts(staged: DataFrame) -> DataFrame:
    """``seq, id, content`` of the usable post lines, for jobs that need no more of a post than its text."""
    v = F.col("_obj")
    return staged.select(_emit_when(F.col("reason").isNull(), [
        F.col("seq"), J.checked_integer(v, "$.id", "bigint").alias("id"), J.text_value(v, "$.text").alias("content")]))


def usable(staged: DataFrame) -> DataFrame:
    """The four line columns of usable lines."""
    return staged.select(_emit_when(F.col("reason").isNull(), [F.col(c) for c in LINE_COLUMNS]))


def _ctx_struct(e: Column) -> Column:
    fields = []
    for side in ("domain", "entity"):
        fields += [
            J.checked_integer(e, f"$.{side}.id", "bigint").alias(f"{side}_id"),
            J.cut(J.text_value(e, f"$.{side}.name"), NAME_LIMIT).alias(f"{side}_name"),
            J.text_value(e, f"$.{side}.description").alias(f"{side}_description"),
        ]
    return F.struct(*fields)


def post_records(staged: DataFrame) -> DataFrame:
    """Typed post rows of the usable lines, one per line, with their five child arrays.

    Child arrays keep element order and repeats; ``urls`` already drops links
    whose URL is longer than 2,048 code points.  Absent groups give NULL.
    """
    v = F.col("_obj")
    urls = F.filter(
        F.transform(J.array_of(v, "$.entities.urls"), lambda e: F.struct(
            J.text_value(e, "$.expanded_url").alias("url"),
            J.text_value(e, "$.title").alias("title"),
            J.text_value(e, "$.description").alias("description"))),
        lambda u: F.length(u["url"]) <= URL_LIMIT)
    return staged.select(_emit_when(F.col("reason").isNull(), [
        F.col("seq"), F.col("source_file"), F.col("delivered_at"),
        J.checked_integer(v, "$.id", "bigint").alias("id"),
        J.checked_integer(v, "$.author_id", "bigint").alias("author_id"),
        J.text_value(v, "$.text").alias("content"),
        F.variant_get(v, "$.possibly_sensitive", "boolean").alias("possibly_sensitive"),
        J.cut(J.text_value(v, "$.lang"), LANG_LIMIT).alias("language"),
        J.text_value(v, "$.source").alias("source"),
        *[J.checked_integer(v, f"$.public_metrics.{k}", "int").alias(k) for k in POST_COUNTERS],
        J.instant(v, "$.created_at").alias("created_at"),
        F.transform(J.array_of(v, "$.context_annotations"), _ctx_struct).alias("ctx"),
        F.transform(J.array_of(v, "$.entities.hashtags"),
                    lambda e: J.text_value(e, "$.tag")).alias("tags"),
        F.transform(J.array_of(v, "$.entities.annotations"), lambda e: F.struct(
            J.text_value(e, "$.normalized_text").alias("value"),
            J.text_value(e, "$.type").alias("type"),
            J.rounded_decimal(e, "$.probability", 3, 4).alias("probability"))).alias("annotations"),
        urls.alias("urls"),
        F.transform(J.array_of(v, "$.referenced_tweets"), lambda e: F.struct(
            J.checked_integer(e, "$.id", "bigint").alias("parent_id"),
            J.cut(J.text_value(e, "$.type"), REF_TYPE_LIMIT).alias("type"))).alias("refs"),
    ]))


def recheck_records(staged: DataFrame) -> DataFrame:
    """``seq, delivered_at, id, status`` and the four counters of the usable recheck lines."""
    v = F.col("_obj")
    return staged.select(_emit_when(F.col("reason").isNull(), [
        F.col("seq"), F.col("delivered_at"),
        J.checked_integer(v, "$.id", "bigint").alias("id"),
        J.text_value(v, "$.status").alias("status"),
        *[J.checked_integer(v, f"$.public_metrics.{k}", "int").alias(k) for k in POST_COUNTERS],
    ]))


def author_records(staged: DataFrame) -> DataFrame:
    """Typed author rows of the usable lines, one per line, formatted for the authors table.

    ``name`` loses every U+0000; ``description`` is kept as JSON text, so a
    JSON null becomes the four letters ``null``.
    """
    v = F.col("_obj")
    description = json_encode_variant(
        J.text_value(v, "$.description"), J.json_text(v, "$.description"),
        J.is_string(v, "$.description"))
    return staged.select(_emit_when(F.col("reason").isNull(), [
        F.col("seq"), F.col("source_file"), F.col("delivered_at"),
        J.checked_integer(v, "$.id", "bigint").alias("id"),
        J.cut(strip_nul(J.text_value(v, "$.name")), NAME_LIMIT).alias("name"),
        J.cut(J.text_value(v, "$.username"), NAME_LIMIT).alias("username"),
        description.alias("description"),
        *[J.checked_integer(v, f"$.public_metrics.{k}", "int").alias(c)
          for k, c in zip(AUTHOR_COUNTERS, AUTHOR_COUNTER_COLUMNS)],
    ]))
