"""Corpus operators on small built rows, against plain Python versions of what they compute."""

import collections
import gzip
import itertools
import math
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidyfeed.llm import language_id, line_quality, warc_derivatives
from tidyfeed.llm.decontamination import drop_contaminated, find_benchmark_passages
from tidyfeed.llm.near_duplicates import near_duplicate_components
from tidyfeed.llm.source_mixing import mix_slots, mixed_blocks, permuted, words_taken
from tidyfeed.llm.substring_dedup import cut_repeated_passages
from tidyfeed.llm.token_count import count_tokens
from tidyfeed.llm.url_rules import Rule, judge_urls
from tidyfeed.llm.vector_search import FIRST, Pivots, best_of_block, first_limits, nearest_vectors, upper_bounds

SCHEMA = "doc_id long, text string, lang string, source string, row string, n_words string, score string"
rng = np.random.default_rng(5)
VOCABULARY = ["".join(rng.choice(list("abcdeéñ"), 4)) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, light edits, shared passages, and odd rows."""
    base, shared = prose(120), prose(50)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), prose(80) + "\n" + shared + "\t" + prose(30),
             shared + " " + prose(60), prose(5) + " " + shared, None, "", " \n\t ", "one", "one", "a b", "123 456 !!",
             prose(12_000), "x" * 50_000, "same " * 200]
    out = [(i, t, "en" if i % 2 else "fr", ("b", "a", None)[i % 3], "r", "w", "s") for i, t in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows):
    seen = collections.Counter(tuple(w[i:i + 35]) for w in (words(r[1]) for r in rows) for i in range(len(w) - 34))
    want = []
    for r in rows:
        w = words(r[1])
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(i, i + 35)}
        want.append((str(r[0]), len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    cut = cut_repeated_passages(docs)
    assert set(cut.columns) == {*docs.columns, "n_removed"}
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, words(r.text)) for r in cut.collect()) == sorted(want)


def test_near_duplicates(docs, rows):
    sets = {}
    for r in rows:
        if r[0] is not None:
            w = words((r[1] or "").translate({i: i + 32 for i in range(65, 91)}))
            sets[r[0]] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = near_duplicate_components(docs, shingle_words=4).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_slots_take_every_block_in_turn(spark):
    plan = spark.createDataFrame([(1, 1, 2), (2, 7, 14), (3, 1000, 1500), (4, 2 ** 45, 0)], "n int, blocks long, wanted long")
    taken = collections.Counter((r.n, r.block) for r in mix_slots(plan, 64, 1).collect())
    assert {b for n, b in taken if n == 3} == set(range(1000)) and set(taken.values()) == {1, 2}
    assert all(taken[2, b] == 2 for b in range(7)) and sum(taken.values()) == 1516
    large = spark.range(2 ** 45 - 1000, 2 ** 45).selectExpr("4 n", f"{2 ** 45} blocks", "id `index`", "0 turn")
    blocks = [r.block for r in permuted(large, 1).collect()]
    assert len(set(blocks)) == 1000 and 0 <= min(blocks) < 2 ** 43 and 2 ** 44 < max(blocks) < 2 ** 45


def test_mix_meets_targets(docs, rows):
    got = words_taken(docs).toPandas()
    assert len(got) == len(rows)
    assert got["size"].sum() == sum(len(words(r[1])) for r in rows)
    assert (got["taken"] <= 2 * got["size"]).all()
    per = got.drop_duplicates(["source_size", "target"])
    assert abs(per["target"].sum() - 1.5 * got["size"].sum()) < 1
    assert abs(got["taken"].sum() / per["target"].sum() - 1) < 0.03
    key = ["doc_id", "size", "taken"]
    again = words_taken(docs).toPandas()
    assert got[key].sort_values(key).reset_index(drop=True).equals(again[key].sort_values(key).reset_index(drop=True))
    assert mixed_blocks(docs, block_words=64).where("text is null or text = ''").count() == 0


def test_mix_holds_no_list_of_blocks_whole(docs):
    taken = words_taken(docs)
    taken.collect()
    plan = taken._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_benchmark_passages_survive_a_changed_word(spark):
    item, other = prose(30), prose(40)
    changed = item.split(" ")
    changed[14] = "changed"
    docs = spark.createDataFrame([(1, prose(50) + " " + " ".join(changed).upper() + ". " + prose(9)), (2, prose(90)), (3, None),
                                  (None, item), (5, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, "too short"), (None, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.start) for r in find_benchmark_passages(docs, benchmark).collect()} == {(1, 7, 50), (None, 7, 0)}
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [2, 3, 5]
    split = find_benchmark_passages(docs, benchmark, most_seeds=40)
    assert {r.doc_id for r in split.collect()} == {1, None}


def test_no_changed_passage_is_missed(spark):
    """Every way to change up to a fifth of the words, for items of 8 to 20 words; shorter ones as they are."""
    items, docs, want = [], [], set()
    for n in range(1, 21):
        item = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        span = min(n, 13)
        for k in range(3 if n >= 8 else 2):
            for places in itertools.combinations(range(span), k):
                text = [f"other{i}" if i in places else w for i, w in enumerate(item[:span])]
                around = ["before"] * (n >= 5)
                docs.append((len(docs), " ".join([*around, *text, *around])))
                if k <= (span - math.ceil(0.8 * span) if n >= 8 else 0):
                    want.add((docs[-1][0], n))
    docs.append((len(docs), "before w3x0 w3x1 w3x2"))
    got = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert len(want) > 800


def test_languages_held_out(spark, docs, rows):
    letters = {"xx": "abcde", "yy": "aeiou"}
    made = [(i, " ".join("".join(rng.choice(list(letters[k]), 5)) for _ in range(30)), k) for i in range(40) for k in letters]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    profiles = language_id.language_profiles(table.where("doc_id < 20"))
    named = language_id.identify_language(table.where("doc_id >= 20"), profiles)
    assert named.where("lang_pred <> lang").count() == 0
    odd = language_id.identify_language(docs, profiles).collect()
    assert len(odd) == len(rows)
    assert all((r.lang_pred == "und") == (not re.search("[a-zA-Z]", r.text or "")) and 0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in language_id.identify_language(docs, {}).collect()} == {"und"}


def test_line_quality_held_out(spark, docs, rows):
    made = [(i, "\n".join(prose(9) if i % 2 else "## " + prose(4).upper() + " $$" for _ in range(1 + i % 7))) for i in range(120)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = line_quality.learn_line_quality(table, labels.where("doc_id < 80"))
    scored = line_quality.score_quality(table.where("doc_id >= 80"), model).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored)
    odd = line_quality.score_quality(docs, model).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)
    empty = line_quality.learn_line_quality(table, labels.limit(0))
    assert line_quality.score_quality(docs, empty).where("abs(score - 0.5) > 1e-9").count() == 0


def test_nearest_vectors(spark):
    x = rng.normal(size=(300, 8))
    x[7] = x[3]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [
        (1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8)],
        "vec_id long, embedding array<double>")
    whole = np.floor(256 * x).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:5]
        want |= {(q, k + 1, int(j), int(scores[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in nearest_vectors(table, "vec_id % 50 = 0").collect()} == want
    assert nearest_vectors(table.limit(0), "true").count() == 0
    twice = table.unionByName(table.where("vec_id = 50"))
    got = [tuple(r) for r in nearest_vectors(twice, "vec_id = 50").collect()]
    assert sorted(got) == sorted(w for w in want if w[0] == 50)


def test_pivots_rule_out_most_candidates(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where("embedding is not null").toPandas()
    ids, x = table["vec_id"].to_numpy(), np.floor(256 * np.stack(table["embedding"])).astype(np.int64)
    asks = ids % 50 == 0
    order = np.random.default_rng(2).permutation(len(x))[:FIRST]
    pivots = Pivots(x[order[:48]])
    bounds = upper_bounds(pivots.place(x[asks]), pivots.place(x))
    exact = x[asks] @ x.T
    assert (bounds >= exact).all()
    limits = first_limits(ids[asks], x[asks], ids[order], x[order], 5)
    scored = 0
    for query, q, limit, bound, scores in zip(ids[asks], x[asks], limits, bounds, exact, strict=True):
        top, n = best_of_block(query, q, limit, bound, ids, x, 5)
        scored += n
        others = np.flatnonzero(ids != query)
        assert (-top[:, 0]).tolist() == sorted(scores[others], reverse=True)[:5]
    assert scored < 0.3 * exact.size


def test_url_rules(spark):
    urls = {"http://A.Example.ORG/es/x": "example.org/es/", "https://org": None, "https://b.org?q": None, "http://b.org/": "org/",
            "http://x.com/a/y.org/": None, "http://x.com/fr/1#a": "com/fr/", "none": None, None: None,
            "http://notexample.org/es/": "org/", "http://x.net/" + "a" * 5000: None}
    rules = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/")]
    table = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    assert {r.url: r.rule for r in judge_urls(table, rules, "none").collect()} == urls
    assert judge_urls(table, [Rule("block", "com", "/f/*r/")]).where("verdict = 'block'").count() == 0
    assert judge_urls(table, [Rule("block", "com", "/f?/")]).where("verdict = 'block'").count() == 1
    assert judge_urls(table, []).where("rule is not null").count() == 0


def test_token_counts_match_the_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    pieces = {"▁": -2.0, **{c: -4.0 - i / 7 for i, c in enumerate("abcdexy")}, "ab": -5.0, "ba": -5.0, "▁a": -3.0, "cde": -6.0,
              "same": -7.0, "▁▁": -3.5, "xxxx": -8.0}
    spare = [(f"<0x{i:02X}>", min(pieces.values())) for i in range(256)]
    model = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", 0.0), *spare, *pieces.items()], 0, True))
    for r in count_tokens(docs, pieces).collect():
        want = len(model.encode("▁" + r.text.replace(" ", "▁")).ids) if r.text else 0
        assert r.n_tokens == want


def test_warc_derivatives(spark):
    page = b"<html lang=en><title>A &amp; b</title><script>no</script><p>One<b>two</b><p>three <a href='/x'>link</a></html>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    head = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://h/a\r\n"
            f"WARC-Payload-Digest: sha1:P\r\nContent-Length: {len(http)}\r\n\r\n").encode()
    table = spark.createDataFrame([(1, head + http + b"\r\n\r\n"), (2, None), (3, b"junk"), (4, head.replace(b"response", b"request"))],
                                  "page_id long, record binary")
    got = {r.warc_type: r for r in warc_derivatives.derive_records(table, "page_id").collect()}
    assert set(got) == {"metadata", "conversion"} and {r.page_id for r in got.values()} == {1}
    for r in got.values():
        _, headers, block = warc_derivatives.parse_headers(bytes(r.record))
        block = block[:int(headers["content-length"])]
        assert headers["warc-refers-to"] == r.refers_to == "<urn:uuid:1>" and headers["warc-target-uri"] == "http://h/a"
        assert headers["warc-block-digest"] == warc_derivatives.digest(block)
        assert headers["warc-source-payload-digest"] == "sha1:P"
        assert (block == b"A & b\nOnetwo\nthree link") == (r.warc_type == "conversion")
        assert (b"outlink: http://h/x\r\n" in block) == (r.warc_type == "metadata")


def test_broken_and_coded_pages():
    for page in ("<a " * 3_000_000, "<title>" * 1_500_000, "<html " * 1_500_000 + ">", "<p" * 5_000_000):
        begin = time.perf_counter()
        warc_derivatives.title_of(page), warc_derivatives.language_and_links(page), warc_derivatives.plain_text(page)
        assert time.perf_counter() - begin < 20
    text = b"<title>T</title><p>one</p><a href=\"x>y\">two</a>" * 50
    packed = gzip.compress(text)
    chunks = b"".join(b"%x;e=1\r\n%s\r\n" % (len(c), c) for c in (packed[:20], packed[20:])) + b"0\r\n\r\n"
    content = warc_derivatives.http_content
    assert content({"transfer-encoding": "chunked", "content-encoding": "gzip"}, chunks) == text
    assert content({"transfer-encoding": "chunked", "content-encoding": "gzip"}, text) == text
    assert content({"content-encoding": "deflate"}, zlib.compress(text)[2:-4]) == text
    assert content({"content-encoding": "gzip"}, packed[:-8]) == text
    assert content({"content-encoding": "br"}, packed) == b""
    assert warc_derivatives.language_and_links(text.decode()) == ("", ["x>y"] * 50)


def test_empty_tables(docs):
    none = docs.limit(0)
    for made in (cut_repeated_passages(none), near_duplicate_components(none), words_taken(none), mixed_blocks(none),
                 language_id.identify_language(none, language_id.language_profiles(none)), count_tokens(none, {"a": -1.0})):
        assert made.count() == 0
