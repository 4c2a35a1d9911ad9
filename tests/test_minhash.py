"""Near-duplicate pairs against an all-pairs Jaccard computed in plain Python."""

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import line_frame
from tidyfeed.operators import minhash
from tidyfeed.operators.minhash import near_duplicate_pairs
from tidyfeed.plans.sketches import near_duplicate_posts


def brute_pairs(docs, threshold=0.8, min_words=5):
    sets = [(i, frozenset(t.lower().split())) for i, t in docs]
    sets = [(i, s) for i, s in sets if len(s) >= min_words]
    out = {}
    for x in range(len(sets)):
        for y in range(x + 1, len(sets)):
            (ia, sa), (ib, sb) = sets[x], sets[y]
            sim = len(sa & sb) / len(sa | sb)
            if sim >= threshold:
                out[(min(ia, ib), max(ia, ib))] = sim
    return out


def made_up_posts():
    """Invented texts: originals, light edits, exact copies, variants and short posts."""
    rng = random.Random(5)
    vocab = [f"w{k}" for k in range(400)]
    docs, next_id = [], 100
    for _ in range(60):
        base = rng.sample(vocab, rng.randrange(8, 40))
        docs.append((next_id, " ".join(base)))
        next_id += 1
        for _ in range(rng.randrange(0, 4)):
            edited = list(base)
            for _ in range(rng.randrange(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocab)
            docs.append((next_id, " ".join(edited)))
            next_id += 1
    # The same text in four posts, once in upper case and with other white space.
    copy = "breaking news the river has flooded the old town again"
    docs += [(900, copy), (901, copy), (902, copy.upper()), (903, copy.replace(" ", "\t\n  "))]
    # Repeated words count once; leading white space and a no-break space split words too.
    docs += [(910, "one two three four five five five"), (911, "  one two three four five\u00a0six")]
    # Fewer than five distinct words: never paired, even with an identical text.
    docs += [(920, "tiny tiny post here"), (921, "tiny tiny post here")]
    return docs


def test_near_duplicates_match_all_pairs(spark):
    docs = made_up_posts()
    truth = brute_pairs(docs)
    got = near_duplicate_pairs(spark.createDataFrame(docs, "id bigint, text string")).collect()
    pairs = {(r.id_a, r.id_b): r.similarity for r in got}
    assert len(pairs) == len(got)
    assert all(r.id_a < r.id_b for r in got)
    assert set(pairs) <= set(truth)
    for key, sim in pairs.items():
        assert abs(sim - truth[key]) < 1e-12
    assert len(pairs) >= 0.9 * len(truth)
    assert {(900, 901), (900, 902), (900, 903), (901, 902), (901, 903), (902, 903)} <= set(pairs)
    assert not {k for k in pairs if 920 in k or 921 in k}
    assert len(truth) > 50


def test_near_duplicates_of_one_hot_text(spark):
    """A text copied by many posts pairs every copy with every other copy."""
    docs = [(i, "the same campaign message posted again and again") for i in range(1, 41)]
    docs.append((99, "the same campaign message posted again and again today"))
    truth = brute_pairs(docs)
    got = near_duplicate_pairs(spark.createDataFrame(docs, "id bigint, text string")).collect()
    assert {(r.id_a, r.id_b) for r in got} == set(truth)
    assert len(got) == 40 * 39 // 2 + 40


def test_sets_of_common_words_rarely_become_candidates(spark):
    """Texts of few common words share many buckets; only pairs that may be similar enough are kept."""
    rng = random.Random(7)
    sets = {i: sorted(rng.sample([f"w{k}" for k in range(24)], 12)) for i in range(600)}
    near = {(a, b) for a in sets for b in sets if a < b and len(set(sets[a]) & set(sets[b])) >= 0.8 * len(set(sets[a]) | set(sets[b]))}
    table = minhash.materialize(spark.createDataFrame(list(sets.items()), "set_id bigint, words array<string>"))
    kept = {(r.set_a, r.set_b) for r in minhash.candidate_pairs(table, 0.8).collect()}
    assert len(near & kept) >= 0.9 * len(near) > 0
    assert len(kept) < 3 * len(near)


def test_sets_alone_in_a_bucket_are_left_out(spark):
    """Only rows of buckets that several sets share are moved on, and all of them."""
    rng = random.Random(9)
    vocab = [f"w{k}" for k in range(5000)]
    sets = {i: sorted(rng.sample(vocab, 20)) for i in range(300)}
    sets |= {1000 + i: sorted({*sets[i][:-1], "other"}) for i in range(5)}
    table = minhash.materialize(spark.createDataFrame(list(sets.items()), "set_id bigint, words array<string>"))
    signed = table.select("set_id", minhash.minhash_signature(F.col("words"), 120).alias("sig"))
    banded = signed.select("set_id", minhash.band_keys(F.col("sig"), 20, 6).alias("buckets"))
    every = [(bucket, r.set_id) for r in banded.collect() for bucket in r.buckets]
    held = Counter(bucket for bucket, _ in every)
    got = [(r.bucket, r.set_id) for r in minhash.shared_buckets(table).collect()]
    assert sorted(got) == sorted(row for row in every if held[row[0]] > 1)
    assert 0 < len(got) < len(every) / 10


def test_only_the_first_line_of_a_post_is_compared(spark, tmp_path):
    """Made-up posts: 3 came again later with the text of 1, and a line without an author is unusable."""
    text = "the river has flooded the old town again this week"
    post = lambda i, text, **more: json.dumps({
        "id": str(i), "author_id": "7", "text": text, "possibly_sensitive": False, "lang": "en", "source": "web",
        "created_at": "2022-03-01T08:00:00Z",
        "public_metrics": {f"{c}_count": 0 for c in ("retweet", "reply", "like", "quote")}, **more})
    lines = [post(1, text), post(2, text.upper()), post(3, "quite another text about the weather"), post(3, text),
             post(4, text, author_id=None), post(5, f"{text} sadly")]
    line_frame(spark, lines).write.parquet(str(tmp_path / "post_lines.parquet"))
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_posts(spark, str(tmp_path)).collect()}
    assert got == {(1, 2): 1.0, (1, 5): 0.9, (2, 5): 0.9}
