"""Coordinated links, bursts and rising phrases on made-up posts, against versions that try everything."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tidyfeed.plans.trends import burst_runs, rising, shared_together, tag_bursts

START = dt.datetime(2023, 3, 6)


def test_shared_together(spark):
    rnd = random.Random(2)
    rows = [(rnd.randrange(12), f"u{rnd.randrange(6)}", START + dt.timedelta(seconds=rnd.choice([0, 30, 60, 60.5, 119, 120, 400]) + 200 * rnd.randrange(3)))
            for _ in range(160)]
    rows += rows[:20] + [(99, "u1", START), (98, None, START)]
    near = defaultdict(dict)
    for (a, u, s), (b, v, t) in itertools.combinations(rows, 2):
        apart = abs((s - t).total_seconds())
        if a != b and u == v and u and apart <= 60:
            pair = min(a, b), max(a, b)
            near[pair][u] = min(apart, near[pair].get(u, 99))
    want = {(*p, len(urls), min(urls.values())) for p, urls in near.items() if len(urls) >= 3}
    assert len(want) > 10
    assert {tuple(r) for r in shared_together(spark.createDataFrame(rows, "author_id long, url string, created_at timestamp")).collect()} == want


def best_states(uses, posts):
    """The cheapest of all sequences of calm and burst hours, then the one with the fewest burst hours."""
    p, n = sum(uses) / sum(posts), len(posts)
    cost = lambda r, d, q: -(r * math.log(q) + (d - r) * math.log(1 - q))
    ways = []
    for states in itertools.product((0, 1), repeat=n):
        entered = sum(b > a for a, b in zip((0, *states), states))
        ways.append((round(sum(cost(r, d, p * (1 + s)) for r, d, s in zip(uses, posts, states)) + entered * math.log(n), 9), sum(states), states))
    return min(ways)[2]


def test_bursts_of_all_states(spark):
    rnd = random.Random(5)
    kinds = Counter()
    for _ in range(150):
        posts = [rnd.choice([0, 3, 9, 40]) for _ in range(9)]
        posts[0] = posts[-1] = 5
        uses = [min(d, rnd.choice([0, 0, 0, 1, 2, 8])) for d in posts]
        at = [h for h, r in enumerate(uses) if r]
        if not at or sum(uses) >= sum(posts) / 2:
            continue
        before = list(itertools.accumulate(posts, initial=0))
        got = burst_runs(at, [uses[h] for h in at], [posts[h] for h in at], [before[h] for h in at], sum(posts), 9)
        states = [any(a <= h <= b for a, b, _, _ in got) for h in range(9)]
        assert states == [bool(s) for s in best_states(uses, posts)]
        assert [n for _, _, n, _ in got] == [sum(uses[a:b + 1]) for a, b, _, _ in got]
        kinds[len(got)] += 1
    assert kinds[1] > 10 and kinds[0] > 10
    assert burst_runs([0], [5], [9], [0], 10, 3) == []


def test_tag_bursts(spark):
    """Ten quiet hours of 20 posts, then one in which half of the posts carry a tag."""
    posts = [(20 * h + i, START + dt.timedelta(hours=h, minutes=i)) for h in range(11) for i in range(20)]
    uses = [(200 + i, "new") for i in range(10)] * 2 + [(h * 20, "steady") for h in range(11)] + [(3, None)]
    found = tag_bursts(spark.createDataFrame(uses, "conversation_id long, tag string"), spark.createDataFrame(posts, "id long, created_at timestamp"))
    row, = found.collect()
    p = 10 / 220
    assert (row.tag, row.started_at, row.ended_at, row.posts) == ("new", START + dt.timedelta(hours=10), START + dt.timedelta(hours=11), 10)
    assert row.weight == pytest.approx(10 * math.log(2) - 10 * math.log((1 - p) / (1 - 2 * p)))


def test_rising(spark):
    rnd = random.Random(7)
    posts = []
    for i in range(900):
        week = rnd.choice([0, 0, 1, 1, 2, 4])
        words = rnd.choices("abcdefg", k=rnd.randint(0, 9)) + ["New", "big\tTHING", " x"][:rnd.choice([0, week, week])]
        posts.append((i, rnd.choice([" ", "  ", "\n"]).join(words), START + dt.timedelta(days=7 * week + rnd.randrange(7), hours=23)))
    held, totals = defaultdict(Counter), Counter()
    for _, text, at in posts:
        words = text.lower().replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        week = (at - dt.timedelta(days=at.weekday())).date()
        totals[week] += 1
        held[week].update({" ".join(words[i:i + n]) for n in (2, 3, 4) for i in range(len(words) - n + 1)})
    want = {}
    for week, n in totals.items():
        m = totals[week - dt.timedelta(days=7)]
        for phrase, a in held[week].items() if m else ():
            b = held[week - dt.timedelta(days=7)][phrase]
            share = (a + b) / (n + m)
            cells = [(a, n * share), (b, m * share), (n - a, n * (1 - share)), (m - b, m * (1 - share))]
            score = 2 * sum(o * math.log(o / e) for o, e in cells if o)
            if a >= 10 and a / n > b / m and score >= 15:
                want[week, phrase] = (a, b, pytest.approx(score))
    assert any(p.count(" ") == 3 or p.count(" ") == 2 for _, p in want)
    got = rising(spark.createDataFrame(posts, "id long, content string, created_at timestamp")).collect()
    assert {(r.week, r.phrase): (r.posts, r.previous_posts, r.score) for r in got} == want
