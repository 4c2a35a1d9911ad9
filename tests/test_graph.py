"""Graph algorithms against straightforward single-machine versions on small graphs."""

import os
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tidyfeed.operators.graph import (connected_components, core_numbers, label_propagation, pagerank,
                                     triangle_counts, walk_to_roots)
from tidyfeed.plans.graphs import hashtag_topic_clusters, tree_shapes


def brute_walk(nodes, parent):
    out = {}
    for x in nodes:
        path, seen = [x], {x: 0}
        while parent.get(path[-1]) is not None:
            nxt = parent[path[-1]]
            if nxt in seen:
                loop = path[seen[nxt]:]
                out[x] = (min(loop), seen[nxt])
                break
            seen[nxt] = len(path)
            path.append(nxt)
        else:
            out[x] = (path[-1], len(path) - 1)
    return out


GRAPHS = {
    "chain": (list(range(1, 11)), {i: i - 1 for i in range(2, 11)}),
    "self_loop": ([1, 2, 3], {1: 1, 2: 1, 3: 2}),
    "loop_with_tails": ([1, 2, 3, 4, 5, 6, 7], {2: 3, 3: 4, 4: 2, 5: 4, 6: 5, 7: 1}),
    "two_loops": ([10, 11, 12, 20, 21, 30], {10: 11, 11: 10, 12: 10, 20: 21, 21: 20, 30: 12}),
}


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_walk_to_roots_matches_brute_force(spark, name):
    nodes, parent = GRAPHS[name]
    got = walk_to_roots(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(list(parent.items()), "node bigint, parent bigint"))
    assert {r.node: (r.root, r.depth) for r in got.collect()} == brute_walk(nodes, parent)


def test_walk_to_roots_random_forest(spark):
    rng = random.Random(7)
    nodes = list(range(1, 200))
    parent = {n: rng.randrange(1, n) for n in nodes[1:] if rng.random() < 0.9}
    parent[150] = 160
    parent[160] = 150
    got = walk_to_roots(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(list(parent.items()), "node bigint, parent bigint"))
    assert {r.node: (r.root, r.depth) for r in got.collect()} == brute_walk(nodes, parent)


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g if len(g) > 1}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(80)] + [(5, 5), (200, 201), (201, 202)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == brute_components(edges)


def test_connected_components_of_a_long_chain(spark):
    """Each post quotes the one before it, and the last also quotes the first."""
    path = [1, *range(60, 1, -1)]
    got = connected_components(spark.createDataFrame(list(zip(path, path[1:])), "a bigint, b bigint"))
    assert {(r.node, r.component) for r in got.collect()} == {(n, 1) for n in path}


def test_pagerank_matches_power_iteration(spark):
    nodes = list(range(6))
    edges = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 1, 3.0), (3, 2, 1.0)]  # 4 and 5 have no out-edges
    got = pagerank(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                   spark.createDataFrame(edges, "src bigint, dst bigint, weight double"), tol=1e-10)
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[d, s] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(500):
        dangling = sum(r[i] for i in nodes if i not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    ranks = {row.node: row.rank for row in got.collect()}
    assert sum(ranks.values()) == pytest.approx(1.0, rel=1e-6)
    for i in nodes:
        assert ranks[i] == pytest.approx(r[i], rel=1e-4)


def brute_label_propagation(edges, max_rounds=30):
    adj = {}
    for a, b, w in edges:
        if a != b and w > 0:
            adj.setdefault(a, {}).setdefault(b, 0.0)
            adj.setdefault(b, {}).setdefault(a, 0.0)
            adj[a][b] += w
            adj[b][a] += w
    own = {n: max(nb.values()) for n, nb in adj.items()}
    labels = {n: n for n in adj}
    for _ in range(max_rounds):
        nxt = {}
        for n, nb in adj.items():
            score = {labels[n]: own[n]}
            for m, w in nb.items():
                score[labels[m]] = score.get(labels[m], 0.0) + w
            nxt[n] = min(score, key=lambda lab: (-round(score[lab], 9), lab))
        if nxt == labels:
            break
        labels = nxt
    return labels


def test_label_propagation_separates_two_cliques(spark):
    clique_a = [(a, b, 1.0) for a in range(1, 6) for b in range(a + 1, 6)]
    clique_b = [(a, b, 1.0) for a in range(10, 15) for b in range(a + 1, 15)]
    bridge = [(5, 10, 0.1)]
    got = label_propagation(spark.createDataFrame(clique_a + clique_b + bridge, "a bigint, b bigint, weight double"))
    labels = {r.node: r.community for r in got.collect()}
    assert {labels[n] for n in range(1, 6)} == {1}
    assert {labels[n] for n in range(10, 15)} == {10}


def test_label_propagation_matches_brute_force(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(1, 60), rng.randrange(1, 60), round(rng.random(), 3)) for _ in range(150)]
    edges.append((70, 70, 1.0))  # a self-loop alone puts no node in the graph
    got = label_propagation(spark.createDataFrame(edges, "a bigint, b bigint, weight double"))
    assert {r.node: r.community for r in got.collect()} == brute_label_propagation(edges)


def test_label_propagation_ends_where_no_node_wants_another_label(spark):
    rng = random.Random(4)
    edges = [(a, a + 20, 1.0) for a in range(20)] + [(rng.randrange(40), rng.randrange(40), 0.5) for _ in range(40)]
    got = label_propagation(spark.createDataFrame(edges, "a bigint, b bigint, weight double"), joint_rounds=1)
    labels = {r.node: r.community for r in got.collect()}
    near = {n: {} for n in labels}
    for a, b, w in edges:
        if a != b:
            near[a][b] = near[a].get(b, 0.0) + w
            near[b][a] = near[b].get(a, 0.0) + w
    for n, others in near.items():
        score = {labels[n]: max(others.values())}
        for m, w in others.items():
            score[labels[m]] = score.get(labels[m], 0.0) + w
        assert min(score, key=lambda lab: (-score[lab], lab)) == labels[n]


def test_hashtag_topic_clusters_consistency(spark, data_dir):
    got = hashtag_topic_clusters(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert got and len({r.hashtag_id for r in got}) == len(got)
    by_fold, nodes = {}, {}
    for r in got:
        folded = unicodedata.normalize("NFC", r.tag).lower()
        by_fold.setdefault(folded, set()).add(r.topic_id)
        nodes.setdefault(r.topic_id, set()).add(folded)
    assert all(len(topics) == 1 for topics in by_fold.values())
    for r in got:
        assert r.topic_size == len(nodes[r.topic_id])
        assert r.topic_tag in nodes[r.topic_id]
    ids = {r.hashtag_id for r in got}
    assert all(t in ids for t in nodes)


@pytest.fixture(scope="module")
def contacts():
    """A made-up graph with a hub, a dense group, repeated edges, both directions and self-loops."""
    rnd = random.Random(12)
    edges = [(0, i) for i in range(1, 60)] + [(a, b) for a in range(60, 67) for b in range(60, a)]
    edges += [(rnd.randrange(70), rnd.randrange(70)) for _ in range(120)] + [(5, 5), (1, 0), (200, 201)]
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return edges, near


def test_core_numbers_match_peeling(spark, contacts):
    edges, near = contacts
    left, core, k = {v: set(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    got = core_numbers(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.neighbours, r.core) for r in got} == {(v, len(near[v]), core[v]) for v in near}


def test_triangles_match_all_pairs(spark, contacts):
    edges, near = contacts
    got = triangle_counts(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.neighbours, r.triangles) for r in got} == {
        (v, len(n), sum(b in near[a] for a, b in combinations(n, 2))) for v, n in near.items()}


def test_tree_shapes_match_all_paths(spark):
    """Made-up threads: random trees, a chain, a star, a loop with a tail, a post that replies to itself, and single posts."""
    rnd = random.Random(6)
    parent = {i: rnd.randrange(i) for i in range(1, 40)} | {i: i - 1 for i in range(101, 130)} | {i: 200 for i in range(201, 220)}
    parent |= {300: 302, 301: 300, 302: 301, 303: 301, 304: 303, 400: 400, 401: 400}
    nodes = {*parent, *parent.values(), 500, 501}
    cut = {v: p for v, p in parent.items() if v not in (300, 400)}
    near, top = defaultdict(set), {}
    for v, p in cut.items():
        near[v].add(p)
        near[p].add(v)
    want = []
    for root in nodes - cut.keys():
        far = lambda start: {v: d for v, d in walk(near, start)}
        depth = far(root)
        if len(depth) > 1:
            between = [d for v in depth for u, d in far(v).items() if u != v]
            want.append((root, len(depth), pytest.approx(sum(between) / len(between)), max(depth.values()),
                         max(Counter(depth.values()).values())))
    got = tree_shapes(spark.createDataFrame([(v,) for v in nodes], "node long"),
                      spark.createDataFrame(list(parent.items()), "node long, parent long")).collect()
    assert sorted(map(tuple, got)) == sorted(want, key=lambda r: r[0])


def walk(near, start):
    seen, level, d = {start}, [start], 0
    while level:
        yield from ((v, d) for v in level)
        level = [u for v in level for u in near[v] if u not in seen and not seen.add(u)]
        d += 1
