"""Iterative graph algorithms as rounds of DataFrame joins and aggregates.

Every round is a join plus a partial aggregate, and the state is checkpointed
to the session's reliable checkpoint folder after each round, so lineage stays
one round long and a lost executor only repeats the current round.

* :func:`walk_to_roots`: for a graph where each node has at most one parent,
  the end of each node's upward walk and its length, by pointer jumping
  (path doubling), in O(log depth) rounds; walks that run into a loop are
  resolved to the loop's smallest node by a second jump over the cut loops;
* :func:`connected_components`: min-label propagation with hooking and shortcutting;
* :func:`pagerank`: power iteration with dangling mass spread evenly;
* :func:`label_propagation`: weighted community labels for clustering;
* :func:`tree_sizes`: depth and subtree size of every tree node, by path doubling;
* :func:`core_numbers`: the densest core that each node belongs to;
* :func:`triangle_counts`: closed triangles around each node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyfeed.session import materialize


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _jump(state: DataFrame) -> DataFrame:
    """Pointer jumping over ``(node, end, anc, dist, lo)``; ``anc`` NULL marks a finished walk.

    ``anc`` is the node ``dist`` steps up (NULL once the walk has ended at
    ``end``), ``lo`` the smallest node on the path so far.  A round follows
    every unfinished pointer by the pointer of its target, doubling the covered
    distance.

    While some open walk can still end, each round ends at least one walk (the
    path holds a node whose remaining length lies in the next doubling).  So
    once a round ends none, every open walk runs into a loop.  Going on until
    the covered distance also reaches the number of open walks puts every
    pointer on its loop and makes ``lo`` of a loop node the loop's minimum,
    since tails and loops consist of open walks only.
    """
    covered = 1
    open_walks = state.where(F.col("anc").isNotNull()).count()
    while open_walks:
        nxt = state.select(F.col("node").alias("anc"), F.col("anc").alias("n_anc"), F.col("end").alias("n_end"),
                           F.col("dist").alias("n_dist"), F.col("lo").alias("n_lo"))
        joined = state.join(nxt, "anc", "left")
        state = _checkpoint(joined.select(
            "node",
            F.when(F.col("anc").isNull(), F.col("end")).otherwise(F.col("n_end")).alias("end"),
            F.when(F.col("anc").isNull(), None).otherwise(F.col("n_anc")).alias("anc"),
            (F.col("dist") + F.coalesce(F.col("n_dist"), F.lit(0))).alias("dist"),
            F.least(F.col("lo"), F.coalesce(F.col("n_lo"), F.col("lo"))).alias("lo")))
        covered *= 2
        still_open = state.where(F.col("anc").isNotNull()).count()
        if still_open == open_walks and covered >= still_open:
            break
        open_walks = still_open
    return state


def _initial(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Walk state of one step: to the parent if any, else already at the end."""
    linked = nodes.join(parents, "node", "left")
    return linked.select(
        "node",
        F.when(F.col("parent").isNull(), F.col("node")).alias("end"),
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.least(F.col("node"), F.coalesce(F.col("parent"), F.col("node"))).alias("lo"))


def walk_to_roots(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """For every node, ``root`` and ``depth`` of its walk along ``parent`` links.

    ``nodes`` has a column ``node``; ``parents`` has ``node`` and ``parent``
    (at most one row per node, parents among the nodes).  A walk ends at a
    node without a parent: ``depth`` is its number of steps.  A walk that
    reaches a loop stops there: ``root`` is the loop's smallest node and
    ``depth`` the number of steps before the first loop node.
    """
    state = _jump(_checkpoint(_initial(nodes, parents)))
    ended = state.where(F.col("anc").isNull()).select("node", F.col("end").alias("root"),
                                                        F.col("dist").alias("depth"))
    open_walks = state.where(F.col("anc").isNotNull())
    # Pointers of open walks now lie on their loop, every loop node is hit,
    # and a loop node's ``lo`` is the smallest node of its loop.
    loop_nodes = open_walks.select(F.col("anc").alias("node")).distinct()
    loop_min = state.join(loop_nodes, "node").select("node", F.col("lo").alias("loop_min"))
    # Cut the loops open and walk again: a tail now ends at its first loop node.
    tails = open_walks.select("node").join(loop_nodes, "node", "left_anti")
    cut_parents = parents.join(tails, "node", "left_semi")
    tail_nodes = open_walks.select("node")
    tail_state = _jump(_checkpoint(_initial(tail_nodes, cut_parents)))
    resolved = (tail_state.select("node", F.col("end").alias("entry"), F.col("dist").alias("depth"))
                .join(loop_min.select(F.col("node").alias("entry"), F.col("loop_min").alias("root")), "entry")
                .select("node", "root", "depth"))
    return ended.unionByName(resolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge, component = smallest node id in it.

    ``edges`` has columns ``a`` and ``b`` (undirected; self-loops and NULL ends ignored).
    Each round offers the smallest label among a node's neighbours to the node
    and to its current representative, then shortcuts each label to its own
    label.  Labels only decrease and the rounds go on until none changes, so
    every component ends with its minimum; lowering representatives too keeps
    the number of rounds about logarithmic, also on long chains.
    """
    links = edges.where(F.col("a") != F.col("b")).select("a", "b")
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                       "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("mb")).select(
        "node", F.least("node", "mb").alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        offers = labels.join(near, "node").where(F.col("offer") < F.col("label")).select(
            F.explode(F.array("node", "label")).alias("node"), "offer").groupBy("node").agg(
            F.min("offer").alias("offer"))
        lowered = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        up = lowered.select(F.col("node").alias("label"), F.col("label").alias("above"))
        labels = materialize(lowered.join(up, "label", "left").select(
            "node", F.least("label", "above").alias("label"), "old"), "labels")
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 200) -> DataFrame:
    """``(node, rank)``: PageRank over weighted directed edges ``(src, dst, weight)``.

    Each node passes ``damping`` of its rank to its targets in proportion to
    edge weight; nodes without outgoing edges spread theirs evenly over all
    nodes; everyone receives ``(1 - damping) / N``.  Iterates until the
    largest relative change of a rank is below ``tol``; raises if ``max_iter``
    rounds do not get there.
    """
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    share = _checkpoint(edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out")).alias("w")))
    senders = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_sends"))
    ranks = _checkpoint(nodes.select("node", F.lit(1.0 / n).alias("rank")).join(senders, "node", "left"))
    dangling = ranks.where(F.col("_sends").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        flow = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = _checkpoint(ranks.join(flow, "node", "left").select(
            "node", "_sends", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        stats = nxt.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                        F.sum(F.when(F.col("_sends").isNull(), F.col("rank"))).alias("dangling")).first()
        ranks = nxt.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} rounds")


def label_propagation(edges: DataFrame, joint_rounds: int = 30) -> DataFrame:
    """``(node, community)`` by weighted label propagation over undirected ``(a, b, weight)``.

    Every node starts with its own id as label.  In each round a node takes
    the label with the largest total weight among its neighbours' labels plus
    its own label, counted with the weight of its strongest edge (which damps
    the flip-flopping of synchronous updates).  Scores are compared after
    rounding to nine decimals and ties go to the smallest label, so the result
    does not depend on summation order.  Only nodes on an edge with positive
    weight appear.

    Stops when no node wants another label.  Nodes that change together can
    swap labels for ever, so after ``joint_rounds`` a node waits while a
    neighbour with a smaller id wants to change.  From then on each change adds
    to the weight of edges inside communities, and so the rounds must end.
    """
    links = edges.where((F.col("a") != F.col("b")) & (F.col("weight") > 0)).select("a", "b", "weight")
    both = _checkpoint(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
                       .groupBy("a", "b").agg(F.sum("weight").alias("weight")))
    own = _checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.max("weight").alias("self_weight")))
    labels = own.select("node", F.col("node").alias("label"))
    done = 0
    while True:
        votes = both.join(labels.select(F.col("node").alias("b"), "label"), "b").select(
            F.col("a").alias("node"), "label", "weight")
        keep = labels.join(own, "node").select("node", "label", F.col("self_weight").alias("weight"))
        tally = votes.unionByName(keep).groupBy("node", "label").agg(
            F.round(F.sum("weight"), 9).alias("score"))
        best = tally.groupBy("node").agg(
            F.min(F.struct(F.negative("score").alias("s"), F.col("label").alias("l"))).alias("best"))
        wanted = _checkpoint(best.select("node", F.col("best.l").alias("label")).join(
            labels.withColumnRenamed("label", "old"), "node"))
        movers = wanted.where(F.col("label") != F.col("old")).select("node")
        if movers.isEmpty():
            return wanted.select("node", F.col("label").alias("community"))
        done += 1
        if done <= joint_rounds:
            labels = wanted.select("node", "label")
            continue
        waiting = both.where(F.col("b") < F.col("a")).join(movers.withColumnRenamed("node", "b"), "b", "left_semi").select(
            F.col("a").alias("node"), F.lit(True).alias("waits")).distinct()
        labels = _checkpoint(wanted.join(waiting, "node", "left").select(
            "node", F.when(F.col("waits"), F.col("old")).otherwise(F.col("label")).alias("label")))


def tree_sizes(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``(node, depth, size)`` in a forest: steps to the root, and nodes in the subtree, itself included.

    ``parents`` has ``node`` and ``parent`` without loops.  After k rounds a
    node knows its ancestor 2^k steps up and the size of its subtree down to
    less than 2^k steps; that ancestor gains all of it in the next round.
    """
    state = _checkpoint(nodes.join(parents, "node", "left").select(
        "node", F.col("parent").alias("anc"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        F.lit(1).cast("long").alias("size")))
    while not state.where("anc is not null").isEmpty():
        gained = state.where("anc is not null").groupBy(F.col("anc").alias("node")).agg(F.sum("size").alias("more"))
        above = state.select(F.col("node").alias("anc"), F.col("anc").alias("next"), F.col("depth").alias("further"))
        state = _checkpoint(state.join(above, "anc", "left").join(gained, "node", "left").select(
            "node", F.col("next").alias("anc"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
            (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))
    return state.select("node", "depth", "size")


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions of each undirected edge ``(a, b)`` once, without self-loops."""
    links = edges.where(F.col("a") != F.col("b"))
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, neighbours, core)``: the largest k for which some set of nodes holds this one and
    gives each of its members k neighbours inside.

    Each node starts with its number of neighbours.  In each round it takes the
    largest k for which k neighbours stand at k or more, until none changes.
    Neighbours are counted by where they stand, so a hub's are never gathered.
    """
    both = materialize(_neighbours(edges), "neighbours")
    cores = materialize(both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")).withColumn(
        "core", F.col("neighbours")), "cores")
    from_top = Window.partitionBy("node").orderBy(F.col("core").desc()).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        stand = both.join(cores.select(F.col("node").alias("b"), "core"), "b").groupBy(F.col("a").alias("node"), "core").agg(
            F.count(F.lit(1)).alias("n"))
        reached = stand.select("node", F.least("core", F.sum("n").over(from_top)).alias("k")).groupBy("node").agg(F.max("k").alias("k"))
        lower = materialize(cores.join(reached, "node").select(
            "node", "neighbours", F.least("core", "k").alias("core"), (F.col("k") < F.col("core")).alias("moved")), "cores")
        cores = lower.drop("moved")
        if lower.where("moved").isEmpty():
            return cores


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(node, neighbours, triangles)`` of an undirected graph ``(a, b)``.

    Every edge points from the end with fewer neighbours to the one with more,
    and only pairs that one node points to are looked up.  A hub points to few
    nodes, so its neighbours are never paired with each other.
    """
    both = materialize(_neighbours(edges), "neighbours")
    degrees = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("neighbours"))
    place = lambda end: degrees.select(F.col("node").alias(end), F.struct("neighbours", "node").alias(f"place_{end}"))
    up = materialize(both.join(place("a"), "a").join(place("b"), "b").where("place_a < place_b").select("a", "b", "place_b"), "directed")
    pairs = up.join(up.select("a", F.col("b").alias("c"), F.col("place_b").alias("place_c")), "a").where("place_b < place_c")
    closed = pairs.select("a", "b", "c").join(up.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
    around = closed.select(F.explode(F.array("a", "b", "c")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("triangles"))
    return degrees.join(around, "node", "left").fillna(0, "triangles")
